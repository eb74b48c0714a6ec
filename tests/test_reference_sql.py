"""Each job against its DuckDB reference SQL over the same parquet tables.

The ``odd`` tables carry nulls, repeated rows and repeated keys; ``sf0.001`` is the plain
small scale. Values compare order-insensitively, with floating point rounded to 4 places.
"""

import decimal
import math

import duckdb
import pytest

from ledgerloom.jobs import audits, loads, profiles, reports
from ledgerloom.jobs import reference_sql as SQL

TABLES = ["payroll_raw", "fact_payroll", "dim_agency", "dim_title", "dim_location", "dim_time", "dim_employee"]

REPORTS = [
    "yearly_payroll_trend", "top_agencies", "payroll_by_borough", "top_titles", "top_overtime_agencies",
    "salary_by_pay_basis", "borough_year_totals", "agency_year_payroll", "top_agencies_per_year",
    "employee_year_compensation", "overtime_share_by_agency", "yearly_payroll_labels", "report_currency_labels",
    "title_salary_by_pay_basis", "agency_headcount_by_year", "agency_staff_turnover", "annualized_salary_by_title",
]
PROFILES = [
    "profile_shape", "profile_types", "profile_nulls", "profile_duplicates", "profile_parse_quality",
    "profile_numeric", "profile_cardinality", "profile_by_fiscal_year", "parse_money_values", "parse_start_dates",
    "spelling_variant_groups", "late_extracts", "reconcile_load_counts",
]
AUDITS = ["audit_foreign_keys", "audit_primary_keys", "orphan_fact_rows", "fact_repeat_groups",
          "reconcile_warehouse_years", "suspect_pay_rates", "values_over_column_limit"]
LOADS = [
    "dedupe_fact_payroll", "denormalize_payroll", "layout_fact_payroll", "load_summary", "publish_warehouse_snapshot",
    "stage_raw_extracts", "clean_records", "build_dim_agency", "build_dim_title", "build_dim_location",
    "build_dim_time", "build_dim_employee", "assign_payroll_ids", "load_fact_payroll", "build_warehouse",
    "load_dimensions", "merge_dimension_members", "upsert_dim_employee", "new_dimension_members",
    "append_fact_increment", "reload_fiscal_year", "rejected_payroll_rows",
    "conform_warehouse_members", "repair_warehouse", "restore_start_dates", "employee_job_history", "payroll_change_drivers",
]


def _job(name):
    for module in (reports, profiles, audits, loads):
        job = getattr(module, name, None)
        if job is not None and job.__module__ == module.__name__:
            return job
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}

    def connect(folder):
        if folder not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return connect


def _compare(spark, duck, data_dir, folder, name):
    got = _job(name)(spark, f"{data_dir}/{folder}")
    expected = duck(folder).sql(getattr(SQL, name.upper())).fetchall()
    actual = got.collect()
    assert _rows(actual) == _rows(expected)


@pytest.mark.parametrize("name", REPORTS + PROFILES + AUDITS + LOADS)
def test_odd_tables(spark, duck, data_dir, name):
    _compare(spark, duck, data_dir, "odd", name)


@pytest.mark.parametrize("name", REPORTS + AUDITS)
def test_small_scale(spark, duck, data_dir, name):
    _compare(spark, duck, data_dir, "sf0.001", name)
