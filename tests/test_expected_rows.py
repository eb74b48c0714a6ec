"""Audits, cleaning and reports on a small made-up payroll, with their results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators import integrity, reports
from ledgerloom.operators.cleaning import load_stage_counts, rejected_rows
from ledgerloom.operators.dimensions import added_members
from ledgerloom.operators.profiling import late_arrivals, profile_duplicates, profile_nulls
from ledgerloom.operators.staging import stage_extracts
from ledgerloom.plans.warehouse import row_counts
from ledgerloom.schema import AGENCY, FACT_SCHEMA, RAW_SCHEMA, TABLE_SCHEMAS

HIRED = dt.date(2010, 3, 1)
MEMBERS = {
    "dim_agency": [(1, "PARKS"), (2, " parks "), (3, "FIRE"), (3, "FIRE"), (None, "LOST")],
    "dim_title": [(1, "CLERK")],
    "dim_location": [(1, "QUEENS"), (2, "Queens"), (3, "BRONX")],
    "dim_time": [(1, 2019), (2, 2018)],
    "dim_employee": [(1, "ROE", "ANN", HIRED)],
}
KEYS = ["payroll_id", "employee_id", "agency_id", "title_id", "location_id", "time_id"]
# Ids in the order of KEYS, then pay basis, base salary, regular gross and overtime pay.
FACT = [
    (10, 1, 1, 1, 1, 1, "per Annum", 50, 100, 10),
    (11, 1, 1, 1, 1, 1, "per Annum", 50, 100, 10),
    (12, None, 2, 1, 2, 2, "per annum ", 70, 300, 0),
    (13, 7, 9, 1, 3, 1, "per Hour", 20, 450, 5),
    (14, 7, None, 1, 3, 2, "per Day", 90, 25, 0),
]


@pytest.fixture(scope="module")
def fact(spark):
    names = [*KEYS, "pay_basis", "base_salary", "regular_gross_paid", "total_ot_paid"]
    money = {"total_other_pay": Decimal(0)}
    rows = [money | {n: Decimal(v) if n in names[-3:] else v for n, v in zip(names, row)} for row in FACT]
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_SCHEMA.names) for r in rows], FACT_SCHEMA)


@pytest.fixture(scope="module")
def dims(spark):
    return {name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in MEMBERS.items()}


@pytest.fixture(scope="module")
def raw(spark):
    first, again = dt.datetime(2019, 8, 1), dt.datetime(2021, 8, 1)
    rows = [
        ("a.csv", 2, first, "ROE", "$50.00"), ("a.csv", 3, first, "ROE", "50"), ("a.csv", 4, first, "DOE", "$0.99"),
        ("a.csv", 5, first, "DOE", "pending"), ("a.csv", 6, first, None, "N/A"), ("a.csv", 2, again, "ROE", "$50.00"),
    ]
    names = ["src_file", "src_line", "received_at", "last_name", "base_salary"]
    full = [{"fiscal_year": "2019"} | dict(zip(names, row)) for row in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.names) for r in full], RAW_SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_foreign_keys_without_a_dimension_row(fact, dims):
    found = {r.fact_column: (r.null_rows, r.orphan_rows, r.orphan_keys)
             for r in integrity.audit_foreign_keys(fact, dims).collect()}
    assert found == {"employee_id": (1, 2, 1), "agency_id": (1, 1, 1), "title_id": (0, 0, 0),
                     "location_id": (0, 0, 0), "time_id": (0, 0, 0)}
    assert sorted(_rows(integrity.orphan_rows(fact, dims))) == [
        (13, "agency_id", 9), (13, "employee_id", 7), (14, "employee_id", 7)]


def test_ids_that_repeat_or_are_null(dims):
    assert _rows(integrity.audit_primary_keys(dims, {"dim_agency": "agency_id", "dim_title": "title_id"})) == [
        ("dim_agency", "agency_id", 5, 1, 1, 1), ("dim_title", "title_id", 1, 0, 0, 0)]


def test_row_counts_of_tables(fact, dims):
    counts = row_counts({"fact_payroll": fact, "dim_time": dims["dim_time"], "none": fact.limit(0)})
    assert sorted(_rows(counts)) == [("dim_time", 2), ("fact_payroll", 5), ("none", 0)]


def test_reports_come_in_their_order(fact, dims):
    assert _rows(reports.yearly_payroll_trend(fact, dims["dim_time"])) == [(2018, 325.0), (2019, 675.0)]
    assert _rows(reports.payroll_by_borough(fact, dims["dim_location"])) == [("QUEENS", 500.0), ("BRONX", 475.0)]
    assert _rows(reports.salary_by_pay_basis(fact)) == [("PER DAY", 90.0), ("PER ANNUM", 170 / 3), ("PER HOUR", 20.0)]


def test_reasons_for_dropped_rows(raw):
    first, again = dt.datetime(2019, 8, 1), dt.datetime(2021, 8, 1)
    staged = stage_extracts(raw)
    assert sorted(_rows(rejected_rows(staged)), key=str) == sorted([
        ("a.csv", 3, first, "duplicate"), ("a.csv", 2, again, "duplicate"), ("a.csv", 4, first, "base_salary_below_1"),
        ("a.csv", 5, first, "base_salary_unparseable"), ("a.csv", 6, first, "base_salary_missing")], key=str)
    # Salaries that don't parse count as zero.
    assert dict(_rows(load_stage_counts(staged))) == {
        "raw": 6, "distinct_records": 4, "duplicates_removed": 2, "below_min_salary": 3, "clean": 1}


def test_nulls_repeats_and_lateness(raw):
    staged = stage_extracts(raw)
    nulls = {r.column_name: (r.null_count, r.null_pct) for r in profile_nulls(staged).collect()}
    assert (nulls["last_name"], nulls["base_salary"], nulls["fiscal_year"], nulls["borough"]) == (
        (1, 16.7), (1, 16.7), (0, 0.0), (6, 100.0))
    assert _rows(profile_duplicates(staged)) == [(1,)]
    assert sorted((r.rows, r.fiscal_year, r.lateness_days, r.is_late) for r in late_arrivals(raw).collect()) == [
        (1, 2019, 762, True), (5, 2019, 31, False)]


def test_new_members_continue_the_ids(spark, dims):
    records = spark.createDataFrame([("FIRE",), ("ZOO",), ("ARTS",), ("ZOO",), (None,)], "agency_name string")
    assert sorted(_rows(added_members(records, dims["dim_agency"], AGENCY))) == [(4, "ARTS"), (5, "ZOO"), (6, None)]
