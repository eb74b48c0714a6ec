"""Approximate queries against exact brute-force answers, within their stated error."""

import math

from pyspark.sql import functions as F

from ledgerloom.jobs import profiles, reports
from ledgerloom.jobs.common import table
from ledgerloom.functions.text import canonical_text
from ledgerloom.plans import warehouse as W
from ledgerloom.plans.catalog import Warehouse


def test_approx_cardinality_within_5_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    approx = {r[0]: r[1] for r in profiles.approx_profile_cardinality(spark, folder).collect()}
    exact = {r[0]: r[1] for r in profiles.profile_cardinality(spark, folder).collect()}
    staged = profiles.staged_rows(spark, folder)
    key = ["last_name", "first_name", "agency_start_date"]
    exact["employee_key"] = (
        staged.where(F.col(key[0]).isNotNull() | F.col(key[1]).isNotNull() | F.col(key[2]).isNotNull())
        .select(*key).distinct().count()
    )
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k


def test_stored_profiles_grow_by_new_arrivals_only(spark, data_dir, workdir):
    raw = table(spark, f"{data_dir}/odd", "payroll_raw")
    wh = Warehouse(spark, f"{workdir}/wh")
    middle = raw.agg(F.median(F.unix_micros(F.col("received_at").cast("timestamp")))).first()[0]
    early = raw.where(F.unix_micros(F.col("received_at").cast("timestamp")) <= middle)
    first = W.update_profiles(wh, early).count()
    both = W.update_profiles(wh, raw)
    last = wh.read(W.PROFILES, wh.snapshot()[1][W.PROFILES][-1:])
    assert 0 < first and 0 < last.count() == both.count() - first
    assert both.where("column_name = 'borough'").agg(F.sum("rows")).first()[0] == raw.count()
    assert W.update_profiles(wh, raw).count() == both.count()


def test_approx_percentiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.cleaned_basis: r for r in reports.approx_base_salary_percentiles(spark, folder).collect()}
    fact = table(spark, folder, "fact_payroll")
    groups = {}
    for basis, salary in fact.select(canonical_text(F.col("pay_basis")), "base_salary").collect():
        groups.setdefault(basis, []).append(float(salary))
    assert set(got) == set(groups)
    for basis, values in groups.items():
        values.sort()
        n = len(values)
        assert got[basis].rows == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = max(1, math.ceil(q * n))
            v = getattr(got[basis], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (basis, name)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1, (basis, name)


def test_approx_distinct_employees(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.fiscal_year: r for r in reports.approx_distinct_employees_by_year(spark, folder).collect()}
    fact = table(spark, folder, "fact_payroll").join(table(spark, folder, "dim_time"), "time_id")
    exact = {r[0]: (r[1], r[2]) for r in fact.groupBy("fiscal_year").agg(
        F.count(F.lit(1)), F.count_distinct("employee_id")).collect()}
    assert set(got) == set(exact)
    for y, (rows, n) in exact.items():
        assert got[y].rows == rows
        assert abs(got[y].approx_employees - n) <= 0.05 * n


def test_matrix_and_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    matrix = reports.borough_year_matrix(spark, folder)
    labels = reports.borough_year_label_matrix(spark, folder)
    assert matrix.columns == ["cleaned_borough"] + [str(y) for y in range(2011, 2020)]
    assert labels.columns == matrix.columns
    m = {r[0]: r[1:] for r in matrix.collect()}
    for row in labels.collect():
        for value, label in zip(m[row[0]], row[1:]):
            expected = "$0M" if value <= 0 else f"${round(value / 1e6):.0f}M"
            assert label == expected
