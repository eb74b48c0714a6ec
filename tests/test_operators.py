"""Operators on small frames built here, including empty and awkward inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import profiling as P
from ledgerloom.operators import reports as R
from ledgerloom.operators.aggregation import group_avg, group_sum, pivot_matrix, top_k
from ledgerloom.operators.cleaning import type_records, typed_fields
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.operators.staging import stage_extracts
from ledgerloom.schema import FACT_SCHEMA, PAYLOAD_COLUMNS, RAW_SCHEMA, RECORD_FIELDS


def _raw(spark, rows):
    """Landed rows from dicts of payload values (all other columns null)."""
    full = [tuple(r.get(f.name) for f in RAW_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_empty_table_profiles(spark):
    staged = stage_extracts(_raw(spark, []))
    assert P.profile_shape(staged).first().asDict() == {"rows": 0, "columns": 16}
    nulls = P.profile_nulls(staged).collect()
    assert {r.null_pct for r in nulls} == {None} and {r.null_count for r in nulls} == {0}
    n = P.profile_numeric(staged).first()
    assert (n.avg_value, n.min_value, n.max_value) == (0.0, None, None)
    assert P.profile_duplicates(staged).first()[0] == 0
    assert {r.inferred_type for r in P.profile_types(staged).collect()} == {"string"}
    approx = {r.column_name: r.approx_distinct for r in P.approx_cardinality(P.profile_arrivals(staged)).collect()}
    assert len(approx) == 7 and set(approx.values()) == {0.0}


def test_no_valid_salary_and_types(spark):
    staged = stage_extracts(_raw(spark, [
        {"base_salary": "pending", "regular_hours": " 35 ", "fiscal_year": "2019", "ot_hours": "1.5"},
        {"base_salary": "n/a", "regular_hours": "99999999999", "fiscal_year": "FY2019", "ot_hours": "1e3"},
    ]))
    q = P.profile_parse_quality(staged).first()
    assert (q.valid, q.bad, q.nulls) == (0, 1, 1)
    assert P.profile_numeric(staged).first().avg_value == 0.0
    types = {r.column_name: r.inferred_type for r in P.profile_types(staged).collect()}
    assert types["regular_hours"] == "bigint" and types["fiscal_year"] == "string" and types["ot_hours"] == "double"


def test_split_rules_equal_single_column_rules(spark):
    # Made-up dirty cells covering every rule.
    rows = [
        {"fiscal_year": " 2019", "base_salary": " $1,000.005 ", "regular_hours": "n/a", "ot_hours": "-0",
         "agency_start_date": "2/29/2016", "last_name": None, "total_ot_paid": "oops"},
        {"fiscal_year": "2019.0", "base_salary": "-$5", "regular_hours": "\t40\t", "ot_hours": "3",
         "agency_start_date": "2016-02-30", "borough": "Bronx ", "total_other_pay": "1e2"},
    ]
    staged = stage_extracts(_raw(spark, rows))
    rules = typed_fields()
    one = [tuple(r) for r in staged.select(*[rules[n].alias(n) for n in RECORD_FIELDS]).collect()]
    split = [tuple(r) for r in type_records(staged).collect()]
    assert one == split
    assert split[0][4] == dt.date(2016, 2, 29) and split[1][4] is None
    assert split[0][8] == Decimal("1000.01") and split[1][8] == Decimal("-5.00")


def _fact(spark, rows):
    full = [tuple(r.get(f.name) for f in FACT_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_top_k_tie_at_rank_ten_and_orphans(spark):
    rows = [{"payroll_id": i, "agency_id": i, "regular_gross_paid": Decimal("100.00")} for i in range(1, 13)]
    rows.append({"payroll_id": 99, "agency_id": 404, "regular_gross_paid": Decimal("1000000.00")})  # orphan
    rows.append({"payroll_id": 98, "agency_id": None, "regular_gross_paid": Decimal("1000000.00")})
    fact = _fact(spark, rows)
    dim = spark.createDataFrame([(i, f"AGENCY {i:02d}") for i in range(1, 13)], "agency_id bigint, agency_name string")
    top = [r.cleaned_agency for r in R.top_agencies(fact, dim).collect()]
    assert top == [f"AGENCY {i:02d}" for i in range(1, 11)]


def test_group_and_pivot_helpers(spark):
    df = spark.createDataFrame([("a", 2015, 1.0), ("a", 2016, 2.0), ("b", 2016, 3.0), (None, 2016, 4.0)],
                               "k string, y int, v double")
    assert {r.k: r.s for r in group_sum(df, [F.col("k")], F.col("v"), "s").collect()} == {"a": 3.0, "b": 3.0, None: 4.0}
    assert {r.k: r.m for r in group_avg(df, [F.col("k")], F.col("v"), "m").collect()} == {"a": 1.5, "b": 3.0, None: 4.0}
    wide = pivot_matrix(df.where("k IS NOT NULL"), "k", "y", "v", [2015, 2016, 2017])
    assert wide.columns == ["k", "2015", "2016", "2017"]
    assert [tuple(r) for r in wide.collect()] == [("a", 1.0, 2.0, 0.0), ("b", 0.0, 3.0, 0.0)]
    ranked = top_k(df.where("k IS NOT NULL"), "v", "k", 2)
    assert [r.v for r in ranked.collect()] == [3.0, 2.0]


def test_null_safe_joins(spark):
    left = spark.createDataFrame([("a", None), ("a", dt.date(2000, 1, 1)), ("b", None)], "n string, d date")
    right = spark.createDataFrame([("a", None, 1), ("a", dt.date(2000, 1, 1), 2)], "n string, d date, id int")
    joined = sorted((r.n, r.id) for r in null_safe_join(left, right, ["n", "d"], "left").collect() if r.id)
    assert joined == [("a", 1), ("a", 2)]


def test_missing_payload_column_reads_null(spark):
    raw = spark.createDataFrame([("f.csv", 2, "2019")], "src_file string, src_line bigint, fiscal_year string")
    staged = stage_extracts(raw)
    assert staged.columns[3:] == PAYLOAD_COLUMNS
    assert staged.first().mid_init is None


def test_rounded_percent_matches_decimal_half_up(spark):
    from decimal import ROUND_HALF_UP

    cases = [(n, rows) for rows in (1, 3, 7, 8, 16, 40, 80, 333, 1000, 1999) for n in range(0, rows + 1)]
    df = spark.createDataFrame(cases, "n long, rows long")
    got = [r[0] for r in df.select(P.rounded_percent(F.col("n"), F.col("rows"))).collect()]
    for (n, rows), value in zip(cases, got):
        expected = (Decimal(100 * n) / Decimal(rows)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert Decimal(str(value)) == expected, (n, rows)
    assert df.limit(1).select(P.rounded_percent(F.lit(0), F.lit(0))).first()[0] is None
