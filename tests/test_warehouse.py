"""Laws of the warehouse loads: stable dense ids, idempotent increments, slice reloads,
all-or-nothing snapshots and the fact layout."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs.common import RAW
from ledgerloom.operators.cleaning import clean_records, rejected_rows
from ledgerloom.operators.identity import assign_dense_ids
from ledgerloom.operators.staging import stage_extracts
from ledgerloom.plans import warehouse as W
from ledgerloom.plans.catalog import Part, Warehouse, partition_value, seed_warehouse
from ledgerloom.schema import EMPLOYEE, TABLE_IDS, WAREHOUSE_TABLES
from ledgerloom.sources.tables import read_folder_table, table_path


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def raw(spark, odd):
    return read_folder_table(spark, odd, RAW)


def _seed(spark, folder, root):
    return seed_warehouse(spark, root, {n: table_path(folder, n) for n in WAREHOUSE_TABLES})


def test_dense_ids_are_gapless_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    order = [F.col("g").asc_nulls_last(), F.col("k").asc_nulls_last()]
    a = assign_dense_ids(df.repartition(3), order, "rid")
    b = assign_dense_ids(df.repartition(11).orderBy(F.rand(7)), order, "rid", partitions=5)
    ra = sorted(tuple(r) for r in a.select("g", "k", "rid").collect())
    rb = sorted(tuple(r) for r in b.select("g", "k", "rid").collect())
    assert ra == rb
    assert sorted(r[2] for r in ra) == list(range(1, 5001))
    expected = sorted(ra, key=lambda r: (r[0], r[1]))
    assert [r[2] for r in expected] == list(range(1, 5001))


def test_rejected_plus_clean_equals_raw(raw):
    staged = stage_extracts(raw)
    assert clean_records(staged).count() + rejected_rows(staged).count() == raw.count()


def test_increment_rerun_appends_nothing_and_keeps_ids(spark, odd, raw, workdir):
    wh = _seed(spark, odd, f"{workdir}/wh")
    before = {r[0]: r[1] for r in wh.read("dim_agency").collect()}
    first = W.append_increment(wh, raw)
    assert first.count() == clean_records(stage_extracts(raw)).count()
    top = read_folder_table(spark, odd, "fact_payroll").agg(F.max("payroll_id")).first()[0]
    assert first.agg(F.min("payroll_id")).first()[0] == top + 1
    after = {r[0]: r[1] for r in wh.read("dim_agency").collect()}
    assert all(after[k] == v for k, v in before.items())
    second = W.append_increment(wh, raw)
    assert second.count() == 0
    for k in ["employee_id", "agency_id", "title_id", "location_id", "time_id"]:
        assert first.where(F.col(k).isNull()).count() == 0


def test_reload_year_twice_gives_same_rows(spark, odd, raw, workdir):
    wh = _seed(spark, odd, f"{workdir}/wh")
    year = 2019
    once = W.reload_fiscal_year(wh, raw, year)
    parts_once = wh.snapshot()[1]["fact_payroll"]
    twice = W.reload_fiscal_year(wh, raw, year)
    parts_twice = wh.snapshot()[1]["fact_payroll"]
    content = [c for c in once.columns if c != "payroll_id"]
    assert sorted(map(tuple, once.select(content).collect()), key=str) == sorted(
        map(tuple, twice.select(content).collect()), key=str
    )
    year_ids = {str(r[0]) for r in wh.read("dim_time").where(F.col("fiscal_year") == year).collect()}
    untouched = [p for p in parts_once if partition_value(p, "time_id") not in year_ids]
    assert all(p in parts_twice for p in untouched)


def test_reload_leaves_an_unsplit_file_as_it_is(spark, odd, raw, workdir):
    wh = _seed(spark, odd, f"{workdir}/wh")
    before, year = wh.read("fact_payroll"), 2018
    after = W.reload_fiscal_year(wh, raw, year)
    assert table_path(odd, "fact_payroll") in [p.path for p in wh.snapshot()[1]["fact_payroll"]]
    ids = {r[0] for r in wh.read("dim_time").where(F.col("fiscal_year") == year).collect()}
    rows = lambda df: sorted(map(tuple, df.where(~F.coalesce(F.col("time_id").isin(ids), F.lit(False))).collect()), key=str)
    assert rows(before) == rows(after)
    year_rows = clean_records(stage_extracts(raw)).where(F.col("fiscal_year") == year).count()
    assert after.where(F.col("time_id").isin(ids)).count() == year_rows


def test_manifest_knows_counts_and_largest_ids(spark, odd, raw, workdir):
    wh = _seed(spark, odd, f"{workdir}/wh")
    for load in (lambda: None, lambda: W.append_increment(wh, raw), lambda: W.reload_fiscal_year(wh, raw, 2019)):
        load()
        for name, id_column in TABLE_IDS.items():
            want = wh.read(name).agg(F.count(F.lit(1)), F.max(id_column)).first()
            assert (wh.row_count(name), wh.last_id(name)) == tuple(want)


def test_newest_version_is_found_among_many(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    assert wh.snapshot()[0] == 0
    for version in range(1, 10):
        wh.commit({f"t{version}": []})
        assert Warehouse(spark, f"{workdir}/wh").snapshot()[0] == version
    assert len(Warehouse(spark, f"{workdir}/wh").tables()) == 9


def test_increment_after_reload_skips_the_reloaded_year(spark, odd, raw, workdir):
    wh = _seed(spark, odd, f"{workdir}/wh")
    year = 2019
    W.reload_fiscal_year(wh, raw, year)
    records = clean_records(stage_extracts(raw))
    added = W.append_increment(wh, raw).join(wh.read("dim_time"), "time_id")
    assert added.where(F.col("fiscal_year") == year).count() == 0
    assert added.count() == records.where(~F.col("fiscal_year").eqNullSafe(F.lit(year))).count()


def test_interrupted_publish_leaves_old_snapshot(spark, odd, workdir):
    wh = _seed(spark, odd, f"{workdir}/wh")
    version, tables = wh.snapshot()
    # A publish that wrote new table folders but stopped before committing its manifest.
    wh.write_table("dim_agency", wh.read("dim_agency").limit(1))
    os.makedirs(f"{workdir}/wh/_drafts/stopped/_temporary/0", exist_ok=True)
    reader = Warehouse(spark, f"{workdir}/wh")
    again_version, again = reader.snapshot()
    assert (again_version, again) == (version, tables)
    assert reader.read("dim_agency").count() == read_folder_table(spark, odd, "dim_agency").count()
    # The next commit is not held up by what the stopped one left.
    assert reader.commit({"dim_agency": reader.write_table("dim_agency", reader.read("dim_agency").limit(2))}) == version + 1
    assert Warehouse(spark, f"{workdir}/wh").read("dim_agency").count() == 2


def test_rebuild_twice_gives_same_tables(spark, raw, workdir):
    a = Warehouse(spark, f"{workdir}/a")
    b = Warehouse(spark, f"{workdir}/b")
    sa = sorted(tuple(r) for r in W.rebuild(a, raw).collect())
    sb = sorted(tuple(r) for r in W.rebuild(b, raw.repartition(5)).collect())
    assert sa == sb
    for t in ["dim_employee", "fact_payroll"]:
        assert sorted(map(tuple, a.read(t).collect()), key=str) == sorted(map(tuple, b.read(t).collect()), key=str)


def _assert_laid_out(spark, parts):
    assert parts and all(p.base for p in parts)
    for p in parts:
        for f in glob.glob(f"{p.path}/*.parquet"):
            keys = [tuple(r) for r in spark.read.parquet(f).select(
                "employee_id", "agency_id", "title_id", "location_id").collect()]
            norm = [tuple((x is not None, x or 0) for x in k) for k in keys]
            assert norm == sorted(norm)


def test_layout_splits_by_year_and_sorts(spark, odd, workdir):
    wh = _seed(spark, odd, f"{workdir}/wh")
    fact = W.layout_fact(wh)
    assert fact.count() == read_folder_table(spark, odd, "fact_payroll").count()
    parts = wh.snapshot()[1]["fact_payroll"]
    values = {partition_value(p, "time_id") for p in parts}
    assert "__HIVE_DEFAULT_PARTITION__" in values
    _assert_laid_out(spark, parts)


def test_rebuilt_fact_is_laid_out(spark, raw, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    W.rebuild(wh, raw)
    _assert_laid_out(spark, wh.snapshot()[1]["fact_payroll"])


def test_report_totals_agree(spark, odd):
    from ledgerloom.jobs import reports

    by_borough = sum(r[1] for r in reports.payroll_by_borough(spark, odd).collect())
    cells = reports.borough_year_matrix(spark, odd)
    matrix = sum(sum(r[1:]) for r in cells.collect())
    totals = sum(r[2] for r in reports.borough_year_totals(spark, odd).where("fiscal_year IS NOT NULL").collect())
    assert abs(matrix - totals) < 1e-3
    assert by_borough >= totals - 1e-3


def test_employee_upsert_keeps_existing(spark, odd, raw, workdir):
    from ledgerloom.operators.dimensions import added_members

    existing = read_folder_table(spark, odd, "dim_employee")
    added = added_members(clean_records(stage_extracts(raw)), existing, EMPLOYEE)
    top = existing.agg(F.max("employee_id")).first()[0]
    ids = sorted(r[0] for r in added.select("employee_id").collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_create_star_schema_and_sql(spark, odd, workdir):
    wh = Warehouse(spark, f"{workdir}/empty")
    assert sorted(W.create_star_schema(wh)) == sorted(WAREHOUSE_TABLES)
    assert W.create_star_schema(wh) == []
    assert wh.read("fact_payroll").count() == 0
    assert wh.read("dim_employee").schema.simpleString().startswith("struct<employee_id:bigint")
    seeded = _seed(spark, odd, f"{workdir}/seeded")
    # A view of the session with the name of a table is not touched.
    spark.range(3).createOrReplaceTempView("dim_time")
    n = seeded.sql("SELECT count(*) AS n FROM {fact_payroll} f JOIN {dim_time} t ON f.time_id = t.time_id").first()[0]
    assert spark.table("dim_time").count() == 3
    spark.catalog.dropTempView("dim_time")
    expected = read_folder_table(spark, odd, "fact_payroll").join(
        read_folder_table(spark, odd, "dim_time"), "time_id").count()
    assert n == expected


def test_dense_ids_follow_code_points_with_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",), ("B",), (" a",)], "k string")
    rows = assign_dense_ids(df, [F.col("k").asc_nulls_last()], "id", start=7).collect()
    assert {r["k"]: r["id"] for r in rows} == {" a": 7, "B": 8, "a": 9, "b": 10, None: 11}


def test_two_commits_of_one_version_leave_one_winner(spark, odd, workdir):
    wh = _seed(spark, odd, f"{workdir}/wh")
    version, _ = wh.snapshot()
    slow = Warehouse(spark, f"{workdir}/wh")
    slow.snapshot()
    small = wh.write_table("dim_agency", wh.read("dim_agency").limit(1))
    wh.commit({"dim_agency": small})
    with pytest.raises(Exception, match="(?i)exist"):
        slow._rename(small[0].path, f"{workdir}/wh/_manifest/version={version + 1}")
    assert Warehouse(spark, f"{workdir}/wh").read("dim_agency").count() == 1


def test_staging_reports_row_count(spark, raw, workdir, caplog):
    import logging

    with caplog.at_level(logging.INFO, logger="ledgerloom"):
        parts, staged = W.stage(Warehouse(spark, f"{workdir}/wh"), raw)
    assert staged.count() == raw.count()
    assert f"staged {raw.count()} rows" in caplog.text
