"""Extracts as they land: CSV files of different shapes, old files, odd fiscal years."""

import datetime as dt
import os
import time

import pytest

from ledgerloom.operators.profiling import approx_cardinality, late_arrivals, profile_arrivals
from ledgerloom.schema import RAW_SCHEMA
from ledgerloom.sources import read_extract_csv
from ledgerloom.streaming import (
    clean_records_stream,
    first_arrival_stream,
    ingest_stream,
    read_first_arrivals,
    yearly_payroll_stream,
)


def test_each_csv_file_is_bound_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Fiscal Year,Last Name,Agency Name\n2019,ROE,"PARKS, CITY"\n')
    (tmp_path / "b.csv").write_text("Last Name,Batch Code,Fiscal Year\nDOE,7,2020\nPOE,8,2021\n")
    rows = read_extract_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).collect()
    assert sorted((r.src_file, r.fiscal_year, r.last_name, r.agency_name) for r in rows) == [
        ("a.csv", "2019", "ROE", "PARKS, CITY"), ("b.csv", "2020", "DOE", None), ("b.csv", "2021", "POE", None)]


def _land(spark, folder, name, **values):
    row = {f.name: None for f in RAW_SCHEMA.fields} | {"src_file": name, "src_line": 2, "received_at": dt.datetime(2020, 1, 1)} | values
    spark.createDataFrame([tuple(row.values())], RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_files_with_old_modification_times_are_ingested(spark, workdir):
    landing, sink, checkpoint = (f"{workdir}/{x}" for x in ("landing", "sink", "checkpoint"))
    _land(spark, landing, "new.csv")
    ingest_stream(spark, landing, sink, checkpoint).awaitTermination()
    known = set(os.listdir(landing))
    _land(spark, landing, "old.csv")
    old = time.time() - 30 * 86400
    for name in set(os.listdir(landing)) - known:
        os.utime(f"{landing}/{name}", (old, old))
    ingest_stream(spark, landing, sink, checkpoint).awaitTermination()
    assert sorted(r.src_file for r in spark.read.parquet(sink).collect()) == ["new.csv", "old.csv"]


def test_many_arrivals_in_one_batch_keep_the_first_copy(spark, workdir):
    landing, sink, checkpoint = (f"{workdir}/{x}" for x in ("landing", "sink", "checkpoint"))
    for day in (3, 1, 2):
        _land(spark, landing, "a.csv", received_at=dt.datetime(2020, 1, day))
    query = first_arrival_stream(spark, landing, sink, checkpoint)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    _land(spark, landing, "a.csv", received_at=dt.datetime(2020, 1, 4))
    _land(spark, landing, "a.csv", received_at=dt.datetime(2020, 1, 4), src_line=3)
    first_arrival_stream(spark, landing, sink, checkpoint).awaitTermination()
    assert sorted((r.src_line, r.received_at.day) for r in read_first_arrivals(spark, sink).collect()) == [(2, 1), (3, 4)]


@pytest.mark.parametrize("start", [clean_records_stream, yearly_payroll_stream])
def test_seen_records_are_kept_on_disk(spark, workdir, start):
    _land(spark, f"{workdir}/landing", "a.csv", base_salary="100", regular_hours="0")
    _land(spark, f"{workdir}/landing", "b.csv", base_salary="$100.00", regular_hours="-0")
    query = start(spark, f"{workdir}/landing", f"{workdir}/sink", f"{workdir}/checkpoint")
    query.awaitTermination()
    seen = [s for p in query.recentProgress for s in p["stateOperators"] if s["operatorName"] == "dedupe"]
    assert seen and all(any(m.startswith("rocksdb") for m in s["customMetrics"]) for s in seen)
    assert seen[-1]["numRowsTotal"] == 1


def test_arrivals_are_profiled_without_a_row_for_each_value(spark):
    rows = spark.createDataFrame([], RAW_SCHEMA)
    plan = profile_arrivals(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.index("Generate") < plan.index("Aggregate")
    assert {r.approx_distinct for r in approx_cardinality(profile_arrivals(rows)).collect()} == {0.0}


def test_years_beyond_timestamps_have_no_lateness(spark):
    raw = spark.createDataFrame(
        [("a.csv", dt.datetime(2021, 7, 1), "9999999"), ("b.csv", dt.datetime(2021, 7, 1), "2019")],
        "src_file string, received_at timestamp_ntz, fiscal_year string")
    rows = {r.src_file: (r.lateness_days, r.is_late) for r in late_arrivals(raw).collect()}
    assert rows == {"a.csv": (None, False), "b.csv": (731, True)}
