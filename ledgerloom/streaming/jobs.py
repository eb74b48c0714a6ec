"""Streaming jobs over landed extract files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.operators.cleaning import add_derived, type_records
from ledgerloom.operators.profiling import profile_arrivals
from ledgerloom.operators.staging import stage_extracts
from ledgerloom.plans.catalog import Warehouse
from ledgerloom.schema import HOURS_COLUMNS, MIN_BASE_SALARY, RAW_SCHEMA, RECEIVED_AT, RECORD_FIELDS, SRC_FILE, SRC_LINE

TOTALS = "yearly_payroll"
# Bytes of landed files per micro-batch. Every batch has a fixed cost, so their number follows the amount of
# data and not the number of files.
BATCH_BYTES = 512 << 20
# The file source skips files older than this compared with the newest it has read. An extract may
# keep an old modification time, so none may be skipped; the list of seen files grows in return.
KEEP_FILES = "36500d"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def extract_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed extract rows as a stream, oldest file first, ``files_per_trigger`` files per batch, or as
    many as ``BATCH_BYTES`` hold.

    Each landed file is one arrival. The source remembers files by path, so an extract that is sent
    again must land under a new name.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option(*limit)
        .option("latestFirst", False)
        .option("maxFileAge", KEEP_FILES)
        .parquet(landing)
    )


def _start(df: DataFrame, sink: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def ingest_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, once: bool = True,
                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every landed row, null tokens turned into nulls, to the staging folder ``sink``.

    The file sink's commit log makes each batch land exactly once across restarts.
    """
    return _start(stage_extracts(extract_stream(spark, landing, files_per_trigger)), sink, checkpoint, once)


def first_arrival_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         once: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Store the first arrival of every (src_file, src_line) in the folder ``sink``; later copies and
    re-sent files are dropped.

    A batch may hold many arrivals: of each line's copies in it the earliest counts, unless an earlier
    batch has stored the line. The stored lines are the memory of the job, so restarts forget nothing, and
    only those of files that came again are compared. A batch that is run again after a restart
    replaces what it wrote before.
    """
    key = [SRC_FILE, SRC_LINE]

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id:
            stored = read_first_arrivals(batch.sparkSession, sink, before=batch_id)
            again = stored.select(key).join(
                F.broadcast(batch.select(SRC_FILE).distinct()), SRC_FILE, "left_semi")
            rows = batch.join(again, key, "left_anti")
        copy = F.row_number().over(Window.partitionBy(key).orderBy(RECEIVED_AT))
        rows.withColumn("copy", copy).where("copy = 1").drop("copy").write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = extract_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(store)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.option("checkpointLocation", checkpoint).start()


def read_first_arrivals(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The rows that ``first_arrival_stream`` has stored, or those of its batches ``before`` one."""
    rows = spark.read.schema(StructType([*RAW_SCHEMA.fields, StructField("batch", LongType())])).parquet(sink)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def _clean_stream(spark: SparkSession, landing: str, files_per_trigger: int | None,
                  columns: list[str] = RECORD_FIELDS, min_salary=MIN_BASE_SALARY) -> DataFrame:
    """The given columns of every cleaned record, once each.

    Records are told apart by a SHA-256 digest of their fields, so the state holds 32 bytes a record.
    Adding zero makes the two zeros of a double one value, as they are in comparisons.
    """
    typed = type_records(stage_extracts(extract_stream(spark, landing, files_per_trigger)))
    fields = [(F.col(c) + F.lit(0.0)).alias(c) if c in HOURS_COLUMNS else F.col(c) for c in RECORD_FIELDS]
    return typed.where(F.col("base_salary") >= F.lit(min_salary)).select(
        *columns, F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)).alias("record")).dropDuplicates(["record"]).drop("record")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this context keep their state in RocksDB, with bounded memory, since it grows
    with every record ever seen."""
    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def clean_records_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         once: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append newly cleaned records; a record already seen in any earlier arrival is not repeated."""
    with _state_on_disk(spark):
        return _start(add_derived(_clean_stream(spark, landing, files_per_trigger)), sink, checkpoint, once)


def yearly_payroll_stream(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                          once: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep (fiscal_year, rows, yearly_payroll) of the cleaned records current as files land.

    Records are deduplicated across all arrivals before they are counted; every batch
    publishes the complete, small totals table as a new snapshot of ``warehouse``, so a
    replayed batch after a restart republishes the same totals instead of adding twice.
    """
    paid = ["regular_gross_paid", "total_ot_paid", "total_other_pay"]
    totals = _clean_stream(spark, landing, files_per_trigger, ["fiscal_year", *paid]).groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(reduce(add, map(F.col, paid))).alias("payroll"))
    wh = Warehouse(spark, warehouse)

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("fiscal_year", "rows", F.col("payroll").cast("double").alias("yearly_payroll"))
        # One file, but by a small shuffle: the parts of the state are still read and saved side by side.
        wh.commit({TOTALS: wh.write_table(TOTALS, out.repartition(1))})

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    with _state_on_disk(spark):
        return writer.start()


def read_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """The latest published yearly totals."""
    return Warehouse(spark, warehouse).read(TOTALS)


def arrival_profile_stream(spark: SparkSession, landing: str, profiles: str, checkpoint: str,
                           once: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Store a profile of every arrival in the folder ``profiles`` as files land.

    An arrival is read once, when it lands. A batch that is run again after a restart replaces what it
    wrote before, so no arrival is lost or stored twice.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        profile_arrivals(batch).write.mode("overwrite").parquet(f"{profiles}/batch={batch_id}")

    writer = stage_extracts(extract_stream(spark, landing, files_per_trigger)).writeStream.foreachBatch(store)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.option("checkpointLocation", checkpoint).start()
