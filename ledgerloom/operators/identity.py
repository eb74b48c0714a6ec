"""Dense, ordered surrogate ids for tables of any size.

A global ``row_number()`` over an unpartitioned window runs in a single task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are range-partitioned on the
sort key, sorted within each partition, and each row records its partition and its position
in it. Those rows are written once as parquet to the shared folder: range bounds are sampled,
so both passes must see the same materialised partitions, and parquet lets the counting pass
read only the partition column. Each row's id is then its partition's offset (the rows of all
earlier partitions, from a table with one row per partition, broadcast because its size is the
partition count) plus its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.workspace import new_run_folder

_PART = "__part"
_POS = "__pos"


def assign_dense_ids(df: DataFrame, order: list[Column], id_col: str, start: int = 1,
                     partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` (a list of sort Columns).

    Rows that tie on ``order`` get distinct ids in an unspecified order, so callers pass an
    order that tells rows apart. The result does not depend on the input's partitioning or
    row order. ``start`` is the first id (for example the largest existing id + 1).
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    positioned = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # Within a sorted partition the generated id is (partition << 33) + row position.
        .withColumn(_POS, F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(1 << 33))
    )
    location = new_run_folder(spark, "ids")
    positioned.write.parquet(location)
    numbered = spark.read.parquet(location)
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"))
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col("__base") + F.col(_POS) + F.lit(int(start))).cast("long"))
        .drop(_PART, _POS, "__base")
    )
