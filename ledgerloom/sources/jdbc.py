"""Copy tables to and from a relational database through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_SIZE = 5000


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite", batch_size: int = BATCH_SIZE) -> None:
    """Write ``df`` to ``table``, replacing its content by default, in ``batch_size``-row batches.

    ``truncate`` keeps the database table definition when it already exists.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .options(**(properties or {}))
        .mode(mode)
        .save()
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .options(**(properties or {}))
        .load()
    )


def copy_to_jdbc(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                 properties: dict | None = None, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Write each table to the database, read it back and report both row counts per table."""
    rows = []
    for name, df in tables.items():
        written = df.count()
        write_jdbc(df, url, name, properties, batch_size=batch_size)
        back = read_jdbc(spark, url, name, properties).count()
        rows.append((name, written, back))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read_back bigint")
