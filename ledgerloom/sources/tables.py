"""Read the parquet tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bind a table's columns by name to its declared schema; a missing column reads as null."""
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, conformed to its declared schema when the package knows it."""
    return conform(spark.read.parquet(table_path(folder, name)), name)


def read_folder_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_folder_table(spark, folder, n) for n in names}
