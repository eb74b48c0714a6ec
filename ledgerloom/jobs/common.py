"""Shared input handling for the job entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.staging import stage_extracts
from ledgerloom.plans.catalog import Warehouse, seed_warehouse
from ledgerloom.plans.workspace import new_run_folder
from ledgerloom.schema import WAREHOUSE_TABLES
from ledgerloom.sources.tables import read_folder_table, table_path

RAW = "payroll_raw"
CSV_FILES = "extract_files"


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed extract rows."""
    return read_folder_table(spark, folder, RAW)


def staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with null tokens turned into nulls (the staging rule, without writing)."""
    return stage_extracts(raw_rows(spark, folder))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_folder_table(spark, folder, name)


def warehouse_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_folder_table(spark, folder, n) for n in WAREHOUSE_TABLES}


def dims(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_folder_table(spark, folder, n) for n in WAREHOUSE_TABLES if n.startswith("dim_")}


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, name))


def seeded_warehouse(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """A new warehouse whose first snapshot is the folder's existing warehouse tables."""
    return seed_warehouse(
        spark, new_run_folder(spark, name), {n: table_path(folder, n) for n in WAREHOUSE_TABLES}
    )
