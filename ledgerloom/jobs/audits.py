"""Integrity audits of an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.common import dims, staged_rows, table, warehouse_tables
from ledgerloom.operators import integrity as I
from ledgerloom.operators.cleaning import clean_records as clean
from ledgerloom.operators.fact import repeat_groups
from ledgerloom.schema import TABLE_IDS


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return I.audit_foreign_keys(table(spark, folder, "fact_payroll"), dims(spark, folder))


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return I.audit_primary_keys(warehouse_tables(spark, folder), TABLE_IDS)


def orphan_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return I.orphan_rows(table(spark, folder, "fact_payroll"), dims(spark, folder))


def fact_repeat_groups(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_groups(table(spark, folder, "fact_payroll"))


def reconcile_warehouse_years(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and pay per fiscal year in the warehouse against the landed extracts."""
    return I.reconcile_years(clean(staged_rows(spark, folder)), table(spark, folder, "fact_payroll"),
                             table(spark, folder, "dim_time"))


def suspect_pay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose base salary can't fit their pay basis."""
    return I.suspect_pay_rates(table(spark, folder, "fact_payroll"))


def values_over_column_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned texts that a database with the warehouse's schema would refuse."""
    return I.values_over_limit(clean(staged_rows(spark, folder)))
