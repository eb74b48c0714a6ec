"""Data-quality jobs over landed extract rows (``payroll_raw``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.common import fresh_warehouse, raw_rows, staged_rows
from ledgerloom.operators import profiling as P
from ledgerloom.operators.cleaning import load_stage_counts
from ledgerloom.plans import warehouse as W


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_shape(staged_rows(spark, folder))


def profile_types(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_types(staged_rows(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_nulls(staged_rows(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_duplicates(staged_rows(spark, folder))


def profile_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_parse_quality(staged_rows(spark, folder), "base_salary")


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_numeric(staged_rows(spark, folder), "base_salary")


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_cardinality(staged_rows(spark, folder))


def profile_by_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_by_fiscal_year(staged_rows(spark, folder))


def approx_profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts, joined from a stored profile of every arrival."""
    return P.approx_cardinality(W.update_profiles(fresh_warehouse(spark, "profiles"), raw_rows(spark, folder)))


def profile_raw_payroll(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_report(staged_rows(spark, folder))


def parse_money_values(spark: SparkSession, folder: str) -> DataFrame:
    return P.money_values(staged_rows(spark, folder))


def parse_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    return P.start_date_values(staged_rows(spark, folder))


def spelling_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return P.spelling_variants(staged_rows(spark, folder))


def late_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return P.late_arrivals(raw_rows(spark, folder))


def reconcile_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    return load_stage_counts(staged_rows(spark, folder))
