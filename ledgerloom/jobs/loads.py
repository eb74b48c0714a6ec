"""Load jobs: staging, cleaning, dimensions, fact, incremental loads and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs.common import (
    CSV_FILES,
    dims,
    fresh_warehouse,
    raw_rows,
    seeded_warehouse,
    staged_rows,
    table,
    warehouse_tables,
)
from ledgerloom.operators import careers
from ledgerloom.operators.cleaning import clean_records as clean
from ledgerloom.operators.cleaning import rejected_rows
from ledgerloom.operators.dimensions import added_members, build_dimension, members_long, new_members_long
from ledgerloom.operators.fact import assign_payroll_ids as number_fact
from ledgerloom.operators.fact import build_fact_rows, dedupe_fact, denormalize
from ledgerloom.operators.reports import all_reports
from ledgerloom.plans import warehouse as W
from ledgerloom.plans.catalog import read_parts
from ledgerloom.plans.workspace import materialize
from ledgerloom.schema import AGENCY, EMPLOYEE, LOCATION, MEMBER_DIMENSIONS, TIME, TITLE, WAREHOUSE_TABLES, Dimension
from ledgerloom.sources.csv import rows_of_csv_texts


def stage_raw_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Store every landed row with null tokens as nulls as the staging table; returns it."""
    wh = fresh_warehouse(spark, "staging")
    parts, staged = W.stage(wh, raw_rows(spark, folder))
    wh.commit({W.STAGING: parts})
    return staged


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, distinct payroll records with base salary of at least 1."""
    return clean(staged_rows(spark, folder))


def _build_one(spark: SparkSession, folder: str, dim: Dimension) -> DataFrame:
    """Build one dimension from the landed rows and replace it in a copy of the warehouse."""
    wh = seeded_warehouse(spark, folder, dim.table)
    parts = wh.write_table(dim.table, build_dimension(clean(staged_rows(spark, folder)), dim))
    wh.commit({dim.table: parts})
    return read_parts(spark, dim.table, parts)


def build_dim_agency(spark: SparkSession, folder: str) -> DataFrame:
    return _build_one(spark, folder, AGENCY)


def build_dim_title(spark: SparkSession, folder: str) -> DataFrame:
    return _build_one(spark, folder, TITLE)


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return _build_one(spark, folder, LOCATION)


def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return _build_one(spark, folder, TIME)


def build_dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    return _build_one(spark, folder, EMPLOYEE)


def load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Build all five dimensions and publish them together; returns their row counts."""
    wh = seeded_warehouse(spark, folder, "dimensions")
    built = W.load_dimensions(wh, staged_rows(spark, folder))
    return W.row_counts(built)


def load_fact_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the five keys of every cleaned row and replace the fact table; returns the fact."""
    wh = seeded_warehouse(spark, folder, "fact")
    return W.load_fact(wh, staged_rows(spark, folder))


def assign_payroll_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the landed extracts with dense payroll ids in identifying-column order."""
    records = materialize(clean(staged_rows(spark, folder)), "cleaned")
    built = {d.table: build_dimension(records, d) for d in MEMBER_DIMENSIONS + [EMPLOYEE]}
    return number_fact(build_fact_rows(records, built))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild from landed rows into a new warehouse; returns the load summary."""
    return W.rebuild(fresh_warehouse(spark, "warehouse"), raw_rows(spark, folder))


def merge_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new agency, title, location and year members into the existing dimensions."""
    wh = seeded_warehouse(spark, folder, "merge")
    records = materialize(clean(staged_rows(spark, folder)), "cleaned")
    appends, merged = {}, {}
    for d in MEMBER_DIMENSIONS:
        existing = wh.read(d.table)
        appends[d.table] = wh.write_table(d.table, added_members(records, existing, d))
        merged[d.table] = existing.unionByName(read_parts(spark, d.table, appends[d.table]))
    wh.commit({}, appends=appends)
    return members_long(merged)


def upsert_dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Add employees the existing dimension lacks, keeping every existing id."""
    wh = seeded_warehouse(spark, folder, "employees")
    existing = wh.read(EMPLOYEE.table)
    parts = wh.write_table(EMPLOYEE.table, added_members(clean(staged_rows(spark, folder)), existing, EMPLOYEE))
    wh.commit({}, appends={EMPLOYEE.table: parts})
    return wh.read(EMPLOYEE.table)


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the landed extracts that the existing single-column dimensions do not know."""
    return new_members_long(materialize(clean(staged_rows(spark, folder)), "cleaned"), dims(spark, folder))


def append_fact_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Append fact rows for the landed extracts to the existing warehouse; returns the new rows."""
    wh = seeded_warehouse(spark, folder, "increment")
    return W.append_increment(wh, raw_rows(spark, folder))


def incremental_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of the landed extracts; returns the row counts of the loaded warehouse."""
    wh = seeded_warehouse(spark, folder, "incremental")
    W.append_increment(wh, raw_rows(spark, folder))
    return W.load_summary(wh, WAREHOUSE_TABLES + [W.REGISTRY])


def reload_fiscal_year(spark: SparkSession, folder: str, fiscal_year: int | None = None) -> DataFrame:
    """Rebuild one fiscal year's fact slice from the landed extracts (default: the latest year the
    existing warehouse holds); returns the whole new fact table."""
    wh = seeded_warehouse(spark, folder, "reload")
    if fiscal_year is None:
        fiscal_year = int(wh.read(TIME.table).agg(F.max("fiscal_year")).first()[0])
    return W.reload_fiscal_year(wh, raw_rows(spark, folder), fiscal_year)


def layout_fact_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the fact split by time_id and sorted by the other keys; returns the rewritten fact."""
    return W.layout_fact(seeded_warehouse(spark, folder, "layout"))


def publish_warehouse_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six tables as one snapshot; returns their row counts in it."""
    return W.publish(fresh_warehouse(spark, "snapshot"), warehouse_tables(spark, folder))


def dedupe_fact_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Drop fact rows that repeat another in all but payroll_id (keeping the smallest id)."""
    wh = seeded_warehouse(spark, folder, "dedupe")
    return W.replace_fact(wh, dedupe_fact(wh.read(W.FACT)))


def denormalize_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema flattened into one wide table; returns it."""
    wh = fresh_warehouse(spark, "flat")
    flat = denormalize(table(spark, folder, W.FACT), dims(spark, folder))
    parts = wh.write_table("payroll_flat", flat)
    wh.commit({"payroll_flat": parts})
    return read_parts(spark, "payroll_flat", parts)


def rejected_payroll_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write every landed row that cleaning drops, with its reason, to a quarantine table."""
    wh = fresh_warehouse(spark, "quarantine")
    parts = wh.write_table("rejected_payroll", rejected_rows(staged_rows(spark, folder)))
    wh.commit({"rejected_payroll": parts})
    return read_parts(spark, "rejected_payroll", parts)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six warehouse tables."""
    return W.row_counts(warehouse_tables(spark, folder))


def stage_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Store the data lines of the landed CSV files, each bound by its own header, as the staging table."""
    wh = fresh_warehouse(spark, "csv-staging")
    parts, staged = W.stage(wh, rows_of_csv_texts(table(spark, folder, CSV_FILES)))
    wh.commit({W.STAGING: parts})
    return staged


def csv_to_payroll_reports(spark: SparkSession, folder: str) -> DataFrame:
    """From landed CSV files to the seven reports, by way of a new warehouse.

    The warehouse also gets a ``load_summary`` table with the row count of every table written.
    """
    wh = fresh_warehouse(spark, "csv-warehouse")
    W.create_star_schema(wh)
    summary = W.rebuild(wh, rows_of_csv_texts(table(spark, folder, CSV_FILES)))
    wh.commit({"load_summary": wh.write_table("load_summary", summary)})
    return all_reports(wh.read(W.FACT), {d.table: wh.read(d.table) for d in MEMBER_DIMENSIONS})


def conform_warehouse_members(spark: SparkSession, folder: str) -> DataFrame:
    """Merge repeated dimension members and repoint the fact; returns the whole new fact."""
    return W.conform_members(seeded_warehouse(spark, folder, "conform"))


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Repair members, keys and repeated rows of the existing warehouse; returns the repaired fact."""
    return W.repair(seeded_warehouse(spark, folder, "repair"))


def restore_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records with missing start dates filled from the same person's other records."""
    return careers.restore_start_dates(materialize(clean(staged_rows(spark, folder)), "cleaned"))


def employee_job_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every employee's history of jobs as a table; returns it."""
    wh = fresh_warehouse(spark, "history")
    parts = wh.write_table("job_history", careers.job_history(restore_start_dates(spark, folder)))
    wh.commit({"job_history": parts})
    return read_parts(spark, "job_history", parts)


def payroll_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why each agency's payroll rose or fell: people who joined, left and stayed."""
    return seeded_warehouse(spark, folder, "change").sql(careers.PAYROLL_CHANGE)
