"""Warehouse loads: full rebuild, incremental load, fiscal-year reload, layout and publishing.

Every load writes new table folders and then commits one manifest version (see
``ledgerloom.plans.catalog``), so readers see all old or all new tables, and a load stopped at
any point leaves the previous snapshot current; rerunning it simply writes fresh folders.
Intermediate results that several steps reuse (staged rows, cleaned records) are written once
and read back, which also cuts lineage so a lost executor never recomputes the whole load.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import parse_fiscal_year
from ledgerloom.operators.cleaning import clean_records
from ledgerloom.operators.dimensions import added_members, build_dimension, kept_members, merged_ids, missing_member
from ledgerloom.operators.fact import (
    LAYOUT_PARTITION,
    assign_payroll_ids,
    build_fact_rows,
    dedupe_fact,
    fill_lost_keys,
    layout_for_write,
    repoint,
)
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.operators.profiling import profile_arrivals
from ledgerloom.operators.staging import stage_extracts
from ledgerloom.plans.catalog import Part, Warehouse, partition_value, read_parts
from ledgerloom.schema import (
    AGENCY,
    DIMENSIONS,
    EMPLOYEE,
    LOCATION,
    MEMBER_DIMENSIONS,
    MISSING_MEMBERS,
    RECEIVED_AT,
    SRC_FILE,
    TIME,
    TITLE,
    WAREHOUSE_TABLES,
)

LOG = logging.getLogger("ledgerloom")
STAGING = "staging_payroll"
FACT = "fact_payroll"
REGISTRY = "loaded_extracts"
CLEANED = "cleaned_records"
PROFILES = "arrival_profiles"


def _persist(wh: Warehouse, name: str, df: DataFrame) -> tuple[list[Part], DataFrame]:
    parts = wh.write_table(name, df)
    return parts, read_parts(wh.spark, name, parts)


def _write_fact(wh: Warehouse, fact: DataFrame, numbered: bool = False) -> tuple[list[Part], DataFrame]:
    """Write fact rows split by time_id and sorted by the other keys within each split.

    Rows fresh from ``assign_payroll_ids`` (``numbered``) are read back from files that each
    hold one sorted range of (time_id, employee_id, agency_id, title_id, location_id, ...),
    the layout order, so the rows are already spread by range; a local sort makes every
    written file sorted, without another shuffle.
    """
    arranged = layout_for_write(fact, range_partitioned=numbered)
    parts = wh.write_partitioned(FACT, arranged, LAYOUT_PARTITION)
    return parts, read_parts(wh.spark, FACT, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, repeats and rows with nulls included."""
    spark = next(iter(tables.values())).sparkSession
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out if frames else spark.createDataFrame([], "table_name string, row_count bigint")


def stage(wh: Warehouse, raw: DataFrame) -> tuple[list[Part], DataFrame]:
    """Write the staging table (all landed rows, null tokens as nulls) and return it read back.

    The number of staged rows is counted while the rows are written (an observed metric, no
    extra pass) and logged.
    """
    observed = Observation("staged_rows")
    parts = wh.write_table(STAGING, stage_extracts(raw).observe(observed, F.count(F.lit(1)).alias("rows")))
    LOG.info("staged %s rows into %s", observed.get.get("rows"), parts[0].path)
    return parts, read_parts(wh.spark, STAGING, parts)


def rebuild(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Full rebuild from landed rows: stage, clean, five dimensions, fact, publish together.

    Returns the load summary (table_name, row_count) of the seven published tables.
    """
    staging_parts, staged = stage(wh, raw)
    _, records = _persist(wh, CLEANED, clean_records(staged))
    changes: dict[str, list[Part]] = {STAGING: staging_parts}
    dims: dict[str, DataFrame] = {}
    for d in DIMENSIONS:
        changes[d.table], dims[d.table] = _persist(wh, d.table, build_dimension(records, d))
    changes[FACT], fact = _write_fact(wh, assign_payroll_ids(build_fact_rows(records, dims)), numbered=True)
    wh.commit(changes)
    tables = {STAGING: staged, **dims, FACT: fact}
    return row_counts({n: tables[n] for n in [STAGING] + [d.table for d in DIMENSIONS] + [FACT]})


def load_dimensions(wh: Warehouse, staged: DataFrame) -> dict[str, DataFrame]:
    """Build the five dimensions from staged rows and publish them together (replacing)."""
    _, records = _persist(wh, CLEANED, clean_records(staged))
    changes, dims = {}, {}
    for d in DIMENSIONS:
        changes[d.table], dims[d.table] = _persist(wh, d.table, build_dimension(records, d))
    wh.commit(changes)
    return dims


def load_fact(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Clean, build the dimensions, resolve keys and replace the fact table with the result."""
    _, records = _persist(wh, CLEANED, clean_records(staged))
    changes, dims = {}, {}
    for d in DIMENSIONS:
        changes[d.table], dims[d.table] = _persist(wh, d.table, build_dimension(records, d))
    changes[FACT], fact = _write_fact(wh, assign_payroll_ids(build_fact_rows(records, dims)), numbered=True)
    wh.commit(changes)
    return fact


def loaded_slices(raw: DataFrame) -> DataFrame:
    """The (src_file, received_at, fiscal_year) slices that landed rows belong to.

    Years are parsed once for each spelling in a file, not for each row.
    """
    spelled = raw.select(SRC_FILE, RECEIVED_AT, "fiscal_year").distinct()
    return spelled.withColumn("fiscal_year", parse_fiscal_year(F.col("fiscal_year"))).distinct()


def new_arrivals(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Landed rows that the warehouse has not loaded yet.

    Loads are recorded per arrival and fiscal year, because a reload takes one year's rows only.
    """
    if REGISTRY not in wh.snapshot()[1]:
        return raw
    dated = raw.withColumn("loaded_year", parse_fiscal_year(F.col("fiscal_year")))
    return null_safe_join(dated, wh.read(REGISTRY), [SRC_FILE, RECEIVED_AT, "loaded_year"], "left_anti",
                          right_keys=[SRC_FILE, RECEIVED_AT, "fiscal_year"]).drop("loaded_year")


def update_profiles(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Profile the arrivals that have no stored profile yet; returns the profiles of all arrivals."""
    fresh = raw
    if PROFILES in wh.snapshot()[1]:
        known = wh.read(PROFILES).select(SRC_FILE, RECEIVED_AT).distinct()
        fresh = raw.join(known, [SRC_FILE, RECEIVED_AT], "left_anti")
    wh.commit({}, appends={PROFILES: wh.write_table(PROFILES, profile_arrivals(stage_extracts(fresh)))})
    return wh.read(PROFILES)


def merged_dimensions(wh: Warehouse, records: DataFrame) -> tuple[dict[str, DataFrame], dict[str, list[Part]]]:
    """Merge the members of ``records`` into the current dimensions, keeping existing ids.

    Only the new members are written, as an extra part of each dimension table; returns the
    merged dimensions and the parts to append.
    """
    appends: dict[str, list[Part]] = {}
    merged: dict[str, DataFrame] = {}
    for d in MEMBER_DIMENSIONS + [EMPLOYEE]:
        existing = wh.read(d.table)
        parts, added_df = _persist(wh, d.table, added_members(records, existing, d))
        appends[d.table] = parts
        merged[d.table] = existing.unionByName(added_df)
    return merged, appends


def append_increment(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Load newly landed extracts: merge dimensions, append keyed fact rows, record the files.

    Returns only the new fact rows. Arrivals already recorded are skipped, so a rerun on the
    same files appends nothing. Repeats are removed within the new extracts only.
    """
    version, _ = wh.snapshot()
    fresh = new_arrivals(wh, raw)
    staged = stage_extracts(fresh)
    _, records = _persist(wh, CLEANED, clean_records(staged))
    dims, appends = merged_dimensions(wh, records)
    start = wh.last_id(FACT) + 1
    rows = assign_payroll_ids(build_fact_rows(records, dims, smallest=True), start=start)
    appends[FACT], new_rows = _write_fact(wh, rows, numbered=True)
    appends[REGISTRY], _ = _persist(wh, REGISTRY, loaded_slices(fresh))
    wh.commit({}, appends=appends, base_version=version)
    return new_rows


def reload_fiscal_year(wh: Warehouse, raw: DataFrame, fiscal_year: int) -> DataFrame:
    """Replace fiscal year ``fiscal_year``'s slice of the fact with rows rebuilt from ``raw``.

    Dimensions are merged with every landed record first. No file is rewritten: the year's own
    partitions are dropped from the snapshot, its rows in files shared with other years are marked as
    gone, and its new rows (payroll ids after the current largest) are added. The year's arrivals are
    recorded as loaded, so a later increment does not add them again. Returns the whole new fact.
    """
    version, snap = wh.snapshot()
    staged = stage_extracts(raw)
    _, records = _persist(wh, CLEANED, clean_records(staged))
    dims, appends = merged_dimensions(wh, records)
    year_ids = {
        str(r[0]) for r in dims[TIME.table].where(F.col("fiscal_year") == F.lit(fiscal_year)).select(TIME.id_column).collect()
    }
    start = wh.last_id(FACT) + 1
    year_records = records.where(F.col("fiscal_year") == F.lit(fiscal_year))
    rows = assign_payroll_ids(build_fact_rows(year_records, dims, smallest=True), start=start)
    new_parts, _ = _write_fact(wh, rows, numbered=True)
    appends[REGISTRY], _ = _persist(
        wh, REGISTRY, loaded_slices(raw).where(F.col("fiscal_year") == F.lit(fiscal_year)))
    split = {p: partition_value(p, LAYOUT_PARTITION) for p in snap[FACT]}
    gone = f"{LAYOUT_PARTITION} IN ({', '.join(sorted(year_ids))})"
    kept = [p.hide(gone) if value is None and year_ids else p for p, value in split.items() if value not in year_ids]
    wh.commit({FACT: kept + new_parts}, appends=appends, base_version=version)
    return wh.read(FACT)


def layout_fact(wh: Warehouse) -> DataFrame:
    """Rewrite the fact table split by time_id and sorted by the other keys; rows unchanged."""
    parts, fact = _write_fact(wh, wh.read(FACT))
    wh.commit({FACT: parts})
    return fact


def _merged_members(wh: Warehouse) -> tuple[DataFrame, dict[str, list[Part]]]:
    """The fact pointed to the members that stay when repeated ones are merged, and those members' tables."""
    fact, changes = wh.read(FACT), {}
    for d in (AGENCY, TITLE, LOCATION, EMPLOYEE):
        _, members = _persist(wh, f"{d.table}_merge", merged_ids(wh.read(d.table), d))
        changes[d.table] = wh.write_table(d.table, kept_members(members, d))
        fact = repoint(fact, members, d)
    return fact, changes


def conform_members(wh: Warehouse) -> DataFrame:
    """Merge members stored under several spellings or ids and point the fact to the ones that stay.

    Writes the four dimensions without the merged members and the repointed fact, publishes all five
    together and returns the fact.
    """
    fact, changes = _merged_members(wh)
    changes[FACT], out = _write_fact(wh, fact)
    wh.commit(changes)
    return out


def repair(wh: Warehouse) -> DataFrame:
    """Merge repeated members, give null and lost keys the dimension's missing member, drop repeated rows.

    The missing member is the one without a name (or named ``Unknown``); it is added where a row needs it
    and the dimension lacks it. Publishes the five dimensions and the fact together and returns the fact.
    """
    fact, changes = _merged_members(wh)
    _, fact = _persist(wh, FACT, fact)
    changes[TIME.table] = wh.write_table(TIME.table, wh.read(TIME.table))
    for d in DIMENSIONS:
        members = read_parts(wh.spark, d.table, changes[d.table])
        missing_id, is_new = missing_member(members, d, wh.last_id(d.table) + 1)
        mended = fill_lost_keys(fact, members, d, missing_id)
        if is_new and not mended.where(F.col(d.id_column) == missing_id).isEmpty():
            row = wh.spark.createDataFrame([(missing_id, *MISSING_MEMBERS[d.table])], members.schema)
            changes[d.table] = changes[d.table] + wh.write_table(d.table, row)
        fact = mended
    changes[FACT], out = _write_fact(wh, dedupe_fact(fact))
    wh.commit(changes)
    return out


def replace_fact(wh: Warehouse, fact: DataFrame) -> DataFrame:
    parts, out = _write_fact(wh, fact)
    wh.commit({FACT: parts})
    return out


def publish(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Write every table into new folders and switch readers to all of them in one commit.

    Returns (table_name, row_count) of the new snapshot.
    """
    changes = {}
    for name, df in tables.items():
        changes[name] = wh.write_table(name, df)
    wh.commit(changes)
    return load_summary(wh, list(tables))


def load_summary(wh: Warehouse, names=WAREHOUSE_TABLES) -> DataFrame:
    """(table_name, row_count) of the current snapshot, from the counts kept with it."""
    return wh.spark.createDataFrame([(n, wh.row_count(n)) for n in names], "table_name string, row_count bigint")


def create_star_schema(wh: Warehouse) -> list[str]:
    """Create the six warehouse tables, empty and typed, where they do not exist yet."""
    from ledgerloom.schema import TABLE_SCHEMAS

    return wh.create_tables({n: TABLE_SCHEMAS[n] for n in WAREHOUSE_TABLES})


def build_warehouse(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Full rebuild into the warehouse at ``root``; returns the load summary."""
    return rebuild(Warehouse(spark, root), raw)
