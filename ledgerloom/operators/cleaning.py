"""Clean staged payroll rows into typed, distinct records, and account for what is dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_candidates, date_in_range, parse_date
from ledgerloom.functions.money import clean_money, money_from_text, money_text, parse_money
from ledgerloom.functions.numbers import hours_from_text, parse_fiscal_year, parse_hours, trim_space, year_from_text
from ledgerloom.functions.text import fill_text
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.plans.workspace import materialize
from ledgerloom.schema import (
    CLEAN_COLUMNS,
    COMPENSATION_TYPE,
    FILLED_TEXT_COLUMNS,
    MONEY_TYPE,
    HOURS_COLUMNS,
    LANDING_COLUMNS,
    MIN_BASE_SALARY,
    MONEY_COLUMNS,
    RECEIVED_AT,
    RECORD_FIELDS,
    SRC_FILE,
    SRC_LINE,
)


def _trimmed_text() -> dict[str, Column]:
    """First pass: each text trimmed (and money stripped of ``$`` and ``,``) exactly once."""
    out: dict[str, Column] = {}
    for name in RECORD_FIELDS:
        c = F.col(name)
        if name in MONEY_COLUMNS:
            out[name] = money_text(c)
        elif name in HOURS_COLUMNS or name == "fiscal_year":
            out[name] = trim_space(c)
        else:
            out[name] = c
    return out


def _parsed() -> dict[str, Column]:
    """Second pass: parse the trimmed texts (dates get their range check in a third pass)."""
    out: dict[str, Column] = {}
    for name in RECORD_FIELDS:
        c = F.col(name)
        if name == "fiscal_year":
            out[name] = year_from_text(c)
        elif name == "agency_start_date":
            out[name] = date_candidates(c)
        elif name in MONEY_COLUMNS:
            out[name] = F.coalesce(money_from_text(c), F.lit(0).cast(MONEY_TYPE))
        elif name in HOURS_COLUMNS:
            out[name] = hours_from_text(c)
        elif name in FILLED_TEXT_COLUMNS:
            out[name] = fill_text(c)
        else:
            out[name] = c
    return out


def typed_fields() -> dict[str, Column]:
    """Cleaning rule of each of the 15 record fields as one Column each (for ad-hoc use)."""
    rules: dict[str, Column] = {}
    for name in RECORD_FIELDS:
        c = F.col(name)
        if name == "fiscal_year":
            rules[name] = parse_fiscal_year(c)
        elif name == "agency_start_date":
            rules[name] = parse_date(c)
        elif name in MONEY_COLUMNS:
            rules[name] = clean_money(c)
        elif name in HOURS_COLUMNS:
            rules[name] = parse_hours(c)
        elif name in FILLED_TEXT_COLUMNS:
            rules[name] = fill_text(c)
        else:
            rules[name] = c
    return rules


def type_records(staged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed 15-field records, one per staged row (no dedup, no filter); ``keep`` adds columns.

    The rules run as three narrow projections so that every trimmed text and parsed date is
    computed once and reused, instead of being re-derived inside each condition.
    """
    keep = keep or []
    trimmed = _trimmed_text()
    first = staged.select(*keep, *[trimmed[n].alias(n) for n in RECORD_FIELDS])
    parsed = _parsed()
    second = first.select(*keep, *[parsed[n].alias(n) for n in RECORD_FIELDS])
    return second.withColumn("agency_start_date", date_in_range(F.col("agency_start_date")))


def add_derived(records: DataFrame) -> DataFrame:
    """Append total_compensation and has_overtime; the output has the cleaned-record columns."""
    return records.select(
        *RECORD_FIELDS,
        (F.col("base_salary") + F.col("total_ot_paid") + F.col("total_other_pay"))
        .cast(COMPENSATION_TYPE)
        .alias("total_compensation"),
        (F.col("ot_hours") > 0).alias("has_overtime"),
    ).select(*CLEAN_COLUMNS)


def clean_records(staged: DataFrame, min_salary=MIN_BASE_SALARY) -> DataFrame:
    """Typed, distinct records with base salary of at least ``min_salary``.

    Dedup compares the 15 parsed fields (nulls equal), so spellings that parse alike and rows
    that differ only in the middle initial collapse. The salary filter depends only on the
    record, so it runs before the dedup shuffle.
    """
    typed = type_records(staged)
    kept = typed.where(F.col("base_salary") >= F.lit(min_salary)).dropDuplicates(RECORD_FIELDS)
    return add_derived(kept)


def load_stage_counts(staged: DataFrame, min_salary=MIN_BASE_SALARY) -> DataFrame:
    """Rows through the cleaning stages: raw, distinct_records, duplicates_removed,
    below_min_salary, clean (one shuffle: the distinct-record aggregation)."""
    typed = type_records(staged)
    per_record = typed.groupBy(*RECORD_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    totals = per_record.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("base_salary") < F.lit(min_salary)).alias("below_min_salary"),
    )
    stages = [
        ("raw", F.col("raw")),
        ("distinct_records", F.col("distinct_records")),
        ("duplicates_removed", F.col("raw") - F.col("distinct_records")),
        ("below_min_salary", F.col("below_min_salary")),
        ("clean", F.col("distinct_records") - F.col("below_min_salary")),
    ]
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("stage"), c.cast("bigint").alias("rows")) for n, c in stages]))
    )


def rejected_rows(staged: DataFrame, min_salary=MIN_BASE_SALARY) -> DataFrame:
    """Every landed row that cleaning drops, with the reason (src_file, src_line, received_at, reason).

    Salary reasons come first: ``base_salary_missing``, ``base_salary_unparseable``,
    ``base_salary_below_1``. Of the remaining rows, the first landing of each record (by
    received_at, src_file, src_line) is kept and every other copy is a ``duplicate``.
    Hot records never gather in one task: the first landing is found with a map-side
    partial aggregate and joined back. The typed rows are written once to the shared folder
    and read by each branch.
    """
    raw_salary = F.col("_raw_salary")
    typed = type_records(staged.withColumn("_raw_salary", F.col("base_salary")), keep=[*LANDING_COLUMNS, "_raw_salary"])
    reason = (
        F.when(raw_salary.isNull(), "base_salary_missing")
        .when(parse_money(raw_salary).isNull(), "base_salary_unparseable")
        .when(F.col("base_salary") < F.lit(min_salary), "base_salary_below_1")
    )
    # Parsed once and written to the shared folder: the three uses below read columns instead
    # of re-running the text rules over the landed rows.
    with_reason = materialize(typed.withColumn("reason", reason), "typed-rows")
    salary_rejects = with_reason.where(F.col("reason").isNotNull()).select(*LANDING_COLUMNS, "reason")

    ok = with_reason.where(F.col("reason").isNull()).drop("reason", "_raw_salary")
    landing_key = F.struct(RECEIVED_AT, SRC_FILE, SRC_LINE)
    # Copies per (record, landing): identical landings collapse map-side.
    per_landing = ok.groupBy(*RECORD_FIELDS, *LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    first = per_landing.groupBy(*RECORD_FIELDS).agg(F.min(landing_key).alias("_first"), F.sum("copies").alias("_n"))
    # Few records repeat, so only those are joined back.
    first = first.where("_n > 1").select(*[F.col(c).alias(f"_f_{c}") for c in RECORD_FIELDS], "_first")
    joined = null_safe_join(per_landing, first, RECORD_FIELDS, "inner",
                            right_keys=[f"_f_{c}" for c in RECORD_FIELDS])
    is_first = F.struct(RECEIVED_AT, SRC_FILE, SRC_LINE) == F.col("_first")
    extra = F.when(is_first, F.col("copies") - 1).otherwise(F.col("copies"))
    dupes = (
        joined.select(*LANDING_COLUMNS, extra.alias("_k"))
        .where(F.col("_k") > 0)
        .select(*LANDING_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i"))
        .select(*LANDING_COLUMNS, F.lit("duplicate").alias("reason"))
    )
    return salary_rejects.unionByName(dupes)

