"""Data-quality profile of staged extract rows (null tokens already null).

Each profile is one wide aggregate or one grouped aggregate over the whole table - never a job
per column - and returns a small DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.money import is_money, money_from_text, money_text, parse_money
from ledgerloom.functions.numbers import is_decimal_text, is_integer_text, parse_fiscal_year, trim_space
from ledgerloom.functions.text import canonical_text
from ledgerloom.schema import (
    CATEGORY_COLUMNS,
    EMPLOYEE_KEY,
    MONEY_COLUMNS,
    PAYLOAD_COLUMNS,
    RECEIVED_AT,
    SRC_FILE,
)


def _unpivot(wide: DataFrame, entries: list[tuple[str, dict[str, Column]]]) -> DataFrame:
    """One output row per entry: ``(name, {field: column})`` evaluated over a one-row frame."""
    structs = [F.struct(F.lit(name).alias("column_name"), *[c.alias(k) for k, c in cols.items()])
               for name, cols in entries]
    return wide.select(F.inline(F.array(*structs)))


def column_profile(staged: DataFrame, columns: list[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """One row per column: (column_name, rows, null_count, any_value, fits_int, fits_bigint,
    fits_double), judged on values with surrounding white space removed.

    The rows are unpivoted to (column, trimmed value) and grouped by column, so each task
    keeps sixteen small accumulators and the generated code stays small. Every column gets a
    row even when the input is empty.
    """
    pairs = [F.struct(F.lit(i).alias("c"), trim_space(F.col(n)).alias("t")) for i, n in enumerate(columns)]
    long = staged.select(F.inline(F.array(*pairs))).select("c", "t", is_integer_text(F.col("t")).alias("i"))
    t = F.col("t")

    def fits(cond: Column) -> Column:
        return F.coalesce(F.bool_and(t.isNull() | cond), F.lit(True))

    grouped = long.groupBy("c").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_count"),
        (F.count(t) > 0).alias("any_value"),
        fits(F.col("i") & t.try_cast("int").isNotNull()).alias("fits_int"),
        fits(F.col("i") & t.try_cast("bigint").isNotNull()).alias("fits_bigint"),
        fits(is_decimal_text(t, exponent=True)).alias("fits_double"),
    )
    names = staged.sparkSession.createDataFrame(list(enumerate(columns)), "c int, column_name string")
    return names.join(F.broadcast(grouped), "c", "left").select(
        "c",
        "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("null_count"), F.lit(0)).alias("null_count"),
        F.coalesce(F.col("any_value"), F.lit(False)).alias("any_value"),
        F.coalesce(F.col("fits_int"), F.lit(True)).alias("fits_int"),
        F.coalesce(F.col("fits_bigint"), F.lit(True)).alias("fits_bigint"),
        F.coalesce(F.col("fits_double"), F.lit(True)).alias("fits_double"),
    )


def _inferred_type() -> Column:
    return (
        F.when(~F.col("any_value"), "string")
        .when(F.col("fits_int"), "int")
        .when(F.col("fits_bigint"), "bigint")
        .when(F.col("fits_double"), "double")
        .otherwise("string")
    )


def profile_shape(staged: DataFrame, columns: list[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """(rows, columns): input rows including repeats, and the number of payload columns."""
    return staged.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(columns)).cast("int").alias("columns"))


def profile_types(staged: DataFrame, columns: list[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """(column_name, inferred_type): the narrowest of int, bigint, double, string that every
    non-null value (trimmed) fits, judged over all rows; no values at all gives string."""
    return column_profile(staged, columns).select("column_name", _inferred_type().alias("inferred_type"))


def rounded_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to one decimal, in exact integer arithmetic;
    null when whole is 0."""
    tenths = F.floor((F.lit(2000) * part + whole) / (F.lit(2) * whole))
    return F.when(whole > 0, (tenths / 10.0).cast("double"))


def profile_nulls(staged: DataFrame, columns: list[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """(column_name, null_count, null_pct) for every payload column."""
    prof = column_profile(staged, columns)
    return prof.select("column_name", "null_count", rounded_percent(F.col("null_count"), F.col("rows")).alias("null_pct"))


def profile_duplicates(staged: DataFrame, columns: list[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """(duplicate_rows): rows that repeat an earlier row in every payload column (null equals null).

    Grouping keeps all copies of a row together after a map-side partial count, so a heavily
    repeated row costs one counter, not one task.
    """
    per_row = staged.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def money_stats(staged: DataFrame, column: str = "base_salary") -> DataFrame:
    """One aggregate of a money column: valid, bad and null counts and valid-value statistics.

    The stripped text and its parse are projected once before the aggregate.
    """
    text = staged.select(money_text(F.col(column)).alias("_t"))
    flags = text.select(
        F.lit(1).alias("_one"),
        F.col("_t").isNull().alias("_null"),
        is_decimal_text(F.col("_t"), exponent=True).alias("_ok"),
        money_from_text(F.col("_t")).alias("_v"),
    )
    return flags.agg(
        F.count("_one").alias("rows"),
        F.count_if(F.col("_ok")).alias("valid"),
        F.count_if(~F.col("_null") & ~F.col("_ok")).alias("bad"),
        F.count_if(F.col("_null")).alias("nulls"),
        F.sum("_v").alias("s"),
        F.count("_v").alias("n"),
        F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"),
    ).withColumn(
        "avg_value", F.when(F.col("n") > 0, F.round(F.col("s") / F.col("n"), 2)).otherwise(F.lit(0)).cast("double")
    )


def profile_parse_quality(staged: DataFrame, column: str = "base_salary") -> DataFrame:
    """(column_name, valid, bad, nulls) of a money column; the three add up to the row count."""
    return money_stats(staged, column).select(F.lit(column).alias("column_name"), "valid", "bad", "nulls")


def profile_numeric(staged: DataFrame, column: str = "base_salary") -> DataFrame:
    """(avg_value, min_value, max_value) over the valid values of a money column.

    The mean is rounded half away from zero to cents, and is 0 with no valid value; min and
    max are then null.
    """
    return money_stats(staged, column).select("avg_value", "min_value", "max_value")


def profile_cardinality(staged: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, distinct_values): exact distinct non-null values, compared as exact text."""
    wide = staged.agg(*[F.count_distinct(F.col(c)).alias(f"d_{i}") for i, c in enumerate(columns)])
    return _unpivot(wide, [(c, {"distinct_values": F.col(f"d_{i}")}) for i, c in enumerate(columns)])


def employee_key(cols: list[str] = EMPLOYEE_KEY) -> Column:
    """The employee tuple as one value, null only when every part is null.

    Null flags are part of the value, so (A, null) and (null, A) stay different.
    """
    any_present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
    return F.when(any_present, F.struct(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols]))


# Sketches of this size estimate to within about 1 % (one standard error).
_SKETCH_LOG_SIZE = 14


def profile_arrivals(staged: DataFrame) -> DataFrame:
    """(src_file, received_at, column_name, rows, null_count, sketch) for each arrival and payload column, and
    for ``employee_key``, the names and start date together.

    ``sketch`` summarises the different values. Sketches of several arrivals can be joined, so an arrival
    never has to be read again. The employee tuple is compared through its JSON text, where a missing part is
    left out, so (A, null) and (null, A) stay different. Rows are grouped as they are, not column by column.
    """
    key = employee_key()
    values = {c: F.col(c) for c in PAYLOAD_COLUMNS} | {"employee_key": F.when(key.isNotNull(), F.to_json(key))}
    wide = staged.select(SRC_FILE, RECEIVED_AT, *[value.alias(name) for name, value in values.items()]).groupBy(
        SRC_FILE, RECEIVED_AT).agg(F.count(F.lit(1)).alias("rows"), *[F.struct(
            F.lit(name).alias("column_name"), F.count_if(F.col(name).isNull()).alias("null_count"),
            F.hll_sketch_agg(name, _SKETCH_LOG_SIZE).alias("sketch")).alias(name) for name in values])
    return wide.select(SRC_FILE, RECEIVED_AT, "rows", F.inline(F.array(*values))).select(
        SRC_FILE, RECEIVED_AT, "column_name", "rows", "null_count", "sketch")


def arrival_report(profiles: DataFrame) -> DataFrame:
    """(src_file, received_at, column_name, rows, null_count, distinct_so_far) from stored arrival profiles.

    ``distinct_so_far`` estimates the different values in this arrival and all earlier ones.
    """
    so_far = Window.partitionBy("column_name").orderBy(RECEIVED_AT, SRC_FILE).rowsBetween(Window.unboundedPreceding, 0)
    return profiles.where("column_name <> 'employee_key'").select(
        SRC_FILE, RECEIVED_AT, "column_name", "rows", "null_count",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("distinct_so_far"))


def approx_cardinality(profiles: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, approx_distinct) over all stored arrival profiles, 0 where there are none."""
    names = profiles.sparkSession.createDataFrame([(c,) for c in [*columns, "employee_key"]], "column_name string")
    merged = profiles.groupBy("column_name").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    return names.join(merged, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("double").alias("approx_distinct"))


def profile_by_fiscal_year(staged: DataFrame, column: str = "base_salary") -> DataFrame:
    """(fiscal_year, rows, salary_valid, salary_bad, salary_null) per raw fiscal year text."""
    c = F.col(column)
    return staged.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_money(c)).alias("salary_valid"),
        F.count_if(c.isNotNull() & ~is_money(c)).alias("salary_bad"),
        F.count_if(c.isNull()).alias("salary_null"),
    )


def _report_rows(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """Rows of (section, column_name, metric, value) built from Columns of a small frame."""
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    structs = [
        F.struct(
            lit(section).cast("string").alias("section"),
            lit(column).cast("string").alias("column_name"),
            lit(metric).cast("string").alias("metric"),
            lit(value).cast("string").alias("value"),
        )
        for section, column, metric, value in rows
    ]
    return df.select(F.inline(F.array(*structs)))


def profile_report(staged: DataFrame, money_column: str = "base_salary") -> DataFrame:
    """(section, column_name, metric, value) combining every profile as text.

    Four passes over the rows: the money column's statistics (which also count the rows), the
    per-column profile, one grouping for duplicates and the distinct counts. Counts are
    integers, null_pct has one decimal and salary figures two; a null statistic has a null value.
    """
    c = F.col
    money = money_stats(staged, money_column)
    top = _report_rows(
        money,
        [
            ("shape", None, "rows", c("rows")),
            ("shape", None, "columns", F.lit(len(PAYLOAD_COLUMNS))),
            ("salary", money_column, "valid", c("valid")),
            ("salary", money_column, "bad", c("bad")),
            ("salary", money_column, "nulls", c("nulls")),
            ("salary", money_column, "avg", c("avg_value").cast("decimal(38,2)")),
            ("salary", money_column, "min", c("min_value")),
            ("salary", money_column, "max", c("max_value")),
        ],
    )
    per_column = column_profile(staged, PAYLOAD_COLUMNS).select(
        F.inline(F.array(
            F.struct(F.lit("types").alias("section"), c("column_name"), F.lit("type").alias("metric"),
                     _inferred_type().alias("value")),
            F.struct(F.lit("nulls").alias("section"), c("column_name"), F.lit("null_count").alias("metric"),
                     c("null_count").cast("string").alias("value")),
            F.struct(F.lit("nulls").alias("section"), c("column_name"), F.lit("null_pct").alias("metric"),
                     rounded_percent(c("null_count"), c("rows")).cast("decimal(5,1)").cast("string").alias("value")),
        ))
    )
    dups = _report_rows(profile_duplicates(staged), [("duplicates", None, "duplicate_rows", c("duplicate_rows"))])
    card = profile_cardinality(staged).select(
        F.lit("cardinality").alias("section"), "column_name", F.lit("distinct_values").alias("metric"),
        c("distinct_values").cast("string").alias("value"),
    )
    return reduce(lambda a, b: a.unionByName(b), [top, per_column, dups, card])


def money_values(staged: DataFrame, columns: list[str] = MONEY_COLUMNS) -> DataFrame:
    """(raw_text, amount, rows) for every distinct non-null money text over ``columns``."""
    long = staged.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("raw_text"))
    counted = long.where(F.col("raw_text").isNotNull()).groupBy("raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw_text", parse_money(F.col("raw_text")).alias("amount"), "rows")


def start_date_values(staged: DataFrame, column: str = "agency_start_date") -> DataFrame:
    """(raw_text, start_date, rows) for every distinct non-null start date text."""
    counted = staged.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.select("raw_text", parse_date(F.col("raw_text")).alias("start_date"), "rows")


def spelling_variants(staged: DataFrame,
                      columns: list[str] = ("agency_name", "borough", "title_description", "pay_basis")) -> DataFrame:
    """(column_name, canonical, spellings, rows): raw spellings grouped under their canonical form."""
    long = staged.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    ).where(F.col("value").isNotNull())
    per_spelling = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("column_name", canonical_text(F.col("value")).alias("canonical")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows")
    )


def late_arrivals(raw: DataFrame, late_after_days: int = 365) -> DataFrame:
    """(src_file, received_at, rows, fiscal_year, lateness_days, is_late) per arrival.

    Fiscal year N closes at N-07-01 00:00; lateness is whole days (rounded down) from then to
    the arrival and may be negative. Years that no timestamp can hold have no lateness.
    """
    arrivals = raw.groupBy(SRC_FILE, RECEIVED_AT).agg(
        F.count(F.lit(1)).alias("rows"), F.max(parse_fiscal_year(F.col("fiscal_year"))).alias("fiscal_year")
    )
    year = F.when(F.col("fiscal_year").between(1, 9999), F.col("fiscal_year"))
    closes = F.make_timestamp_ntz(year, F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    micros = F.timestamp_diff("MICROSECOND", closes, F.col(RECEIVED_AT))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    return arrivals.select(
        SRC_FILE,
        RECEIVED_AT,
        "rows",
        "fiscal_year",
        days.alias("lateness_days"),
        F.coalesce(days > F.lit(late_after_days), F.lit(False)).alias("is_late"),
    )
