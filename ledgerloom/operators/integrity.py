"""Key audits of the star schema: foreign keys that point nowhere, ids that repeat or are null."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import canonical_text
from ledgerloom.operators.reports import payroll_amount
from ledgerloom.schema import COLUMN_LIMITS, FOREIGN_KEYS


def audit_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(fact_column, dimension, null_rows, orphan_rows, orphan_keys) for the five foreign keys.

    The fact is first reduced to one row per key value with its row count (a map-side partial
    aggregate), so only distinct keys meet the dimension in the anti join.
    """
    frames = []
    for d in FOREIGN_KEYS:
        k = d.id_column
        per_key = fact.groupBy(k).agg(F.count(F.lit(1)).alias("n"))
        ids = dims[d.table].select(F.col(d.id_column).alias("__id")).distinct()
        matched = per_key.join(ids, F.col(k) == F.col("__id"), "left")
        orphan = F.col(k).isNotNull() & F.col("__id").isNull()
        frames.append(
            matched.agg(
                F.coalesce(F.sum(F.when(F.col(k).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count_if(orphan).cast("bigint").alias("orphan_keys"),
            ).select(F.lit(k).alias("fact_column"), F.lit(d.table).alias("dimension"), "null_rows", "orphan_rows", "orphan_keys")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_primary_key(table: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """(table_name, id_column, rows, null_ids, duplicate_ids, surplus_rows) of one table."""
    per_id = table.groupBy(id_column).agg(F.count(F.lit(1)).alias("n"))
    present = F.col(id_column).isNotNull()
    totals = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count_if(present & (F.col("n") > 1)).alias("duplicate_ids"),
        F.count_if(present).alias("distinct_ids"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.lit(id_column).alias("id_column"),
        "rows",
        "null_ids",
        "duplicate_ids",
        (F.col("rows") - F.col("null_ids") - F.col("distinct_ids")).alias("surplus_rows"),
    )


def audit_primary_keys(tables: dict[str, DataFrame], id_columns: dict[str, str]) -> DataFrame:
    frames = [audit_primary_key(tables[n], n, id_columns[n]) for n in id_columns]
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_rows(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(payroll_id, key_column, key_value) for every non-null foreign key with no dimension row."""
    frames = []
    for d in FOREIGN_KEYS:
        k = d.id_column
        ids = dims[d.table].select(F.col(d.id_column).alias("__id")).distinct()
        frames.append(
            fact.where(F.col(k).isNotNull())
            .select("payroll_id", F.col(k).alias("key_value"))
            .join(ids, F.col("key_value") == F.col("__id"), "left_anti")
            .select("payroll_id", F.lit(k).alias("key_column"), F.col("key_value").cast("bigint"))
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def reconcile_years(records: DataFrame, fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Rows and pay per fiscal year in cleaned extract records and in the fact table.

    (fiscal_year, extract_rows, warehouse_rows, extract_payroll, warehouse_payroll, matches). A null or
    unknown year is one year of its own; sums are compared exactly, as decimals.
    """
    def totals(df: DataFrame, by: str) -> DataFrame:
        return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.sum(payroll_amount()).alias("pay"))

    sides = {
        "extract": totals(records, "fiscal_year"),
        "warehouse": totals(fact, "time_id").join(dim_time, "time_id", "left"),
    }
    both = reduce(DataFrame.unionByName, [
        df.select("fiscal_year", "rows", "pay", F.lit(side).alias("side")) for side, df in sides.items()])
    sums = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0)).alias(f"{side}_{c}")
            for side in sides for c in ("rows", "pay")]
    return both.groupBy("fiscal_year").agg(*sums).select(
        "fiscal_year", "extract_rows", "warehouse_rows",
        F.col("extract_pay").cast("double").alias("extract_payroll"),
        F.col("warehouse_pay").cast("double").alias("warehouse_payroll"),
        F.expr("extract_rows = warehouse_rows AND extract_pay = warehouse_pay").alias("matches"),
    )


def values_over_limit(records: DataFrame, limits: dict[tuple[str, str], int] = COLUMN_LIMITS) -> DataFrame:
    """(table_name, column_name, value, length, max_length, rows) for each text longer than its column allows."""
    checks = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value"),
                       F.length(column).alias("length"), F.lit(most).alias("max_length"))
              for (table, column), most in limits.items()]
    too_long = F.filter(F.array(checks), lambda c: c["length"] > c["max_length"])
    found = records.select(F.explode(too_long).alias("found")).select("found.*")
    return found.groupBy(found.columns).agg(F.count(F.lit(1)).alias("rows"))


def suspect_pay_rates(fact: DataFrame, factor: int = 10) -> DataFrame:
    """(payroll_id, cleaned_basis, base_salary, median_salary) for salaries more than ``factor`` times above or
    below the median of their merged pay basis.

    The median is exact. Rows are first counted per salary, and only those counts are put in order.
    """
    rows = fact.where("pay_basis IS NOT NULL").select("payroll_id", canonical_text(F.col("pay_basis")).alias("cleaned_basis"), "base_salary")
    counts = rows.groupBy("cleaned_basis", "base_salary").agg(F.count(F.lit(1)).alias("n"))
    basis = Window.partitionBy("cleaned_basis")
    upto = counts.select("cleaned_basis", "base_salary", F.sum("n").over(basis.orderBy("base_salary")).alias("upto"))
    sizes = counts.groupBy("cleaned_basis").agg(F.sum("n").alias("size"))
    medians = upto.join(sizes, "cleaned_basis").where("2 * upto >= size").groupBy("cleaned_basis").agg(
        F.min("base_salary").alias("median_salary"))
    far = f"base_salary * {factor} < median_salary OR base_salary > median_salary * {factor}"
    return rows.join(medians, "cleaned_basis").where(far).select("payroll_id", "cleaned_basis", "base_salary", "median_salary")
