"""General aggregation building blocks: star aggregates, averages, pivots and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schema import Dimension


def star_aggregate(
    fact: DataFrame,
    dims: list[tuple[Dimension, DataFrame]],
    groups: dict[str, Column],
    sums: dict[str, Column] | None = None,
    counts: dict[str, Column | None] | None = None,
) -> DataFrame:
    """Inner-join ``fact`` to ``dims`` on their ids, group by ``groups`` and total measures.

    The fact is aggregated by the raw ids first, so the expensive pass is a map-side partial
    aggregate whose output is bounded by the number of id combinations; only that small
    result is joined to the dimensions (inner joins drop null and orphaned ids) and regrouped
    by dimension attributes such as merged spellings. ``sums`` are exact (decimals stay
    decimals); ``counts`` count rows where the condition holds (all rows for ``None``).
    """
    sums = sums or {}
    counts = counts or {}
    ids = [d.id_column for d, _ in dims]
    partial_aggs = [F.sum(e).alias(n) for n, e in sums.items()] + [
        (F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(n) for n, cond in counts.items()
    ]
    present = None
    for i in ids:
        present = F.col(i).isNotNull() if present is None else present & F.col(i).isNotNull()
    partial = fact.where(present).groupBy(*ids).agg(*partial_aggs)
    joined = partial
    for d, table in dims:
        joined = joined.join(table.select(d.id_column, *d.key), d.id_column, "inner")
    final_aggs = [F.sum(n).alias(n) for n in sums] + [F.sum(n).cast("bigint").alias(n) for n in counts]
    return joined.groupBy(*[e.alias(n) for n, e in groups.items()]).agg(*final_aggs)


def group_sum(df: DataFrame, keys: list[Column], value: Column, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def group_avg(df: DataFrame, keys: list[Column], value: Column, name: str) -> DataFrame:
    """Unweighted mean per group as double: exact sum divided by the count of values."""
    return df.groupBy(*keys).agg((F.sum(value).cast("double") / F.count(value)).alias(name))


def pivot_matrix(df: DataFrame, index: str, columns: str, values: str, column_values: list) -> DataFrame:
    """Long to wide: one row per ``index`` value (ascending), one column per given column value
    (in the given order), empty cells 0. Passing the column values avoids an extra job."""
    wide = df.groupBy(index).pivot(columns, column_values).agg(F.sum(values))
    names = [str(v) for v in column_values]
    return wide.fillna(0, subset=names).select(index, *names).orderBy(F.col(index).asc_nulls_last())


def top_k(df: DataFrame, measure: str, tie_break: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties broken by ``tie_break`` ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(tie_break).asc_nulls_last()).limit(k)


def top_k_per_group(df: DataFrame, group: str, measure: str, tie_break: str, k: int = 10,
                    rank_col: str = "rank") -> DataFrame:
    """Rank rows within each ``group`` by ``measure`` (desc) then ``tie_break`` and keep ranks 1..k."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc_nulls_last(), F.col(tie_break).asc_nulls_last())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
