"""Dimensions: distinct members numbered densely in sorted order, and merges that keep ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import canonical_text
from ledgerloom.operators.identity import assign_dense_ids
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.schema import AGENCY, DIMENSIONS, EMPLOYEE, LOCATION, MEMBER_DIMENSIONS, MISSING_MEMBERS, TIME, TITLE, Dimension


def member_order(dim: Dimension) -> list[Column]:
    """Ascending by each key column (strings by code point, years numerically), nulls last."""
    return [F.col(c).asc_nulls_last() for c in dim.key]


def distinct_members(records: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of one column or a column tuple; null is a value like any other."""
    return records.select(*cols).distinct()


def _number(members: DataFrame, dim: Dimension, start: int = 1) -> DataFrame:
    return assign_dense_ids(members, member_order(dim), dim.id_column, start)


def build_dimension(records: DataFrame, dim: Dimension) -> DataFrame:
    """Members of ``dim`` in ``records``, numbered 1..N without gaps in member order."""
    members = distinct_members(records, dim.key)
    return _number(members, dim).select(dim.id_column, *dim.key)


def build_dimensions(records: DataFrame) -> dict[str, DataFrame]:
    """All five dimensions of the payroll star, keyed by table name."""
    return {d.table: build_dimension(records, d) for d in DIMENSIONS}


def new_members(records: DataFrame, existing: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct key values of ``records`` that match no row of ``existing`` (null equals null),
    with the number of records carrying each.

    Records and existing members are grouped together, which takes one shuffle and no join.
    """
    both = records.select(*dim.key, F.lit(False).alias("known")).unionByName(
        existing.select(*dim.key, F.lit(True).alias("known")))
    counted = both.groupBy(*dim.key).agg(F.count(F.lit(1)).alias("rows"), F.max("known").alias("known"))
    return counted.where(~F.col("known")).drop("known")


def added_members(records: DataFrame, existing: DataFrame, dim: Dimension) -> DataFrame:
    """New rows for members of ``records`` that ``existing`` lacks.

    Ids continue after the largest existing id (from 1 for an empty dimension), in member
    order. Only the largest id is read back to the driver.
    """
    fresh = new_members(records, existing, dim).select(*dim.key)
    start = existing.agg(F.coalesce(F.max(dim.id_column), F.lit(0)) + 1).first()[0]
    return _number(fresh, dim, int(start)).select(dim.id_column, *dim.key)


def merge_members(records: DataFrame, existing: DataFrame, dim: Dimension) -> DataFrame:
    """Existing rows unchanged (repeats and nulls included) plus the added members."""
    return existing.select(dim.id_column, *dim.key).unionByName(added_members(records, existing, dim))


def merged_ids(members: DataFrame, dim: Dimension) -> DataFrame:
    """Members with ``kept_id``, the smallest id among the members that are the same.

    Employees are the same if their whole key is equal, members of the other dimensions if their names
    differ only in case and outer spaces. Null equals null.
    """
    keys = [F.col(c) if dim is EMPLOYEE else canonical_text(F.col(c)) for c in dim.key]
    names = [f"same_{i}" for i in range(len(keys))]
    keyed = members.select("*", *[k.alias(n) for k, n in zip(keys, names)])
    smallest = keyed.groupBy(*names).agg(F.min(dim.id_column).alias("kept_id"))
    return null_safe_join(keyed, smallest, names).drop(*names)


def kept_members(merged: DataFrame, dim: Dimension) -> DataFrame:
    """The members of ``merged_ids`` that stay, unchanged."""
    return merged.where(F.col(dim.id_column).eqNullSafe(F.col("kept_id"))).drop("kept_id")


def missing_member(members: DataFrame, dim: Dimension, next_id: int) -> tuple[int, bool]:
    """The smallest id of the member that stands for a missing value, or ``next_id`` and true if there is none."""
    def same(column: str, value) -> Column:
        plain = dim in (EMPLOYEE, TIME)
        return (F.col(column) if plain else canonical_text(F.col(column))).eqNullSafe(
            F.lit(value if plain or value is None else value.upper()))

    matches = reduce(lambda a, b: a & b, [same(c, v) for c, v in zip(dim.key, MISSING_MEMBERS[dim.table])])
    found = members.where(matches).agg(F.min(dim.id_column)).first()[0]
    return (next_id, True) if found is None else (int(found), False)


def members_long(dims: dict[str, DataFrame]) -> DataFrame:
    """Single-column dimensions as (dimension, member_id, member) with members as text."""
    frames = []
    for d in MEMBER_DIMENSIONS:
        frames.append(
            dims[d.table].select(
                F.lit(d.name).alias("dimension"),
                F.col(d.id_column).cast("long").alias("member_id"),
                F.col(d.key[0]).cast("string").alias("member"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def new_members_long(records: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(dimension, member, rows) for every value the single-column dimensions do not know."""
    frames = []
    for d in MEMBER_DIMENSIONS:
        frames.append(
            new_members(records, dims[d.table], d).select(
                F.lit(d.name).alias("dimension"),
                F.col(d.key[0]).cast("string").alias("member"),
                F.col("rows"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


__all__ = [
    "AGENCY",
    "EMPLOYEE",
    "LOCATION",
    "TIME",
    "TITLE",
    "build_dimension",
    "build_dimensions",
    "distinct_members",
    "members_long",
    "merge_members",
    "added_members",
    "new_members",
    "new_members_long",
]
