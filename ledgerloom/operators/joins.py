"""Null-safe equi-joins. Which side is broadcast, if any, is left to the planner, which knows sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   right_keys: list[str] | None = None) -> DataFrame:
    """Equi-join where null equals null on every key; the right side's key columns are dropped.

    Null-safe equality still plans as a hash or sort-merge join (never a nested loop).
    """
    right_keys = right_keys or keys
    tmp = [f"__rk{i}" for i in range(len(keys))]
    renamed = right
    for rk, t in zip(right_keys, tmp):
        renamed = renamed.withColumnRenamed(rk, t)
    cond: Column | None = None
    for lk, t in zip(keys, tmp):
        term = left[lk].eqNullSafe(renamed[t])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*tmp)
