"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for nodes other than the root.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Alternating star steps hang every
    node's neighbours on the smallest of them, first the larger ones, then the smaller ones, until
    only stars are left, which takes a number of steps that grows with the logarithm of the nodes.
    Each step is checkpointed to the shared folder. Loops, repeated links and nulls are ignored.
    """
    def downward(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    stars = downward(links).checkpoint()
    now, before = state(stars), None
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = downward(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = downward(smaller.unionByName(low.select("a", F.col("low").alias("b")))).checkpoint()
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
