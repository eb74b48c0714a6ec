"""Mix sources to target weights by whole copies of documents.

A source whose target is 1.3 times its size wants 1.3 copies of each document. Everyone gets the
whole part; the fractions are settled by pivotal rounding: two documents trade words, one gaining
what the other loses, until one of them has a whole number of copies. Which way they trade is
random, with odds that leave each document's expected copies unchanged, and the source's total
stays exact throughout. Blocks of documents settle independently and leave one open document per
source; the open ones of neighbouring blocks meet in the next level of a reduction tree, and the
last one of a source is rounded at random. A source thus misses its target by at most one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import count_words
from ledgerloom.operators.identity import assign_dense_ids
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.plans.workspace import materialize

BLOCK_ROWS = 10_000
FAN_IN = 100
_EVEN = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from rows of ``source`` and ``size``.

    Sources in code-point order (null last) take the ``weights`` in turn and divide ``share`` times
    all words by them. None gets more than ``most`` times its own words; the excess goes to the
    others by weight, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = assign_dense_ids(sources, [F.col("source").asc_nulls_last()], "rank", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("rank"), F.lit(len(weights))) + 1).cast("int"))
    table = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                      (F.col("source_size") * F.lit(float(most))).alias("cap")), "sources")
    goal = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    rate, last = 0.0, -1.0
    while rate != last:  # words per unit of weight; it only rises, as more sources reach their cap
        full = F.col("weight") * F.lit(rate) >= F.col("cap")
        capped, free = table.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)),
                                 F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        last, rate = rate, (goal - capped) / free if free else rate
    return table.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(rate)).alias("target"))


def _settle(rows: pd.DataFrame, rng: np.random.Generator, last: bool) -> np.ndarray:
    """New copy fractions of one source's rows: 0 or 1 for all but at most one."""
    share, size = rows.share.to_numpy(copy=True), rows["size"].to_numpy()
    chance = rng.random(len(rows))
    held = -1
    for i in np.flatnonzero((share > 0) & (share < 1)):
        if size[i] == 0:
            share[i] = chance[i] < share[i]
            continue
        if held < 0:
            held = i
            continue
        a, b, ratio = share[held], share[i], size[i] / size[held]
        up, down = min(1 - a, b * ratio), min(a, (1 - b) * ratio)
        moved = up if chance[i] * (up + down) < down else -down
        for at, now in ((held, a + moved), (i, b - moved / ratio)):
            share[at] = 0 if now < _EVEN else 1 if now > 1 - _EVEN else now
        held = next((at for at in (held, i) if 0 < share[at] < 1), -1)
    if last and held >= 0:
        share[held] = chance[held] < share[held]
    return share


def _settle_block(seed: int, level: int, last: bool):
    def settle(group: pd.DataFrame) -> pd.DataFrame:
        # Longest first, so that the document left open at the end tends to be a short one.
        group = group.sort_values(["source", "size", "doc_id"], ascending=[True, False, True], ignore_index=True)
        rng = np.random.default_rng([seed, level, int(group.block.iloc[0])])
        for _, own in group.groupby("source", dropna=False, sort=False):
            group.loc[own.index, "share"] = _settle(own, rng, last)
        return group

    return settle


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 42, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` and ``copies``.

    Targets are those of ``source_targets``. The result depends on the documents and the seed
    alone, not on partitions. Null texts have size 0, null sources are a source of their own. Rows
    that share an id and a source are one document with the size of all. An empty table, or one
    without words, gives no rows or targets of 0.
    """
    sizes = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                    count_words(F.col(text_col)).alias("size"))
        .groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "sizes")
    rows = null_safe_join(sizes, source_targets(sizes, weights, share, most), ["source"])
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(wanted + _EVEN)).withColumn(
        "share", F.greatest(wanted - F.col("whole"), F.lit(0.0)))

    blocks = 1 + sizes.count() // BLOCK_ROWS
    open_rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)))
    settled, level = [], 0
    while True:
        last = blocks == 1
        # One group holds a block of documents, later the open documents of a source in FAN_IN blocks.
        keys = ["block"] if level == 0 else ["source", "block"]
        done = materialize(open_rows.groupBy(*keys).applyInPandas(_settle_block(seed, level, last), open_rows.schema), "mix")
        settled.append(done.where("share in (0, 1)"))
        if last:
            break
        blocks = -(-blocks // FAN_IN)
        open_rows = done.where("share not in (0, 1)").withColumn("block", F.floor(F.col("block") / FAN_IN))
        level += 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("whole") + F.col("share")).cast("int").alias("copies"))


def take_copies(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **mix) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with all its columns."""
    copies = mix_sources(docs, id_col=id_col, source_col=source_col, **mix).where("copies > 0")
    copies = copies.select("doc_id", "source", F.col("copies").alias("__copies"))
    taken = null_safe_join(docs, copies, [id_col, source_col], right_keys=["doc_id", "source"])
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).drop("__copies", "__copy")
