"""Exact duplicates, found by looking digests up in a minimal perfect hash of known ones.

``build_history`` turns digests into an index cut into shards of bounded size: the slot of a digest
holds the whole digest, the document that stays and the number of copies. ``look_up`` sends each
document's digest to its shard and compares all bytes with the slot, so there are no false hits. A
shard that many documents ask for, as when a third of them are one text, is copied to several tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import minimal_hash
from ledgerloom.llm.text import fold_ascii
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.plans.workspace import materialize

# Expected digests in a shard, and looked-up rows in a task's group.
SHARD_ROWS = 10_000
_HISTORY = "shard long, sizes array<int>, bits binary, digests binary, keep_ids array<long>, group_sizes array<long>"
_FOUND = "doc_id long, digest binary, keep_id long, group_size long"


def text_digest(text: Column) -> Column:
    """The SHA-256 digest of a text with A-Z lower-cased (null: empty)."""
    return F.unhex(F.sha2(fold_ascii(text), 256))


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``digest`` of each text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))


def _words(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u8").reshape(-1, 4)


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def build_history(rows: DataFrame, shards: int) -> DataFrame:
    """One row per non-empty shard of the distinct digests in ``rows`` (``doc_id``, ``digest``).

    Of rows with one digest, the largest ``doc_id`` stays.
    """
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = _words(b"".join(group.digest))
        levels = minimal_hash.build(keys)
        order = np.argsort(minimal_hash.slots(keys, levels))
        sizes, bits = minimal_hash.pack(levels)
        known = group.iloc[order]
        return pd.DataFrame({
            "shard": [group.shard.iloc[0]], "sizes": [sizes], "bits": [bits],
            "digests": [keys[order].tobytes()], "group_sizes": [known.group_size.tolist()],
            "keep_ids": [[None if pd.isna(x) else int(x) for x in known.keep_id]],
        })

    return groups.select("*", _shard(shards)).groupBy("shard").applyInPandas(build, _HISTORY)


def look_up(rows: DataFrame, history: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``keep_id`` and ``group_size`` of their digest's slot, both null where the
    history does not hold the digest."""
    asked = rows.select("*", _shard(shards))
    tasks = asked.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("tasks"))
    spread = asked.join(tasks, "shard").withColumn("task", F.pmod(F.hash("doc_id"), F.col("tasks"))).drop("tasks")
    copies = history.join(tasks, "shard").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")

    def find(group: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"doc_id": group.doc_id.astype("Int64"), "digest": group.digest})
        keep, size = np.full(len(group), None), np.full(len(group), None)
        if len(index) and len(group):
            shard, keys = index.iloc[0], _words(b"".join(group.digest))
            slot = minimal_hash.slots(keys, minimal_hash.unpack(shard.sizes, shard.bits))
            hit = (slot >= 0) & (_words(shard.digests)[slot] == keys).all(axis=1)
            keep[hit] = np.array(shard.keep_ids, dtype=object)[slot[hit]]
            size[hit] = np.array(shard.group_sizes, dtype=object)[slot[hit]]
        return found.assign(keep_id=pd.array(keep, "Int64"), group_size=pd.array(size, "Int64"))

    return spread.groupBy("shard", "task").cogroup(copies.groupBy("shard", "task")).applyInPandas(find, _FOUND)


def find_duplicates(docs: DataFrame, earlier: DataFrame | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of equal
    texts the largest id stays. With ``earlier`` documents, a text that they hold is a repeat of
    theirs and does not stay, and its group is theirs; only new texts are grouped among ``docs``.
    Rows that share an id and a text are one document and get the same answer; null ids stay only
    where a text has no other. An empty table gives no rows.
    """
    rows = materialize(digests(docs, id_col, text_col), "digests")
    known = rows if earlier is None else materialize(digests(earlier, id_col, text_col), "digests")
    shards = 1 + known.count() // SHARD_ROWS
    found = look_up(rows, build_history(known, shards), shards)
    if earlier is None:
        return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    found = materialize(found, "known-digests")
    new = found.where("group_size is null").select("doc_id", "digest")
    shards = 1 + new.count() // SHARD_ROWS
    fresh = look_up(new, build_history(new, shards), shards)
    return found.where("group_size is not null").withColumn("kept", F.lit(False)).unionByName(
        fresh.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def take_rows(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each row of ``chosen``: ``doc_id``, ``digest`` and ``copies``, the number
    of rows in ``docs`` with that id and digest. Ids may be null or repeated."""
    chosen = materialize(chosen.select("doc_id", "digest", F.col("copies").alias("__copies")), "chosen-rows")
    keyed = docs.withColumn("__digest", text_digest(F.col(text_col)))
    found = null_safe_join(keyed, chosen, [id_col, "__digest"], right_keys=["doc_id", "digest"])
    # Few rows have copies; only their texts are dealt out again.
    again = found.where("__copies > 1").dropDuplicates([id_col, "__digest"])
    return found.where("__copies = 1").unionByName(again).drop("__digest", "__copies")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, with all its columns."""
    kept = find_duplicates(docs, id_col=id_col, text_col=text_col).where("kept")
    return take_rows(docs, kept.groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("copies")), id_col, text_col)
