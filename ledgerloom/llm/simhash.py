"""Near duplicates by 64-bit SimHash fingerprints that differ in at most three bits.

Three bits touch at most three of the eight bytes, so linked fingerprints share at least five bytes
at the same positions. An inverted index finds them: its terms are the values of four bytes at fixed
positions, in 14 sets of positions chosen so that whichever three bytes differ, one set avoids them
all. Fingerprints under one term are then compared by counting the bytes they share at the same
positions, those with too few are passed over, and the bits of the rest are compared. Only enough
links to hold a group together are kept, so a group of n near copies gives n - 1 links a term.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.exact_dedup import take_rows, text_digest
from ledgerloom.llm.text import folded_words
from ledgerloom.plans.workspace import materialize

MAX_BITS = 3
SHINGLE_WORDS = 3
_SEED = 42
# Sets of four byte positions whose numbers cancel out by exclusive or. Any three positions lie in
# exactly one set, and the other four positions are a set too.
_BYTE_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
# The most fingerprints compared in one group. Longer lists are split by all but three half-bytes of
# the rest, which leaves 12 free bits and so never more than this.
_LIST_LIMIT = 4096


def _mask(bits: list[range]) -> int:
    """Those bits of a 64-bit word, as the signed number that Spark stores."""
    value = sum(1 << b for r in bits for b in r)
    return value - (1 << 64) if value >> 63 else value


_TERM_MASKS = [_mask([range(8 * p, 8 * p + 8) for p in s]) for s in _BYTE_SETS]
_SPLIT_MASKS = [
    [_mask([range(4 * h, 4 * h + 4) for h in kept])
     for kept in combinations([h for p in range(8) if p not in s for h in (2 * p, 2 * p + 1)], 5)]
    for s in _BYTE_SETS
]


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number: each bit is the majority among the hashes of all
    runs of ``shingle_words`` words; a shorter text is one run, one without words gives 0."""
    words = folded_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), _SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes.view(np.uint8).reshape(-1, 8), 1 + len(hashes) // 10_000):
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text", *more: Column) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the 64 bits as a signed long, of every whole text, and ``more`` columns."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_text(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fingerprint"),
                       *more)


def link_group(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the distinct fingerprints exactly as all links within ``max_bits`` would."""
    links, rest = [], prints.view(np.uint64)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            differ = rest ^ one
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differ[near]) <= max_bits
            reached += (found := rest[near]).tolist()
            links += [(int(np.uint64(one).view(np.int64)), x) for x in found.view(np.int64).tolist()]
            rest = rest[~near]
            reached = [np.uint64(x) for x in reached]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values that join them into the same groups
    as all pairs at most ``max_bits`` (up to three) bits apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds fingerprints at most three bits apart")
    value = F.col("fingerprint")
    terms = F.array(*[F.struct(F.lit(i).alias("set"), value.bitwiseAND(F.lit(m)).alias("term"))
                      for i, m in enumerate(_TERM_MASKS)])
    postings = prints.select("fingerprint", F.inline(terms))
    shared = postings.groupBy("set", "term").count().where("count > 1")
    splits = F.element_at(F.array(*[F.array(*[F.lit(m) for m in own]) for own in _SPLIT_MASKS]), F.col("set") + 1)
    cells = F.when(F.col("count") > _LIST_LIMIT, F.transform(splits, lambda m: value.bitwiseAND(m))).otherwise(
        F.array(F.lit(0).cast("long")))
    lists = (
        postings.join(shared, ["set", "term"]).select("set", "term", "fingerprint", F.posexplode(cells))
        .groupBy("set", "term", "pos", "col").agg(F.collect_list("fingerprint").alias("list")).where("size(list) > 1")
    )

    def link(frames):
        for frame in frames:
            yield pd.DataFrame([x for own in frame["list"] for x in link_group(np.array(own), max_bits)],
                               columns=["a", "b"], dtype="int64")

    return lists.select("list").mapInPandas(link, "a long, b long").distinct()


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    """Add ``root``, one fingerprint for each group, and ``component_id``, the group's smallest id."""
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest id that can be
    reached over links between fingerprints at most ``max_bits`` bits apart, one row per input row.

    Texts without words, null ones too, have fingerprint 0 and link like any other. Rows that repeat
    an id are linked as any rows with one text are. An empty table gives no rows.
    """
    rows = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    return _grouped(rows, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every group of near duplicates, with all its columns: one with the smallest id."""
    digest = text_digest(F.col(text_col)).alias("digest")
    rows = materialize(fingerprints(docs, shingle_words, id_col, text_col, digest), "fingerprints")
    first = _grouped(rows, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    texts = first.groupBy("root", "doc_id", "digest").agg(F.count(F.lit(1)).alias("copies"))
    chosen = texts.groupBy("root").agg(F.min(F.struct("digest", "doc_id", "copies")).alias("one"))
    return take_rows(docs, chosen.select("one.*"), id_col, text_col)
