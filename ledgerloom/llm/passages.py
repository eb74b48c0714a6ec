"""Long passages that several documents share, found by comparing whole windows of words.

Of every ``WINDOW`` neighbouring word positions the one whose next ``GRAM`` words have the smallest
hash is retained. Equal passages retain equal positions, whatever surrounds them, and a passage of
``MIN_WORDS`` words always holds one. Windows of ``MIN_WORDS`` words whose retained run occurs in one
document only can't be shared and are dropped; the others are compared by hashes of the run and of
all their words. Every shared passage is a chain of such windows, so none is missed or cut short.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import WORD_PATTERN, words_of
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.plans.workspace import materialize

MIN_WORDS = 50
GRAM = 12
WINDOW = MIN_WORDS - GRAM + 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Runs at these places in a window cover all its words.
_COVER = [*range(0, MIN_WORDS - GRAM, GRAM), MIN_WORDS - GRAM]


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(31)) * _BASE


def _combined(parts: list[np.ndarray]) -> np.ndarray:
    total = np.zeros_like(parts[0])
    for part in parts:
        total = total * _BASE + part
    return _mixed(total)


def windows_of(words: list[bytes], hashes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the ``MIN_WORDS`` words from each position on: where their retained run begins, the hash
    of that run and the hash of all the words."""
    if len(words) < MIN_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = _combined([word[i:len(word) - GRAM + 1 + i] for i in range(GRAM)])
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    at = np.arange(len(windows)) + windows.argmin(axis=1)
    whole = _combined([runs[i:len(windows) + i] for i in _COVER])
    return at, runs[at].view(np.int64), whole.view(np.int64)


def retained(words: list[bytes], hashes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the retained word runs, at every place where a run is retained."""
    at, runs, _ = windows_of(words, hashes)
    at, first = np.unique(at, return_index=True)
    return at, runs[first]


def _retain(frames):
    hashes = _Hashes()
    for frame in frames:
        parts = [(doc_id, *retained(words_of(text), hashes)) for doc_id, text in zip(frame.doc_id, frame.text)]
        yield pd.DataFrame({
            "gram": np.concatenate([g for _, _, g in parts]), "at": np.concatenate([a for _, a, _ in parts]),
            "doc_id": np.repeat([d for d, _, _ in parts], [len(a) for _, a, _ in parts]),
        })


def _windows(frames):
    """The windows whose retained run is at one of the given ``places``."""
    hashes = _Hashes()
    for frame in frames:
        for doc_id, text, places in zip(frame.doc_id, frame.text, frame.places):
            at, runs, whole = windows_of(words_of(text), hashes)
            start = np.flatnonzero(np.isin(at, places))
            yield pd.DataFrame({"run": runs[start], "whole": whole[start], "doc_id": doc_id, "start": start})


def _shared_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``start`` of every window that several documents hold; ``a`` and ``b`` are the smallest
    and largest id among them."""
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"),
                                                         F.col(text_col).alias("text"))
    places = materialize(texts.mapInPandas(_retain, "gram long, at int, doc_id long"), "retained-positions")
    common = places.groupBy("gram").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    wanted = places.join(common.select("gram"), "gram").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    windows = materialize(texts.join(wanted, "doc_id").mapInPandas(
        _windows, "run long, whole long, doc_id long, start int"), "windows")
    holders = windows.groupBy("run", "whole").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    return windows.join(holders, ["run", "whole"]).select("doc_id", "start", "a", "b")


def _joined(windows: DataFrame) -> DataFrame:
    """Passages made of windows that overlap or touch, with the smallest ``other_id`` of each."""
    by_start = Window.partitionBy("doc_id").orderBy("start")
    apart = F.when(F.col("start") - F.lag("start").over(by_start) <= MIN_WORDS, 0).otherwise(1)
    return (
        windows.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(by_start))
        .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), (F.max("start") + MIN_WORDS).alias("end"),
                                          F.min("other_id").alias("other_id"))
    )


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of at least ``MIN_WORDS`` words that other documents hold too: ``doc_id``, ``start``
    and ``end`` in words, ``n_words``, and ``other_id``, a document that shares the passage or part of it.

    Overlapping matches are joined. Null and short texts have no passages, rows with a null id are passed over, and rows that
    repeat an id are one document.
    """
    other = F.when(F.col("doc_id") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("other_id")
    return _joined(_shared_windows(docs, id_col, text_col).select("doc_id", "start", other)).select(
        "doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "other_id")


def cut_words(text: str | None, removed) -> str | None:
    """The text without the words in these spans; the space around them stays."""
    if text is None or removed is None:
        return text
    words = [word.span() for word in re.finditer(WORD_PATTERN, text)]
    at, parts = 0, []
    for span in removed:
        parts.append(text[at:words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return "".join([*parts, text[at:]])


def drop_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents, without the passages that a document with a smaller id holds too.

    Every word that is cut still stands in a document with a smaller id. The column ``removed`` has the
    ``start`` and ``end`` of the cut passages, in words of the original text, and is null where none was cut;
    a column of that name is replaced. No document is dropped. Null texts stay null, and texts whose id is
    null or repeated stay whole.
    """
    later = _joined(_shared_windows(docs, id_col, text_col).where("doc_id > a").select(
        "doc_id", "start", F.col("a").alias("other_id")))
    single = docs.groupBy(F.col(id_col).cast("long").alias("doc_id")).count().where("count = 1").select("doc_id")
    gone = later.join(single, "doc_id").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(text, removed) for text, removed in zip(texts, spans)], dtype=object)

    return null_safe_join(docs.drop("removed"), gone, [id_col], "left", right_keys=["doc_id"]).withColumn(
        text_col, cut(F.col(text_col), F.col("removed")))
