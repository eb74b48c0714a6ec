"""Remove paragraphs that an earlier document, or an earlier place in the same one, already holds.

Lines are cut after their sentences, so that a passage is also found in the middle of a longer line. A
paragraph is made of whole sentences: from every one on, as many as it takes to reach ``MIN_WORDS`` words.
So every sentence is compared, a short one together with its neighbours, and a short one that recurs between
different neighbours stays. The last sentences of a text form a paragraph with those before them, and a
shorter text is one paragraph. A line without sentence ends counts as one sentence.

Paragraphs are compared by a 128-bit digest of their words with A-Z lower-cased, so spacing, line ends and
ASCII case don't matter. Of all places with one digest the first by document id and start stays.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import folded_words
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.plans.workspace import materialize

MIN_WORDS = 20
# Places of one frequent paragraph are dealt to up to this many tasks.
_SHARDS = 32
# White space after a sentence, where the line goes on.
_SENTENCE_GAP = re.compile(r"""(?<=[.!?])["')\]»”’]*([ \t\v\f\r]+)(?=[^ \t\v\f\r])""")


def sentences(text: str) -> list[tuple[int, int, list[bytes]]]:
    """Start, end and words of every sentence that has words; none goes beyond its line."""
    found, start = [], 0
    for line in text.split("\n"):
        at = 0
        for end, after in [*(gap.span(1) for gap in _SENTENCE_GAP.finditer(line)), (len(line), 0)]:
            if words := folded_words(line[at:end]):
                found.append((start + at, start + end, words))
            at = after
        start += len(line) + 1
    return found


def paragraphs(text: str | None, min_words: int) -> list[tuple[int, int, list[bytes]]]:
    """Start, end (code points, without the white space after it) and words of every paragraph."""
    parts = sentences(text or "")
    spans, after, n_words = [], 0, 0
    for first, (_, _, words) in enumerate(parts):
        while n_words < min_words and after < len(parts):
            n_words += len(parts[after][2])
            after += 1
        if n_words < min_words:
            break
        spans.append((first, after))
        n_words -= len(words)
    if parts and (not spans or spans[-1][1] < len(parts)):
        spans.append((spans[-1][0] if spans else 0, len(parts)))
    return [(parts[a][0], parts[b - 1][1], [w for _, _, words in parts[a:b] for w in words]) for a, b in spans]


def _digests(min_words: int):
    def digest(frames):
        for frame in frames:
            rows = [(doc_id, start, end, len(words), xxhash.xxh3_128_digest(b" ".join(words)))
                    for doc_id, text in zip(frame.doc_id, frame.text) for start, end, words in paragraphs(text, min_words)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "n_words", "digest"])

    return digest


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per place of every paragraph that has several: ``doc_id``, ``start`` and ``end`` in code points
    of the original text, ``n_words``, ``kept`` (true for the place that stays), and where that one is,
    ``kept_doc_id`` and ``kept_start``. Paragraphs overlap, so places of one document can too.

    Null and empty texts have no paragraphs, rows with a null id are passed over, and rows that repeat an
    id and text are one document.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"),
                                                         F.col(text_col).alias("text"))
    places = materialize(texts.mapInPandas(
        _digests(min_words), "doc_id long, start long, end long, n_words long, digest binary"), "paragraphs")
    places = places.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(_SHARDS)).cast("int"))
    first = places.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last"),
        F.bit_or(F.expr("shiftleft(1, shard)")).alias("shards")).where("first < last")
    dealt = first.select("digest", "first", F.explode(F.expr(
        f"filter(sequence(0, {_SHARDS - 1}), i -> shards & shiftleft(1, i) != 0)")).alias("shard"))
    return places.join(dealt, ["digest", "shard"]).select(
        "doc_id", "start", "end", "n_words", (F.struct("doc_id", "start") == F.col("first")).alias("kept"),
        F.col("first.doc_id").alias("kept_doc_id"), F.col("first.start").alias("kept_start"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """All documents with their repeated paragraphs cut out of the text, but for the first place of each.

    The column ``removed`` tells where the cut sentences lay in the original text, null where none did; a column
    of that name is replaced. Null texts stay null, and no document is dropped.
    """
    gone = repeated_lines(docs, min_words, id_col, text_col).where("NOT kept").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def left(text, removed):
            if text is None or removed is None:
                return text
            at, parts = 0, []
            for span in removed:
                parts.append(text[at:span["start"]])
                at = max(at, span["end"] + 1)
            return "".join([*parts, text[at:]])

        return pd.Series([left(t, r) for t, r in zip(texts, spans)], dtype=object)

    others = docs.drop("removed")
    return null_safe_join(others, gone, [id_col], "left", right_keys=["doc_id"]).withColumn(
        text_col, cut(F.col(text_col), F.col("removed")))
