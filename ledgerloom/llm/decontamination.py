"""Find and remove benchmark items that training documents repeat.

The items' words go into a suffix automaton, which every document is read through once, word by word.
Ten words in a row that also stand in an item are a match, and so is a whole item that is shorter.
Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased.

Items are broadcast in blocks of a bounded number of words, so a large benchmark takes more passes,
not more memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.suffix_automaton import SuffixAutomaton
from ledgerloom.plans.workspace import materialize

WINDOW = 10
BLOCK_WORDS = 200_000
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Letters in lower case, digits as they are, a space for all else in ASCII.
_FOLD = bytes(b if chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))


def item_words(text: str | None) -> list[bytes]:
    return text.encode().translate(_FOLD).split() if text else []


def _joined(spans: list[tuple[int, int]]) -> list[int]:
    """Spans in order as start, end, start, end, ... with those that overlap or touch joined."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _search(shared) -> Callable[..., Column]:
    """Adds one automaton's matches to the ``hits`` and ``items`` found so far."""
    @F.pandas_udf("n_words long, hits array<int>, items array<string>")
    def search(texts: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, before, named in zip(texts, hits, items):
            words = item_words(text)
            spans: list[tuple[int, int]] = []
            names = set(named)
            for start, end, found in shared.value.occurrences(words):
                # Matches come by their ends; a run of them that overlap is kept as one.
                if spans and spans[-1][0] <= start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
                names |= found
            rows.append((len(words), _joined([*spans, *zip(before[::2], before[1::2])]), sorted(names - {None})))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return search


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in blocks of about ``block_words`` words, each fetched by itself; at least one block."""
    total = items.agg(F.sum(F.regexp_count("text", F.lit(_WORD)))).first()[0] or 0
    n = max(1, -(-total // block_words))
    for block in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block)
        yield [(r.item_id, item_words(r.text)) for r in part.collect()]


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                        text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``text``, ``n_words``, ``hits`` and ``items`` of every document.

    ``hits`` lists where matches begin and end, in words and in turn, those that overlap or touch as one.
    ``items`` are the ``item_id`` values, as text, of the items matched. Null and empty texts have no
    words. Rows of ``items`` that share an id are one item, and those without an id match but are not
    listed. Repeated documents are searched each, and other columns of either table are left out.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    named = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    for number, block in enumerate(_blocks(named, block_words)):
        if number:
            # Python workers then hold one automaton at a time.
            found = materialize(found, "benchmark-matches")
        search = _search(docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block, window)))
        found = found.select("doc_id", "text", search("text", "hits", "items").alias("found")).select("doc_id", "text", "found.*")
    return found


def count_hits(hits: Column) -> Column:
    """How many words a ``hits`` array covers."""
    return F.aggregate(F.transform(hits, lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("long"),
                       lambda total, at: total + at)


def remove_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.5,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of the documents without their matches.

    A document is left out if more than ``max_share`` of its words match. Of the others each match is
    cut from its first word to its last. Texts without a match, null ones too, stay as they are.
    """
    word = re.compile(_WORD)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        def left(text, spans):
            if text is None or not len(spans):
                return text
            places = [m.span() for m in word.finditer(text)]
            at, parts = 0, []
            for start, end in zip(spans[::2], spans[1::2]):
                parts.append(text[at:places[start][0]])
                at = places[end - 1][1]
            return "".join([*parts, text[at:]])

        return pd.Series([left(t, h) for t, h in zip(texts, hits)], dtype=object)

    found = find_benchmark_text(docs, items, window, id_col, text_col)
    kept = found.where(count_hits(F.col("hits")) <= max_share * F.col("n_words"))
    return kept.select("doc_id", cut("text", "hits").alias("text"))
