"""Drop poor texts by rules over simple statistics, some fixed and some learned from labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.decision_list import Rule, first_match, learn_rules
from ledgerloom.llm.text import words_of

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Labelled texts that the rules are learned from: those whose ids come first in hash order.
TRAINING_ROWS = 40_000
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_distinct_words",
           "n_symbol_words", "n_lines"]
_WINDOW = 3


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(_WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = np.zeros(len(words), dtype=bool)
    repeated = np.array([counts[w] > 1 for w in windows])
    for i in range(_WINDOW):
        inside[i:len(windows) + i] |= repeated
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    if not words:
        return (0,) * len(_COUNTS)
    joined = b"".join(words)
    lines = [line for line in text.split("\n") if words_of(line)]
    return (
        len(words), len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), _repeated_words(words),
        sum(map(bytes.isupper, words)), len(set(words)),
        sum(1 for w in words if w[-1] in b"#*$%&|<>!"), len(lines),
    )


def with_statistics(docs: DataFrame, keep: Column, text_col: str = "text") -> DataFrame:
    """The column ``keep`` of each document, the counts of its whole text and the shares that rules use."""
    @F.pandas_udf(", ".join(f"{c} long" for c in _COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=_COUNTS)

    # Declared so that a filter on the counts is not moved below them, which would count every text twice.
    counted = docs.select(keep, count.asNondeterministic()(F.col(text_col)).alias("counts"))
    return _shares(counted.select(counted.columns[0], "counts.*"))


def _shares(stats: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return stats.withColumns({
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / words,
        "marked_share": F.col("n_symbol_words") / words,
        "upper_share": F.col("n_upper_words") / words,
        "distinct_share": F.col("n_distinct_words") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })


FEATURES = ["words", "word_length", "symbol_share", "marked_share", "upper_share", "distinct_share", "repeated_share",
            "repeated_lines"]


def fixed_failure() -> Column:
    """Fewer than 50 words, or more than half of the words inside repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules for poor texts, learned where the fixed ones pass and ``labels.quality`` is known.

    Learns from the ``rows`` labelled documents whose ids come first in hash order. Labels other than
    0 and 1 and null ids are passed over. Without labels there are no rules.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = docs.select(F.col(id_col).alias("doc_id")).distinct().join(known, "doc_id").orderBy(*order).limit(rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # At most ``rows`` pairs of an id and a label are broadcast, so texts stay where they are read.
    texts = texts.join(F.broadcast(chosen), "doc_id")
    stats = with_statistics(texts, F.struct("doc_id", "quality").alias("labelled")).where(~fixed_failure())
    sample = stats.select("labelled.*", *FEATURES).orderBy(*order).limit(rows).toPandas()
    return learn_rules({f: sample[f].to_numpy() for f in FEATURES}, sample.quality.to_numpy() == 0)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` (the fixed rules), ``rule`` (the
    number of the learned rule it meets, or 0) and ``kept``.

    Null and empty texts have no words and fail. Repeated rows are judged each. Other columns are
    left out.
    """
    rules = fit_rules(docs, labels, id_col, text_col)
    judged = with_statistics(docs, F.col(id_col).alias("doc_id"), text_col).select(
        "doc_id", *_COUNTS, fixed_failure().alias("base_failed"), first_match(rules).alias("rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def drop_poor(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns. Each row is judged where it is read."""
    rules = fit_rules(docs, labels, id_col, text_col)
    judged = with_statistics(docs, F.struct("*").alias("document"), text_col)
    return judged.where(~fixed_failure() & (first_match(rules) == 0)).select("document.*")
