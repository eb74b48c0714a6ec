"""What the corpus operators share: how a text is cut into words and how letters are folded."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import table_path

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; ``bytes.split`` cuts at exactly the six characters above."""
    return text.encode().split() if text else []


def folded_words(text: str | None) -> list[bytes]:
    """Like ``words_of``, with A-Z lower-cased and all other characters kept."""
    return text.encode().lower().split() if text else []


def count_words(text: Column) -> Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fold_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null becomes empty.

    ``lower`` is much faster than ``translate`` but also folds accented letters, so it serves
    only texts whose byte and character counts agree, which hold ASCII alone.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
