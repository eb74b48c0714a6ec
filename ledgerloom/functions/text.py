"""Text rules: null tokens, filling missing text and the canonical spelling used by reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schema import NULL_TOKENS, UNKNOWN


def null_tokens_to_null(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the whole cell equals one of ``tokens`` (exact, case-sensitive), else the cell."""
    return F.when(~c.isin(list(tokens)), c)


def fill_text(c: Column, value: str = UNKNOWN) -> Column:
    """Replace a null with ``value``; other text is kept exactly (no trimming)."""
    return F.coalesce(c, F.lit(value))


def canonical_text(c: Column) -> Column:
    """Spelling used to merge variants: leading and trailing spaces (U+0020) removed, upper case.

    Inner spaces, no-break spaces and accents stay; null stays null.
    """
    return F.upper(F.trim(c))
