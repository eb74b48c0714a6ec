"""Date rules: start dates written month-first or ISO, with an accepted range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings: (shape the whole text must have, Spark datetime pattern).
DATE_FORMATS = [
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
]
# Dates outside this range are treated as unparseable.
EARLIEST_DATE = dt.date(1677, 9, 22)
LATEST_DATE = dt.date(2262, 4, 11)


def parse_date(
    c: Column,
    formats=DATE_FORMATS,
    earliest: dt.date = EARLIEST_DATE,
    latest: dt.date = LATEST_DATE,
) -> Column:
    """Parse a date cell; impossible, out-of-range or differently shaped text gives null.

    ``07/04/2010``, ``7/4/2010`` and ``2010-07-04`` -> 2010-07-04;
    ``02/30/2015``, ``13/45/2010`` and ``12/31/9999`` -> null.
    """
    return date_in_range(date_candidates(c, formats), earliest, latest)


def date_candidates(c: Column, formats=DATE_FORMATS) -> Column:
    """The date the text spells in the first matching format, before the range check."""
    parsed = None
    for shape, pattern in formats:
        candidate = F.when(c.rlike(shape), F.try_to_date(c, pattern))
        parsed = candidate if parsed is None else F.coalesce(parsed, candidate)
    return parsed


def date_in_range(d: Column, earliest: dt.date = EARLIEST_DATE, latest: dt.date = LATEST_DATE) -> Column:
    """``d`` when it lies in the accepted range, else null."""
    return F.when(d.between(F.lit(earliest), F.lit(latest)), d)
