"""Short currency labels for chart axes, bars and heat-map cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fixed(c: Column, decimals: int) -> Column:
    # format_number with a pattern rounds half-to-even and never groups digits.
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", c, F.lit(pattern))


def format_currency(c: Column) -> Column:
    """``$22.9B``, ``$1.0M``, ``$2K`` or ``$12``; the unit is picked before rounding.

    Billions and millions get one decimal, thousands and units none; negatives are never
    abbreviated, so -5e6 gives ``$-5000000``; null gives null.
    """
    v = c.cast("double")
    body = (
        F.when(v >= 1e9, F.concat(_fixed(v * 1e-9, 1), F.lit("B")))
        .when(v >= 1e6, F.concat(_fixed(v * 1e-6, 1), F.lit("M")))
        .when(v >= 1e3, F.concat(_fixed(v * 1e-3, 0), F.lit("K")))
        .otherwise(_fixed(v, 0))
    )
    return F.when(v.isNotNull(), F.concat(F.lit("$"), body))


def format_millions(c: Column) -> Column:
    """Whole millions such as ``$12M``; zero, negative (and null) amounts give ``$0M``."""
    v = c.cast("double")
    return F.when(v > 0, F.concat(F.lit("$"), _fixed(v / 1e6, 0), F.lit("M"))).otherwise(F.lit("$0M"))
