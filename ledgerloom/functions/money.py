"""Money rules: US-style currency text to exact cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import is_decimal_text, trim_space
from ledgerloom.schema import MONEY_TYPE


def money_text(c: Column) -> Column:
    """The numeric part of a money cell: every ``$`` and ``,`` deleted, white space trimmed."""
    bare = F.replace(F.replace(c, F.lit("$"), F.lit("")), F.lit(","), F.lit(""))
    return trim_space(bare)


def is_money(c: Column) -> Column:
    """True when the cell parses as money, false when present but unparseable, null when null."""
    return is_decimal_text(money_text(c), exponent=True)


# A number whose digits are all zero: zero whatever its exponent (the decimal cast would
# reject zero with a very large exponent).
ZERO_PATTERN = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?\d+)?$"
# How nearly all amounts are written. These need no other check before the cast.
PLAIN_PATTERN = r"^-?\d+(\.\d*)?\z"


def money_from_text(s: Column, dtype=MONEY_TYPE) -> Column:
    """Money from text already stripped by ``money_text``; null when it is not a number."""
    return (
        F.when(s.rlike(PLAIN_PATTERN), s.try_cast(dtype))
        .when(s.rlike(ZERO_PATTERN), F.lit(0).cast(dtype))
        .when(is_decimal_text(s, exponent=True), s.try_cast(dtype))
    )


def parse_money(c: Column, dtype=MONEY_TYPE) -> Column:
    """Parse a money cell to a decimal, rounded half-up to cents; null when it does not parse.

    ``$1,234.50`` -> 1234.50, ``$-5`` and ``-$5`` -> -5, ``1e3`` -> 1000;
    ``(5.00)``, ``$``, ``nan``, ``inf`` and ``12d`` -> null.
    """
    return money_from_text(money_text(c), dtype)


def clean_money(c: Column, default: float = 0) -> Column:
    """Parsed money, with missing or unparseable values replaced by ``default``."""
    return F.coalesce(parse_money(c), F.lit(default).cast(MONEY_TYPE))
