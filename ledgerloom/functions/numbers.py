"""Number rules shared by money, hours and year parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)"
# The same with an optional exponent.
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"([eE][+-]?\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"


# White space trimmed from numbers: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feeds)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_decimal_text(c: Column, exponent: bool = True) -> Column:
    """True when ``c`` is a plain decimal number (optionally with exponent); null for null."""
    pattern = SCIENTIFIC_PATTERN if exponent else DECIMAL_PATTERN
    return c.rlike(f"^{pattern}$")


def is_integer_text(c: Column) -> Column:
    """True when ``c`` is an optionally signed run of digits."""
    return c.rlike(f"^{INTEGER_PATTERN}$")


def hours_from_text(s: Column, default: float = 0.0) -> Column:
    """Hours from already trimmed text: a decimal number with optional sign, else ``default``.

    Negative zero is normalised to zero so that equal hours compare equal everywhere.
    """
    value = F.when(is_decimal_text(s, exponent=False), s.try_cast("double"))
    return F.coalesce(value, F.lit(default)) + F.lit(0.0)


def parse_hours(c: Column, default: float = 0.0) -> Column:
    """Hours worked: a trimmed decimal number with optional sign, otherwise ``default``."""
    return hours_from_text(trim_space(c), default)


def year_from_text(s: Column) -> Column:
    """Fiscal year from already trimmed text: an integer, also with a trailing ``.0``; else null."""
    digits = F.regexp_extract(s, rf"^({INTEGER_PATTERN})(\.0)?$", 1)
    return F.when(s.rlike(rf"^{INTEGER_PATTERN}\z"), s.try_cast("int")).when(digits != "", digits.try_cast("int"))


def parse_fiscal_year(c: Column) -> Column:
    """Fiscal year as int: a trimmed integer, also accepted with a trailing ``.0``; else null."""
    return year_from_text(trim_space(c))
