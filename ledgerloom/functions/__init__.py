"""Column -> Column rules for cleaning and labelling payroll values.

All functions build native Spark expressions, so they run inside whole-stage code generation
and never leave the JVM.
"""

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.labels import format_currency, format_millions
from ledgerloom.functions.money import is_money, money_text, parse_money, clean_money
from ledgerloom.functions.numbers import (
    is_decimal_text,
    is_integer_text,
    parse_fiscal_year,
    parse_hours,
    trim_space,
)
from ledgerloom.functions.text import canonical_text, null_tokens_to_null, fill_text

__all__ = [
    "canonical_text",
    "clean_money",
    "fill_text",
    "format_currency",
    "format_millions",
    "is_decimal_text",
    "is_integer_text",
    "is_money",
    "money_text",
    "null_tokens_to_null",
    "parse_date",
    "parse_fiscal_year",
    "parse_hours",
    "parse_money",
    "trim_space",
]
