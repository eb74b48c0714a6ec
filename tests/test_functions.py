"""Scalar cleaning and labelling rules, checked value by value."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import (
    canonical_text,
    format_currency,
    format_millions,
    is_money,
    null_tokens_to_null,
    parse_date,
    parse_fiscal_year,
    parse_hours,
    parse_money,
)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_money(spark):
    cases = {
        "$1,234.50": Decimal("1234.50"),
        "$-5": Decimal("-5.00"),
        "-$5": Decimal("-5.00"),
        "1e3": Decimal("1000.00"),
        " $80,000.00 ": Decimal("80000.00"),
        "4.064000e+01": Decimal("40.64"),
        "0.005": Decimal("0.01"),
        "(5.00)": None,
        "$": None,
        "nan": None,
        "inf": None,
        "12d": None,
        "USD 400": None,
        "1,2,3.4.5": None,
        None: None,
    }
    got = _apply(spark, parse_money, list(cases))
    assert got == list(cases.values())


def test_is_money_three_states(spark):
    assert _apply(spark, is_money, ["$1.00", "pending", None]) == [True, False, None]


def test_parse_date(spark):
    cases = {
        "07/04/2010": dt.date(2010, 7, 4),
        "7/4/2010": dt.date(2010, 7, 4),
        "2010-07-04": dt.date(2010, 7, 4),
        "02/30/2015": None,
        "13/45/2010": None,
        "12/31/9999": None,
        "1/1/1899": dt.date(1899, 1, 1),
        "2013-13-01": None,
        " 7/4/2010": None,
        "2010-7-4": None,
        "unknown": None,
        None: None,
    }
    assert _apply(spark, parse_date, list(cases)) == list(cases.values())


def test_parse_hours_and_year(spark):
    assert _apply(spark, parse_hours, ["2080.00", "2080", " 35 ", "n/a", "approx 40", "-", "-2", None, "-0"]) == [
        2080.0, 2080.0, 35.0, 0.0, 0.0, 0.0, -2.0, 0.0, 0.0
    ]
    assert _apply(spark, parse_fiscal_year, ["2019", " 2019", "2019.0", "FY2019", None, "2019.5"]) == [
        2019, 2019, 2019, None, None, None
    ]


def test_null_tokens_are_exact(spark):
    got = _apply(spark, null_tokens_to_null, ["NULL", " NULL", "Null", "", "n/a", "#N/A N/A", "x"])
    assert got == [None, " NULL", "Null", None, None, None, "x"]


def test_canonical_text_trims_spaces_only(spark):
    got = _apply(spark, canonical_text, [" police ", "Bronx ", "a  b", None])
    assert got == ["POLICE", "BRONX ", "A  B", None]


@pytest.mark.parametrize(
    "value,label",
    [(0, "$0"), (999.6, "$1000"), (2500, "$2K"), (999_999, "$1000K"), (1e6, "$1.0M"), (22.9e9, "$22.9B"),
     (-5e6, "$-5000000"), (None, None)],
)
def test_format_currency(spark, value, label):
    value = None if value is None else float(value)
    assert _apply(spark, format_currency, [value], "double") == [label]


def test_format_millions(spark):
    got = _apply(spark, format_millions, [-5.0, 0.0, 400_000.0, 1.2e9, 2_500_000.0], "double")
    assert got == ["$0M", "$0M", "$0M", "$1200M", "$2M"]


def _python_money(text):
    """Independent statement of the money rule, for comparison."""
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if text is None:
        return None
    s = text.replace("$", "").replace(",", "").strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s):
        return None
    try:
        value = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e16") else None


def _python_date(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text)
    parts = (int(m.group(3)), int(m.group(1)), int(m.group(2))) if m else None
    if parts is None:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", text)
        parts = (int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None
    if parts is None:
        return None
    try:
        d = dt.date(*parts)
    except ValueError:
        return None
    return d if dt.date(1677, 9, 22) <= d <= dt.date(2262, 4, 11) else None


def test_money_and_dates_match_a_brute_force_rule(spark):
    import random

    rng = random.Random(20240)
    alphabet = "0123456789$,.-+eE xa\t"
    money = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    money += [f"${rng.randint(-10**6, 10**6) / 1000:,.3f}" for _ in range(500)]
    dates = [f"{rng.randint(0, 13)}/{rng.randint(0, 32)}/{rng.choice([1600, 1677, 1999, 2000, 2262, 2263, 9999])}"
             for _ in range(1500)]
    dates += [f"{rng.randint(1600, 2300)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}" for _ in range(1500)]
    df = spark.createDataFrame([(i, m, d) for i, (m, d) in enumerate(zip(money, dates + [None] * len(money)))],
                               "i int, m string, d string")
    got = df.orderBy("i").select(parse_money(F.col("m")), parse_date(F.col("d"))).collect()
    for (gm, gd), m, d in zip(got, money, dates + [None] * len(money)):
        assert gm == _python_money(m), m
        assert gd == _python_date(d), d
