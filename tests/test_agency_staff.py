"""Hand-written expectations for reports on people and yearly rates, and for merged members."""

from decimal import Decimal

import pytest

from ledgerloom.operators import reports as R


@pytest.fixture(scope="module")
def agencies(spark):
    return spark.createDataFrame([(1, "Parks "), (2, "PARKS"), (3, "Fire"), (4, None)], "agency_id long, agency_name string")


@pytest.fixture(scope="module")
def years(spark):
    return spark.createDataFrame([(1, 2018), (2, 2019), (3, 2021), (4, None)], "time_id long, fiscal_year int")


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(10, 1, 1), (11, 1, 1), (10, 2, 2), (10, 1, 2), (12, 2, 2), (12, 3, 2), (None, 3, 1), (13, 4, 3),
            (14, 9, 1), (15, None, 1), (16, 3, 4)]
    return spark.createDataFrame(rows, "employee_id long, agency_id long, time_id long")


def test_headcount_counts_a_person_once_under_two_spellings(fact, agencies, years):
    got = {tuple(r) for r in R.agency_headcount_by_year(fact, agencies, years).collect()}
    assert got == {(2018, "PARKS", 2), (2018, "FIRE", 0), (2019, "PARKS", 2), (2019, "FIRE", 1),
                   (2021, None, 1), (None, "FIRE", 1)}


def test_turnover_compares_only_adjacent_years(fact, agencies, years):
    got = {tuple(r) for r in R.agency_staff_turnover(fact, agencies, years).collect()}
    assert got == {(2019, "PARKS", 1, 1, 1), (2019, "FIRE", 1, 0, 0)}


def test_rates_are_brought_to_a_full_year(spark):
    titles = spark.createDataFrame([(1, "aide"), (2, "AIDE "), (3, "chief")], "title_id long, title_description string")
    rows = [(1, Decimal("10.00"), "per Hour"), (2, Decimal("100.00"), " PER DAY"), (2, Decimal("31000.00"), "per Annum"),
            (2, Decimal("5.00"), None), (3, Decimal("1.00"), "weekly"), (None, Decimal("1.00"), "per Day")]
    fact = spark.createDataFrame(rows, "title_id long, base_salary decimal(18,2), pay_basis string")
    got = {r[0]: (r[1], r[2]) for r in R.annualized_salary_by_title(fact, titles).collect()}
    assert got == {"AIDE": (3, (20800 + 26000 + 31000) / 3), "CHIEF": (0, None)}
