"""The payroll reports: trends, top-k, averages and the district-by-year matrix.

Agency, title, district and pay-basis spellings are merged with ``canonical_text`` at report
time; dimensions keep raw spellings. Money totals are exact decimal sums returned as double.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.labels import format_currency, format_millions
from ledgerloom.functions.text import canonical_text
from ledgerloom.operators.aggregation import pivot_matrix, star_aggregate, top_k, top_k_per_group
from ledgerloom.schema import AGENCY, LOCATION, TIME, TITLE


def payroll_amount():
    """Regular gross plus overtime plus other pay of a fact row (exact decimal)."""
    return F.col("regular_gross_paid") + F.col("total_ot_paid") + F.col("total_other_pay")


def _double(name: str, alias: str | None = None):
    return F.col(name).cast("double").alias(alias or name)


def yearly_payroll_trend(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """(fiscal_year, yearly_payroll): regular gross + overtime + other pay per year, ascending."""
    agg = star_aggregate(fact, [(TIME, dim_time)], {"fiscal_year": F.col("fiscal_year")},
                         sums={"yearly_payroll": payroll_amount()})
    return agg.select("fiscal_year", _double("yearly_payroll")).orderBy(F.col("fiscal_year").asc_nulls_last())


def agency_totals(fact: DataFrame, dim_agency: DataFrame, measure, name: str) -> DataFrame:
    agg = star_aggregate(fact, [(AGENCY, dim_agency)], {"cleaned_agency": canonical_text(F.col("agency_name"))},
                         sums={name: measure})
    return agg.select("cleaned_agency", _double(name))


def top_agencies(fact: DataFrame, dim_agency: DataFrame, k: int = 10) -> DataFrame:
    """(cleaned_agency, total_salary): the k largest regular gross totals per merged agency."""
    return top_k(agency_totals(fact, dim_agency, F.col("regular_gross_paid"), "total_salary"),
                 "total_salary", "cleaned_agency", k)


def top_overtime_agencies(fact: DataFrame, dim_agency: DataFrame, k: int = 10) -> DataFrame:
    """(cleaned_agency, overtime_cost): the k largest overtime pay totals per merged agency."""
    return top_k(agency_totals(fact, dim_agency, F.col("total_ot_paid"), "overtime_cost"),
                 "overtime_cost", "cleaned_agency", k)


def payroll_by_borough(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """(cleaned_borough, total_salary) for every merged district, largest first."""
    agg = star_aggregate(fact, [(LOCATION, dim_location)], {"cleaned_borough": canonical_text(F.col("borough"))},
                         sums={"total_salary": F.col("regular_gross_paid")})
    return agg.select("cleaned_borough", _double("total_salary")).orderBy(
        F.col("total_salary").desc(), F.col("cleaned_borough").asc_nulls_last()
    )


def top_titles(fact: DataFrame, dim_title: DataFrame, k: int = 10) -> DataFrame:
    """(cleaned_title, avg_salary): the k highest mean base salaries per merged title."""
    agg = star_aggregate(fact, [(TITLE, dim_title)], {"cleaned_title": canonical_text(F.col("title_description"))},
                         sums={"_sum": F.col("base_salary")}, counts={"_n": F.col("base_salary").isNotNull()})
    avg = agg.select("cleaned_title", (F.col("_sum").cast("double") / F.col("_n")).alias("avg_salary"))
    return top_k(avg, "avg_salary", "cleaned_title", k)


def salary_by_pay_basis(fact: DataFrame) -> DataFrame:
    """(cleaned_basis, average_salary) per merged pay basis, null basis its own group, largest first."""
    agg = fact.groupBy(canonical_text(F.col("pay_basis")).alias("cleaned_basis")).agg(
        (F.sum("base_salary").cast("double") / F.count("base_salary")).alias("average_salary")
    )
    return agg.orderBy(F.col("average_salary").desc_nulls_last(), F.col("cleaned_basis").asc_nulls_last())


def borough_year_totals(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """(fiscal_year, cleaned_borough, total_salary): regular gross per year and merged district."""
    agg = star_aggregate(
        fact,
        [(TIME, dim_time), (LOCATION, dim_location)],
        {"fiscal_year": F.col("fiscal_year"), "cleaned_borough": canonical_text(F.col("borough"))},
        sums={"total_salary": F.col("regular_gross_paid")},
    )
    return agg.select("fiscal_year", "cleaned_borough", _double("total_salary"))


def matrix_years(totals: DataFrame) -> list[int]:
    """The fiscal years present in a (small, aggregated) totals table, ascending."""
    rows = totals.where(F.col("fiscal_year").isNotNull()).select("fiscal_year").distinct().collect()
    return sorted(r[0] for r in rows)


def borough_year_matrix(totals: DataFrame, years: list[int] | None = None) -> DataFrame:
    """District-by-year matrix of ``borough_year_totals``: zero-filled, one column per year."""
    totals = totals.where(F.col("fiscal_year").isNotNull())
    years = matrix_years(totals) if years is None else years
    return pivot_matrix(totals, "cleaned_borough", "fiscal_year", "total_salary", years)


def label_matrix(matrix: DataFrame) -> DataFrame:
    """Each matrix cell as whole-million text (``$12M``; zero or negative gives ``$0M``)."""
    return matrix.select(
        "cleaned_borough", *[format_millions(F.col(f"`{c}`")).alias(c) for c in matrix.columns[1:]]
    )


def yearly_payroll_labels(trend: DataFrame) -> DataFrame:
    return trend.select("fiscal_year", "yearly_payroll", format_currency(F.col("yearly_payroll")).alias("label"))


def currency_labels(reports: dict[str, DataFrame]) -> DataFrame:
    """(report, group_value, value, label) for every row of the given two-column reports."""
    frames = []
    for name, df in reports.items():
        group, value = df.columns[:2]
        frames.append(
            df.select(
                F.lit(name).alias("report"),
                F.col(group).cast("string").alias("group_value"),
                F.col(value).cast("double").alias("value"),
                format_currency(F.col(value)).alias("label"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def agency_year_payroll(fact: DataFrame, dim_agency: DataFrame, dim_time: DataFrame) -> DataFrame:
    """(fiscal_year, cleaned_agency, rows, regular_gross, overtime, other_pay)."""
    agg = star_aggregate(
        fact,
        [(AGENCY, dim_agency), (TIME, dim_time)],
        {"fiscal_year": F.col("fiscal_year"), "cleaned_agency": canonical_text(F.col("agency_name"))},
        sums={
            "regular_gross": F.col("regular_gross_paid"),
            "overtime": F.col("total_ot_paid"),
            "other_pay": F.col("total_other_pay"),
        },
        counts={"rows": None},
    )
    return agg.select(
        "fiscal_year", "cleaned_agency", "rows", _double("regular_gross"), _double("overtime"), _double("other_pay")
    )


def top_agencies_per_year(fact: DataFrame, dim_agency: DataFrame, dim_time: DataFrame, k: int = 10) -> DataFrame:
    """(fiscal_year, rank, cleaned_agency, total_salary): the k largest agencies of each year."""
    agg = star_aggregate(
        fact,
        [(AGENCY, dim_agency), (TIME, dim_time)],
        {"fiscal_year": F.col("fiscal_year"), "cleaned_agency": canonical_text(F.col("agency_name"))},
        sums={"total_salary": F.col("regular_gross_paid")},
    )
    ranked = top_k_per_group(agg, "fiscal_year", "total_salary", "cleaned_agency", k)
    return ranked.select("fiscal_year", F.col("rank").cast("int"), "cleaned_agency", _double("total_salary"))


def employee_year_compensation(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """(employee_id, fiscal_year, rows, total_compensation, overtime_paid)."""
    # employee_id may be null; it is a grouping attribute here, not a joined dimension.
    agg = (
        fact.where(F.col("time_id").isNotNull())
        .groupBy("employee_id", "time_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("total_compensation").alias("total_compensation"),
            F.sum("total_ot_paid").alias("overtime_paid"),
        )
        .join(dim_time.select("time_id", "fiscal_year"), "time_id", "inner")
        .groupBy("employee_id", "fiscal_year")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("total_compensation").alias("total_compensation"),
            F.sum("overtime_paid").alias("overtime_paid"),
        )
    )
    return agg.select("employee_id", "fiscal_year", "rows", _double("total_compensation"), _double("overtime_paid"))


def overtime_share_by_agency(fact: DataFrame, dim_agency: DataFrame) -> DataFrame:
    """(cleaned_agency, rows, overtime_rows, overtime_share, ot_hours)."""
    agg = star_aggregate(
        fact,
        [(AGENCY, dim_agency)],
        {"cleaned_agency": canonical_text(F.col("agency_name"))},
        sums={"ot_hours": F.col("ot_hours")},
        counts={"rows": None, "overtime_rows": F.col("has_overtime")},
    )
    return agg.select(
        "cleaned_agency",
        "rows",
        "overtime_rows",
        (F.col("overtime_rows") / F.col("rows")).alias("overtime_share"),
        F.col("ot_hours").cast("double"),
    )


def approx_salary_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(cleaned_basis, rows, p50, p90, p99) per merged pay basis from mergeable quantile sketches.

    With ``accuracy`` = 10,000 the rank error is at most 1/10,000 of the group size.
    """
    q = F.percentile_approx("base_salary", [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy(canonical_text(F.col("pay_basis")).alias("cleaned_basis")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return agg.select(
        "cleaned_basis",
        "rows",
        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_distinct_employees_by_year(fact: DataFrame, dim_time: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(fiscal_year, rows, approx_employees) with HyperLogLog++ sketches (relative error ``rsd``)."""
    joined = fact.join(dim_time.select("time_id", "fiscal_year"), "time_id", "inner")
    return joined.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("employee_id", rsd).cast("double").alias("approx_employees"),
    )


def title_salary_by_pay_basis(fact: DataFrame, dim_title: DataFrame) -> DataFrame:
    """(cleaned_title, cleaned_basis, rows, avg_salary): mean base salary per merged title and
    merged pay basis, so annual, hourly and daily rates are never averaged together.

    Rows with a null or orphaned title id drop out; a missing pay basis is its own group.
    """
    partial = (
        fact.where(F.col("title_id").isNotNull())
        .groupBy("title_id", canonical_text(F.col("pay_basis")).alias("cleaned_basis"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("base_salary").alias("_sum"), F.count("base_salary").alias("_n"))
    )
    joined = partial.join(dim_title.select("title_id", "title_description"), "title_id", "inner")
    agg = joined.groupBy(canonical_text(F.col("title_description")).alias("cleaned_title"), "cleaned_basis").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")
    )
    return agg.select("cleaned_title", "cleaned_basis", "rows", (F.col("_sum").cast("double") / F.col("_n")).alias("avg_salary"))


# Units of work in a full year, by the merged pay basis that counts them.
HOURS_PER_YEAR = 2080
DAYS_PER_YEAR = 260


def annual_rate(hours: int = HOURS_PER_YEAR, days: int = DAYS_PER_YEAR):
    """Base salary of a fact row for a full year; null for an unknown pay basis."""
    basis, salary = canonical_text(F.col("pay_basis")), F.col("base_salary")
    return (F.when(basis.isin("PER ANNUM", "PRORATED ANNUAL"), salary)
            .when(basis == "PER HOUR", salary * F.lit(hours))
            .when(basis == "PER DAY", salary * F.lit(days)))


def annualized_salary_by_title(fact: DataFrame, dim_title: DataFrame) -> DataFrame:
    """(cleaned_title, rows, annual_salary): mean salary of a full year per merged title.

    ``rows`` counts the fact rows whose pay basis gives a yearly rate; a title without any has no mean.
    """
    agg = star_aggregate(fact, [(TITLE, dim_title)], {"cleaned_title": canonical_text(F.col("title_description"))},
                         sums={"total": annual_rate()}, counts={"rows": annual_rate().isNotNull()})
    mean = F.col("total").cast("double") / F.nullif("rows", F.lit(0))
    return agg.select("cleaned_title", "rows", mean.alias("annual_salary"))


def agency_staff(fact: DataFrame, dim_agency: DataFrame, dim_time: DataFrame) -> DataFrame:
    """(fiscal_year, cleaned_agency, employee_id) of the fact rows, mostly without repeats.

    Repeats are dropped by id before the joins; the spellings of one agency may still repeat a person.
    """
    ids = fact.select("agency_id", "time_id", "employee_id").where("agency_id IS NOT NULL AND time_id IS NOT NULL")
    return (
        ids.distinct()
        .join(dim_agency, "agency_id")
        .join(dim_time, "time_id")
        .select("fiscal_year", canonical_text(F.col("agency_name")).alias("cleaned_agency"), "employee_id")
    )


def agency_headcount_by_year(fact: DataFrame, dim_agency: DataFrame, dim_time: DataFrame) -> DataFrame:
    """(fiscal_year, cleaned_agency, employees): exact number of different employees."""
    staff = agency_staff(fact, dim_agency, dim_time)
    return staff.groupBy("fiscal_year", "cleaned_agency").agg(F.count_distinct("employee_id").alias("employees"))


def agency_staff_turnover(fact: DataFrame, dim_agency: DataFrame, dim_time: DataFrame) -> DataFrame:
    """(fiscal_year, cleaned_agency, joined, stayed, left_agency) compared with the year before.

    Covers the years for which both the year and the one before have employees in some agency. Each
    person counts in their own year and, as earlier staff, in the next one.
    """
    staff = agency_staff(fact, dim_agency, dim_time).where("employee_id IS NOT NULL AND fiscal_year IS NOT NULL")
    year = F.col("fiscal_year").cast("long")
    seen = F.explode(F.array(F.struct(year.alias("year"), F.lit(True).alias("now")),
                             F.struct((year + 1).alias("year"), F.lit(False).alias("now"))))
    people = (
        staff.select("cleaned_agency", "employee_id", seen.alias("seen"))
        .groupBy("seen.year", "cleaned_agency", "employee_id")
        .agg(F.bool_or("seen.now").alias("now"), F.bool_or(~F.col("seen.now")).alias("before"))
    )
    counts = people.groupBy("year", "cleaned_agency").agg(
        F.count_if(F.expr("now AND NOT before")).alias("joined"),
        F.count_if(F.expr("now AND before")).alias("stayed"),
        F.count_if(F.expr("before AND NOT now")).alias("left_agency"),
    )
    # One row per agency and year is left, so a window over a year stays small.
    both = (F.max(F.expr("joined + stayed")).over(Window.partitionBy("year")) > 0) & (
        F.max(F.expr("stayed + left_agency")).over(Window.partitionBy("year")) > 0)
    return counts.withColumn("both", both).where("both").select(
        F.col("year").cast("int").alias("fiscal_year"), "cleaned_agency", "joined", "stayed", "left_agency")


def all_reports(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(report, fiscal_year, group_value, value) for every row of the seven payroll reports."""
    frames = {
        "yearly_payroll_trend": yearly_payroll_trend(fact, dims["dim_time"]),
        "top_agencies": top_agencies(fact, dims["dim_agency"]),
        "payroll_by_borough": payroll_by_borough(fact, dims["dim_location"]),
        "top_titles": top_titles(fact, dims["dim_title"]),
        "top_overtime_agencies": top_overtime_agencies(fact, dims["dim_agency"]),
        "salary_by_pay_basis": salary_by_pay_basis(fact),
        "borough_year_totals": borough_year_totals(fact, dims["dim_time"], dims["dim_location"]),
    }
    rows = []
    for name, df in frames.items():
        *groups, value = df.columns
        year = F.col("fiscal_year") if "fiscal_year" in groups else F.lit(None).cast("int")
        group = next((F.col(g) for g in groups if g != "fiscal_year"), F.lit(None).cast("string"))
        rows.append(df.select(F.lit(name).alias("report"), year.alias("fiscal_year"), group.alias("group_value"),
                              F.col(value).alias("value")))
    return reduce(DataFrame.unionByName, rows)
