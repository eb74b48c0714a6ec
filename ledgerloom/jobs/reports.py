"""Report jobs over an existing warehouse (fact_payroll and its dimensions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.common import fresh_warehouse, table
from ledgerloom.operators import reports as R
from ledgerloom.plans.warehouse import publish
from ledgerloom.plans.workspace import materialize


def _t(spark, folder, *names):
    return [table(spark, folder, n) for n in names]


def yearly_payroll_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Total payroll (regular gross + overtime + other pay) per fiscal year."""
    return R.yearly_payroll_trend(*_t(spark, folder, "fact_payroll", "dim_time"))


def top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten agencies with the largest regular gross pay, spellings merged."""
    return R.top_agencies(*_t(spark, folder, "fact_payroll", "dim_agency"))


def payroll_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Regular gross pay per work district, spellings merged."""
    return R.payroll_by_borough(*_t(spark, folder, "fact_payroll", "dim_location"))


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten titles with the highest mean base salary, spellings merged."""
    return R.top_titles(*_t(spark, folder, "fact_payroll", "dim_title"))


def top_overtime_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten agencies with the largest overtime pay, spellings merged."""
    return R.top_overtime_agencies(*_t(spark, folder, "fact_payroll", "dim_agency"))


def salary_by_pay_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Mean base salary per merged pay basis, missing basis its own group."""
    return R.salary_by_pay_basis(table(spark, folder, "fact_payroll"))


def borough_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Regular gross pay per fiscal year and merged district."""
    return R.borough_year_totals(*_t(spark, folder, "fact_payroll", "dim_time", "dim_location"))


def borough_year_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """District-by-year matrix of regular gross pay, zero-filled."""
    # Both the years and the cells come from the small totals, so the fact is read once.
    return R.borough_year_matrix(materialize(borough_year_totals(spark, folder), "borough-year"))


def borough_year_label_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The district-by-year matrix as whole-million labels."""
    return R.label_matrix(borough_year_matrix(spark, folder))


def yearly_payroll_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly payroll with short currency labels."""
    return R.yearly_payroll_labels(yearly_payroll_trend(spark, folder))


def _bar_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "top_agencies": top_agencies(spark, folder),
        "payroll_by_borough": payroll_by_borough(spark, folder),
        "top_titles": top_titles(spark, folder),
        "top_overtime_agencies": top_overtime_agencies(spark, folder),
        "salary_by_pay_basis": salary_by_pay_basis(spark, folder),
    }


def report_currency_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Currency labels for every bar of the agency, district, title, overtime and basis charts."""
    return R.currency_labels(_bar_reports(spark, folder))


def agency_year_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Regular, overtime and other pay per merged agency and fiscal year."""
    return R.agency_year_payroll(*_t(spark, folder, "fact_payroll", "dim_agency", "dim_time"))


def top_agencies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest merged agencies by regular gross pay within each fiscal year."""
    return R.top_agencies_per_year(*_t(spark, folder, "fact_payroll", "dim_agency", "dim_time"))


def employee_year_compensation(spark: SparkSession, folder: str) -> DataFrame:
    """Total compensation and overtime pay per employee id and fiscal year."""
    return R.employee_year_compensation(*_t(spark, folder, "fact_payroll", "dim_time"))


def overtime_share_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows with overtime hours and total overtime hours per merged agency."""
    return R.overtime_share_by_agency(*_t(spark, folder, "fact_payroll", "dim_agency"))


def approx_base_salary_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile base salary per merged pay basis."""
    return R.approx_salary_percentiles(table(spark, folder, "fact_payroll"))


def approx_distinct_employees_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct employees paid per fiscal year."""
    return R.approx_distinct_employees_by_year(*_t(spark, folder, "fact_payroll", "dim_time"))


def title_salary_by_pay_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Mean base salary per merged title and merged pay basis (rates of one unit only)."""
    return R.title_salary_by_pay_basis(*_t(spark, folder, "fact_payroll", "dim_title"))


def annualized_salary_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Mean base salary per merged title, hourly and daily rates converted to a full year."""
    return R.annualized_salary_by_title(*_t(spark, folder, "fact_payroll", "dim_title"))


def agency_headcount_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of different employees per merged agency and fiscal year."""
    return R.agency_headcount_by_year(*_t(spark, folder, "fact_payroll", "dim_agency", "dim_time"))


def agency_staff_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Employees who joined, stayed in and left each merged agency since the year before."""
    return R.agency_staff_turnover(*_t(spark, folder, "fact_payroll", "dim_agency", "dim_time"))


def refresh_payroll_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every report table and write them as one snapshot; returns (table_name, row_count)."""
    totals = materialize(borough_year_totals(spark, folder), "borough-year")
    matrix = R.borough_year_matrix(totals)
    reports = {
        "report_yearly_payroll_trend": yearly_payroll_trend(spark, folder),
        **{f"report_{k}": v for k, v in _bar_reports(spark, folder).items()},
        "report_borough_year_totals": totals,
        "report_borough_year_matrix": matrix,
        "report_borough_year_label_matrix": R.label_matrix(matrix),
        "report_title_salary_by_pay_basis": title_salary_by_pay_basis(spark, folder),
    }
    return publish(fresh_warehouse(spark, "reports"), reports)
