"""Employees over the years: missing start dates, job histories and what changes an agency's payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import canonical_text
from ledgerloom.operators.joins import null_safe_join
from ledgerloom.operators.reports import payroll_amount
from ledgerloom.schema import EMPLOYEE, UNKNOWN


def restore_start_dates(records: DataFrame) -> DataFrame:
    """Cleaned records whose missing start dates are filled from the same person's other records.

    Records with one name in one agency are one person's if all their dates agree; the records without a
    date then take it. Records without a full name are left alone, so the many redacted ones never meet.
    Records that have become equal are kept once.
    """
    keyed = records.withColumn("same_agency", canonical_text(F.col("agency_name")))
    person = ["last_name", "first_name", "same_agency"]
    named = (F.col("last_name") != UNKNOWN) & (F.col("first_name") != UNKNOWN)
    dates = keyed.where(named & F.col("agency_start_date").isNotNull()).groupBy(person).agg(
        F.min("agency_start_date").alias("known_date"), F.max("agency_start_date").alias("latest"))
    missing = named & F.col("agency_start_date").isNull()
    filled = null_safe_join(keyed.where(missing), dates.where("known_date = latest").drop("latest"), person, "left")
    filled = filled.withColumn("agency_start_date", F.col("known_date")).select(records.columns)
    return keyed.where(~missing).select(records.columns).unionByName(filled).distinct()


def job_history(records: DataFrame) -> DataFrame:
    """One row per employee, job and unbroken run of fiscal years in it, with the pay of the run.

    Records are added up by year first, so a window holds no more rows than there are years.
    """
    job = [*EMPLOYEE.key, "cleaned_agency", "cleaned_title"]
    yearly = records.where("fiscal_year IS NOT NULL").groupBy(
        *EMPLOYEE.key, canonical_text(F.col("agency_name")).alias("cleaned_agency"),
        canonical_text(F.col("title_description")).alias("cleaned_title"), "fiscal_year").agg(F.sum(payroll_amount()).alias("paid"))
    # Years in a row keep the same distance to their position.
    run = F.col("fiscal_year") - F.row_number().over(Window.partitionBy(job).orderBy("fiscal_year"))
    return yearly.withColumn("run", run).groupBy(*job, "run").agg(
        F.min("fiscal_year").alias("from_year"), F.max("fiscal_year").alias("to_year"),
        F.sum("paid").cast("double").alias("total_paid")).drop("run")


# For each agency and year: pay of employees new to it, of those gone, and the change for those who stayed. The
# years on record come from the few pairs of agency and year, so that no task holds all employees for them.
PAYROLL_CHANGE = """
WITH years AS (
  SELECT DISTINCT t.fiscal_year FROM (SELECT DISTINCT agency_id, time_id FROM {fact_payroll}) p
  JOIN {dim_agency} a ON a.agency_id = p.agency_id JOIN {dim_time} t ON t.time_id = p.time_id
), paid AS (
  SELECT agency_id, time_id, employee_id, sum(regular_gross_paid + total_ot_paid + total_other_pay) AS pay
  FROM {fact_payroll} GROUP BY ALL
), named AS (
  SELECT t.fiscal_year, upper(trim(a.agency_name)) AS cleaned_agency, p.employee_id, sum(p.pay) AS pay
  FROM paid p JOIN {dim_agency} a ON a.agency_id = p.agency_id JOIN {dim_time} t ON t.time_id = p.time_id
  WHERE t.fiscal_year IS NOT NULL GROUP BY ALL
), sides AS (
  SELECT cleaned_agency, employee_id, stack(2, fiscal_year, pay, NULL, fiscal_year + 1, NULL, pay) AS (fiscal_year, now, before)
  FROM named
), both AS (
  SELECT fiscal_year, cleaned_agency, employee_id, sum(now) AS now, sum(before) AS before FROM sides GROUP BY ALL
)
SELECT fiscal_year, cleaned_agency,
  CAST(sum(coalesce(now, 0) - coalesce(before, 0)) AS double) AS payroll_change,
  CAST(coalesce(sum(now) FILTER (WHERE employee_id IS NOT NULL AND before IS NULL), 0) AS double) AS joined_pay,
  CAST(coalesce(-sum(before) FILTER (WHERE employee_id IS NOT NULL AND now IS NULL), 0) AS double) AS left_pay,
  CAST(coalesce(sum(now - before) FILTER (WHERE employee_id IS NOT NULL), 0) AS double) AS stayed_change,
  CAST(coalesce(sum(coalesce(now, 0) - coalesce(before, 0)) FILTER (WHERE employee_id IS NULL), 0) AS double) AS unknown_change
FROM both
WHERE fiscal_year IN (SELECT fiscal_year FROM years) AND fiscal_year - 1 IN (SELECT fiscal_year FROM years)
GROUP BY fiscal_year, cleaned_agency
"""
