"""Physical plans stay JVM-side, prune columns at the scan and never nest-loop join."""

from ledgerloom.jobs import audits, profiles, reports
from ledgerloom.operators.cleaning import clean_records
from ledgerloom.jobs.common import staged_rows

BAD = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_or_nested_loops(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in [reports.top_agencies, reports.borough_year_totals, reports.top_agencies_per_year,
                reports.employee_year_compensation, audits.audit_foreign_keys, profiles.profile_types]:
        plan = _plan(job(spark, folder))
        assert not any(b in plan for b in BAD), (job.__name__, plan)


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(reports.top_agencies(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "fact_payroll" in line][0]
    assert "ReadSchema: struct<agency_id:bigint,regular_gross_paid:decimal(18,2)>" in scan
    assert "PushedFilters: [IsNotNull(agency_id)]" in scan


def test_cleaning_is_one_shuffle(spark, data_dir):
    plan = _plan(clean_records(staged_rows(spark, f"{data_dir}/sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
