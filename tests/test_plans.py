"""Plan properties: row-level stages run in the JVM without Python workers or
windows, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

from riskframe.plans import binning_jobs, report_jobs, scoring_jobs
from riskframe.plans.book import loan_book

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_level_stages_stay_in_the_jvm(spark, sf001):
    for df in (scoring_jobs.score_book_frozen(spark, sf001), binning_jobs.woe_transform(spark, sf001),
               scoring_jobs.predict_label(spark, sf001), loan_book(spark, sf001).cleaned()):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
        assert "Window" not in plan and "Exchange" not in plan, plan


def test_status_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(report_jobs.default_by_income_band(spark, sf001))
    assert "In(loan_status, [Charged Off,Fully Paid])" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "emp_title" not in scan and "desc" not in scan.split("ReadSchema")[-1]


def test_reports_read_only_needed_columns_of_the_book(spark, sf001):
    plan = plan_of(scoring_jobs.grade_analysis(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0].split("ReadSchema: ")[-1]
    assert "grade" in schema and "emp_length" not in schema and "revol_bal" not in schema
