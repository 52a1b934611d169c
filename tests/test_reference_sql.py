"""Each job with a reference SQL statement must equal it, on the regular and
on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from oracle import compare
from riskframe.plans import (binning_jobs, book_sql, cleaning_jobs, model_jobs, report_jobs, scoring_jobs,
                             table_jobs)

JOBS = {
    "clean_loans": cleaning_jobs.clean_loans,
    "engineer_features": cleaning_jobs.engineer_features,
    "score_book_frozen": scoring_jobs.score_book_frozen,
    "status_mix": cleaning_jobs.status_mix,
    "class_balance": cleaning_jobs.class_balance,
    "parse_loan_fields": cleaning_jobs.parse_loan_fields,
    "default_by_income_band": report_jobs.default_by_income_band,
    "default_by_purpose": report_jobs.default_by_purpose,
    "monthly_default_trend": report_jobs.monthly_default_trend,
    "score_by_emp_length": report_jobs.score_by_emp_length,
    "tier_concentration": report_jobs.tier_concentration,
    "integrity_check": table_jobs.integrity_check,
    "model_coefficients": model_jobs.model_coefficients,
    "kpi_summary": scoring_jobs.kpi_summary,
    "risk_tier_summary": scoring_jobs.risk_tier_summary,
    "score_distribution": scoring_jobs.score_distribution,
    "grade_analysis": scoring_jobs.grade_analysis,
    "home_ownership_analysis": scoring_jobs.home_ownership_analysis,
    "tier_outcome_counts": scoring_jobs.tier_outcome_counts,
    "default_by_score_band": scoring_jobs.default_by_score_band,
    "tier_stats": scoring_jobs.tier_stats,
    "tier_counts": scoring_jobs.tier_counts,
    "cutoff_sweep": scoring_jobs.cutoff_sweep,
    "approval_rate": scoring_jobs.approval_rate,
    "predict_label": scoring_jobs.predict_label,
    "confusion_matrix": scoring_jobs.confusion_matrix,
    "roc_auc": scoring_jobs.roc_auc,
    "gini": scoring_jobs.gini,
    "ks_exact": scoring_jobs.ks_exact,
    "ks_curve": scoring_jobs.ks_curve,
    "decile_table": scoring_jobs.decile_table,
    "decile_analysis": scoring_jobs.decile_analysis,
    "slice_measures": scoring_jobs.slice_measures,
    "cap_values": cleaning_jobs.cap_values,
    "rate_by_category": report_jobs.rate_by_category,
    "binning_table": binning_jobs.binning_table,
    "information_value": binning_jobs.information_value,
}

# Reports whose row order is part of the result.
ORDERED = {"status_mix", "default_by_income_band", "monthly_default_trend", "risk_tier_summary",
           "score_distribution", "grade_analysis", "tier_stats", "tier_counts", "cutoff_sweep", "ks_curve",
           "decile_table", "decile_analysis", "confusion_matrix", "information_value", "rate_by_category",
           "slice_measures", "class_balance"}


def test_every_reference_statement_has_a_job():
    assert set(book_sql.QUERY_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    problems = compare(JOBS[name](spark, sf001), book_sql.QUERY_SQL[name], sf001, ordered=name in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    problems = compare(JOBS[name](spark, odd_dir), book_sql.QUERY_SQL[name], odd_dir, ordered=name in ORDERED)
    assert not problems, problems
