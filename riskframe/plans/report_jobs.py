"""Reports over the cleaned book and the stored score history, plus the
profiling jobs of the engineered book. Each is a function of
``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import profiling, reports
from riskframe.operators.features import NUMERIC_COLUMNS
from riskframe.plans.book import loan_book
from riskframe.sources.loans import read_table

HISTOGRAM_FEATURES = ["int_rate", "dti", "annual_inc", "payment_to_income", "loan_to_income",
                      "fico_midpoint", "annual_inc_log", "emp_length_numeric"]
CATEGORY_COLUMNS = ["grade", "home_ownership", "verification_status", "term"]


def default_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default % per annual-income band, lowest incomes first."""
    return reports.default_by_income_band(loan_book(spark, data_dir).cleaned())


def default_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default % per loan purpose, largest first."""
    return reports.default_by_purpose(loan_book(spark, data_dir).cleaned())


def monthly_default_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default % per issue month, in time order."""
    return reports.monthly_default_trend(loan_book(spark, data_dir).cleaned())


def score_by_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores joined to cleaned applications, per employment length."""
    return reports.score_by_emp_length(read_table(spark, data_dir, "loan_scores"),
                                       loan_book(spark, data_dir).cleaned())


def tier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of stored scores per risk-tier text, safest first."""
    return reports.tier_concentration(read_table(spark, data_dir, "loan_scores"))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin equal-width histograms of the numeric engineered features."""
    return profiling.equal_width_histogram(loan_book(spark, data_dir).features(), HISTOGRAM_FEATURES, 50)


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per value of grade, ownership, verification and term."""
    return profiling.rate_by_category(loan_book(spark, data_dir).cleaned(), CATEGORY_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric engineered columns."""
    feats = loan_book(spark, data_dir).features()
    cols = [c for c in NUMERIC_COLUMNS if c in feats.columns]
    return profiling.correlation_matrix(feats, cols)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric engineered column with the default label."""
    feats = loan_book(spark, data_dir).features()
    cols = [c for c in NUMERIC_COLUMNS if c in feats.columns]
    return profiling.target_correlation(feats, cols)


def rate_by_fico_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate over 15 equal-width FICO bands, empty bands kept."""
    return profiling.rate_by_equal_width_band(loan_book(spark, data_dir).features(), "fico_midpoint", 15)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric column."""
    feats = loan_book(spark, data_dir).features()
    cols = [c for c in NUMERIC_COLUMNS if c in feats.columns]
    return profiling.describe(feats, cols)
