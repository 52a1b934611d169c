"""Jobs over the scored book: frozen-model scoring, evaluation metrics and
the portfolio and dashboard reports. Each is a function of
``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.bands import rating, score_band_sql
from riskframe.operators import calibration, metrics, reports
from riskframe.operators.sampling import seeded_sample
from riskframe.plans.book import FROZEN_MODEL, loan_book
from riskframe.sources.loans import read_table
from riskframe.sources.sinks import write_table
from riskframe.session import stage_path

SAMPLE_SIZE = 50_000
SAMPLE_COLUMNS = ["loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade", "emp_length",
                  "home_ownership", "annual_inc", "verification_status", "dti", "delinq_2yrs", "revol_bal",
                  "revol_util", "total_acc", "bad_loan", "predicted_proba", "credit_score", "risk_tier"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_book(spark, data_dir).scored()


def score_book_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every engineered loan scored with the stored frozen_v1 model: probability,
    raw points-to-double-odds score, 300-900 credit score and risk tier."""
    return _scored(spark, data_dir)


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class per scored loan at the 0.5 probability threshold."""
    return metrics.predict_label(_scored(spark, data_dir)).select("loan_id", "bad_loan", "predicted_proba", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts at the 0.5 threshold, all four cells."""
    return metrics.confusion_matrix(metrics.predict_label(_scored(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.classification_report(confusion_matrix(spark, data_dir))


def ks_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact two-sample KS statistic between bad and good probabilities."""
    return metrics.ks_exact(_scored(spark, data_dir))


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class CDFs at 200 even thresholds; the greatest gap is the reported KS."""
    return metrics.ks_curve(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points with collinear points removed."""
    return metrics.roc_curve(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve."""
    return metrics.roc_auc(_scored(spark, data_dir))


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and Gini = 2 AUC - 1."""
    return metrics.gini_from_auc(metrics.roc_auc(_scored(spark, data_dir)))


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row model summary: grid KS, Gini, AUC and approval rate with ratings."""
    scored = _scored(spark, data_dir)
    curve = metrics.ks_curve(scored)
    ks = curve.agg(F.max("gap").alias("ks"))
    auc = metrics.roc_auc(scored)
    appr = reports.approval_rate(scored)
    row = {"ks": ks.collect()[0]["ks"], "auc": auc.collect()[0]["auc"],
           "approval": appr.collect()[0]["approval_rate_pct"]}
    g = None if row["auc"] is None else 2.0 * row["auc"] - 1.0
    base = spark.createDataFrame([(row["ks"], g, row["auc"], row["approval"])],
                                 "ks double, gini double, auc double, approval_rate_pct double")
    return base.select("ks", "gini", "auc", "approval_rate_pct",
                       rating(F.col("ks"), "ks").alias("ks_rating"),
                       rating(F.col("gini"), "gini").alias("gini_rating"),
                       rating(F.col("auc"), "auc").alias("auc_rating"))


def decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten position buckets of the scored book with bad rates and bad capture."""
    return reports.decile_table(_scored(spark, data_dir))


def decile_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard decile table with mean score."""
    return reports.decile_analysis(_scored(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row headline figures of the scored book."""
    return reports.kpi_summary(_scored(spark, data_dir))


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_tier_summary(_scored(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_distribution(_scored(spark, data_dir))


def grade_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grade_analysis(_scored(spark, data_dir))


def home_ownership_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.home_ownership_analysis(_scored(spark, data_dir))


def tier_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_outcome_counts(_scored(spark, data_dir))


def default_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.default_by_score_band(_scored(spark, data_dir))


def tier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_stats(_scored(spark, data_dir))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_counts(_scored(spark, data_dir))


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cutoff_sweep(_scored(spark, data_dir))


def approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approval_rate(_scored(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_density(_scored(spark, data_dir))


def slice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, default rate, approval rate, mean score and probability per saved slice."""
    return reports.slice_measures(_scored(spark, data_dir), read_table(spark, data_dir, "portfolio_slices"))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate, KS, AUC and Gini of the frozen model in every segment of the book."""
    return reports.segment_performance(_scored(spark, data_dir))


def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive measures for every combination of the dashboard's slicers, written as a table."""
    return write_table(reports.portfolio_cube(_scored(spark, data_dir)), stage_path(spark, "portfolio_cube"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate per range of credit scores, falling as scores rise."""
    return calibration.calibrate_scores(_scored(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans that the frozen model and v2 would both, or only one of them, approve, and how they turned out."""
    book = loan_book(spark, data_dir)
    return calibration.compare_models(book.features(), book.model(FROZEN_MODEL), book.model("v2"), FROZEN_MODEL, "v2")


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How loans move between risk tiers from one stored score to the next, per model version."""
    return calibration.tier_migration(read_table(spark, data_dir, "loan_scores"))


def scored_sample_of(scored: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """Seeded sample of up to ``n`` scored loans with the dashboard's detail columns."""
    cols = [c for c in SAMPLE_COLUMNS if c in scored.columns]
    sample = seeded_sample(scored, n)
    return sample.select(*cols, F.expr(score_band_sql("`credit_score`")).alias("score_band"))


def scored_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of up to 50,000 scored loans, written as a table."""
    return write_table(scored_sample_of(_scored(spark, data_dir)), stage_path(spark, "scored_sample"))
