"""Typed tables for the SQL reports and the dashboard export.

``load_applications_table`` conforms engineered loans to the typed
applications table, ``append_scored_results`` appends one stored score per
scored loan, ``integrity_check`` counts what the tables' constraints would
reject, and ``dashboard_export`` writes the eight dashboard report tables.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import reports
from riskframe.plans import binning_jobs, scoring_jobs
from riskframe.plans.book import loan_book
from riskframe.session import shared_dir, stage_path
from riskframe.sources.loans import read_loan_csv, read_table
from riskframe.sources.sinks import write_csv, write_table

# Typed layout of the applications table: column, type, max text length.
APPLICATION_COLUMNS = [
    ("loan_id", "bigint", None), ("loan_amnt", "decimal(12,2)", None), ("funded_amnt", "decimal(12,2)", None),
    ("term", "int", None), ("int_rate", "decimal(6,2)", None), ("installment", "decimal(10,2)", None),
    ("grade", "string", 2), ("emp_length", "string", 20), ("home_ownership", "string", 20),
    ("annual_inc", "decimal(14,2)", None), ("verification_status", "string", 30), ("loan_status", "string", 20),
    ("dti", "decimal(8,2)", None), ("delinq_2yrs", "int", None), ("fico_range_low", "int", None),
    ("fico_range_high", "int", None), ("open_acc", "int", None), ("pub_rec", "int", None),
    ("revol_bal", "decimal(14,2)", None), ("revol_util", "decimal(6,2)", None), ("total_acc", "int", None),
    ("out_prncp", "decimal(14,2)", None), ("total_pymnt", "decimal(14,2)", None),
    ("last_pymnt_amnt", "decimal(14,2)", None), ("purpose", "string", None), ("issue_d", "string", None),
]
RISK_TIER_MAX = 20


def _conform(c: str, dtype: str) -> Column:
    x = F.col(c)
    if dtype.startswith("decimal"):
        scale = int(dtype.split(",")[1].rstrip(")"))
        return F.round(x.cast("double"), scale).try_cast(dtype)
    if dtype == "int":
        return F.round(x.cast("double"), 0).try_cast("int")
    if dtype == "bigint":
        return x.try_cast("bigint")
    return x.cast("string")


def conform_applications(feats: DataFrame) -> tuple[DataFrame, Column]:
    """Typed projection and a per-row violation description (null when fine)."""
    cols, problems = [], []
    for c, dtype, max_len in APPLICATION_COLUMNS:
        if c not in feats.columns:
            cols.append(F.lit(None).cast(dtype if dtype != "string" else "string").alias(c))
            continue
        typed = _conform(c, dtype)
        cols.append(typed.alias(c))
        if dtype != "string":
            problems.append((F.col(c).isNotNull() & typed.isNull(), f"{c} does not fit {dtype}"))
        if max_len:
            problems.append((F.length(F.col(c)) > max_len, f"{c} longer than {max_len}"))
    cols.append(F.coalesce(F.col("bad_loan"), F.lit(0)).cast("smallint").alias("bad_loan"))
    cols.append(F.current_timestamp().alias("created_at"))
    problem = None
    for cond, text in problems:
        problem = F.when(cond, F.lit(text)) if problem is None else problem.when(cond, F.lit(text))
    return feats.select(*cols), problem


def load_applications_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the typed loan applications table; fails on values that do not fit."""
    feats = loan_book(spark, data_dir).features()
    typed, problem = conform_applications(feats)
    bad = (feats.select(problem.alias("p")).where(F.col("p").isNotNull())
           .groupBy("p").count().collect())
    if bad:
        detail = "; ".join(f"{r['p']}: {r['count']} rows" for r in bad)
        raise ValueError(f"loan applications do not fit the table: {detail}")
    return write_table(typed, stage_path(spark, "loan_applications"))


def _read_if_there(read) -> DataFrame | None:
    """The table that ``read`` opens, or None if its path doesn't exist; other errors stop the job."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scored_results_path(spark: SparkSession) -> str:
    """The scored-results table lives in the shared folder and grows by appends."""
    return f"{shared_dir(spark)}/riskframe/scored_results"


def append_scored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one stored score per scored-book row; returns the appended rows.

    score_id continues after the greatest id already stored; scored_at is
    the run's time for every row. Loans missing from the written applications
    table stop the job before anything is appended.
    """
    return append_scores(scoring_jobs.score_book_frozen(spark, data_dir), load_applications_table(spark, data_dir))


def append_scores(scored: DataFrame, applications: DataFrame) -> DataFrame:
    """Append ``scored`` to the scored-results table, if ``applications`` has every loan in it."""
    spark = scored.sparkSession
    orphans = scored.join(applications, "loan_id", "left_anti").count()
    if orphans:
        raise ValueError(f"{orphans} scored rows have no loan in the applications table")
    table = scored_results_path(spark)
    stored = _read_if_there(lambda: spark.read.parquet(table))
    start = stored.agg(F.max("score_id")).collect()[0][0] if stored else None
    base = 0 if start is None else int(start) + 1
    rows = scored.select(
        (F.lit(base) + F.monotonically_increasing_id()).cast("long").alias("score_id"),
        F.col("loan_id").cast("long"), F.col("credit_score").cast("int"), F.col("risk_tier"),
        F.round(F.col("predicted_proba").cast("double"), 6).cast("decimal(8,6)").alias("predicted_proba"),
        F.date_trunc("second", F.current_timestamp()).alias("scored_at"))
    run_path = f"{table}/run={uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(run_path)
    return spark.read.parquet(run_path)


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight constraint checks over the cleaned book and the stored scores."""
    cleaned = loan_book(spark, data_dir).final_outcomes()
    scores = read_table(spark, data_dir, "loan_scores")
    c = cleaned.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("loan_id").alias("d")).collect()[0]
    s = scores.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("score_id").alias("d"),
                   F.count_if(F.col("loan_id").isNull()).alias("nl"),
                   F.count_if(F.col("credit_score").isNull()).alias("nc"),
                   F.count_if(F.col("risk_tier").isNull()).alias("nt"),
                   F.count_if(F.col("predicted_proba").isNull()).alias("np"),
                   F.count_if(F.length("risk_tier") > RISK_TIER_MAX).alias("tl")).collect()[0]
    ids = cleaned.select("loan_id").distinct()
    orphans = (scores.where(F.col("loan_id").isNotNull()).select("loan_id")
               .join(ids, "loan_id", "left_anti").count())
    rows = [("loan_id_duplicates", c["n"] - c["d"]), ("score_id_duplicates", s["n"] - s["d"]),
            ("score_null_loan_id", s["nl"]), ("score_null_credit_score", s["nc"]),
            ("score_null_risk_tier", s["nt"]), ("score_null_predicted_proba", s["np"]),
            ("risk_tier_too_long", s["tl"]), ("orphan_scores", orphans)]
    return spark.createDataFrame([(k, int(v)) for k, v in rows], "check string, violations bigint")


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loan book as headered CSV files, as exports arrive, and read them back as typed records."""
    return read_loan_csv(spark, write_csv(read_table(spark, data_dir, "loan_book"), stage_path(spark, "loan_csv")))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight dashboard tables from one persisted scored book, each as a
    Parquet table plus a CSV copy; return a manifest of tables and row counts."""
    scored = scoring_jobs.score_book_frozen(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = stage_path(spark, "dashboard")
        tables = {
            "kpi_summary": reports.kpi_summary(scored),
            "risk_tier_summary": reports.risk_tier_summary(scored),
            "score_distribution": reports.score_distribution(scored),
            "decile_analysis": reports.decile_analysis(scored),
            "grade_analysis": reports.grade_analysis(scored),
            "home_ownership_analysis": reports.home_ownership_analysis(scored),
            "scored_sample": scoring_jobs.scored_sample_of(scored),
        }
        if _read_if_there(lambda: read_table(spark, data_dir, "bin_edges")) is not None:
            tables["iv_importance"] = binning_jobs.iv_importance(spark, data_dir)
        manifest = []
        for name, df in tables.items():
            small = name != "scored_sample"
            written = write_table(df.coalesce(1) if small else df, f"{base}/{name}")
            # A CSV copy for dashboard tools that import text files.
            write_csv(written, f"{base}/csv/{name}", single_file=small)
            manifest.append((name, written.count()))
    finally:
        scored.unpersist()
    return spark.createDataFrame(manifest, "report string, rows bigint")
