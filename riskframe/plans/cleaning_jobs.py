"""Jobs over the raw and cleaned loan book: cleaning, fill values, parsing and
data-quality profiles. Each job is a function of ``(spark, data_dir)`` where
``data_dir`` holds the loan tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.parsing import issue_month, parse_emp_length, parse_term, try_parse_percent
from riskframe.operators.borrowers import borrower_history as history_of
from riskframe.operators.cleaning import KEY_COLUMNS, LABEL, is_numeric
from riskframe.operators.features import CAP_COLUMN, CAP_QUANTILE, fit_cap
from riskframe.operators.profiling import missing_profile as missing_profile_of, value_counts
from riskframe.operators.quantiles import DEFAULT_ACCURACY
from riskframe.plans.book import loan_book
from riskframe.session import stage_path
from riskframe.sources.loans import read_table
from riskframe.sources.sinks import write_table


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loan table, written as a stage table with its fill values beside it.

    Final outcomes only, a default label, the key columns plus purpose and
    issue_d, sparse key columns dropped, numeric gaps filled with exact
    medians and text gaps with the most frequent value.
    """
    book = loan_book(spark, data_dir)
    cleaner = book.cleaner()
    base = stage_path(spark, "clean_loans")
    out = write_table(book.cleaned(), f"{base}/loans")
    cleaner.fill_table(spark).coalesce(1).write.mode("overwrite").parquet(f"{base}/fill_values")
    return out


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered feature table (parsed rate and term, capped dti, six derived
    features), written once per session as the book's stage table."""
    return loan_book(spark, data_dir).features()


def fit_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value, method and null share of every surviving key column."""
    return loan_book(spark, data_dir).cleaner().fill_table(spark)


def approx_fill_values(spark: SparkSession, data_dir: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One-pass approximate median and 99th percentile of the numeric key
    columns, with rank error at most 1/accuracy of the non-null count."""
    rows = loan_book(spark, data_dir).final_outcomes()
    types = {f.name: f.dataType for f in rows.schema.fields}
    numeric = [c for c in KEY_COLUMNS if c in types and is_numeric(types[c])]
    aggs = []
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs.append(F.percentile_approx(x, [0.5, 0.99], accuracy).alias(f"p{i}"))
        aggs.append(F.count(x).alias(f"n{i}"))
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{c}', p{i}, n{i}" for i, c in enumerate(numeric))
    return (wide.selectExpr(f"stack({len(numeric)}, {stack}) as (column_name, q, non_null)")
            .select("column_name", F.col("q")[0].alias("median"), F.col("q")[1].alias("p99"),
                    F.col("non_null").cast("long").alias("non_null")))


def cap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dti cap of feature engineering and how many cleaned values it changes."""
    cleaned = loan_book(spark, data_dir).cleaned()
    cap = fit_cap(cleaned, CAP_COLUMN, CAP_QUANTILE)
    x = F.col(CAP_COLUMN)
    capped = F.count_if(x > F.lit(cap.value)) if cap.value is not None else F.lit(0)
    return cleaned.agg(F.lit(CAP_COLUMN).alias("feature"),
                       F.lit(cap.value).cast("double").alias("cap"),
                       capped.cast("long").alias("capped_rows"),
                       F.count(x).cast("long").alias("non_null"))


def parse_loan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rate, term, employment length and issue month of every raw record."""
    raw = loan_book(spark, data_dir).raw()
    return raw.select("loan_id", "loaded_at",
                      try_parse_percent("int_rate").alias("int_rate_pct"),
                      parse_term("term").alias("term_months"),
                      parse_emp_length("emp_length").alias("emp_length_years"),
                      issue_month("issue_d").alias("issue_month"))


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each raw loan status, compared exactly, largest first."""
    return value_counts(loan_book(spark, data_dir).raw(), "loan_status")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label value after cleaning (share of 1 = default rate)."""
    counts = loan_book(spark, data_dir).cleaned().groupBy(LABEL).count()
    from pyspark.sql import Window
    return (counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))
            .orderBy(LABEL))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of each raw column with gaps, flagged above the drop threshold."""
    return missing_profile_of(loan_book(spark, data_dir).raw())


def borrower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan's earlier loans and defaults of its borrower, as known when it was issued, written as a table."""
    return write_table(history_of(read_table(spark, data_dir, "loan_book")), stage_path(spark, "borrower_history"))
