"""Readers and schemas of the loan tables.

Every reader takes the table's path (or a folder holding ``<name>.parquet``)
and applies an explicit schema, so a drifted export fails at the scan rather
than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.sqltext import ident, in_list

# Text values the loan exports use for "no value". 'NONE' is deliberately
# absent: it is a real home-ownership category.
NULL_TOKENS = ["", "n/a", "N/A", "NA", "NULL", "null", "NaN", "nan", "None"]

LOAN_BOOK_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("borrower_id", T.LongType()),
    T.StructField("loan_amnt", T.DoubleType()),
    T.StructField("funded_amnt", T.DoubleType()),
    T.StructField("term", T.StringType()),
    T.StructField("int_rate", T.StringType()),
    T.StructField("installment", T.DoubleType()),
    T.StructField("grade", T.StringType()),
    T.StructField("sub_grade", T.StringType()),
    T.StructField("emp_title", T.StringType()),
    T.StructField("emp_length", T.StringType()),
    T.StructField("home_ownership", T.StringType()),
    T.StructField("annual_inc", T.DoubleType()),
    T.StructField("verification_status", T.StringType()),
    T.StructField("issue_d", T.StringType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("addr_state", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("dti", T.DoubleType()),
    T.StructField("delinq_2yrs", T.IntegerType()),
    T.StructField("fico_range_low", T.IntegerType()),
    T.StructField("fico_range_high", T.IntegerType()),
    T.StructField("open_acc", T.IntegerType()),
    T.StructField("pub_rec", T.IntegerType()),
    T.StructField("revol_bal", T.DoubleType()),
    T.StructField("revol_util", T.DoubleType()),
    T.StructField("total_acc", T.IntegerType()),
    T.StructField("mths_since_last_delinq", T.IntegerType()),
    T.StructField("out_prncp", T.DoubleType()),
    T.StructField("total_pymnt", T.DoubleType()),
    T.StructField("last_pymnt_amnt", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LOAN_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("risk_tier", T.StringType()),
    T.StructField("predicted_proba", T.DecimalType(8, 6)),
    T.StructField("scored_at", T.TimestampNTZType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

COEFFICIENTS_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])

BIN_EDGES_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("bin_index", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
])

SLICES_SCHEMA = T.StructType([
    T.StructField("slice_id", T.IntegerType()),
    T.StructField("slice_name", T.StringType()),
    T.StructField("risk_tiers", T.ArrayType(T.StringType())),
    T.StructField("grades", T.ArrayType(T.StringType())),
    T.StructField("home_ownership", T.ArrayType(T.StringType())),
    T.StructField("terms", T.ArrayType(T.IntegerType())),
])

SCHEMAS = {
    "loan_book": LOAN_BOOK_SCHEMA,
    "loan_scores": LOAN_SCORES_SCHEMA,
    "loan_feed_lines": FEED_LINES_SCHEMA,
    "scorecard_coefficients": COEFFICIENTS_SCHEMA,
    "bin_edges": BIN_EDGES_SCHEMA,
    "portfolio_slices": SLICES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that fits only the path of a table, be it one file or a folder.

    A stream accepts the path of a single file as a pattern alone.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the loan tables from ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def null_token_sql(x: str) -> str:
    """SQL turning the export's missing-value tokens into NULL (text columns only)."""
    return f"CASE WHEN {in_list(x, NULL_TOKENS)} THEN CAST(NULL AS STRING) ELSE {x} END"


def null_token(c: str) -> Column:
    return F.expr(null_token_sql(ident(c)))


def with_null_tokens(df: DataFrame) -> DataFrame:
    """Apply :func:`null_token` to every string column, keeping column order."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.selectExpr(*[f"{null_token_sql(ident(c))} AS {ident(c)}" if c in text else ident(c)
                           for c in df.columns])


def read_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loan records with missing-value tokens already turned into nulls."""
    return with_null_tokens(read_table(spark, data_dir, "loan_book"))


def read_loan_csv(spark: SparkSession, path: str, schema: T.StructType = LOAN_BOOK_SCHEMA) -> DataFrame:
    """Read a headered loan export in CSV into the loan-book schema.

    Every field is read as text (quoted fields may hold commas, newlines and
    doubled quotes), the missing-value tokens become null, and each column is
    then converted by name with ``try_cast``, so a junk value becomes null
    instead of failing the scan. Columns the file lacks come out as null;
    a missing file fails the job.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).csv(path))
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(f"CAST(NULL AS {f.dataType.simpleString()}) AS {ident(f.name)}")
            continue
        text = null_token_sql(ident(f.name))
        if isinstance(f.dataType, T.StringType):
            cols.append(f"{text} AS {ident(f.name)}")
        else:
            cols.append(f"try_cast({text} AS {f.dataType.simpleString()}) AS {ident(f.name)}")
    return raw.selectExpr(*cols)
