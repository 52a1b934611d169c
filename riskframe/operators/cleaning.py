"""Loan cleaning: outcome filter, default label, key columns, sparse-column
drop and gap filling.

The fill values are *fitted*: :func:`fit_cleaner` learns them with a few
aggregate passes and :class:`Cleaner` applies them as literals, so a later
batch is cleaned exactly like the training book.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.sqltext import dlit, ident, slit
from riskframe.operators.quantiles import RankTarget, select_ranks

# Final loan outcomes kept for modelling, and the one that counts as default.
FINAL_STATUSES = ["Fully Paid", "Charged Off"]
BAD_STATUS = "Charged Off"
LABEL = "bad_loan"

# Key columns of the cleaned book, in output order.
KEY_COLUMNS = [
    "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade", "emp_length",
    "home_ownership", "annual_inc", "verification_status", "loan_status", "dti",
    "delinq_2yrs", "fico_range_low", "fico_range_high", "open_acc", "pub_rec", "revol_bal",
    "revol_util", "total_acc", "out_prncp", "total_pymnt", "last_pymnt_amnt",
]
# Carried through unfilled for the purpose and monthly reports.
PASS_THROUGH = ["purpose", "issue_d"]
ID_COLUMN = "loan_id"
SPARSE_THRESHOLD = 0.40


def filter_status(df: DataFrame, column: str = "loan_status",
                  keep: list[str] | None = None) -> DataFrame:
    """Keep rows whose status equals one of ``keep`` exactly; null is dropped."""
    return df.where(F.col(column).isin(keep or FINAL_STATUSES))


def make_target(df: DataFrame, column: str = "loan_status", bad: str = BAD_STATUS,
                label: str = LABEL) -> DataFrame:
    """``label`` = 1 for the bad status, else 0."""
    return df.withColumn(label, F.when(F.col(column) == bad, 1).otherwise(0).cast("int"))


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select([c for c in columns if c in present])


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.NumericType,))


@dataclass
class ColumnFill:
    column_name: str
    method: str            # 'median' or 'mode'
    fill_value: object     # double for median, text for mode, None when no value
    null_share: float


@dataclass
class Cleaner:
    """Fitted cleaning state: which key columns survive and how to fill them."""

    kept: list[str]
    dropped: list[str]
    fills: list[ColumnFill] = field(default_factory=list)
    pass_through: list[str] = field(default_factory=lambda: list(PASS_THROUGH))

    def transform(self, df: DataFrame) -> DataFrame:
        """Label, select and fill a status-filtered loan frame (one projection)."""
        fills = {f.column_name: f for f in self.fills}
        cols = [ident(ID_COLUMN)] if ID_COLUMN in df.columns else []
        for c in self.kept:
            f = fills[c]
            if f.method == "median":
                expr = f"CAST({ident(c)} AS DOUBLE)"
                if f.fill_value is not None:
                    expr = f"coalesce({expr}, {dlit(f.fill_value)})"
            else:
                expr = ident(c)
                if f.fill_value is not None:
                    expr = f"coalesce({expr}, {slit(str(f.fill_value))})"
            cols.append(f"{expr} AS {ident(c)}")
        cols += [ident(c) for c in self.pass_through if c in df.columns]
        if LABEL in df.columns:
            cols.append(ident(LABEL))
        else:
            cols.append(f"CAST(CASE WHEN `loan_status` = {slit(BAD_STATUS)} THEN 1 ELSE 0 END AS INT) AS {LABEL}")
        return df.selectExpr(*cols)

    def fill_table(self, spark: SparkSession) -> DataFrame:
        """One row per filled column: column_name, method, fill_value (text), null_share."""
        rows = [(f.column_name, f.method,
                 None if f.fill_value is None else (float(f.fill_value) if f.method == "median" else None),
                 None if f.fill_value is None or f.method == "median" else str(f.fill_value),
                 float(f.null_share)) for f in self.fills]
        schema = "column_name string, method string, num double, txt string, null_share double"
        df = spark.createDataFrame(rows, schema)
        return df.select("column_name", "method",
                         F.coalesce(F.col("num").cast("string"), F.col("txt")).alias("fill_value"),
                         "null_share")

    def to_json(self) -> str:
        return json.dumps({"kept": self.kept, "dropped": self.dropped,
                           "pass_through": self.pass_through,
                           "fills": [f.__dict__ for f in self.fills]})

    @staticmethod
    def from_json(text: str) -> "Cleaner":
        d = json.loads(text)
        return Cleaner(kept=d["kept"], dropped=d["dropped"], pass_through=d["pass_through"],
                       fills=[ColumnFill(**f) for f in d["fills"]])


def fit_cleaner(kept_rows: DataFrame, key_columns: list[str] | None = None,
                threshold: float = SPARSE_THRESHOLD) -> Cleaner:
    """Learn sparse-column drops and fill values over status-filtered rows.

    Null shares come from one aggregate; medians are exact (interpolated) via
    :func:`select_ranks`; modes are the most frequent value, the smallest by
    code point on a tie, from one grouped count over all text columns.
    """
    key_columns = [c for c in (key_columns or KEY_COLUMNS) if c in kept_rows.columns]
    types = {f.name: f.dataType for f in kept_rows.schema.fields}
    shares_row = kept_rows.selectExpr(
        *[f"avg(CAST({ident(c)} IS NULL AS DOUBLE)) AS {ident(c)}" for c in key_columns]).collect()[0]
    shares = {c: (shares_row[c] if shares_row[c] is not None else 0.0) for c in key_columns}
    kept = [c for c in key_columns if shares[c] <= threshold]
    dropped = [c for c in key_columns if shares[c] > threshold]
    numeric = [c for c in kept if is_numeric(types[c])]
    text = [c for c in kept if not is_numeric(types[c])]

    medians = select_ranks(kept_rows, [RankTarget(key=c, value=f"CAST({ident(c)} AS DOUBLE)", q=0.5)
                                       for c in numeric])
    modes = most_frequent(kept_rows, text)
    fills = []
    for c in kept:
        if c in numeric:
            fills.append(ColumnFill(c, "median", medians[c].value, shares[c]))
        else:
            fills.append(ColumnFill(c, "mode", modes.get(c), shares[c]))
    return Cleaner(kept=kept, dropped=dropped, fills=fills)


def most_frequent(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Most frequent non-null value per text column; ties go to the smallest."""
    if not columns:
        return {}
    stack = ", ".join(f"{slit(c)}, CAST({ident(c)} AS STRING)" for c in columns)
    counts = (df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, value)")
              .where("value IS NOT NULL")
              .groupBy("column_name", "value").count())
    best = counts.groupBy("column_name").agg(
        F.expr("min_by(value, named_struct('neg', -`count`, 'v', value))").alias("mode"))
    return {r["column_name"]: r["mode"] for r in best.collect()}


def clean(raw: DataFrame, cleaner: Cleaner | None = None) -> tuple[DataFrame, Cleaner]:
    """Status filter, label, key columns, sparse drop and fill, in that order."""
    kept_rows = filter_status(raw)
    cleaner = cleaner or fit_cleaner(kept_rows)
    return cleaner.transform(kept_rows), cleaner
