"""Feature engineering on cleaned loans.

Parses rate and term, caps ``dti`` at its exact 99th percentile and adds six
derived credit features. The cap is the only fitted value; the rest is one
projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.parsing import emp_length_sql, percent_sql, term_sql
from riskframe.functions.sqltext import dlit, ident
from riskframe.operators.quantiles import RankTarget, select_ranks

CAP_COLUMN = "dti"
CAP_QUANTILE = 0.99

DERIVED_FEATURES = ["payment_to_income", "delinq_flag", "fico_midpoint", "loan_to_income",
                    "emp_length_numeric", "annual_inc_log"]

# Candidate features for binning, in screening order.
CANDIDATE_FEATURES = [
    "fico_midpoint", "dti", "revol_util", "int_rate", "loan_to_income", "payment_to_income",
    "annual_inc_log", "emp_length_numeric", "loan_amnt", "funded_amnt", "installment",
    "open_acc", "pub_rec", "revol_bal", "total_acc", "out_prncp", "total_pymnt",
    "last_pymnt_amnt", "delinq_flag", "term",
]

# Numeric columns of the engineered book used by the profiling reports.
NUMERIC_COLUMNS = [
    "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "annual_inc", "dti",
    "delinq_2yrs", "fico_range_low", "fico_range_high", "open_acc", "pub_rec", "revol_bal",
    "revol_util", "total_acc", "out_prncp", "total_pymnt", "last_pymnt_amnt",
    "payment_to_income", "delinq_flag", "fico_midpoint", "loan_to_income",
    "emp_length_numeric", "annual_inc_log",
]


def cap_upper_sql(x: str, cap: float | None) -> str:
    """Values above ``cap`` become ``cap``; nulls stay null."""
    if cap is None:
        return x
    return f"CASE WHEN {x} > {dlit(cap)} THEN {dlit(cap)} ELSE {x} END"


def safe_ratio_sql(num: str, den: str) -> str:
    """``num / den``, 0.0 when ``den`` is 0 or either side is null."""
    return f"CAST(coalesce(try_divide({num}, {den}), 0.0D) AS DOUBLE)"


def payment_to_income_sql(installment: str, annual_inc: str) -> str:
    return safe_ratio_sql(installment, f"({annual_inc} / 12.0D)")


def loan_to_income_sql(loan_amnt: str, annual_inc: str) -> str:
    return safe_ratio_sql(loan_amnt, annual_inc)


def delinq_flag_sql(delinq_2yrs: str) -> str:
    return f"CAST(CASE WHEN {delinq_2yrs} > 0 THEN 1 ELSE 0 END AS INT)"


def fico_midpoint_sql(low: str, high: str) -> str:
    return f"CAST(({low} + {high}) / 2.0D AS DOUBLE)"


def annual_inc_log_sql(annual_inc: str) -> str:
    return f"CAST(log1p({annual_inc}) AS DOUBLE)"


def loan_to_income(loan_amnt: str, annual_inc: str) -> Column:
    return F.expr(loan_to_income_sql(ident(loan_amnt), ident(annual_inc)))


@dataclass
class FeatureEngineer:
    """Fitted feature state: the cap applied to ``dti``."""

    dti_cap: float | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Parse, cap and derive in one projection."""
        present = set(df.columns)
        cols = []
        for c in df.columns:
            x = ident(c)
            if c == "int_rate":
                cols.append(f"{percent_sql(x)} AS {x}")
            elif c == "term":
                cols.append(f"{term_sql(x)} AS {x}")
            elif c == CAP_COLUMN:
                cols.append(f"{cap_upper_sql(x, self.dti_cap)} AS {x}")
            else:
                cols.append(x)
        i = ident
        if {"installment", "annual_inc"} <= present:
            cols.append(f"{payment_to_income_sql(i('installment'), i('annual_inc'))} AS payment_to_income")
        if "delinq_2yrs" in present:
            cols.append(f"{delinq_flag_sql(i('delinq_2yrs'))} AS delinq_flag")
        if {"fico_range_low", "fico_range_high"} <= present:
            cols.append(f"{fico_midpoint_sql(i('fico_range_low'), i('fico_range_high'))} AS fico_midpoint")
        if {"loan_amnt", "annual_inc"} <= present:
            cols.append(f"{loan_to_income_sql(i('loan_amnt'), i('annual_inc'))} AS loan_to_income")
        if "emp_length" in present:
            cols.append(f"{emp_length_sql(i('emp_length'))} AS emp_length_numeric")
        if "annual_inc" in present:
            cols.append(f"{annual_inc_log_sql(i('annual_inc'))} AS annual_inc_log")
        return df.selectExpr(*cols)


def fit_cap(df: DataFrame, column: str = CAP_COLUMN, q: float = CAP_QUANTILE):
    """Exact linearly interpolated ``q`` percentile of a column's non-null values."""
    res = select_ranks(df, [RankTarget(key=column, value=f"CAST({ident(column)} AS DOUBLE)", q=q)])[column]
    return res


def fit_features(cleaned: DataFrame) -> FeatureEngineer:
    if CAP_COLUMN not in cleaned.columns:
        return FeatureEngineer(dti_cap=None)
    return FeatureEngineer(dti_cap=fit_cap(cleaned).value)


def engineer(cleaned: DataFrame, engineer_state: FeatureEngineer | None = None) -> tuple[DataFrame, FeatureEngineer]:
    state = engineer_state or fit_features(cleaned)
    return state.transform(cleaned), state
