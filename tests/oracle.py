"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["loan_book", "loan_scores", "loan_feed_lines", "scorecard_coefficients", "bin_edges",
          "portfolio_slices"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "as_tuple"):  # Decimal
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA
                                   else v, digits) for v in rec))
    return out


DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                 "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz", "SMALLINT": "smallint"}


def compare(spark_df, sql: str, data_dir: str, digits: int = 9, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty when equal):
    column names, column types, row count and values (floats to ``digits``
    significant digits; rows sorted unless ``ordered``)."""
    rel = duck(data_dir).sql(sql)
    duck_types = [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    expected = rel.df()
    got = spark_df.toPandas()
    problems = []
    spark_types = [t for _, t in spark_df.dtypes]
    if spark_types != duck_types:
        problems.append(f"types differ: {spark_types} vs {duck_types}")
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        return problems
    g, e = rows_of(got, digits), rows_of(expected, digits)
    if len(g) != len(e):
        problems.append(f"row count {len(g)} vs {len(e)}")
    key = lambda r: tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in r)
    if not ordered:
        g, e = sorted(g, key=key), sorted(e, key=key)
    for a, b in zip(g, e):
        if a != b:
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
