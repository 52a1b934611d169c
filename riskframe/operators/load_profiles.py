"""Profiles of a growing table from one small stored summary per load.

A summary holds counts, extremes and a quantile sketch of every numeric column.
Summaries merge, so the profile as of any month is made from those up to it, and a
new load costs one pass over its own rows. A sketch takes a few kilobytes whatever it
sums up, and merging doesn't add to its error of about 0.4% of ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from riskframe.functions.sqltext import ident, slit

SKETCH_SIZE = 800
QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p99": 0.99}
SUMMARY_SCHEMA = ("load_month string, column_name string, rows bigint, non_null bigint, min_value double, "
                  "max_value double, sketch binary")


def numeric_columns(schema: StructType) -> list[str]:
    """The measures of a table: columns of type double and int."""
    return [f.name for f in schema.fields if isinstance(f.dataType, (DoubleType, IntegerType))]


def summarise_loads(df: DataFrame, columns: list[str], time: str) -> DataFrame:
    """A row per month of ``time`` and column, as in ``SUMMARY_SCHEMA``; NaN counts as null."""
    values = df.select(F.date_format(time, "yyyy-MM").alias("load_month"), *(
        F.expr(f"nanvl(CAST({ident(name)} AS DOUBLE), CAST(NULL AS DOUBLE))").alias(f"v{k}") for k, name in enumerate(columns)))
    measures = [F.count("*").alias("rows")]
    for k in range(len(columns)):
        measures += [F.count(f"v{k}").alias(f"n{k}"), F.min(f"v{k}").alias(f"low{k}"), F.max(f"v{k}").alias(f"high{k}"),
                     F.kll_sketch_agg_double(f"v{k}", SKETCH_SIZE).alias(f"sketch{k}")]
    parts = ", ".join(f"{slit(name)}, n{k}, low{k}, high{k}, sketch{k}" for k, name in enumerate(columns))
    return values.groupBy("load_month").agg(*measures).selectExpr(
        "load_month", "rows", f"stack({len(columns)}, {parts}) AS (column_name, non_null, min_value, max_value, sketch)"
    ).select(*(column.split()[0] for column in SUMMARY_SCHEMA.split(", ")))


def profile_by_load(summaries: DataFrame) -> DataFrame:
    """Per load month and column: counts, extremes and quantiles of all rows loaded up to then.

    Months may have any number of summaries. Without values, all but the counts is null.
    """
    months = summaries.groupBy("column_name", "load_month").agg(
        F.sum("rows").alias("rows"), F.sum("non_null").alias("non_null"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    # One row per month and column, so a column's window is small.
    upto = Window.partitionBy("column_name").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = months.select(
        "load_month", "column_name", F.sum("rows").over(upto).alias("rows"), F.sum("non_null").over(upto).alias("non_null"),
        F.min("min_value").over(upto).alias("min_value"), F.max("max_value").over(upto).alias("max_value"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(upto).alias("sketch"))
    quantiles = [f"CASE WHEN non_null > 0 THEN kll_sketch_get_quantile_double(sketch, {q}D) END AS {name}"
                 for name, q in QUANTILES.items()]
    return merged.selectExpr("load_month", "column_name", "rows", "non_null", "min_value", *quantiles, "max_value")
