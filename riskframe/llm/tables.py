"""Reading the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents without a doc_id are numbered from here on.
UNNUMBERED = 1 << 62


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, with the columns it has."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_number() -> Column:
    """doc_id, or for a row without one a number from ``UNNUMBERED`` on that its text decides."""
    stand_in = F.xxhash64("text").bitwiseAND(F.lit(UNNUMBERED - 1)).bitwiseOR(F.lit(UNNUMBERED))
    return F.coalesce("doc_id", stand_in)
