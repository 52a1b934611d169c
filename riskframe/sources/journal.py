"""Records of finished work in the shared folder, so that later runs can go on from it."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.session import shared_dir


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Journal:
    """A small table that only grows; Spark's commit makes each entry appear whole or not at all."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def entries(self) -> DataFrame:
        return read_if_written(self.spark, self.path, self.schema)

    def add(self, *rows: tuple) -> None:
        self.spark.createDataFrame(list(rows), self.schema).coalesce(1).write.mode("append").parquet(self.path)


def lasting_path(spark: SparkSession, name: str, *facts: object) -> str:
    """The folder of the job ``name`` for these facts, the same in every run."""
    return f"{shared_dir(spark)}/riskframe/{name}-{hashlib.sha256(repr(facts).encode()).hexdigest()[:16]}"


def content_of(df: DataFrame) -> tuple[int, str]:
    """Number of rows, and a hash of all values that doesn't depend on the order of rows."""
    values = [f"`{name}`" for name in df.columns]
    row = df.select(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")).agg(
        F.count("*").alias("n"), *(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in "ab")).first()
    return row.n, f"{df.schema.simpleString()} {row.n} {row.a} {row.b}"


def unchanged_files_path(spark: SparkSession, base: str, source: str) -> str:
    """A folder under ``base`` for work on the files of ``source`` that goes on as files are added.

    When a file that was there before has been replaced or removed, what was made
    of it is no longer right, and a new folder starts the work afresh.
    """
    schema = "run int, path string, length long, modificationTime timestamp"
    journal = read_if_written(spark, f"{base}/files", schema)
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    run = journal.agg(F.max("run")).first()[0] or 0
    known = journal.where(F.col("run") == run).drop("run")
    if known.exceptAll(files).isEmpty():
        new = files.exceptAll(known)
    else:
        run, new = run + 1, files
    new.select(F.lit(run).alias("run"), "*").coalesce(1).write.mode("append").parquet(f"{base}/files")
    return f"{base}/run-{run}"
