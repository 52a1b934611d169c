"""Writers for stage tables and report tables.

Stage tables are Parquet folders under the shared folder of
``spark.checkpoint.dir``. Reading a written stage back also cuts the lineage,
so a lost executor never forces the whole chain to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import stage_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table, read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_stage(df: DataFrame, name: str, spark: SparkSession | None = None) -> tuple[DataFrame, str]:
    """Write one stage table to a fresh folder of this run; return it and its path."""
    spark = spark or df.sparkSession
    path = stage_path(spark, name)
    return write_table(df, path), path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as headered CSV at ``path`` (overwriting), for tools that
    import text files. ``single_file`` is for small reports only."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", True)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
