"""A table with one current record per key, kept up to date from a stream of exports.

Each micro-batch is reduced to its latest record per key and written as a change
file named by its batch. The current table is the latest record over the last
published table and the changes since. Taking the latest is the same in any order
and any number of times, so repeated, late and replayed records do no harm, and only
changed keys are written per batch; publishing merges them in one shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from riskframe.functions.sqltext import ident
from riskframe.sources.journal import Journal, read_if_written
from riskframe.sources.sinks import write_table


def latest_records(records: DataFrame, key: str, time: str) -> DataFrame:
    """The record with the latest ``time`` of every key, whole and unchanged.

    Among different records with one time the choice depends on their values alone, not
    on their order. A record without time loses to any other.
    """
    others = [name for name in records.columns if name not in (key, time)]
    latest = F.max(F.struct(time, *map(ident, others))).alias("latest")
    return records.groupBy(key).agg(latest).select(
        *(F.col(key) if name == key else F.col(f"latest.{ident(name)}") for name in records.columns))


class CurrentTable:
    """The current records under ``path``: changes by batch, and published tables."""

    def __init__(self, path: str, key: str, time: str):
        self.path, self.key, self.time = path, key, time

    def collect_changes(self, records: DataFrame) -> StreamingQuery:
        """Start a query that takes in all records of a stream that are there now; it goes on where it stopped."""
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # A batch that runs again after a stop replaces what it had written.
            latest_records(batch, self.key, self.time).write.mode("overwrite").parquet(
                f"{self.path}/changes/batch={batch_id}")
        return (records.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
                .option("checkpointLocation", f"{self.path}/checkpoint").start())

    def publish(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Merge the changes since the last published table into a new one and return it."""
        published = Journal(spark, f"{self.path}/published", "batch int")
        last = published.entries().agg(F.max("batch")).first()[0]
        changes = read_if_written(spark, f"{self.path}/changes", StructType([*schema.fields, StructField("batch", IntegerType())]))
        newest = changes.agg(F.max("batch")).first()[0]
        if last is None or (newest is not None and newest > last):
            new = changes.where(F.lit(last is None) | (F.col("batch") > F.lit(last))).drop("batch")
            before = new.limit(0) if last is None else spark.read.parquet(f"{self.path}/current/upto={last}")
            last = -1 if newest is None else newest
            write_table(latest_records(before.unionByName(new), self.key, self.time), f"{self.path}/current/upto={last}")
            published.add((last,))
        return spark.read.parquet(f"{self.path}/current/upto={last}")
