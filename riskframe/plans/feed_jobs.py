"""Jobs on arriving data: the application-feed parser with quarantine, the streaming
scorer, drift against the loan book, and the table of current loans. Each is a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.parsing import try_parse_percent
from riskframe.operators.binning import load_bin_specs
from riskframe.operators.drift import population_stability
from riskframe.operators.load_profiles import SUMMARY_SCHEMA, numeric_columns, summarise_loads
from riskframe.operators.load_profiles import profile_by_load as profiles_of
from riskframe.plans.book import FROZEN_MODEL, loan_book
from riskframe.session import stage_path
from riskframe.sources.feed import accepted_rows, parse_feed_lines, rejected_rows
from riskframe.sources.journal import lasting_path, read_if_written, unchanged_files_path
from riskframe.sources.loans import LOAN_BOOK_SCHEMA, read_table, table_path, table_pattern
from riskframe.sources.sinks import write_table
from riskframe.streaming.current_records import CurrentTable
from riskframe.streaming.feed_scoring import DECIDED_SCHEMA, SCORED_COLUMNS, SCORED_SCHEMA, start_feed_scoring


def parse_loan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed application rows from raw feed lines; malformed lines go to a
    quarantine table with file name, line number and reason."""
    parsed = parse_feed_lines(read_table(spark, data_dir, "loan_feed_lines"))
    base = stage_path(spark, "loan_feed")
    write_table(rejected_rows(parsed), f"{base}/quarantine")
    return write_table(accepted_rows(parsed), f"{base}/applications")


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feed lines as a stream with the frozen model on the scored book's scale.

    Runs the stream until all available input is processed and returns all scored
    rows. Another run goes on where the last one stopped, with the lines that have
    arrived since; it starts afresh when the model, the scale or a file has changed.
    """
    book = loan_book(spark, data_dir)
    model = book.model(FROZEN_MODEL)
    scale = book.scale(FROZEN_MODEL)
    source = table_path(data_dir, "loan_feed_lines")
    base = unchanged_files_path(spark, lasting_path(spark, "stream_score_feed", source, model, scale), source)
    query = start_feed_scoring(spark, table_pattern(data_dir, "loan_feed_lines"), f"{base}/out", f"{base}/checkpoint",
                               model, scale, available_now=True)
    query.awaitTermination()
    return read_if_written(spark, f"{base}/out/scored", SCORED_SCHEMA).select(*SCORED_COLUMNS)


def decide_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve, decline or refer every application as it arrives, with the main reasons for each decline.

    A reason is a feature that raises the application's risk above that of the loan
    book's mean. Runs go on from each other as those of the feed scorer do.
    """
    book = loan_book(spark, data_dir)
    model, scale = book.model(FROZEN_MODEL), book.scale(FROZEN_MODEL)
    # Decimal sums don't depend on the order of rows, so that a later run finds the same means.
    means = book.scored().select(*(F.avg(F.col(name).cast("decimal(24,12)")).cast("double").alias(name)
                                   for name in model.weights)).first().asDict()
    source = table_path(data_dir, "loan_feed_lines")
    base = unchanged_files_path(spark, lasting_path(spark, "decide_applications", source, model, scale, means), source)
    start_feed_scoring(spark, table_pattern(data_dir, "loan_feed_lines"), f"{base}/out", f"{base}/checkpoint",
                       model, scale, means=means).awaitTermination()
    return read_if_written(spark, f"{base}/out/scored", DECIDED_SCHEMA).select(
        "file_name", "line_no", "loan_id", "credit_score", "decision", "reasons")


def current_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every loan: a table that takes in loan exports as they arrive.

    Each run merges what has arrived since the last one, in any order and with any repeats.
    """
    source = table_path(data_dir, "loan_book")
    base = unchanged_files_path(spark, lasting_path(spark, "current_loans", source), source)
    table = CurrentTable(base, key="loan_id", time="loaded_at")
    exports = spark.readStream.schema(LOAN_BOOK_SCHEMA).parquet(table_pattern(data_dir, "loan_book"))
    table.collect_changes(exports).awaitTermination()
    return table.publish(spark, LOAN_BOOK_SCHEMA)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far incoming applications have moved from the loan book that the model was built on.

    Population stability index per feature over the given bins, with the bins' shares on both sides.
    """
    book = loan_book(spark, data_dir)
    loans = book.features()
    accepted = accepted_rows(parse_feed_lines(read_table(spark, data_dir, "loan_feed_lines")))
    rate = F.when(try_parse_percent("int_rate").isNotNull(), F.col("int_rate"))
    incoming = book.engineer().transform(accepted.withColumn("int_rate", rate))
    shared = [name for name in loans.columns if name in incoming.columns]
    specs = load_bin_specs(read_table(spark, data_dir, "bin_edges"), present=shared)
    return population_stability(loans, incoming, specs, "book", "feed")


def profile_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the loan book as of each month of loading, written as a table.

    Each run summarises only the files that have arrived since the last one.
    """
    source = table_path(data_dir, "loan_book")
    base = unchanged_files_path(spark, lasting_path(spark, "profile_by_load", source), source)
    columns = numeric_columns(LOAN_BOOK_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summarise_loads(batch, columns, "loaded_at").write.mode("overwrite").parquet(f"{base}/summaries/batch={batch_id}")
    loads = spark.readStream.schema(LOAN_BOOK_SCHEMA).parquet(table_pattern(data_dir, "loan_book"))
    (loads.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
     .option("checkpointLocation", f"{base}/checkpoint").start().awaitTermination())
    summaries = read_if_written(spark, f"{base}/summaries", SUMMARY_SCHEMA)
    return write_table(profiles_of(summaries), stage_path(spark, "profile_by_load"))
