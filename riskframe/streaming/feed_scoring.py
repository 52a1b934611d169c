"""Incremental scoring of application feed lines with Structured Streaming.

Lines are read as a file stream, parsed by the same JVM-side parser as the
batch job, scored with a stored linear model on a fixed score scale and
written per micro-batch. Each batch's output goes to a folder named by its
batch id with overwrite, so a batch replayed after a restart replaces its
own earlier attempt: the checkpoint plus idempotent batch writes give
exactly-once results without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.parsing import parse_term, try_parse_percent
from riskframe.operators.features import loan_to_income
from riskframe.operators.scoring import LinearModel, ScoreScale, pdo_score_sql
from riskframe.functions.bands import APPROVAL_CUTOFF, risk_tier_sql
from riskframe.functions.sqltext import dlit, ident, slit
from riskframe.sources.feed import accepted_rows, parse_feed_lines, rejected_rows
from riskframe.sources.loans import FEED_LINES_SCHEMA

SCORED_SCHEMA = ("file_name string, line_no int, loan_id bigint, predicted_proba double, raw_score double, "
                 "credit_score int, risk_tier string")
DECIDED_SCHEMA = f"{SCORED_SCHEMA}, decision string, reasons array<string>"
SCORED_COLUMNS = [column.split()[0] for column in SCORED_SCHEMA.split(", ")]


def decline_reasons(model: LinearModel, means: dict[str, float]) -> Column:
    """Features that raise an application's risk above the mean loan's, strongest first; the strongest one if none does."""
    weights = ", ".join(f"struct({dlit(-weight)} * ({ident(name)} - {dlit(means[name])}) AS safer, {slit(name)} AS feature)"
                        for name, weight in model.weights.items())
    ranked = f"array_sort(array({weights}))"
    return F.expr(f"transform(slice({ranked}, 1, greatest(1, size(filter({ranked}, r -> r.safer < 0)))), r -> r.feature)")


def score_applications(accepted: DataFrame, model: LinearModel, scale: ScoreScale,
                       means: dict[str, float] | None = None) -> DataFrame:
    """Parse rate and term, derive loan_to_income and score every application.

    With the ``means`` of the model's features, each also gets a decision at the approval
    cutoff ('refer' without a score), and a declined one its reasons.

    Probability and scores are null when the rate or term is missing or
    does not parse; credit scores are clamped to the book's 300-900 scale.
    """
    feats = accepted.select(
        "file_name", "line_no", "loan_id",
        try_parse_percent("int_rate").alias("int_rate"),
        parse_term("term").alias("term"),
        loan_to_income("loan_amnt", "annual_inc").alias("loan_to_income"),
        F.col("loan_amnt"), F.col("annual_inc"), F.col("installment"), F.col("dti"),
        F.col("fico_range_low"), F.col("fico_range_high"))
    p = f"CASE WHEN `int_rate` IS NOT NULL AND `term` IS NOT NULL THEN {model.probability_sql()} END"
    scored = feats.selectExpr("*", f"{p} AS predicted_proba").selectExpr("*", f"{pdo_score_sql('`predicted_proba`')} AS raw_score")
    score = scale.scaled_sql("`raw_score`", clamp=True)
    scored = scored.selectExpr("*", f"{score} AS credit_score",
                               f"CASE WHEN {score} IS NOT NULL THEN {risk_tier_sql(score)} END AS risk_tier")
    if means is None:
        return scored.select(*SCORED_COLUMNS)
    decision = F.when(F.col("credit_score") >= APPROVAL_CUTOFF, "approve").when(F.col("credit_score").isNull(), "refer")
    return scored.withColumn("decision", decision.otherwise("decline")).select(
        *SCORED_COLUMNS, "decision", F.when(F.col("decision") == "decline", decline_reasons(model, means)).alias("reasons"))


def start_feed_scoring(spark: SparkSession, source_dir: str, out_path: str, checkpoint_path: str,
                       model: LinearModel, scale: ScoreScale, available_now: bool = True,
                       max_files_per_trigger: int | None = None, file_glob: str | None = None,
                       means: dict[str, float] | None = None):
    """Start the streaming scorer over the Parquet files of ``source_dir``
    (optionally only those matching ``file_glob``); returns the ``StreamingQuery``.

    With ``means``, scored rows carry decisions too. Scored rows land in ``<out_path>/scored/batch=<id>`` and rejected lines
    with their reason in ``<out_path>/quarantine/batch=<id>``.
    """
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    lines = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_lines(batch)
        scored = score_applications(accepted_rows(parsed), model, scale, means)
        scored.write.mode("overwrite").parquet(f"{out_path}/scored/batch={batch_id}")
        rejected_rows(parsed).write.mode("overwrite").parquet(f"{out_path}/quarantine/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
