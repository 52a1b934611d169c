"""The flow from raw loans to model metrics in stages that a later run can go on from.

Every stage works on tables that earlier ones wrote, and notes in a journal what it
wrote and from which content. A run takes over the stages that a former one
finished, as long as their inputs still hold the same values.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import riskframe
from riskframe.operators import metrics
from riskframe.operators.cleaning import filter_status, fit_cleaner
from riskframe.operators.features import fit_features
from riskframe.operators.model import fit_logistic
from riskframe.operators.sampling import StratifiedSplit
from riskframe.operators.scoring import fit_scale, with_probability, with_scores
from riskframe.plans.binning_jobs import fit_woe_stage
from riskframe.session import shared_dir, stage_path
from riskframe.sources.journal import Journal, content_of
from riskframe.sources.loans import read_table, with_null_tokens
from riskframe.sources.sinks import write_table

JOURNAL_SCHEMA = "stage string, version string, inputs string, path string, rows long, content string"


class StageResult(NamedTuple):
    """What a run knows of a stage: its table's place, rows, and whether a former run had written it."""

    stage: str
    path: str
    rows: int
    reused: bool


def _taken_over(spark: SparkSession, journal: Journal, stage: str, inputs: str) -> tuple[str, int, str] | None:
    """Path, rows and content of a finished stage with these inputs whose table is still as it was written."""
    done = journal.entries().where((F.col("stage") == stage) & (F.col("inputs") == inputs)
                                   & (F.col("version") == riskframe.__version__))
    for entry in done.collect():
        try:
            rows, content = content_of(spark.read.parquet(entry.path))
        except AnalysisException:
            continue
        if content == entry.content:
            return entry.path, rows, content
    return None


def run_stages(source: DataFrame, stages: dict[str, Callable[[DataFrame], DataFrame]],
               journal_path: str) -> list[StageResult]:
    """Run named stages in order, each on the table of the one before, the first on ``source``.

    A stage is taken over from the journal if a run finished it on the same content
    and all stages before it are taken over too. It enters the journal only after its
    table is complete, so one that stopped halfway runs again, in a new folder.
    """
    spark = source.sparkSession
    journal = Journal(spark, journal_path, JOURNAL_SCHEMA)
    results, current, (_, content), reused = [], source, content_of(source), True
    for stage, work in stages.items():
        found = _taken_over(spark, journal, stage, content) if reused else None
        reused = found is not None
        if found is None:
            path = stage_path(spark, stage)
            rows, output = content_of(write_table(work(current), path))
            journal.add((stage, riskframe.__version__, content, path, rows, output))
            found = path, rows, output
        path, rows, content = found
        current = spark.read.parquet(path)
        results.append(StageResult(stage, path, rows, reused))
    return results


def clean(records: DataFrame) -> DataFrame:
    """Cleaned loans with final outcomes from raw loan records."""
    final = with_null_tokens(filter_status(records))
    return fit_cleaner(final).transform(final)


def features(cleaned: DataFrame) -> DataFrame:
    """Cleaned loans with parsed, capped and derived features."""
    return fit_features(cleaned).transform(cleaned)


def woe(engineered: DataFrame) -> DataFrame:
    """The Weight-of-Evidence matrix of the selected features."""
    return fit_woe_stage(engineered).matrix(engineered)


def scorecard(matrix: DataFrame) -> DataFrame:
    """Probability, score and tier of every loan, by a model fitted on the train side of the matrix."""
    names = [name for name in matrix.columns if name.endswith("_woe")]
    split = StratifiedSplit(label=metrics.LABEL, hash_columns=tuple(matrix.columns)).fit(matrix)
    model = fit_logistic(split.weights(matrix), names, metrics.LABEL, weight_col="train_weight").linear_model()
    rated = with_probability(matrix, model)
    return with_scores(rated, fit_scale(rated))


def evaluation(scored: DataFrame) -> DataFrame:
    """One row with KS, Gini and AUC of the scored loans."""
    return metrics.ks_exact(scored).select("ks").crossJoin(metrics.gini_from_auc(metrics.roc_auc(scored)))


STAGES = {"clean": clean, "features": features, "woe": woe, "scorecard": scorecard, "evaluation": evaluation}


def resume_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages from raw loans to model metrics; a stopped or repeated run goes on where inputs are unchanged."""
    results = run_stages(read_table(spark, data_dir, "loan_book"), STAGES, f"{shared_dir(spark)}/riskframe/finished_stages")
    return spark.createDataFrame([(step, r.stage, r.rows, r.reused) for step, r in enumerate(results, 1)],
                                 "step int, stage string, rows bigint, reused boolean")
