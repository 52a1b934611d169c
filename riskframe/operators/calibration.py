"""Credit scores against outcomes: calibrated default probabilities, moves between tiers, and two models compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.bands import APPROVAL_CUTOFF
from riskframe.operators.scoring import LinearModel, ScoreScale, pdo_score_sql

CALIBRATION_SCHEMA = "min_score int, max_score int, loans bigint, defaults bigint, default_rate double"


def falling_rates(counts: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Ranges (first, last, loans, defaults) of the (score, loans, defaults) in ``counts`` with falling default rates.

    Neighbours are merged while the higher scores don't default less, which gives the
    closest falling rates in least squares.
    """
    out: list[tuple[int, int, int, int]] = []
    for score, loans, defaults in sorted(counts):
        first = score
        while out and defaults * out[-1][2] >= out[-1][3] * loans:
            first, _, more_loans, more_defaults = out.pop()
            loans, defaults = loans + more_loans, defaults + more_defaults
        out.append((first, score, loans, defaults))
    return out


def calibrate_scores(scored: DataFrame, label: str = "bad_loan") -> DataFrame:
    """Default rate per range of credit scores, strictly falling as scores rise.

    Only counts per score leave the tasks, at most one for each score from 300 to 900.
    Loans without a score take no part.
    """
    counts = scored.where("credit_score is not null").groupBy("credit_score").agg(F.count("*"), F.sum(label)).collect()
    return scored.sparkSession.createDataFrame(
        [(*found, found[3] / found[2]) for found in falling_rates([tuple(r) for r in counts])], CALIBRATION_SCHEMA)


def tier_migration(scores: DataFrame) -> DataFrame:
    """Moves between risk tiers from one stored score of a loan to its next, per model version.

    Of scores with equal loan, version and time the one with the greatest score_id
    counts. Tiers are compared as stored; a null is a tier of its own.
    """
    once = scores.groupBy("model_version", "loan_id", "scored_at").agg(
        F.max_by(F.struct("risk_tier", "credit_score"), "score_id").alias("score"))
    history = Window.partitionBy("model_version", "loan_id").orderBy("scored_at")
    moves = once.withColumn("earlier", F.lag("score").over(history)).where("earlier is not null")
    counts = moves.groupBy("model_version", F.col("earlier.risk_tier").alias("from_tier"),
                           F.col("score.risk_tier").alias("to_tier")).agg(
        F.count("*").alias("moves"), F.avg(F.col("score.credit_score") - F.col("earlier.credit_score")).alias("change"))
    out_of = F.sum("moves").over(Window.partitionBy("model_version", "from_tier"))
    return counts.select("model_version", "from_tier", "to_tier", "moves", (F.col("moves") / out_of).alias("share"),
                         F.col("change").alias("avg_score_change"))


def compare_models(loans: DataFrame, old: LinearModel, new: LinearModel, old_name: str, new_name: str,
                   label: str = "bad_loan", cutoff: int = APPROVAL_CUTOFF) -> DataFrame:
    """Loans, defaults and funded amount by whether each of two models approves: always four rows.

    Each model's scores are scaled to the same loans, those with all features of both models.
    """
    features = sorted({*old.weights, *new.weights})
    raw = loans.dropna(subset=features).selectExpr(
        label, "funded_amnt", *(f"{pdo_score_sql(model.probability_sql())} AS raw{k}" for k, model in enumerate((old, new))))
    ends = raw.agg(F.min("raw0"), F.max("raw0"), F.min("raw1"), F.max("raw1")).first()
    names = [f"{old_name}_approves", f"{new_name}_approves"]
    judged = raw.selectExpr("*", *(f"{ScoreScale(*ends[2 * k:2 * k + 2]).scaled_sql(f'raw{k}')} >= {cutoff} AS {name}"
                                   for k, name in enumerate(names)))
    found = judged.groupBy(*names).agg(F.count("*").alias("loans"), F.sum(label).alias("defaults"),
                                       F.sum("funded_amnt").alias("funded"))
    pairs = loans.sparkSession.createDataFrame([(a, b) for a in (False, True) for b in (False, True)],
                                               ", ".join(f"{name} boolean" for name in names))
    return pairs.join(found, names, "left").fillna(0, ["loans", "defaults", "funded"]).selectExpr(
        *names, "loans", "try_divide(loans, sum(loans) OVER ()) AS share", "defaults",
        "try_divide(defaults, loans) AS default_rate", "funded")
