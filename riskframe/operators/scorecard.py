"""A fitted scorecard bundle: cleaning fills, feature cap, model weights and
score scale, saved as one small JSON document and applied to new loans.

Fitting happens on a book (a few aggregate passes); applying is one
projection, so a saved scorecard scores any later batch, batch or stream,
exactly like the book it was fitted on.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import Cleaner, filter_status, fit_cleaner
from riskframe.operators.features import FeatureEngineer, fit_features
from riskframe.operators.scoring import LinearModel, ScoreScale, fit_scale, with_probability, with_scores


@dataclass
class Scorecard:
    cleaner: Cleaner
    engineer: FeatureEngineer
    model: LinearModel
    scale: ScoreScale

    def transform(self, raw: DataFrame, final_only: bool = True) -> DataFrame:
        """Clean, engineer and score raw loan records (missing tokens already null).

        Later batches are clamped onto the fitted 300-900 scale.
        """
        rows = filter_status(raw) if final_only else raw
        feats = self.engineer.transform(self.cleaner.transform(rows))
        return with_scores(with_probability(feats, self.model), self.scale, clamp=True)

    def to_json(self) -> str:
        return json.dumps({
            "cleaner": json.loads(self.cleaner.to_json()),
            "dti_cap": self.engineer.dti_cap,
            "intercept": self.model.intercept, "weights": self.model.weights,
            "scale": [self.scale.low, self.scale.high],
        })

    @staticmethod
    def from_json(text: str) -> "Scorecard":
        d = json.loads(text)
        return Scorecard(cleaner=Cleaner.from_json(json.dumps(d["cleaner"])),
                         engineer=FeatureEngineer(dti_cap=d["dti_cap"]),
                         model=LinearModel(intercept=d["intercept"], weights=d["weights"]),
                         scale=ScoreScale(low=d["scale"][0], high=d["scale"][1]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorecard as one JSON text file at ``path`` (any Hadoop path)."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Scorecard":
        return Scorecard.from_json(spark.read.text(path).collect()[0]["value"])


def fit_scorecard(raw: DataFrame, model: LinearModel) -> Scorecard:
    """Fit fills, cap and score scale on a raw book for a given linear model."""
    kept = filter_status(raw)
    cleaner = fit_cleaner(kept)
    cleaned = cleaner.transform(kept)
    engineer = fit_features(cleaned)
    scale = fit_scale(with_probability(engineer.transform(cleaned), model))
    return Scorecard(cleaner, engineer, model, scale)
