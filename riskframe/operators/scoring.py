"""Scorecard application: probability, points-to-double-odds score, scaling
to 300-900 and risk tiers.

A stored model is a handful of coefficients, so applying it is a projection
with literal weights: no shuffle, no Python worker. The only fitted values
are the least and greatest raw score of the book, which fix the 300-900
scale; later batches are clamped onto the same scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.bands import risk_tier_sql
from riskframe.functions.sqltext import dlit, ident

# Points-to-double-odds scaling: base score, points per doubling, odds factor.
BASE_SCORE = 600.0
PDO = 20.0
ODDS_FACTOR = 19.0
PROBA_EPS = 1e-6
SCORE_MIN, SCORE_MAX = 300, 900
INTERCEPT = "intercept"


@dataclass
class LinearModel:
    """Coefficients on the log-odds of default."""

    intercept: float
    weights: dict[str, float]

    def log_odds_sql(self) -> str:
        z = dlit(self.intercept)
        for name, w in self.weights.items():
            z = f"({z} + {dlit(w)} * CAST({ident(name)} AS DOUBLE))"
        return z

    def probability_sql(self) -> str:
        return f"CAST(1.0D / (1.0D + exp(-({self.log_odds_sql()}))) AS DOUBLE)"

    def probability(self) -> Column:
        return F.expr(self.probability_sql())


def load_linear_model(coefficients: DataFrame, model_version: str) -> LinearModel:
    """Read one model's weights from the coefficient table (a small fixed table)."""
    rows = (coefficients.where(F.col("model_version") == model_version)
            .select("feature", "coefficient").collect())
    if not rows:
        raise ValueError(f"no coefficients for model {model_version}")
    intercept = 0.0
    weights: dict[str, float] = {}
    for r in rows:
        if r["feature"] == INTERCEPT:
            intercept = float(r["coefficient"])
        else:
            weights[r["feature"]] = float(r["coefficient"])
    return LinearModel(intercept=intercept, weights=dict(sorted(weights.items())))


def clip_keep_null_sql(x: str, lo: float, hi: float) -> str:
    """Clip to [lo, hi] but keep null as null (``least``/``greatest`` would not)."""
    return f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) ELSE least(greatest({x}, {dlit(lo)}), {dlit(hi)}) END"


def pdo_score_sql(proba: str) -> str:
    """``600 + 20 * log2(((1 - q) / q) * 19)`` with q clipped to [1e-6, 1 - 1e-6]."""
    q = clip_keep_null_sql(proba, PROBA_EPS, 1.0 - PROBA_EPS)
    return (f"CAST({dlit(BASE_SCORE)} + {dlit(PDO)} * log2(((1.0D - {q}) / {q}) * {dlit(ODDS_FACTOR)}) "
            f"AS DOUBLE)")


def pdo_score(proba: str) -> Column:
    return F.expr(pdo_score_sql(ident(proba)))


@dataclass
class ScoreScale:
    """Least and greatest raw score of the book that fixed the scale."""

    low: float | None
    high: float | None

    def scaled_sql(self, raw: str, clamp: bool = False) -> str:
        """``300 + 600 (raw - low) / (high - low)`` rounded half to even.

        A constant book (high == low) gives 300 for every row. With ``clamp``
        the value is first limited to 300..900, for batches scored later.
        """
        if self.low is None or self.high is None:
            return "CAST(NULL AS INT)"
        if self.high == self.low:
            return f"CAST(CASE WHEN {raw} IS NOT NULL THEN {SCORE_MIN} END AS INT)"
        span = float(self.high) - float(self.low)
        x = (f"({dlit(SCORE_MIN)} + {dlit(SCORE_MAX - SCORE_MIN)} * ({raw} - {dlit(self.low)}) "
             f"/ {dlit(span)})")
        if clamp:
            x = clip_keep_null_sql(x, float(SCORE_MIN), float(SCORE_MAX))
        return f"CAST(rint({x}) AS INT)"


def fit_scale(raw_scored: DataFrame, raw_col: str = "raw_score") -> ScoreScale:
    row = raw_scored.agg(F.min(raw_col).alias("lo"), F.max(raw_col).alias("hi")).collect()[0]
    return ScoreScale(low=row["lo"], high=row["hi"])


def with_probability(df: DataFrame, model: LinearModel) -> DataFrame:
    """Append predicted_proba and raw_score (one projection)."""
    p = model.probability_sql()
    return df.selectExpr("*", f"{p} AS predicted_proba", f"{pdo_score_sql(p)} AS raw_score")


def with_scores(df: DataFrame, scale: ScoreScale, clamp: bool = False) -> DataFrame:
    """Append credit_score and risk_tier (one projection)."""
    score = scale.scaled_sql("`raw_score`", clamp=clamp)
    return df.selectExpr("*", f"{score} AS credit_score",
                         f"CASE WHEN {score} IS NOT NULL THEN {risk_tier_sql(score)} END AS risk_tier")


def score_book(features: DataFrame, model: LinearModel, scale: ScoreScale | None = None) -> tuple[DataFrame, ScoreScale]:
    """Append predicted_proba, raw_score, credit_score and risk_tier to every row."""
    with_raw = with_probability(features, model)
    scale = scale or fit_scale(with_raw)
    return with_scores(with_raw, scale), scale
