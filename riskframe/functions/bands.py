"""Banding and labelling expressions: income bands, score bands, risk tiers,
IV strength and metric ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk tiers, best first, with their inclusive credit-score ranges.
TIER_RANGES = [
    ("Super Prime", 800, 900),
    ("Prime", 720, 799),
    ("Near Prime", 660, 719),
    ("Subprime", 600, 659),
    ("Deep Subprime", 300, 599),
]
TIER_ORDER = [name for name, _, _ in TIER_RANGES]
FALLBACK_TIER = "Deep Subprime"

# Score bands of the dashboard: right-closed upper edges and labels.
SCORE_BAND_EDGES = [299, 599, 659, 719, 799, 901]
SCORE_BAND_LABELS = ["300-599", "600-659", "660-719", "720-799", "800-900"]

APPROVAL_CUTOFF = 660

# IV strength labels and their lower limits.
IV_WEAK, IV_MEDIUM, IV_STRONG, IV_SUSPICIOUS = 0.02, 0.10, 0.30, 0.50

# Quality limits (acceptable, good, excellent) of the model summary.
RATING_LIMITS = {
    "ks": (0.30, 0.40, 0.50),
    "gini": (0.30, 0.45, 0.60),
    "auc": (0.60, 0.70, 0.80),
}


def income_band(annual_inc: Column) -> Column:
    """Five income bands; null and values in the gaps (e.g. 49,999.50) fall to '100k+'."""
    x = annual_inc
    return (F.when(x < 25000, "< 25k")
            .when(x.between(25000, 49999), "25k - 50k")
            .when(x.between(50000, 74999), "50k - 75k")
            .when(x.between(75000, 99999), "75k - 100k")
            .otherwise("100k+"))


def score_band(score: Column) -> Column:
    """Right-closed credit-score bands; null outside (299, 901]."""
    expr = None
    for lo, hi, label in zip(SCORE_BAND_EDGES[:-1], SCORE_BAND_EDGES[1:], SCORE_BAND_LABELS):
        cond = (score > lo) & (score <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(None).cast("string"))


def risk_tier_sql(score: str) -> str:
    """SQL of :func:`risk_tier`."""
    branches = " ".join(f"WHEN {score} BETWEEN {lo} AND {hi} THEN '{name}'" for name, lo, hi in TIER_RANGES)
    return f"CASE {branches} ELSE '{FALLBACK_TIER}' END"


def score_band_sql(score: str) -> str:
    """SQL of :func:`score_band`."""
    branches = " ".join(f"WHEN {score} > {lo} AND {score} <= {hi} THEN '{label}'"
                        for lo, hi, label in zip(SCORE_BAND_EDGES[:-1], SCORE_BAND_EDGES[1:], SCORE_BAND_LABELS))
    return f"CASE {branches} END"


def risk_tier(score: Column) -> Column:
    """First tier whose inclusive range holds the score, else Deep Subprime."""
    expr = None
    for name, lo, hi in TIER_RANGES:
        cond = (score >= lo) & (score <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(FALLBACK_TIER)


def tier_rank(tier: Column) -> Column:
    """Business rank of a tier name (1 = Super Prime); 0 when unknown."""
    return F.array_position(F.array(*[F.lit(t) for t in TIER_ORDER]), tier)


def iv_strength(iv: Column) -> Column:
    return (F.when(iv < IV_WEAK, "not useful")
            .when(iv < IV_MEDIUM, "weak")
            .when(iv < IV_STRONG, "medium")
            .when(iv <= IV_SUSPICIOUS, "strong")
            .when(iv > IV_SUSPICIOUS, "suspicious"))


def rating(value: Column, metric: str) -> Column:
    """'excellent' above c, 'good' in [b, c], 'acceptable' in [a, b), 'poor' below a."""
    a, b, c = RATING_LIMITS[metric]
    return (F.when(value > c, "excellent")
            .when(value >= b, "good")
            .when(value >= a, "acceptable")
            .when(value < a, "poor"))
