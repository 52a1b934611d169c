"""Column functions on small hand-made inputs with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.functions.bands import income_band, risk_tier_sql, score_band_sql
from riskframe.functions.parsing import issue_month, parse_emp_length, parse_term, try_parse_percent
from riskframe.functions.rounding import percent_half_up, round_half_even
from riskframe.operators.scoring import ScoreScale, pdo_score
from riskframe.sources.loans import with_null_tokens


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_null_tokens_keep_NONE(spark):
    df = with_null_tokens(one_col(spark, ["n/a", "None", "NONE", "", "NaN", "RENT"]))
    assert [r.x for r in df.collect()] == [None, None, "NONE", None, None, "RENT"]


def test_emp_length(spark):
    values = ["< 1 year", "<1", "1 year", "10+ years", "100", "15 years", "unknown", None, "  3 years\t"]
    got = [r.y for r in one_col(spark, values).select(parse_emp_length("x").alias("y")).collect()]
    assert got == [0, 0, 1, 10, 10, 15, 0, 0, 3]


def test_term_and_percent(spark):
    df = one_col(spark, [" 36 months", "months", "60", None])
    assert [r.y for r in df.select(parse_term("x").alias("y")).collect()] == [36.0, None, 60.0, None]
    rates = one_col(spark, ["13.56%", " 7.90%", "13.56 %", "13.56", "n/a", None])
    got = [r.y for r in rates.select(try_parse_percent("x").alias("y")).collect()]
    assert got == [13.56, 7.9, 13.56, 13.56, None, None]


def test_issue_month(spark):
    df = one_col(spark, ["May-2015", "may-2015", "2015-05-01", "Sept-2015", "2015-13-01", None, "xyz-2015"])
    got = [r.y for r in df.select(issue_month("x").alias("y")).collect()]
    assert got == ["2015-05", "2015-05", "2015-05", None, None, None, None]


def test_income_band_gaps(spark):
    df = one_col(spark, [24999.99, 49999.0, 49999.5, None, 75000.0], "double")
    got = [r.y for r in df.select(income_band(F.col("x")).alias("y")).collect()]
    assert got == ["< 25k", "25k - 50k", "100k+", "100k+", "75k - 100k"]


def test_score_band_and_tier(spark):
    df = one_col(spark, [299, 300, 599, 600, 901, 902], "int")
    got = [r.y for r in df.select(F.expr(score_band_sql("x")).alias("y")).collect()]
    assert got == [None, "300-599", "300-599", "600-659", "800-900", None]
    tiers = one_col(spark, [599, 600, 799, 800, 901, 250], "int")
    got = [r.y for r in tiers.select(F.expr(risk_tier_sql("x")).alias("y")).collect()]
    assert got == ["Deep Subprime", "Subprime", "Prime", "Super Prime", "Deep Subprime", "Deep Subprime"]


def test_pdo_score_values(spark):
    df = one_col(spark, [0.0, 0.05, 0.5, 0.95, 1.0, None], "double")
    got = [r.y for r in df.select(pdo_score("x").alias("y")).collect()]
    expected = [1083.590, 769.917, 684.959, 600.000, 286.327]
    for g, e in zip(got, expected):
        assert g == pytest.approx(e, abs=1e-3)
    assert got[-1] is None


def test_scaling_rounds_half_even(spark):
    scale = ScoreScale(low=0.0, high=600.0)
    df = one_col(spark, [298.5, 299.5, 300.5, 359.5], "double")
    got = [r.y for r in df.select(F.expr(scale.scaled_sql("x")).alias("y")).collect()]
    assert got == [598, 600, 600, 660]
    flat = ScoreScale(low=5.0, high=5.0)
    assert [r.y for r in df.select(F.expr(flat.scaled_sql("x")).alias("y")).collect()] == [300] * 4


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1.015, 1, 8), (2.675, 1, 400), (None, 0, 0)], "x double, a long, b long")
    got = df.select(round_half_even(F.col("x"), 2).alias("e"), percent_half_up(F.col("a"), F.col("b")).alias("u")).collect()
    assert got[0].e == 1.01 and got[0].u == 12.5
    # Same rule as NumPy's round: scale, round half to even, scale back.
    assert got[1].e == float(np.round(2.675, 2)) and got[1].u == 0.25
    assert got[2].e is None and got[2].u is None
