"""Operators checked against brute force on small inputs built here,
including odd rows: nulls, heavy ties and exact copies."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics, ordering, quantiles
from riskframe.operators.cleaning import fit_cleaner
from riskframe.operators.features import fit_cap
from riskframe.operators.quantiles import RankTarget, select_ranks


def values_df(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


@pytest.mark.parametrize("collect_limit", [50_000, 3])
def test_select_ranks_matches_sorting(spark, collect_limit):
    rng = random.Random(7)
    vals = [rng.choice([None, 1.0, 2.0, 2.0, 5.0]) if i % 3 == 0 else rng.gauss(0, 100) for i in range(3000)]
    df = values_df(spark, vals).repartition(5)
    qs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    got = select_ranks(df, [RankTarget(key=q, value="x", q=q) for q in qs], accuracy=100,
                       collect_limit=collect_limit)
    clean = np.array([v for v in vals if v is not None])
    for q in qs:
        assert got[q].value == pytest.approx(float(np.percentile(clean, q * 100)), rel=1e-12, abs=1e-12)


def test_select_rank_counts_ties(spark):
    vals = [3.0] * 500 + [1.0] * 10 + [9.0] * 7
    df = values_df(spark, vals)
    res = select_ranks(df, [RankTarget(key="r", value="x", rank=100, n_hint=517)], collect_limit=1)["r"]
    assert (res.value, res.below, res.equal) == (3.0, 10, 500)


def test_cleaner_fills(spark):
    df = spark.createDataFrame(
        [(1.0, "b", None), (2.0, "a", None), (3.0, "b", 1.0), (10.0, "a", None), (None, None, 2.0)],
        "loan_amnt double, grade string, dti double")
    cleaner = fit_cleaner(df, ["loan_amnt", "grade", "dti"])
    fills = {f.column_name: f.fill_value for f in cleaner.fills}
    assert fills == {"loan_amnt": 2.5, "grade": "a"}
    assert cleaner.dropped == ["dti"]


def test_cap_is_interpolated_percentile(spark):
    df = values_df(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None]).withColumnRenamed("x", "dti")
    assert fit_cap(df).value == pytest.approx(96.16)


def test_decile_sizes_follow_position_rule(spark):
    for n, sizes in [(13, [2, 1, 1, 1, 2, 1, 1, 1, 1, 2]), (25, [3, 2, 3, 2, 3, 2, 2, 3, 2, 3])]:
        df = spark.createDataFrame([(i, 500, i % 2) for i in range(n)], "loan_id long, credit_score int, bad_loan int")
        rows = ordering.position_buckets(df, "credit_score", "loan_id", "bad_loan")
        assert [r["count"] for r in rows] == sizes


def brute_deciles(rows):
    rows = sorted(rows, key=lambda r: (-r[1], r[0], r[2]))
    n = len(rows)
    out = {}
    for i, (_, s, b) in enumerate(rows):
        d = 1 if n == 1 else max(1, math.ceil(10 * i / (n - 1)))
        st = out.setdefault(d, [0, 0, s, s])
        st[0] += 1
        st[1] += b
        st[2] = min(st[2], s)
        st[3] = max(st[3], s)
    return [tuple([d] + out[d]) for d in sorted(out)]


def test_deciles_match_sorting_with_ties_and_copies(spark):
    rng = random.Random(3)
    rows = []
    for i in range(700):
        score = rng.choice([300, 450, 450, 450, 700, 900])
        rows.append((rng.randint(1, 60), score, rng.randint(0, 1)))
    rows += [(5, 450, 1)] * 200  # a large group of exact copies
    df = spark.createDataFrame(rows, "loan_id long, credit_score int, bad_loan int").repartition(7)
    got = [(r["bucket"], r["count"], r["bads"], r["min_score"], r["max_score"])
           for r in ordering.position_buckets(df, "credit_score", "loan_id", "bad_loan")]
    assert got == brute_deciles(rows)


def test_cumulative_by_value_across_ranges(spark):
    rng = random.Random(5)
    pdf = pd.DataFrame({"v": sorted(set(round(rng.random(), 6) for _ in range(600))),})
    pdf["g"] = [float(rng.randint(0, 3)) for _ in range(len(pdf))]
    df = spark.createDataFrame(pdf).repartitionByRange(12, "v").withColumn(ordering.RANGE, F.spark_partition_id()).cache()
    assert df.select(ordering.RANGE).distinct().count() == 12
    for asc in (True, False):
        got = ordering.cumulative_by_value(df, "v", ["g"], ascending=asc).select("v", "cum_g").toPandas()
        exp = pdf.sort_values("v", ascending=asc).assign(cum=lambda d: d["g"].cumsum())
        merged = got.merge(exp, on="v")
        assert len(merged) == len(pdf)
        assert np.allclose(merged["cum_g"], merged["cum"])


SMALL = [(1, 0.05, 0), (2, 0.1, 0), (3, 0.1, 0), (4, 0.2, 0), (5, 0.3, 1), (6, 0.3, 0), (7, 0.5, 0),
         (8, 0.7, 1), (9, 0.8, 1), (10, 0.9, 1)]


def test_small_metrics(spark):
    df = spark.createDataFrame(SMALL, "loan_id long, predicted_proba double, bad_loan int")
    assert metrics.roc_auc(df).collect()[0].auc == pytest.approx(0.9375)
    ks = metrics.ks_exact(df).collect()[0]
    assert ks.ks == pytest.approx(0.75)
    curve = metrics.ks_curve(df).collect()
    assert max(r.gap for r in curve) == pytest.approx(0.75)
    assert sum(r.is_max for r in curve) == 1


def brute_roc(rows):
    vals = sorted({p for _, p, _ in rows}, reverse=True)
    G = sum(1 for r in rows if r[2] == 0)
    B = sum(1 for r in rows if r[2] == 1)
    fp = [0] + [sum(1 for r in rows if r[2] == 0 and r[1] >= v) for v in vals]
    tp = [0] + [sum(1 for r in rows if r[2] == 1 and r[1] >= v) for v in vals]
    keep = [0]
    for j in range(1, len(vals) + 1):
        if j == len(vals) or fp[j - 1] - 2 * fp[j] + fp[j + 1] != 0 or tp[j - 1] - 2 * tp[j] + tp[j + 1] != 0:
            keep.append(j)
    return [(k, None if j == 0 else vals[j - 1], fp[j] / G, tp[j] / B) for k, j in enumerate(keep)]


def test_roc_curve_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metrics, "in_ranges", lambda agg, value: agg.repartitionByRange(9, value).withColumn(
        ordering.RANGE, F.spark_partition_id()).cache())
    rng = random.Random(11)
    rows = [(i, rng.choice([0.1, 0.2, 0.25, 0.4, 0.6, 0.61, 0.9]), rng.randint(0, 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "loan_id long, predicted_proba double, bad_loan int")
    got = [tuple(r) for r in metrics.roc_curve(df).orderBy("point").collect()]
    exp = brute_roc(rows)
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        assert a[0] == b[0] and a[1] == b[1] and a[2] == pytest.approx(b[2]) and a[3] == pytest.approx(b[3])


def shape_ok(rates, shape):
    steps = [1 if b > a else -1 if b < a else 0 for a, b in zip(rates, rates[1:])]
    if 0 in steps:
        return False
    if shape == "ascending":
        return all(s == 1 for s in steps)
    if shape == "descending":
        return all(s == -1 for s in steps)
    first = 1 if shape == "peak" else -1
    k = 0
    while k < len(steps) and steps[k] == first:
        k += 1
    return 0 < k < len(steps) and all(s == -first for s in steps[k:])


def brute_partition(goods, bads, G, B, ascending=None, shape=None):
    shape = shape or ("ascending" if ascending else "descending")
    m = len(goods)
    best = None
    for mask in range(1 << (m - 1)):
        cuts = [i + 1 for i in range(m - 1) if mask >> i & 1]
        starts = [0] + cuts
        ends = cuts + [m]
        runs = [(sum(goods[a:b]), sum(bads[a:b])) for a, b in zip(starts, ends)]
        if any(g == 0 or b == 0 for g, b in runs):
            continue
        rates = [b / (g + b) for g, b in runs]
        if len(runs) > 1 and not shape_ok(rates, shape):
            continue
        if len(runs) == 1 and shape in ("peak", "valley"):
            continue
        iv = sum((g / G - b / B) * math.log((g / G) / (b / B)) for g, b in runs)
        key = (iv, -len(runs), [-c for c in cuts])
        if best is None or (round(key[0], 12), key[1]) > (round(best[0][0], 12), best[0][1]) or (
                round(key[0], 12) == round(best[0][0], 12) and key[1] == best[0][1] and cuts < best[1]):
            best = (key, cuts)
    return best


def newton_logistic(x, y, c=1.0, iters=50):
    n, k = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(k + 1)
    reg = np.eye(k + 1) / c
    reg[k, k] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_saved_scorecard_scores_like_the_book(spark, tiny_dir, tmp_path):
    from riskframe.operators.scorecard import Scorecard, fit_scorecard
    from riskframe.plans.book import loan_book
    book = loan_book(spark, tiny_dir)
    card = fit_scorecard(book.raw(), book.model())
    card.save(spark, str(tmp_path / "card"))
    loaded = Scorecard.load(spark, str(tmp_path / "card"))
    assert loaded == card
    cols = ["loan_id", "predicted_proba", "credit_score", "risk_tier"]
    got = sorted(map(tuple, loaded.transform(book.raw()).select(*cols).collect()))
    exp = sorted(map(tuple, book.scored().select(*cols).collect()))
    assert got == exp
