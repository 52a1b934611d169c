"""Measures by group, by segment and from the portfolio cube, against plain versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from riskframe.operators import metrics, reports
from riskframe.plans import scoring_jobs
from riskframe.plans.book import loan_book


def _plain(rows: list[tuple[float, int]]) -> tuple[float | None, float | None]:
    proba, bad = (np.array(column) for column in zip(*rows))
    good, bad = np.sort(proba[bad == 0].round(12)), np.sort(proba[bad == 1].round(12))
    if not len(good) or not len(bad):
        return None, None
    values = np.union1d(good, bad)
    gap = np.abs(np.searchsorted(good, values, "right") / len(good) - np.searchsorted(bad, values, "right") / len(bad))
    wins = np.searchsorted(good, bad, "left").sum() + np.searchsorted(good, bad, "right").sum()
    return gap.max(), wins / 2 / len(good) / len(bad)


def test_ranking_of_groups_that_span_ranges(spark):
    draw = np.random.default_rng(6)
    rows = [("one class", 0.5, 1), ("one class", 0.7, 1), (None, 0.1, 0), ("x", None, 1), ("x", 0.2, None)]
    rows += [(str(draw.choice(["hot", "hot", "hot", "x", "y"])), float(draw.integers(0, 300) / 300), int(draw.integers(0, 2)))
             for _ in range(3000)]
    frame = spark.createDataFrame(rows, "g string, predicted_proba double, bad_loan int")
    held = defaultdict(list)
    for g, proba, bad in rows:
        if None not in (g, proba, bad):
            held[g].append((proba, bad))
    found = {r.g: r for r in metrics.ranking_by_group(frame, ["g"]).collect()}
    assert set(found) == set(held)
    for g, group in held.items():
        ks, auc = _plain(group)
        assert (found[g].ks, found[g].auc) == (None, None) if ks is None else (
            found[g].ks == pytest.approx(ks) and found[g].auc == pytest.approx(auc))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_segments_of_the_book(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    held = defaultdict(list)
    for r in loan_book(spark, data_dir).scored().collect():
        for name in ("grade", "home_ownership", "verification_status", "emp_length", "purpose"):
            if r[name] is not None:
                held[name, r[name]].append((r.predicted_proba, r.bad_loan))
    found = {(r.dimension, r.value): r for r in scoring_jobs.segment_performance(spark, data_dir).collect()}
    assert {key for key in found if key[0] != "issue_month"} == set(held)
    for key, rows in held.items():
        ks, auc = _plain(rows)
        assert (found[key].loans, found[key].defaults) == (len(rows), sum(bad for _, bad in rows))
        assert found[key].mean_proba == pytest.approx(np.mean([proba for proba, _ in rows]))
        assert (found[key].ks, found[key].auc) == (pytest.approx(ks), pytest.approx(auc))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_cube_answers_every_saved_slice(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cube = scoring_jobs.portfolio_cube(spark, data_dir)
    loans = loan_book(spark, data_dir).scored().count()
    sums = {r.grouped_by: r.n for r in cube.groupBy("grouped_by").agg({"loans": "sum"}).toDF("grouped_by", "n").collect()}
    assert len(sums) == 16 and set(sums.values()) == {loans}
    assert cube.count() == cube.select("grouped_by", *reports.SLICERS).distinct().count()
    wanted = {r.slice_id: r for r in scoring_jobs.slice_measures(spark, data_dir).collect()}
    for r in spark.read.parquet(f"{data_dir}/portfolio_slices.parquet").collect():
        found = reports.measures_from_cube(cube, r.risk_tiers, r.grades, r.home_ownership, r.terms).first()
        for name in ("loans", "default_rate", "approval_rate", "avg_credit_score", "avg_predicted_proba"):
            assert found[name] == pytest.approx(wanted[r.slice_id][name]), (r.slice_id, name)
