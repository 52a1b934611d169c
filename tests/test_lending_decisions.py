"""Tree pre-bins, borrower history, calibration, model comparison, validation over time and decisions, against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from riskframe.operators import calibration, tree_prebins
from riskframe.operators.borrowers import UNKNOWN_BORROWER, borrower_history
from riskframe.operators.features import CANDIDATE_FEATURES
from riskframe.plans import binning_jobs, cleaning_jobs, feed_jobs, scoring_jobs
from riskframe.plans.book import loan_book

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd_dir"])


def _impurity(bad: np.ndarray) -> float:
    return bad.sum() * (len(bad) - bad.sum()) / len(bad) if len(bad) else 0.0


@FOLDERS
def test_trees_cut_where_the_gain_is_greatest(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feats = loan_book(spark, data_dir).features().toPandas()
    nodes = binning_jobs.tree_prebins(spark, data_dir).collect()
    assert {n.feature for n in nodes} == {
        r.feature for r in binning_jobs.screen_features(spark, data_dir).collect() if r.kept}
    for n in nodes:
        known = feats[feats[n.feature].notna()]
        x, bad = known[n.feature].to_numpy(float), known["bad_loan"].to_numpy(float)
        inside = (x >= (-np.inf if n.lower is None else n.lower)) & (x < (np.inf if n.upper is None else n.upper))
        total, x, bad = len(x), x[inside], bad[inside]
        assert (n.rows, n.bads) == (len(x), bad.sum())
        order = np.argsort(x, kind="stable")
        x, bad = x[order], bad[order]
        at = np.flatnonzero(np.diff(x)) + 1
        at = at[(20 * at >= total) & (20 * (len(x) - at) >= total)]
        gains = [_impurity(bad) - _impurity(bad[:k]) - _impurity(bad[k:]) for k in at.tolist()]
        if n.cut is None:
            assert 100 * len(x) <= 11 * total or max(gains, default=0) < 1e-6
        else:
            assert _impurity(bad) - _impurity(bad[x < n.cut]) - _impurity(bad[x >= n.cut]) == pytest.approx(max(gains))
    leaves = Counter(n.feature for n in nodes if n.cut is None)
    assert max(leaves.values()) <= 20


def test_trees_of_odd_columns(spark):
    rows = [(float(k % 10), None, 1.0, int(k % 10 >= 5)) for k in range(100)] + [(float("nan"), None, 1.0, 1)]
    frame = spark.createDataFrame(rows, "x double, none double, same double, bad_loan int")
    nodes = tree_prebins.grow_trees(frame, ["x", "none", "same"])
    assert nodes == [("same", 1, None, None, 101, 51, None), ("x", 1, None, None, 100, 50, 5.0),
                     ("x", 2, None, 5.0, 50, 0, None), ("x", 3, 5.0, None, 50, 50, None)]
    assert tree_prebins.grow_trees(frame.limit(0), ["x"]) == tree_prebins.grow_trees(frame, []) == []


def _history(records) -> dict:
    latest = {}
    for r in records:
        if r.loan_id not in latest or r.loaded_at > latest[r.loan_id].loaded_at:
            latest[r.loan_id] = r
    of_borrower = defaultdict(list)
    for r in records:
        of_borrower[r.borrower_id].append(r)
    out = {}
    for key, loan in latest.items():
        if loan.as_of is None or loan.borrower_id == UNKNOWN_BORROWER:
            out[key] = (loan.borrower_id, loan.as_of, None, None, None)
            continue
        seen = {}
        for r in of_borrower[loan.borrower_id]:
            if r.loan_id != key and r.loaded_at < datetime.combine(loan.as_of, datetime.min.time()):
                if r.loan_id not in seen or r.loaded_at > seen[r.loan_id].loaded_at:
                    seen[r.loan_id] = r
        out[key] = (loan.borrower_id, loan.as_of, len(seen), sum(r.loan_status == "Charged Off" for r in seen.values()),
                    pytest.approx(sum(r.funded_amnt or 0 for r in seen.values())))
    return out


_DATED = "*", "to_date(try_to_timestamp(initcap(issue_d), 'MMM-yyyy')) AS month_date", "try_to_date(issue_d, 'yyyy-MM-dd') AS iso"


@FOLDERS
def test_borrower_history_of_the_book(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = spark.read.parquet(f"{data_dir}/loan_book.parquet").selectExpr(*_DATED).selectExpr(
        "*", "coalesce(month_date, date(trunc(iso, 'month'))) AS as_of").collect()
    found = {r.loan_id: tuple(r)[1:] for r in cleaning_jobs.borrower_history(spark, data_dir).collect()}
    assert found == _history(records)


def test_borrower_history_ignores_hindsight(spark):
    day = datetime(2015, 5, 1)
    rows = [(1, 7, -90, "Jan-2015", "Current", 100.0), (1, 7, -10, "Jan-2015", "Charged Off", 90.0),
            (1, 7, 0, "Jan-2015", "Fully Paid", 100.0), (2, 7, -20, "May-2015", "Current", 50.0),
            (2, 7, 30, "May-2015", "Charged Off", 50.0), (2, 7, 30, "May-2015", "Charged Off", 50.0),
            (3, 8, -50, "Feb-2015", None, None), (3, 7, 60, "2015-06-09", None, None), (4, 7, 90, "soon", None, 1.0),
            (5, UNKNOWN_BORROWER, 90, "May-2015", None, 1.0)]
    frame = spark.createDataFrame([(loan, who, day + timedelta(days=d), *rest) for loan, who, d, *rest in rows],
                                  "loan_id long, borrower_id long, loaded_at timestamp_ntz, issue_d string, "
                                  "loan_status string, funded_amnt double")
    found = {r.loan_id: tuple(r)[3:] for r in borrower_history(frame).collect()}
    assert found == {1: (0, 0, 0.0), 2: (1, 1, 90.0), 3: (2, 1, 150.0), 4: (None,) * 3, 5: (None,) * 3}


@FOLDERS
def test_moves_between_tiers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = {}
    for r in spark.read.parquet(f"{data_dir}/loan_scores.parquet").orderBy("score_id").collect():
        scores.setdefault((r.model_version, r.loan_id), {})[r.scored_at] = r
    moves = defaultdict(list)
    for (version, _), history in scores.items():
        ordered = [history[at] for at in sorted(history)]
        for a, b in zip(ordered, ordered[1:]):
            both = None not in (a.credit_score, b.credit_score)
            moves[version, a.risk_tier, b.risk_tier].append(b.credit_score - a.credit_score if both else None)
    found = {tuple(r)[:3]: r for r in scoring_jobs.tier_migration(spark, data_dir).collect()}
    assert set(found) == set(moves)
    for key, changes in moves.items():
        leaving = sum(len(other) for k, other in moves.items() if k[:2] == key[:2])
        known = [change for change in changes if change is not None]
        assert (found[key].moves, found[key].share) == (len(changes), pytest.approx(len(changes) / leaving))
        assert found[key].avg_score_change == (pytest.approx(np.mean(known)) if known else None)


@FOLDERS
def test_calibrated_rates_fall_and_fit_best(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    book = [(r.credit_score, r.bad_loan) for r in loan_book(spark, data_dir).scored().collect()]
    rows = scoring_jobs.calibrate_scores(spark, data_dir).orderBy("min_score").collect()
    assert sum(r.loans for r in rows) == len(book)
    assert all(a.max_score < b.min_score and a.default_rate > b.default_rate for a, b in zip(rows, rows[1:]))
    # The best falling rate at a score is the least over starts of the greatest mean over ends.
    counts = defaultdict(lambda: np.zeros(2))
    for score, bad in book:
        counts[score] += (1, bad)
    scores = sorted(counts)
    sums = np.concatenate([[(0, 0)], np.cumsum([counts[s] for s in scores], axis=0)])
    for k, score in enumerate(scores):
        best = min(max((sums[j + 1, 1] - sums[i, 1]) / (sums[j + 1, 0] - sums[i, 0]) for j in range(k, len(scores)))
                   for i in range(k + 1))
        assert next(r for r in rows if r.min_score <= score <= r.max_score).default_rate == pytest.approx(best)


def test_calibration_merges_equal_rates():
    assert calibration.falling_rates([(500, 4, 2), (510, 2, 1), (400, 1, 1), (600, 3, 0), (610, 3, 0)]) == [
        (400, 400, 1, 1), (500, 510, 6, 3), (600, 610, 6, 0)]


@FOLDERS
def test_models_compared_on_the_same_loans(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    book = loan_book(spark, data_dir)
    models = [book.model("frozen_v1"), book.model("v2")]
    loans = book.features().toPandas().dropna(subset=[name for m in models for name in m.weights])
    approved = []
    for m in models:
        p = 1 / (1 + np.exp(-(m.intercept + sum(w * loans[name].astype(float) for name, w in m.weights.items()))))
        p = p.clip(1e-6, 1 - 1e-6)
        raw = np.log2((1 - p) / p)
        approved.append(np.rint(300 + 600 * (raw - raw.min()) / (raw.max() - raw.min())) >= 660)
    found = scoring_jobs.compare_models(spark, data_dir).collect()
    assert len(found) == 4
    for r in found:
        part = loans[(approved[0] == r.frozen_v1_approves) & (approved[1] == r.v2_approves)]
        assert (r.loans, r.defaults) == (len(part), part["bad_loan"].sum())
        assert r.funded == pytest.approx(part["funded_amnt"].sum()) and r.share == pytest.approx(len(part) / len(loans))
        assert r.default_rate == (pytest.approx(part["bad_loan"].mean()) if len(part) else None)


@FOLDERS
def test_decisions_and_their_reasons(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    book = loan_book(spark, data_dir)
    model, means = book.model(), book.scored().toPandas()[["int_rate", "term", "loan_to_income"]].astype(float).mean()
    found = {(r.file_name, r.line_no): r for r in feed_jobs.decide_applications(spark, data_dir).collect()}
    scores = {(r.file_name, r.line_no): r.credit_score for r in feed_jobs.stream_score_feed(spark, data_dir).collect()}
    assert {key: r.credit_score for key, r in found.items()} == scores
    applications = {(r.file_name, r.line_no): r for r in feed_jobs.parse_loan_feed(spark, data_dir).collect()}
    for key, r in found.items():
        if r.credit_score is None or r.credit_score >= 660:
            assert (r.decision, r.reasons) == ("refer" if r.credit_score is None else "approve", None)
            continue
        a = applications[key]
        x = {"int_rate": float(a.int_rate.strip(" %")), "term": int(a.term.split()[0]), "loan_to_income": a.loan_amnt / (a.annual_inc + 1)}
        weight = {name: w * (x[name] - means[name]) for name, w in model.weights.items()}
        ranked = sorted(weight, key=lambda name: (-weight[name], name))
        assert (r.decision, r.reasons) == ("decline", [name for name in ranked if weight[name] > 0] or ranked[:1])
    assert len(feed_jobs.decide_applications(spark, data_dir).collect()) == len(found)
