"""Current loans, drift and feed scoring: restarts, order of arrival, repeats, and brute-force comparisons."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from riskframe.operators.binning import BinSpec
from riskframe.operators.drift import population_stability
from riskframe.plans import feed_jobs
from riskframe.sources.loans import LOAN_BOOK_SCHEMA


def _latest(rows) -> dict:
    latest = {}
    for row in rows:
        if row.loan_id not in latest or row.loaded_at > latest[row.loan_id].loaded_at:
            latest[row.loan_id] = row
    return latest


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_current_loans_are_the_latest_records(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = feed_jobs.current_loans(spark, data_dir)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in LOAN_BOOK_SCHEMA]
    rows = found.collect()
    wanted = _latest(spark.read.parquet(f"{data_dir}/loan_book.parquet").select(*found.columns).collect())
    assert len(rows) == len(wanted)
    assert all(repr(row) == repr(wanted[row.loan_id]) for row in rows)


def test_current_loans_go_on_with_new_and_late_exports(spark, tmp_path):
    start = datetime(2020, 1, 1)

    def export(part: str, *records: tuple[int, int, str | None]) -> None:
        rows = [tuple({"loan_id": k, "loan_status": status, "loaded_at": start + timedelta(days=day)}.get(f.name)
                      for f in LOAN_BOOK_SCHEMA) for k, day, status in records]
        spark.createDataFrame(rows, LOAN_BOOK_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/{part}")
        for file in (tmp_path / part).glob("*.parquet"):
            (tmp_path / "loan_book.parquet").mkdir(exist_ok=True)
            (tmp_path / "loan_book.parquet" / f"{part}.parquet").write_bytes(file.read_bytes())

    def current() -> dict:
        return {r.loan_id: r.loan_status for r in feed_jobs.current_loans(spark, str(tmp_path)).collect()}
    export("a", (1, 5, "Current"), (2, 1, "Fully Paid"), (2, 1, "Fully Paid"), (3, 1, None))
    assert current() == {1: "Current", 2: "Fully Paid", 3: None}
    assert current() == {1: "Current", 2: "Fully Paid", 3: None}
    export("b", (1, 2, "Charged Off"), (2, 3, None), (4, 1, "Current"), (1, 5, "Current"))
    assert current() == {1: "Current", 2: None, 3: None, 4: "Current"}
    (tmp_path / "loan_book.parquet" / "a.parquet").unlink()
    assert current() == {1: "Current", 2: None, 4: "Current"}


def test_stability_index_with_empty_bins(spark):
    spec = BinSpec("x", [(1, None, 0.0), (2, 0.0, 10.0), (3, 10.0, None)])
    gap = BinSpec("y", [(1, 0.0, 5.0), (2, 3.0, 9.0)])
    base = spark.createDataFrame([(-1.0, 4.0), (1.0, 4.0), (2.0, 8.0), (None, 20.0), (float("nan"), None)], "x double, y double")
    new = spark.createDataFrame([(1.0, 1.0), (3.0, 1.0), (11.0, 1.0), (float("inf"), -1.0)], "x double, y double")
    found = {(r.feature, r.bin_index): r for r in population_stability(base, new, [spec, gap]).collect()}
    assert {k: (r.base_count, r.new_count) for k, r in found.items()} == {
        ("x", 1): (1, 0), ("x", 2): (2, 2), ("x", 3): (0, 2), ("y", 1): (2, 3), ("y", 2): (1, 0)}
    term = (1 / 2 - 2 / 3) * math.log((1 / 2) / (2 / 3))
    assert found["x", 1].psi_term is None and found["x", 3].psi_term is None
    assert found["x", 2].psi_term == pytest.approx(term) == found["x", 1].psi
    assert found["y", 1].psi == pytest.approx((1 - 2 / 3) * math.log(1 / (2 / 3)))
    nobody = population_stability(base, new.limit(0), [spec]).collect()
    assert all((r.new_share, r.psi_term, r.psi) == (0.0, None, 0.0) for r in nobody)


def test_feed_drift_equals_a_plain_count(spark, sf001):
    rows = feed_jobs.feed_drift(spark, sf001).collect()
    edges = {}
    for r in spark.read.parquet(f"{sf001}/bin_edges.parquet").collect():
        edges.setdefault(r.feature, []).append((r.bin_index, r.lower, r.upper))
    assert {r.feature for r in rows} == set(edges) - {"revol_util"}
    feed = [(r.loan_amnt, r.annual_inc) for r in feed_jobs.parse_loan_feed(spark, sf001).collect()]
    ratios = [0.0 if not income or amount is None else amount / income for amount, income in feed]
    for r in (r for r in rows if r.feature == "loan_to_income"):
        low, high = next((a, b) for k, a, b in edges[r.feature] if k == r.bin_index)
        assert r.feed_count == sum((low is None or x >= low) and (high is None or x < high) for x in ratios)


def test_feed_scoring_of_a_folder_goes_on_with_new_files(spark, sf001, tmp_path):
    for table in ("loan_book", "scorecard_coefficients"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf001}/{table}.parquet")
    lines = spark.read.parquet(f"{sf001}/loan_feed_lines.parquet")
    folder = str(tmp_path / "loan_feed_lines.parquet")
    seen = []
    for part in (0, 1):
        lines.where(f"abs(hash(file_name)) % 2 = {part}").repartition(2).write.mode("append").parquet(folder)
        scored = feed_jobs.stream_score_feed(spark, str(tmp_path))
        wanted = feed_jobs.parse_loan_feed(spark, str(tmp_path)).select("file_name", "line_no")
        assert sorted(map(tuple, scored.select("file_name", "line_no").collect())) == sorted(map(tuple, wanted.collect()))
        seen.append(set(scored.inputFiles()))
    assert seen[0] < seen[1]
    single = feed_jobs.stream_score_feed(spark, sf001)
    assert single.exceptAll(scored).isEmpty() and scored.exceptAll(single).isEmpty()
