"""The published scorecard, its bins, its held-out report, the score backtest and the CSV round trip."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe.plans import binning_jobs, model_jobs, table_jobs
from riskframe.plans.book import loan_book
from riskframe.sources.loans import NULL_TOKENS


def test_optimal_binning_table_adds_up(spark, tiny_dir):
    rows = binning_jobs.optimal_binning_table(spark, tiny_dir).toPandas()
    loans = loan_book(spark, tiny_dir).features().count()
    for _, table in rows.groupby("feature"):
        bins, total = table[table["bin_index"] != -1], table[table["bin_index"] == -1].iloc[0]
        assert {0, -1, -2, 1} <= set(table["bin_index"])
        assert bins["count"].sum() == total["count"] == loans and total["goods"] + total["bads"] == loans
        assert bins["share"].sum() == pytest.approx(1)
        assert total["iv"] == pytest.approx(bins["iv"].sum()) and total["js"] == pytest.approx(bins["js"].sum())
        inner = bins[(bins["goods"] > 0) & (bins["bads"] > 0)]
        g, b = inner["goods"] / total["goods"], inner["bads"] / total["bads"]
        assert np.allclose(inner["woe"], np.log(g / b))
        assert np.allclose(inner["js"], (g * np.log(2 * g / (g + b)) + b * np.log(2 * b / (g + b))) / 2)


def test_scorecard_table_scores_loans_by_itself(spark, tiny_dir):
    card = model_jobs.trained_scorecard(spark, tiny_dir).toPandas()
    feats = loan_book(spark, tiny_dir).features()
    train = feats.join(model_jobs.stratified_split(spark, tiny_dir).where("split = 'train'").select("loan_id").distinct(),
                       "loan_id", "left_semi").toPandas()
    odds = np.full(len(train), card.loc[card["feature"] == "intercept", "coefficient"].item())
    for row in card[card["feature"] != "intercept"].itertuples():
        value = train[row.feature].astype(float)
        inside = value.notna() & ~(value < row.lower) & ~(value >= row.upper)
        odds += np.where(inside, row.coefficient * row.woe, 0)
    # Repeated loans may lie on both sides of the split, so the rates agree only nearly here.
    assert (1 / (1 + np.exp(-odds))).mean() == pytest.approx(train["bad_loan"].mean(), abs=0.02)


def test_holdout_report_counts_the_test_loans(spark, tiny_dir):
    rows = model_jobs.holdout_report(spark, tiny_dir).collect()
    assert [r.label for r in rows] == ["Fully Paid", "Charged Off", "accuracy", "macro avg", "weighted avg"]
    assert all(r.predicted_paid + r.predicted_charged_off == r.support for r in rows)
    assert rows[0].recall == pytest.approx(rows[0].predicted_paid / rows[0].support)


def test_backtest_takes_latest_scores_and_outcomes(spark, tmp_path):
    day = "timestamp_ntz'2020-01-{:02d}'"

    def table(name: str, rows: list[str]) -> None:
        spark.sql(" union all ".join(f"select {row}" for row in rows)).write.parquet(f"{tmp_path}/{name}.parquet")
    table("loan_book", [f"{k}L as loan_id, {status!r} as loan_status, {day.format(d)} as loaded_at" for k, status, d in [
        (1, "Charged Off", 1), (1, "Fully Paid", 2), (1, "Current", 3), (2, "Charged Off", 1), (2, "Charged Off", 1),
        (3, "Current", 1), (4, "Fully Paid", 1)]])
    table("loan_scores", [f"{i}L as score_id, {k}L as loan_id, {version!r} as model_version, "
                          f"cast({p} as decimal(8,6)) as predicted_proba, {day.format(d)} as scored_at"
                          for i, k, version, p, d in [
                              (1, 1, "a", 0.9, 1), (2, 1, "a", 0.2, 1), (3, 2, "a", 0.7, 2), (4, 2, "a", "null", 3),
                              (5, 3, "a", 0.5, 1), (6, 4, "a", 0.3, 1), (7, 4, "b", 0.4, 1), (8, 9, "c", 0.4, 1)]])
    found = {r.model_version: r for r in model_jobs.backtest_scores(spark, str(tmp_path)).collect()}
    assert set(found) == {"a", "b"}
    assert (found["a"].loans, found["a"].defaults, found["a"].ks, found["a"].auc, found["a"].gini) == (3, 1, 1, 1, 1)
    assert found["a"].mean_proba == pytest.approx(0.4)
    assert (found["b"].loans, found["b"].ks, found["b"].auc) == (1, None, None)


def test_csv_files_give_the_loan_book_back(spark, tiny_dir, tmp_path):
    book = spark.read.parquet(f"{tiny_dir}/loan_book.parquet")
    odd = [' a, "b"\\', "line\nbreak\r\nand\ttab ", "back\\slash\\", "cr\rhere", "NONE", " NA", *NULL_TOKENS, '"', "é"]
    rows = book.limit(1).drop("emp_title").crossJoin(spark.createDataFrame([(v,) for v in odd], "emp_title string"))
    rows.select(book.columns).union(book).repartition(3).write.parquet(f"{tmp_path}/loan_book.parquet")
    wanted = spark.read.parquet(f"{tmp_path}/loan_book.parquet")
    text = [name for name, kind in wanted.dtypes if kind == "string"]
    wanted = wanted.replace(NULL_TOKENS, None, text)
    found = table_jobs.load_raw_csv(spark, str(tmp_path))
    assert found.dtypes == wanted.dtypes
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
