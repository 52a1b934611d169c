"""Jobs without a reference SQL statement, checked against brute force,
exact round trips or their stated invariants on the small and odd tables."""

from __future__ import annotations

import csv
import io
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from riskframe.plans import (binning_jobs, cleaning_jobs, feed_jobs, model_jobs, report_jobs, scoring_jobs,
                             table_jobs)
from riskframe.plans.book import loan_book
from riskframe.sources.feed import FEED_FIELDS, parse_feed_lines

NULLS = {"", "n/a", "N/A", "NA", "NULL", "null", "NaN", "nan", "None"}


@pytest.fixture(params=["tiny", "odd"])
def data_dir(request, tiny_dir, odd_dir):
    return tiny_dir if request.param == "tiny" else odd_dir


def features_pdf(spark, data_dir):
    return loan_book(spark, data_dir).features().toPandas()


def test_fit_imputer_matches_pandas(spark, data_dir):
    got = {r.column_name: r for r in cleaning_jobs.fit_imputer(spark, data_dir).collect()}
    raw = duckdb.sql(f"SELECT * FROM '{data_dir}/loan_book.parquet'").df()
    raw = raw.map(lambda v: None if isinstance(v, str) and v in NULLS else v)
    kept = raw[raw.loan_status.isin(["Fully Paid", "Charged Off"])]
    for name, r in got.items():
        col = kept[name]
        assert r.null_share == pytest.approx(col.isna().mean())
        if r.method == "median":
            assert float(r.fill_value) == pytest.approx(float(col.dropna().astype(float).median()))
        else:
            counts = col.dropna().value_counts()
            best = sorted(v for v, c in counts.items() if c == counts.max())[0]
            assert r.fill_value == best


def test_approx_fill_values_rank_error(spark, data_dir):
    raw = duckdb.sql(f"SELECT * FROM '{data_dir}/loan_book.parquet' "
                     "WHERE loan_status IN ('Fully Paid', 'Charged Off')").df()
    for r in cleaning_jobs.approx_fill_values(spark, data_dir).collect():
        x = raw[r.column_name].dropna().astype(float).to_numpy()
        assert r.non_null == len(x)
        for q, v in ((0.5, r.median), (0.99, r.p99)):
            assert v in set(x)
            assert (x < v).mean() <= q + 0.001 and (x <= v).mean() >= q - 0.001


def test_screen_and_describe(spark, data_dir):
    pdf = features_pdf(spark, data_dir)
    screen = {r.feature: r for r in binning_jobs.screen_features(spark, data_dir).collect()}
    assert len(screen) == 20
    assert not screen["out_prncp"].kept or pdf.out_prncp.nunique() > 1
    for r in report_jobs.describe_features(spark, data_dir).collect():
        x = pdf[r.column_name].dropna().astype(float)
        assert r["count"] == len(x)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v == pytest.approx(float(np.percentile(x, q * 100)), rel=1e-9, abs=1e-9)
        assert r.std == pytest.approx(float(x.std(ddof=1)), rel=1e-9)


def test_correlations_match_pandas(spark, data_dir):
    pdf = features_pdf(spark, data_dir)
    got = {(r.column_a, r.column_b): r.corr for r in report_jobs.correlation_matrix(spark, data_dir).collect()}
    for (a, b), v in list(got.items())[::7]:
        exp = pdf[[a, b]].astype(float).dropna().corr().iloc[0, 1]
        if v is None:
            assert exp != exp or pdf[a].nunique() < 2 or pdf[b].nunique() < 2
        else:
            assert v == pytest.approx(float(exp), abs=1e-9)
            assert got[(b, a)] == v


def test_histograms_and_fico_bands(spark, data_dir):
    pdf = features_pdf(spark, data_dir)
    hist = report_jobs.feature_histograms(spark, data_dir).toPandas()
    for feature, g in hist.groupby("feature"):
        assert len(g) == 50 and g["count"].sum() == pdf[feature].notna().sum()
    bands = report_jobs.rate_by_fico_band(spark, data_dir).toPandas()
    assert len(bands) == 15 and bands.loans.sum() == pdf.fico_midpoint.notna().sum()


def test_optimal_merge_given_bins_is_monotone(spark, data_dir):
    runs = binning_jobs.optimal_merge_given_bins(spark, data_dir).toPandas()
    for feature, g in runs.groupby("feature"):
        g = g.sort_values("run")
        rates = (g.bads / g["count"]).tolist()
        trend = g.trend.iloc[0]
        pairs = list(zip(rates, rates[1:]))
        assert all(a < b for a, b in pairs) if trend == "ascending" else all(a > b for a, b in pairs)
        assert (g.goods > 0).all() and (g.bads > 0).all()


def test_woe_transform_uses_bin_table(spark, data_dir):
    table = binning_jobs.binning_table(spark, data_dir).toPandas()
    matrix = binning_jobs.woe_transform(spark, data_dir).toPandas()
    assert len(matrix) == loan_book(spark, data_dir).features().count()
    for feature in [c[:-4] for c in matrix.columns if c.endswith("_woe")]:
        woes = set(table[(table.feature == feature) & (table.bin_index > 0)].woe.dropna().round(12)) | {0.0}
        assert set(matrix[f"{feature}_woe"].round(12)) <= woes


def test_split_balance_follows_quotas(spark, data_dir):
    split = model_jobs.stratified_split(spark, data_dir).toPandas()
    bal = {r.split: r for r in model_jobs.split_balance(spark, data_dir).collect()}
    n = len(split)
    assert (split.split == "test").sum() == math.ceil(0.3 * n) == bal["test"].rows
    assert split[split.split == "test"].bad_loan.sum() == bal["test"].defaults


def test_fit_logistic_against_newton(spark, tiny_dir):
    from test_operators import newton_logistic
    pdf = features_pdf(spark, tiny_dir)
    names = model_jobs.v2_features(spark, tiny_dir)
    got = {r.feature: r.coefficient for r in model_jobs.fit_logistic(spark, tiny_dir).collect()}
    data = pdf[names + ["bad_loan"]].dropna()
    w = newton_logistic(data[names].to_numpy(float), data.bad_loan.to_numpy(float), iters=100)
    for i, f in enumerate(names):
        assert got[f] == pytest.approx(w[i], rel=1e-3, abs=1e-4)
    assert got["intercept"] == pytest.approx(w[-1], rel=1e-3, abs=1e-4)


def test_raw_score_summary_matches_numpy(spark, data_dir):
    got = model_jobs.raw_score_summary(spark, data_dir).collect()
    assert len(got) == 1
    got = got[0]
    scored, _, _, _ = model_jobs.scorecard(loan_book(spark, data_dir).features())
    raw = np.array([r.raw_score for r in scored.select("raw_score").collect() if r.raw_score is not None])
    assert got["count"] == len(raw)
    assert got["mean"] == pytest.approx(raw.mean(), rel=1e-9)
    assert got["std"] == pytest.approx(raw.std(ddof=0), rel=1e-9, abs=1e-12)
    assert got["min"] == pytest.approx(raw.min()) and got["max"] == pytest.approx(raw.max())
    for col, q in (("p25", 25), ("p50", 50), ("p75", 75)):
        assert got[col] == pytest.approx(np.percentile(raw, q), rel=1e-9)


def test_holdout_metrics_use_test_side(spark, tiny_dir, monkeypatch):
    seen = []
    fit = model_jobs.fit_woe_stage
    monkeypatch.setattr(model_jobs, "fit_woe_stage", lambda rows: seen.append(rows.count()) or fit(rows))
    got = {r.side: r for r in model_jobs.holdout_metrics(spark, tiny_dir).collect()}
    bal = {r.split: r for r in model_jobs.split_balance(spark, tiny_dir).collect()}
    assert got["test"].loans == bal["test"].rows
    assert got["all"].loans == bal["test"].rows + bal["train"].rows
    # Bins and feature selection are fitted on the train side alone.
    assert seen == [bal["train"].rows]
    for r in got.values():
        assert 0.0 <= r.auc <= 1.0 and r.gini == pytest.approx(2 * r.auc - 1)


def test_scored_sample_and_dashboard(spark, tiny_dir):
    book = scoring_jobs.score_book_frozen(spark, tiny_dir)
    sample = scoring_jobs.scored_sample(spark, tiny_dir)
    assert sample.count() == min(50_000, book.count())
    manifest = {r.report: r.rows for r in table_jobs.dashboard_export(spark, tiny_dir).collect()}
    assert set(manifest) == {"kpi_summary", "risk_tier_summary", "score_distribution", "decile_analysis",
                             "iv_importance", "grade_analysis", "home_ownership_analysis", "scored_sample"}
    assert manifest["kpi_summary"] == 1 and manifest["scored_sample"] == sample.count()


def test_applications_and_score_appends(spark, tiny_dir):
    apps = table_jobs.load_applications_table(spark, tiny_dir)
    assert dict(apps.dtypes)["loan_amnt"] == "decimal(12,2)" and dict(apps.dtypes)["bad_loan"] == "smallint"
    first = table_jobs.append_scored_results(spark, tiny_dir)
    second = table_jobs.append_scored_results(spark, tiny_dir)
    ids = [r.score_id for r in first.union(second).collect()]
    assert len(ids) == len(set(ids)) == 2 * first.count()


def brute_parse(lines: pd.DataFrame) -> dict[tuple[str, int], list]:
    out = {}
    for r in lines.itertuples():
        if r.line_no == 1 or not r.line.strip():
            continue
        fields = next(csv.reader(io.StringIO(r.line), quotechar='"', doublequote=True, strict=False))
        out[(r.file_name, r.line_no)] = [None if f in NULLS else f for f in fields]
    return out


def test_feed_parser_against_csv_module(spark, data_dir):
    lines = duckdb.sql(f"SELECT * FROM '{data_dir}/loan_feed_lines.parquet'").df()
    parsed = {(r.file_name, r.line_no): r for r in parse_feed_lines(
        spark.createDataFrame(lines[["file_name", "line_no", "line"]])).collect()}
    expected = brute_parse(lines)
    assert set(parsed) == set(expected)
    for key, fields in expected.items():
        row = parsed[key]
        if len(fields) != len(FEED_FIELDS):
            assert row.reject_reason is not None
            continue
        if row.reject_reason is None:
            for name, text in zip(FEED_FIELDS, fields):
                if name in ("grade", "emp_title", "home_ownership", "purpose", "term", "int_rate"):
                    assert getattr(row, name) == text


def test_parsed_feed_is_written_and_stream_matches_batch(spark, tiny_dir):
    batch = feed_jobs.parse_loan_feed(spark, tiny_dir)
    streamed = feed_jobs.stream_score_feed(spark, tiny_dir)
    assert sorted((r.file_name, r.line_no) for r in batch.collect()) == \
        sorted((r.file_name, r.line_no) for r in streamed.collect())
    scored = streamed.where("credit_score IS NOT NULL").toPandas()
    assert scored.credit_score.between(300, 900).all()


def test_stream_restart_neither_loses_nor_repeats(spark, tiny_dir, tmp_path):
    from riskframe.streaming.feed_scoring import start_feed_scoring
    book = loan_book(spark, tiny_dir)
    src = tmp_path / "feed"
    lines = spark.read.parquet(f"{tiny_dir}/loan_feed_lines.parquet")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    half = files[: len(files) // 2]
    lines.where(lines.file_name.isin(half)).write.mode("append").parquet(str(src))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = start_feed_scoring(spark, str(src), out, ck, book.model(), book.scale(), max_files_per_trigger=1)
    q.awaitTermination()
    lines.where(~lines.file_name.isin(half)).write.mode("append").parquet(str(src))
    # a restart from the same checkpoint picks up only the new files
    q = start_feed_scoring(spark, str(src), out, ck, book.model(), book.scale())
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/scored").select("file_name", "line_no").collect()
    expected = feed_jobs.parse_loan_feed(spark, tiny_dir).select("file_name", "line_no").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_csv_export_round_trip(spark, data_dir, tmp_path):
    from riskframe.sources.loans import read_loan_book, read_loan_csv
    from riskframe.sources.sinks import write_csv
    book = spark.read.parquet(f"{data_dir}/loan_book.parquet")
    path = write_csv(book, str(tmp_path / "loans_csv"))
    back = read_loan_csv(spark, path)
    expected = read_loan_book(spark, data_dir)
    assert back.schema == expected.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_slice_portfolio_filters_exactly(spark, tiny_dir):
    from riskframe.operators.reports import slice_portfolio
    scored = scoring_jobs.score_book_frozen(spark, tiny_dir)
    picked = slice_portfolio(scored, risk_tiers=["Prime"], grades=["A", "B"], terms=[36])
    pdf = scored.toPandas()
    exp = pdf[(pdf.risk_tier == "Prime") & pdf.grade.isin(["A", "B"]) & (pdf.term == 36.0)]
    assert picked.count() == len(exp)
    assert slice_portfolio(scored, grades=[]).count() == 0
