"""Cases at the edges: values on bin edges, overlapping bins, missing probabilities, odd feed lines. All rows are made up."""

from __future__ import annotations

import csv
import shutil

import pytest

from riskframe.operators import metrics, reports
from riskframe.operators.binning import BinSpec, binning_table
from riskframe.plans.book import loan_book
from riskframe.plans.table_jobs import append_scores
from riskframe.sources.feed import FEED_FIELDS, FEED_HEADER, accepted_rows, parse_feed_lines, rejected_rows


def test_score_density_values_lie_between_their_bins_edges(spark):
    scores = list(range(349, 850))
    table = reports.score_density(spark.createDataFrame([(1, s) for s in scores], "bad_loan int, credit_score int")).collect()
    for row in table:
        assert row["count"] == sum(row.bin_lower <= s and (s < row.bin_upper or row.bin == 50) for s in scores)


def test_a_missing_probability_predicts_no_default(spark):
    scored = spark.createDataFrame([(1, None), (0, 0.9), (1, 0.9)], "bad_loan int, predicted_proba double")
    matrix = metrics.confusion_matrix(metrics.predict_label(scored)).collect()
    assert {(r.actual, r.predicted): r["count"] for r in matrix} == {(0, 0): 0, (0, 1): 1, (1, 0): 1, (1, 1): 1}


def test_feed_lines_split_like_csv(spark):
    fields = {"loan_id": "12", "loan_amnt": "1000", "received_at": "2015-01-05 10:00:00"}
    titles = ["plain", 'a "quoted", title', ",,", '"', "x" * 3000]
    lines = []
    for title in titles:
        row = [fields | {"emp_title": title}][0]
        lines.append(",".join('"' + row.get(n, "").replace('"', '""') + '"' if n == "emp_title" else row.get(n, "")
                              for n in FEED_FIELDS))
    odd = ["1,2", '"' * 50_000, ",".join(["x"] * len(FEED_FIELDS))]
    rows = [("f", 1, FEED_HEADER)] + [("f", k + 2, line) for k, line in enumerate(lines + odd)]
    parsed = parse_feed_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    found = {r.line_no: r.emp_title for r in accepted_rows(parsed).collect()}
    place = FEED_FIELDS.index("emp_title")
    assert found == {k + 2: next(csv.reader([line]))[place] for k, line in enumerate(lines)}
    assert {r.line_no for r in rejected_rows(parsed).collect()} == {7, 8, 9}


def test_an_unknown_loan_stops_the_append(spark):
    scored = spark.createDataFrame([(1, 700, "Prime", 0.1), (2, 600, "Subprime", 0.2)],
                                   "loan_id long, credit_score int, risk_tier string, predicted_proba double")
    with pytest.raises(ValueError, match="1 scored rows"):
        append_scores(scored, scored.where("loan_id = 1").select("loan_id"))
    first, second = (append_scores(scored, scored.select("loan_id")).collect() for _ in range(2))
    assert not {r.score_id for r in first} & {r.score_id for r in second}
    now = spark.sql("select current_timestamp() t").first().t
    assert abs((now - first[0].scored_at).total_seconds()) < 600


def test_a_replaced_loan_book_is_fitted_anew(spark, tiny_dir, tmp_path):
    for name in ("loan_book", "scorecard_coefficients"):
        shutil.copy(f"{tiny_dir}/{name}.parquet", tmp_path)
    before = loan_book(spark, str(tmp_path))
    assert loan_book(spark, str(tmp_path)) is before
    book = spark.read.parquet(f"{tiny_dir}/loan_book.parquet")
    (tmp_path / "loan_book.parquet").chmod(0o644)
    book.limit(300).toPandas().to_parquet(tmp_path / "loan_book.parquet")
    assert loan_book(spark, str(tmp_path)) is not before
