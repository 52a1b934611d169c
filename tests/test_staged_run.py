"""Runs in stages: what is taken over after a repeat, a stop, a change of the input and a damaged table."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from riskframe.plans.staged_run import resume_run, run_stages


def test_stages_run_again_only_where_needed(spark, tmp_path):
    calls, broken = [], [True]

    def stage(name: str, fails: bool = False):
        def work(df):
            calls.append(name)
            if fails and broken[0]:
                raise RuntimeError("stopped")
            return df.withColumn(name, F.lit(1))
        return work
    stages = {"one": stage("one"), "two": stage("two", fails=True), "three": stage("three")}
    source = spark.range(5).withColumn("x", F.lit("a"))
    journal = str(tmp_path / "journal")

    def reused(df=source) -> list[bool]:
        calls.clear()
        return [r.reused for r in run_stages(df, stages, journal)]
    with pytest.raises(RuntimeError, match="stopped"):
        reused()
    assert calls == ["one", "two"]
    broken[0] = False
    assert reused() == [True, False, False] and calls == ["two", "three"]
    assert reused(source.repartition(3)) == [True, True, True] and calls == []
    changed = source.withColumn("x", F.when(F.col("id") == 3, "b").otherwise("a"))
    assert reused(changed) == [False, False, False]
    assert reused() == [True, True, True]
    second = run_stages(source, stages, journal)[1]
    shutil.rmtree(second.path)
    assert reused() == [True, False, False] and calls == ["two", "three"]


def test_a_repeated_run_takes_everything_over(spark, sf001, tmp_path):
    book = spark.read.parquet(f"{sf001}/loan_book.parquet").withColumn("desc", F.lit("made for this test"))
    book.write.parquet(str(tmp_path / "loan_book.parquet"))
    first, again = ([tuple(r) for r in resume_run(spark, str(tmp_path)).collect()] for _ in range(2))
    cleaned = book.where(F.col("loan_status").isin("Fully Paid", "Charged Off")).count()
    names = ["clean", "features", "woe", "scorecard", "evaluation"]
    assert first == [(k, name, cleaned if k < 5 else 1, False) for k, name in enumerate(names, 1)]
    assert again == [(*row[:3], True) for row in first]
