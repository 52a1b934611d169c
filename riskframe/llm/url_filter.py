"""URL filter: a short list of allow and block rules, and a learned verdict for all other URLs.

Rules name a host and the start of a path. For the rest, gradient-boosted trees
learn from labelled URLs, on lexical features alone, which ones lead to pages to block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.boosting import Trees, fit_trees
from riskframe.sources.sinks import write_stage

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Decides the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _first_fitting(rules: list[Rule], host: Column, path: Column, value) -> Column:
    """Value of the longest rule that fits; of equally long ones the first in the list."""
    out = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def url_features(urls: list[str], suffix_blocked: np.ndarray, suffix_count: np.ndarray) -> np.ndarray:
    """Length, path depth, digit share, character entropy, number of parameters, longest label, suffix statistics."""
    out = np.zeros((len(urls), 8))
    for row, url in enumerate(urls):
        data = np.frombuffer(url.encode(), dtype=np.uint8)
        if not len(data):
            continue
        share = np.bincount(data, minlength=1) / len(data)
        share = share[share > 0]
        host, _, rest = url.partition("://")[2].partition("/")
        query = url.partition("?")[2]
        out[row, :6] = (len(data), rest.partition("?")[0].count("/") + 1, ((data >= 48) & (data < 58)).mean(),
                        -(share * np.log2(share)).sum(), query.count("=") + query.count("&"),
                        max(map(len, host.split("."))))
    out[:, 6], out[:, 7] = suffix_blocked, np.log1p(suffix_count)
    return out


def _batch_features(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    numbers = [batch.column(name).to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch)
               else batch.column(name).to_numpy() for name in ("suffix_blocked", "suffix_count")]
    return url_features([url or "" for url in batch.column("url").to_pylist()], *numbers)


def _with_suffix(urls: DataFrame) -> DataFrame:
    host = F.translate(F.regexp_extract(F.coalesce("url", F.lit("")), PARTS, 1), UPPER, LOWER)
    return urls.withColumns({"host": host, "suffix": F.substring_index(host, ".", -1)})


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame, sample: int = 20_000) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for every row of ``pages`` (page_id, url).

    A null URL, or one without ``://``, has an empty host and path. rule is the
    deciding rule's host and path, or null. ``labelled`` has url and blocked (0 or 1;
    rows with a null are ignored): the trees are fitted on at most ``sample`` of its
    rows, drawn by hash, and suffix statistics count all of them. Without any
    labelled row, every URL without a rule is allowed.
    """
    known = _with_suffix(labelled.where("url is not null and blocked is not null"))
    # Written first, so that Spark knows its size: a small table is broadcast, and URLs aren't shuffled by suffix.
    suffixes, _ = write_stage(known.groupBy("suffix").agg(F.avg(F.col("blocked").cast("double")).alias("suffix_blocked"),
                                                          F.count("*").cast("double").alias("suffix_count")), "url_suffixes")

    def described(urls: DataFrame) -> DataFrame:
        return urls.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_count": 0.0})
    drawn = described(known.orderBy(F.xxhash64("url"), "blocked").limit(sample)).select(
        "url", "blocked", "suffix_blocked", "suffix_count").toArrow()
    trees: Trees = fit_trees(_batch_features(drawn), drawn.column("blocked").to_numpy().astype(float))
    path = F.regexp_extract(F.coalesce("url", F.lit("")), PARTS, 2)
    judged = described(_with_suffix(pages.select("page_id", "url"))).withColumn("path", path).withColumns({
        "rule": _first_fitting(rules, F.col("host"), F.col("path"), lambda r: r.host + r.path),
        "ruled": _first_fitting(rules, F.col("host"), F.col("path"), lambda r: r.verdict)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = trees.probability(_batch_features(batch)) if drawn.num_rows else np.zeros(len(batch))
            verdict = [ruled or ("block" if value > 0.5 else "allow")
                       for ruled, value in zip(batch.column("ruled").to_pylist(), score.tolist())]
            yield pa.record_batch([*(batch.column(name) for name in ("page_id", "host", "path", "rule")),
                                   pa.array(verdict, pa.string()), pa.array(score)],
                                  ["page_id", "host", "path", "rule", "verdict", "block_score"])
    return judged.select("page_id", "url", "host", "path", "rule", "ruled", "suffix_blocked", "suffix_count").mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string, block_score double")
