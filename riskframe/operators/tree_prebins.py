"""Supervised pre-bins: a decision tree per feature, cut where defaults separate best.

Rows and defaults are counted once per distinct value of all features together, with
running totals. From then on any cut's gain follows from two running totals, so each
level of all trees is one aggregate over those counts, and the loans aren't read again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sqltext import ident
from riskframe.operators.binning import LABEL, BinSpec
from riskframe.operators.ordering import running_by_group
from riskframe.sources.sinks import write_stage

#: Percent of a feature's values that a bin holds at least, and that a node must exceed to be cut.
LEAST_PERCENT, SPLIT_PERCENT = 5, 11

TREE_SCHEMA = "feature string, node bigint, lower double, upper double, rows bigint, bads bigint, cut double"
_OPEN_SCHEMA = ("place int, node bigint, lower double, upper double, rows bigint, bads bigint, "
                "skipped_rows bigint, skipped_bads bigint")


class Node(NamedTuple):
    """Values from ``lower`` to below ``upper``; ``skipped`` counts those of the feature below ``lower``."""

    place: int
    node: int
    lower: float | None
    upper: float | None
    rows: int
    bads: int
    skipped_rows: int
    skipped_bads: int


def _value_counts(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """(place, x, all_rows, all_bads, rows_below, bads_below) per feature and distinct value."""
    values = F.array(*(F.expr(f"CAST({ident(name)} AS DOUBLE)") for name in features))
    counts = (df.select(F.col(label).alias("bad"), F.posexplode(values).alias("place", "x"))
              .where("x is not null and not isnan(x)")
              .groupBy("place", "x").agg(F.count("*").alias("rows"), F.count_if(F.col("bad") == 1).alias("bads")))
    running = running_by_group(counts, ["place"], "x", ["rows", "bads"])
    return write_stage(running.select("place", "x", "all_rows", "all_bads", (F.col("cum_rows") - F.col("rows")).alias(
        "rows_below"), (F.col("cum_bads") - F.col("bads")).alias("bads_below")), "value_counts")[0]


def _best_cuts(counts: DataFrame, nodes: list[Node]) -> dict[tuple[int, int], tuple[float, int, int]]:
    """Per node that a cut improves: the best cut, and the rows and defaults to its left; equal gains by smaller cut."""
    opened = counts.sparkSession.createDataFrame(nodes, _OPEN_SCHEMA)
    # With b defaults among r rows, h = b (r - b) / r; the gain of a cut in that form has no rounding around 0.
    cuts = (counts.join(F.broadcast(opened), "place")
            .where("(lower is null or x > lower) and (upper is null or x < upper)")
            .selectExpr("place", "node", "x", "all_rows", "rows", "bads", "rows_below - skipped_rows AS left_rows",
                        "bads_below - skipped_bads AS left_bads")
            .where(f"100 * least(left_rows, rows - left_rows) >= {LEAST_PERCENT} * all_rows")
            .selectExpr("*", "double(left_bads) * (rows - left_rows) - double(bads - left_bads) * left_rows AS apart")
            .where("apart != 0")
            .selectExpr("*", "apart / left_rows * (apart / (rows - left_rows)) AS gain"))
    best = cuts.groupBy("place", "node").agg(
        F.max_by(F.struct("x", "left_rows", "left_bads"), F.struct("gain", -F.col("x"))).alias("best"))
    return {(r.place, r.node): tuple(r.best) for r in best.collect()}


def grow_trees(df: DataFrame, features: list[str], label: str = LABEL) -> list[tuple]:
    """All nodes of each feature's tree, as rows of :data:`TREE_SCHEMA`.

    Node 1 holds all values of a feature but nulls and NaN; a cut sends smaller values of
    node k to node 2k and the others to 2k + 1. A node above 11% of the values is cut where
    that separates defaults best, with 5% of the values at least on either side, so a tree has
    at most 20 leaves. A feature without values has no tree.
    """
    if not features:
        return []
    counts = _value_counts(df, features, label)
    total = {r.place: r for r in counts.groupBy("place").agg(
        F.first("all_rows").alias("rows"), F.first("all_bads").alias("bads")).collect()}
    level = [Node(place, 1, None, None, r.rows, r.bads, 0, 0) for place, r in total.items()]
    out = []
    while level:
        wide = [n for n in level if 100 * n.rows > SPLIT_PERCENT * total[n.place].rows]
        cuts = _best_cuts(counts, wide) if wide else {}
        below = []
        for n in level:
            cut, rows, bads = cuts.get((n.place, n.node), (None, 0, 0))
            out.append((features[n.place], n.node, n.lower, n.upper, n.rows, n.bads, cut))
            if cut is not None:
                below += [Node(n.place, 2 * n.node, n.lower, cut, rows, bads, n.skipped_rows, n.skipped_bads),
                          Node(n.place, 2 * n.node + 1, cut, n.upper, n.rows - rows, n.bads - bads,
                               n.skipped_rows + rows, n.skipped_bads + bads)]
        level = below
    return sorted(out)


def leaf_bins(nodes: list[tuple]) -> list[BinSpec]:
    """The leaves of each feature's tree as bins in ascending order."""
    leaves: dict[str, list[tuple]] = {}
    for feature, _, lower, upper, _, _, cut in nodes:
        if cut is None:
            leaves.setdefault(feature, []).append((lower, upper))
    return [BinSpec(feature, [(k + 1, *bounds) for k, bounds in enumerate(
        sorted(found, key=lambda b: (b[0] is not None, b[0])))]) for feature, found in leaves.items()]
