"""Global order without a single-task window.

``Window.orderBy`` with no partition runs in one task. The operators here get
the same answers from aggregates instead:

* :func:`cumulative_by_value` -- running sums over the distinct values of a
  key. Values are written in ranges, one per partition; the ranges' totals give
  each range's offset, and the running sum inside one is a window partitioned
  by range.
* :func:`running_by_group` -- the same within every group, where a group may
  span any number of ranges.
* :func:`position_buckets` -- equal-frequency buckets of the global sort
  position (deciles), from per-key counts plus exact rank selection inside
  the few key groups that straddle a bucket boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.sqltext import ident, lit_sql
from riskframe.operators.quantiles import RankTarget, select_ranks
from riskframe.sources.sinks import write_stage

RANGE = "__range"


def in_ranges(agg: DataFrame, value: str) -> DataFrame:
    """``agg`` written in ranges of ``value``, which ``__range`` numbers upwards, and read back."""
    return write_stage(agg.repartitionByRange(value).withColumn(RANGE, F.spark_partition_id()), "value_ranges")[0]


def cumulative_by_value(agg: DataFrame, value: str, sums: list[str], ascending: bool = True,
                        prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``sums`` over ``agg`` ordered by ``value``.

    ``agg`` must hold one row per distinct ``value`` (already aggregated); a null
    value comes first when ascending. The result keeps ``__range``, and an ``agg``
    that has it from :func:`in_ranges` is not written again.
    """
    ranged = agg if RANGE in agg.columns else in_ranges(agg, value)
    totals = ranged.groupBy(RANGE).agg(*[F.sum(s).alias(s) for s in sums]).collect()
    totals.sort(key=lambda r: r[RANGE], reverse=not ascending)
    offsets = []
    run = {s: 0 for s in sums}
    for r in totals:
        offsets.append((r[RANGE], *[float(run[s]) for s in sums]))
        for s in sums:
            run[s] += r[s] or 0
    # One row per partition of the written table.
    off_df = agg.sparkSession.createDataFrame(
        offsets, f"{RANGE} int, " + ", ".join(f"__off_{s} double" for s in sums))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(F.broadcast(off_df), RANGE)
    return joined.select(*[F.col(c) for c in ranged.columns],
                         *[(F.sum(s).over(w) + F.col(f"__off_{s}")).alias(prefix + s) for s in sums])


def running_by_group(agg: DataFrame, keys: list[str], value: str, sums: list[str]) -> DataFrame:
    """Inclusive running sums ``cum_*`` by ``value`` within every group, and the groups' totals ``all_*``.

    ``agg`` must hold one row per group and ``value``, without null keys. It is written in
    ranges of that order, so a group of any size is spread over as many ranges as it needs.
    Running sums inside a range start from the group's totals in the ranges before it.
    """
    ranged, _ = write_stage(agg.repartitionByRange(*keys, value).withColumn(RANGE, F.spark_partition_id()), "group_ranges")
    group = Window.partitionBy(*keys)
    before = group.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, RANGE).agg(*(F.sum(s).alias(f"__range_{s}") for s in sums)).select(
        *keys, RANGE, *(F.sum(f"__range_{s}").over(group).alias(f"all_{s}") for s in sums),
        *(F.coalesce(F.sum(f"__range_{s}").over(before), F.lit(0)).alias(f"__before_{s}") for s in sums))
    upto = Window.partitionBy(*keys, RANGE).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(totals, [*keys, RANGE]).select(
        *agg.columns, *(f"all_{s}" for s in sums),
        *((F.col(f"__before_{s}") + F.sum(s).over(upto)).alias(f"cum_{s}") for s in sums))


def bucket_starts(n: int, buckets: int = 10) -> list[int]:
    """First 0-based position of each bucket for ``max(1, ceil(b * i / (n - 1)))``."""
    if n <= 1:
        return [0] + [n] * (buckets - 1)
    return [0] + [((d - 1) * (n - 1)) // buckets + 1 for d in range(2, buckets + 1)]


def _first_bads(df: DataFrame, score: str, id_col: str, label: str, cuts: list[tuple]) -> dict[tuple, int]:
    """Bads among the first r rows (id ascending, goods first) of a score, per (score, r, rows of the score)."""
    def same_score(value) -> str:
        return f"{ident(score)} IS NULL" if value is None else f"{ident(score)} = {lit_sql(value)}"
    found = select_ranks(df, [RankTarget(key=(value, r), value=ident(id_col), where=same_score(value), rank=r - 1,
                                         n_hint=rows) for value, r, rows in cuts])
    if not found:
        return {}
    aggs = []
    for j, ((value, _), res) in enumerate(found.items()):
        at = lit_sql(res.value)
        aggs.append(f"count_if({same_score(value)} AND {ident(id_col)} < {at} AND {ident(label)} = 1) AS lb{j}")
        aggs.append(f"count_if({same_score(value)} AND {ident(id_col)} = {at} AND {ident(label)} != 1) AS eg{j}")
    row = df.selectExpr(*aggs).collect()[0]
    # The r-th row is the last one taken; of the rows that share its id, goods are taken first.
    return {(value, r): row[f"lb{j}"] + max(0, r - res.below - row[f"eg{j}"])
            for j, ((value, r), res) in enumerate(found.items())}


def position_buckets(df: DataFrame, score: str, id_col: str, label: str, buckets: int = 10) -> list[dict]:
    """Equal-frequency buckets of the order (score desc, id asc, label asc).

    Position ``i`` of ``n`` rows goes to bucket ``max(1, ceil(buckets * i / (n - 1)))``
    (1 when ``n == 1``). Returns per non-empty bucket: bucket, count, bads,
    min_score, max_score and score_sum. Scores that lie in one bucket are summed
    on the cluster; only the few that a boundary cuts get an exact rank selection on the id.
    """
    per_score = df.groupBy(F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias("b"))
    placed = cumulative_by_value(per_score, "score", ["n"], ascending=False).withColumn("end", F.col("cum_n").cast("long"))
    n = placed.agg(F.max("end")).first()[0]
    if not n:
        return []

    def bucket(position: str) -> Column:
        return F.expr(f"greatest(1L, ({buckets} * ({position}) + {n - 2}) div {max(1, n - 1)})")
    placed = placed.withColumns({"first": bucket("end - n"), "last": bucket("end - 1")})
    pieces = [r.asDict() for r in placed.where("first = last").groupBy(F.col("first").alias("bucket")).agg(
        F.sum("n").alias("count"), F.sum("b").alias("bads"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"), F.sum(F.col("score") * F.col("n")).alias("score_sum")).collect()]
    starts = bucket_starts(n, buckets)
    split = []
    for r in placed.where("first < last").select("score", "n", "b", "end").collect():
        off = r["end"] - r["n"]
        split.append((r, [0, *sorted({p - off for p in starts if off < p < r["end"]}), r["n"]]))
    bads = _first_bads(df, score, id_col, label, [(r["score"], cut, r["n"]) for r, cuts in split for cut in cuts[1:-1]])
    for r, cuts in split:
        value = r["score"]
        for a, b in zip(cuts[:-1], cuts[1:]):
            upto = r["b"] if b == r["n"] else bads[(value, b)]
            position = r["end"] - r["n"] + a
            pieces.append({"bucket": max(1, -((-buckets * position) // (n - 1))), "count": b - a,
                           "bads": upto - (bads[(value, a)] if a else 0), "min_score": value, "max_score": value,
                           "score_sum": None if value is None else value * (b - a)})
    out: dict[int, dict] = {}
    for piece in pieces:
        held = out.setdefault(piece["bucket"], {"bucket": piece["bucket"], "count": 0, "bads": 0, "min_score": None,
                                                "max_score": None, "score_sum": 0})
        for name in ("count", "bads", "score_sum"):
            held[name] += piece[name] or 0
        for name, choose in (("min_score", min), ("max_score", max)):
            known = [x for x in (held[name], piece[name]) if x is not None]
            held[name] = choose(known) if known else None
    return [out[d] for d in sorted(out)]
