"""Exact order statistics without sorting the data in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, so a global median of a billion distinct amounts lands on a
single reducer. Here the exact k-th value is found by narrowing instead:

1. one aggregate pass takes, per expression, the row count, an estimate of
   its distinct values and a ``percentile_approx`` bracket around each
   wanted rank, for all wanted ranks of all expressions at once;
2. a pass counts the values below and inside each bracket and checks that the bracket really holds the rank (the sketch's error bound
   is verified, not trusted);
3. brackets that still hold many distinct values are narrowed again with
   ``percentile_approx`` restricted to the bracket, as often as it takes;
4. the (value, count) pairs inside the final brackets are aggregated on the
   cluster and only those pairs reach the driver.

Every pass is a plain partial-plus-final aggregate, so a value that holds a
third of all rows costs nothing extra: it becomes one (value, count) pair.
Expressions are SQL text (see :mod:`riskframe.functions.sqltext`).
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sqltext import lit_sql

DEFAULT_ACCURACY = 10_000
DEFAULT_COLLECT_LIMIT = 50_000


@dataclass
class RankTarget:
    """One wanted order statistic.

    ``value`` is a numeric SQL expression over ``df``; nulls are ignored, and
    ``where`` (SQL, if given) restricts the rows. Give either ``q`` (a
    quantile; the ranks floor and ceil of ``q * (n - 1)`` are selected and
    linearly interpolated) or ``rank`` (a 0-based rank) together with
    ``n_hint``, the caller's count of values, used only to aim the sketch.
    """

    key: Hashable
    value: str
    where: str | None = None
    q: float | None = None
    rank: int | None = None
    n_hint: int | None = None


@dataclass
class RankResult:
    n: int
    value: float | int | None = None      # interpolated quantile, or the value at ``rank``
    below: int | None = None              # rows with a smaller value (rank targets)
    equal: int | None = None              # rows with exactly this value (rank targets)
    low: float | int | None = None        # value at floor rank (quantile targets)
    high: float | int | None = None       # value at ceil rank (quantile targets)


@dataclass
class _Slot:
    group: int
    rank: int
    lo: object = None
    hi: object = None
    lo_open: bool = True   # True: unbounded below
    hi_open: bool = True
    below: int = 0
    inside: int = 0
    done: bool = False
    value: object = None
    value_below: int = 0
    value_equal: int = 0


@dataclass
class _Group:
    value: str
    where: str | None
    fracs: list = field(default_factory=list)
    n: int = 0
    pairs: list = field(default_factory=list)

    def cond(self) -> str:
        base = f"({self.value}) IS NOT NULL"
        return base if self.where is None else f"{base} AND ({self.where})"


def _pct(x: float) -> float:
    return min(1.0, max(0.0, x))


def _in_bracket(g: _Group, s: _Slot) -> str:
    c = g.cond()
    if not s.lo_open:
        c += f" AND ({g.value}) >= {lit_sql(s.lo)}"
    if not s.hi_open:
        c += f" AND ({g.value}) <= {lit_sql(s.hi)}"
    return c


def _below_bracket(g: _Group, s: _Slot) -> str:
    if s.lo_open:
        return "FALSE"
    return f"{g.cond()} AND ({g.value}) < {lit_sql(s.lo)}"


def _array(fracs: list[float]) -> str:
    return "array(" + ", ".join(repr(_pct(f)) + "D" for f in fracs) + ")"


def select_ranks(df: DataFrame, targets: Sequence[RankTarget], *,
                 accuracy: int = DEFAULT_ACCURACY,
                 collect_limit: int = DEFAULT_COLLECT_LIMIT) -> dict[Hashable, RankResult]:
    """Exact order statistics of several expressions over ``df``; see module doc."""
    targets = list(targets)
    if not targets:
        return {}
    eps = 3.0 / accuracy

    groups: list[_Group] = []
    index: dict[tuple, int] = {}
    target_group = []
    for t in targets:
        k = (t.value, t.where)
        if k not in index:
            index[k] = len(groups)
            groups.append(_Group(t.value, t.where))
        gi = index[k]
        target_group.append(gi)
        frac = t.q if t.q is not None else t.rank / max((t.n_hint or 1) - 1, 1)
        groups[gi].fracs += [frac - eps, frac + eps]

    # Pass 1: counts and first brackets of every group.
    aggs = []
    for gi, g in enumerate(groups):
        v = f"CASE WHEN {g.cond()} THEN {g.value} END"
        aggs += [f"count({v}) AS n{gi}",
                 f"percentile_approx({v}, {_array(g.fracs)}, {accuracy}) AS b{gi}"]
    first = df.selectExpr(*aggs).collect()[0]

    results: dict[Hashable, RankResult] = {}
    slots: list[_Slot] = []
    target_slots: list[list[int]] = []
    for ti, t in enumerate(targets):
        gi = target_group[ti]
        g = groups[gi]
        g.n = int(first[f"n{gi}"])
        results[t.key] = RankResult(n=g.n)
        mine = []
        if g.n > 0:
            bracket = first[f"b{gi}"] or []
            pos_in_group = [k for k, tj in enumerate(target_group[:ti + 1]) if tj == gi]
            order = len(pos_in_group) - 1
            lo, hi = (bracket[2 * order], bracket[2 * order + 1]) if len(bracket) > 2 * order + 1 else (None, None)
            if t.q is not None:
                pos = t.q * (g.n - 1)
                ranks = sorted({math.floor(pos), math.ceil(pos)})
            else:
                if not 0 <= t.rank < g.n:
                    raise ValueError(f"rank {t.rank} outside 0..{g.n - 1} for {t.key!r}")
                ranks = [t.rank]
            for r in ranks:
                s = _Slot(group=gi, rank=r)
                if lo is not None and hi is not None:
                    s.lo, s.hi, s.lo_open, s.hi_open = lo, hi, False, False
                mine.append(len(slots))
                slots.append(s)
        target_slots.append(mine)

    while open_slots := [s for s in slots if not s.done]:
        # Pass 2: verify brackets and measure them.
        aggs = []
        for j, s in enumerate(open_slots):
            g = groups[s.group]
            inb = _in_bracket(g, s)
            aggs += [f"count_if({_below_bracket(g, s)}) AS lt{j}", f"count_if({inb}) AS in{j}",
                     f"approx_count_distinct(CASE WHEN {inb} THEN {g.value} END) AS d{j}"]
        row = df.selectExpr(*aggs).collect()[0]
        refine = []
        for j, s in enumerate(open_slots):
            s.below, s.inside = int(row[f"lt{j}"]), int(row[f"in{j}"])
            distinct = int(row[f"d{j}"])
            ok_low = s.below <= s.rank
            ok_high = s.rank < s.below + s.inside
            if not ok_low:
                s.lo_open = True
            if not ok_high:
                s.hi_open = True
            if not (ok_low and ok_high):
                continue  # re-measure the widened bracket
            if distinct <= collect_limit:
                s.done = True
            else:
                refine.append(s)
        if refine:
            # Pass 3: narrow wide brackets with a sketch of the bracket alone.
            aggs = []
            for j, s in enumerate(refine):
                g = groups[s.group]
                frac = (s.rank - s.below) / max(s.inside - 1, 1)
                v = f"CASE WHEN {_in_bracket(g, s)} THEN {g.value} END"
                aggs.append(f"percentile_approx({v}, {_array([frac - eps, frac + eps])}, {accuracy}) AS b{j}")
            row = df.selectExpr(*aggs).collect()[0]
            for j, s in enumerate(refine):
                b = row[f"b{j}"]
                # A bracket that can't get narrower holds a handful of values.
                s.done = (s.lo, s.hi) == (b[0], b[1])
                s.lo, s.hi = b[0], b[1]
                s.lo_open, s.hi_open = False, False

    _collect_pairs(df, groups, slots)

    for s in slots:
        # Pairs cover the slot's bracket; ``below`` counts the values under it
        # (0 when the bracket is open below).
        acc = s.below
        for v, c in groups[s.group].pairs:
            if not _inside(v, s):
                continue
            if acc + c > s.rank:
                s.value, s.value_below, s.value_equal = v, acc, c
                break
            acc += c

    for ti, t in enumerate(targets):
        res = results[t.key]
        mine = [slots[k] for k in target_slots[ti]]
        if not mine:
            continue
        if t.q is not None:
            lo_s, hi_s = mine[0], mine[-1]
            res.low, res.high = lo_s.value, hi_s.value
            pos = t.q * (res.n - 1)
            frac = pos - math.floor(pos)
            if frac == 0 or res.low == res.high:
                res.value = float(res.low)
            else:
                res.value = float(res.low) + (float(res.high) - float(res.low)) * frac
        else:
            s = mine[0]
            res.value, res.below, res.equal = s.value, s.value_below, s.value_equal
    return results


def _inside(v, s: _Slot) -> bool:
    return (s.lo_open or v >= s.lo) and (s.hi_open or v <= s.hi)


def _collect_pairs(df: DataFrame, groups: list[_Group], slots: list[_Slot]) -> None:
    """Fetch the sorted (value, count) pairs of every group inside its slots' brackets."""
    wanted: dict[int, list[_Slot]] = {}
    for s in slots:
        wanted.setdefault(s.group, []).append(s)
    if not wanted:
        return
    by_type: dict[str, list[int]] = {}
    for gi in wanted:
        dtype = df.selectExpr(f"{groups[gi].value} AS v").schema["v"].dataType.simpleString()
        by_type.setdefault(dtype, []).append(gi)
    for dtype, members in by_type.items():
        entries = []
        for gi in members:
            g = groups[gi]
            cond = " OR ".join(f"({_in_bracket(g, s)})" for s in wanted[gi])
            entries.append(f"CASE WHEN {cond} THEN named_struct('g', {gi}, 'v', CAST({g.value} AS {dtype})) END")
        arr = f"filter(array({', '.join(entries)}), e -> e IS NOT NULL)"
        rows = (df.selectExpr(f"explode({arr}) AS e").selectExpr("e.g AS g", "e.v AS v")
                .groupBy("g", "v").count().collect())
        for r in rows:
            groups[r["g"]].pairs.append((r["v"], int(r["count"])))
    for g in groups:
        g.pairs.sort(key=lambda p: p[0])


def exact_percentiles(df: DataFrame, columns: Sequence[str], q: float, *,
                      where: str | None = None,
                      accuracy: int = DEFAULT_ACCURACY) -> dict[str, RankResult]:
    """Linearly interpolated ``q``-quantile of each column's non-null values."""
    targets = [RankTarget(key=c, value=f"CAST(`{c}` AS DOUBLE)", where=where, q=q) for c in columns]
    return select_ranks(df, targets, accuracy=accuracy)


def approx_percentiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float], *,
                       accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One-pass ``percentile_approx`` of every column, as a long table.

    The rank error is at most ``1 / accuracy`` of each column's non-null
    count; this is the cheap alternative to :func:`exact_percentiles`.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(f"percentile_approx(CAST(`{c}` AS DOUBLE), {_array(list(qs))}, {accuracy}) AS p{i}")
        aggs.append(f"count(`{c}`) AS n{i}")
    wide = df.selectExpr(*aggs)
    stack = ", ".join(f"'{c}', p{i}, n{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, quantiles, non_null)")
