"""Supervised binning: bin tables, Weight of Evidence, Information Value and
the WoE model matrix.

With g and b a bin's share of all goods and of all bads of its feature,
``WoE = ln(g / b)`` and ``IV = sum((g - b) * WoE)``; positive WoE is safer.

Bins are given as edge tables (feature, bin_index, lower, upper) with
``lower <= x < upper`` and null bounds unbounded. Assigning a bin is a CASE
chain of literals, so binning every feature of the book is one projection
plus one grouped count over (feature, bin) pairs; the bin statistics are a
table of a few rows per feature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.bands import iv_strength
from riskframe.functions.sqltext import case, dlit, ident, range_cond, slit

LABEL = "bad_loan"
MISSING_BIN = 0
TOTALS_BIN = -1
SPECIAL_BIN = -2
IV_THRESHOLD = 0.10

# Preferred order of model features in the WoE matrix; others follow by name.
MODEL_FEATURE_ORDER = ["int_rate", "loan_to_income", "fico_midpoint", "dti", "annual_inc_log",
                       "payment_to_income", "revol_util", "emp_length_numeric", "term"]


@dataclass
class BinSpec:
    feature: str
    bins: list[tuple[int, float | None, float | None]]  # (bin_index, lower, upper), ascending

    def is_partition(self) -> bool:
        """True when the bins do not overlap (each value has at most one bin)."""
        lo_key = [(-math.inf if lo is None else lo, math.inf if hi is None else hi) for _, lo, hi in self.bins]
        lo_key.sort()
        return all(prev[1] <= nxt[0] for prev, nxt in zip(lo_key, lo_key[1:]))

    def splits(self) -> tuple[list[float], list[int | None]] | None:
        """Bucketizer splits and the bin index of each bucket, when the bins are
        contiguous in index order; None otherwise."""
        bins = sorted(self.bins, key=lambda b: (-math.inf if b[1] is None else b[1]))
        for (_, _, hi), (_, lo, _) in zip(bins, bins[1:]):
            if hi is None or lo is None or hi != lo:
                return None
        splits: list[float] = []
        index: list[int | None] = []
        first_lo = bins[0][1]
        if first_lo is not None:
            splits.append(-math.inf)
            index.append(None)
        splits.append(-math.inf if first_lo is None else float(first_lo))
        for idx, _, hi in bins:
            splits.append(math.inf if hi is None else float(hi))
            index.append(idx)
        if bins[-1][2] is not None:
            splits.append(math.inf)
            index.append(None)
        return splits, index

    def bin_sql(self, x: str | None = None) -> str:
        """SQL of the bin index holding ``x``; 0 for null; null when no bin holds it."""
        x = x or f"CAST({ident(self.feature)} AS DOUBLE)"
        branches = [(f"{x} IS NULL", str(MISSING_BIN))]
        branches += [(range_cond(x, lo, hi), str(idx)) for idx, lo, hi in self.bins]
        return f"CAST({case(branches)} AS INT)"


def order_features(names: list[str]) -> list[str]:
    known = [f for f in MODEL_FEATURE_ORDER if f in names]
    return known + sorted(set(names) - set(known))


def load_bin_specs(edges: DataFrame, present: list[str] | None = None) -> list[BinSpec]:
    """Read a (small) edge table into per-feature specs, keeping present features."""
    rows = edges.dropDuplicates(["feature", "bin_index"]).collect()
    by_feature: dict[str, list] = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append((int(r["bin_index"]), r["lower"], r["upper"]))
    names = [f for f in by_feature if present is None or f in present]
    return [BinSpec(f, sorted(by_feature[f])) for f in order_features(names)]


def with_bins(df: DataFrame, specs: list[BinSpec], prefix: str = "__bin_") -> DataFrame:
    """Add ``<prefix><feature>`` with the bin index holding each value.

    Contiguous bins are assigned by MLlib's ``Bucketizer`` (a binary search
    over the edges in the JVM) and give an int column: 0 for null, null when
    no bin holds the value. Edge tables whose bins overlap or leave gaps give
    an array of every bin holding the value (a CASE per bin).
    """
    fast = [(s, s.splits()) for s in specs]
    bucketed = [(s, sp) for s, sp in fast if sp is not None]
    out = df
    if bucketed:
        tmp_in = [f"__x_{i}" for i in range(len(bucketed))]
        tmp_out = [f"__k_{i}" for i in range(len(bucketed))]
        out = out.selectExpr("*", *[f"CAST({ident(s.feature)} AS DOUBLE) AS {t}"
                                    for (s, _), t in zip(bucketed, tmp_in)])
        out = Bucketizer(splitsArray=[sp[0] for _, sp in bucketed], inputCols=tmp_in, outputCols=tmp_out,
                         handleInvalid="keep").transform(out)
    exprs = []
    for i, (s, sp) in enumerate(bucketed):
        mapping = "array(" + ", ".join("CAST(NULL AS INT)" if b is None else str(b) for b in sp[1]) + ")"
        exprs.append(f"CASE WHEN __x_{i} IS NULL THEN {MISSING_BIN} "
                     f"ELSE try_element_at({mapping}, CAST(__k_{i} AS INT) + 1) END AS {ident(prefix + s.feature)}")
    for s, sp in fast:
        if sp is not None:
            continue
        x = f"CAST({ident(s.feature)} AS DOUBLE)"
        cases = [f"CASE WHEN {x} IS NULL THEN {MISSING_BIN} END"]
        cases += [f"CASE WHEN {x} IS NOT NULL AND {range_cond(x, lo, hi)} THEN {idx} END" for idx, lo, hi in s.bins]
        exprs.append(f"filter(array({', '.join(cases)}), b -> b IS NOT NULL) AS {ident(prefix + s.feature)}")
    return out.selectExpr(*[ident(c) for c in df.columns], *exprs)


def bin_counts(df: DataFrame, specs: list[BinSpec], label: str = LABEL) -> DataFrame:
    """(feature, bin_index, count, goods, bads) over all rows, in one pass.

    Each bin counts every row whose value lies in it; null values count in
    the Missing bin (0). The per-feature bins are unpivoted with ``stack``
    and counted by one grouped aggregate (partial aggregation keeps the
    shuffle at one row per feature and bin per task).
    """
    needed = sorted({s.feature for s in specs} | {label})
    binned = with_bins(df.select(*needed), specs)
    contiguous = all(s.splits() is not None for s in specs)
    if contiguous:
        parts = ", ".join(f"{slit(s.feature)}, {ident('__bin_' + s.feature)}" for s in specs)
        pairs = (binned.selectExpr(f"stack({len(specs)}, {parts}) AS (feature, bin_index)", f"{ident(label)} AS y")
                 .where("bin_index IS NOT NULL"))
    else:
        def as_array(s: BinSpec) -> str:
            b = ident("__bin_" + s.feature)
            if s.splits() is None:
                return b
            return f"CASE WHEN {b} IS NULL THEN array() ELSE array({b}) END"
        parts = ", ".join(f"{slit(s.feature)}, {as_array(s)}" for s in specs)
        pairs = (binned.selectExpr(f"stack({len(specs)}, {parts}) AS (feature, bins)", f"{ident(label)} AS y")
                 .selectExpr("feature", "explode(bins) AS bin_index", "y"))
    return (pairs.groupBy("feature", "bin_index")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.count_if(F.col("y") == 0).alias("goods"),
                 F.count_if(F.col("y") == 1).alias("bads")))


def woe_iv_columns(goods: Column, bads: Column, total_goods: Column, total_bads: Column) -> tuple[Column, Column]:
    """WoE and IV of a bin; both null when the bin lacks goods or bads."""
    g = goods / total_goods
    b = bads / total_bads
    ok = (goods > 0) & (bads > 0)
    woe = F.when(ok, F.log(g / b))
    iv = F.when(ok, (g - b) * F.log(g / b))
    return woe, iv


def binning_table(df: DataFrame, specs: list[BinSpec], label: str = LABEL) -> DataFrame:
    """Per feature and bin: count, share, goods, bads, event rate, WoE, IV;
    empty bins included, plus Missing (bin 0) and Totals (bin -1) rows."""
    spark = df.sparkSession
    counts = bin_counts(df, specs, label)
    grid_rows = []
    for s in specs:
        grid_rows.append((s.feature, MISSING_BIN, None, None))
        for idx, lo, hi in s.bins:
            grid_rows.append((s.feature, idx, None if lo is None else float(lo), None if hi is None else float(hi)))
    grid = spark.createDataFrame(grid_rows, "feature string, bin_index int, lower double, upper double")
    per_bin = (grid.join(counts, ["feature", "bin_index"], "left")
               .select("feature", "bin_index", "lower", "upper",
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("count", "goods", "bads")]))
    totals_row = df.selectExpr("count(1) AS n", f"count_if({ident(label)} = 0) AS g",
                               f"count_if({ident(label)} = 1) AS b").collect()[0]
    n_all, g_all, b_all = int(totals_row["n"]), int(totals_row["g"]), int(totals_row["b"])
    woe, iv = woe_iv_columns(F.col("goods"), F.col("bads"), F.lit(float(g_all)), F.lit(float(b_all)))
    with_tot = per_bin
    bins = with_tot.select(
        "feature", "bin_index", "lower", "upper", "count",
        (F.col("count") / F.lit(float(n_all)) if n_all else F.lit(None).cast("double")).alias("share"),
        "goods", "bads",
        F.try_divide(F.col("bads"), F.col("count")).cast("double").alias("event_rate"),
        woe.alias("woe"), iv.alias("iv"))
    totals = bins.groupBy("feature").agg(
        F.lit(TOTALS_BIN).alias("bin_index"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.sum("count").cast("long").alias("count"), F.sum("share").alias("share"),
        F.sum("goods").cast("long").alias("goods"), F.sum("bads").cast("long").alias("bads"),
        (F.lit(b_all / n_all) if n_all else F.lit(None).cast("double")).alias("event_rate"),
        F.lit(None).cast("double").alias("woe"),
        F.coalesce(F.sum("iv"), F.lit(0.0)).alias("iv"))
    # The table has a few rows per feature: compute it once and hand out the
    # rows, so IV, selection and WoE lookups do not rescan the book.
    table = bins.unionByName(totals)
    return df.sparkSession.createDataFrame(table.collect(), table.schema)


def full_binning_table(table: DataFrame, goods: int, bads: int) -> DataFrame:
    """The bins of :func:`binning_table` with a Jensen-Shannon term each, and Special and Totals rows.

    ``goods`` and ``bads`` count all rows. woe, iv and js are 0 where a bin lacks
    either class; the Special row (bin -2) is for reserved values, which loans don't have.
    """
    bins = table.where(F.col("bin_index") >= 0).select("feature", "bin_index", "lower", "upper", "count", "goods", "bads")
    special = bins.where(F.col("bin_index") == MISSING_BIN).select(
        "feature", F.lit(SPECIAL_BIN).alias("bin_index"), "lower", "upper", *(F.lit(0).cast("long").alias(c)
                                                                              for c in ("count", "goods", "bads")))
    whole = max(1, goods + bads)
    g, b = f"(goods / {max(1, goods)}D)", f"(bads / {max(1, bads)}D)"

    def filled(term: str) -> str:
        return f"CASE WHEN goods > 0 AND bads > 0 THEN {term} ELSE 0D END"
    rows = bins.unionByName(special).selectExpr(
        "feature", "bin_index", "lower", "upper", "count", f"count / {whole}D AS share", "goods", "bads",
        "coalesce(try_divide(bads, count), 0D) AS event_rate", f"{filled(f'ln({g} / {b})')} AS woe",
        f"{filled(f'({g} - {b}) * ln({g} / {b})')} AS iv",
        f"{filled(f'({g} * ln(2 * {g} / ({g} + {b})) + {b} * ln(2 * {b} / ({g} + {b}))) / 2')} AS js")
    totals = rows.groupBy("feature").agg(F.sum("iv").alias("iv"), F.sum("js").alias("js")).selectExpr(
        "feature", f"{TOTALS_BIN} AS bin_index", "CAST(NULL AS DOUBLE) AS lower", "CAST(NULL AS DOUBLE) AS upper",
        f"{goods + bads}L AS count", f"{(goods + bads) / whole}D AS share", f"{goods}L AS goods", f"{bads}L AS bads",
        f"{bads / whole}D AS event_rate", "CAST(NULL AS DOUBLE) AS woe", "iv", "js")
    return rows.unionByName(totals)


def information_value(table: DataFrame) -> DataFrame:
    """Total IV per feature (Totals rows excluded), highest first, ties by name."""
    return (table.where(F.col("bin_index") != TOTALS_BIN)
            .groupBy("feature").agg(F.coalesce(F.sum("iv"), F.lit(0.0)).alias("iv"))
            .orderBy(F.desc("iv"), "feature"))


def select_by_iv(iv_table: DataFrame, threshold: float = IV_THRESHOLD) -> DataFrame:
    """Strength label and selection flag (IV strictly above the threshold)."""
    return (iv_table.select("feature", "iv", iv_strength(F.col("iv")).alias("strength"),
                            (F.col("iv") > F.lit(threshold)).alias("selected"))
            .orderBy(F.desc("iv"), "feature"))


@dataclass
class WoeModel:
    """Fitted WoE lookup: per feature its bins and their WoE (null WoE -> 0)."""

    specs: list[BinSpec]
    woe: dict[str, dict[int, float | None]]

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` columns plus one ``<feature>_woe`` per feature: the WoE of the
        (first) bin holding the value; 0.0 for nulls, values in no bin and
        bins whose WoE is null."""
        keep = keep if keep is not None else ["loan_id", LABEL]
        keep = [c for c in keep if c in df.columns]
        binned = with_bins(df.select(*sorted(set(keep) | {s.feature for s in self.specs})), self.specs)
        cols = []
        for s in self.specs:
            woes = self.woe.get(s.feature, {})
            top = max([idx for idx, _, _ in s.bins] + [0])
            lookup = "array(" + ", ".join(dlit(0.0 if woes.get(k) is None else woes[k]) for k in range(top + 1)) + ")"
            b = ident("__bin_" + s.feature)
            first = b if s.splits() is not None else f"try_element_at({b}, 1)"
            cols.append(f"CASE WHEN {first} IS NULL OR {first} <= 0 THEN 0.0D "
                        f"ELSE coalesce(try_element_at({lookup}, {first} + 1), 0.0D) END AS {ident(s.feature + '_woe')}")
        return binned.selectExpr(*[ident(c) for c in keep], *cols)


def fit_woe(table: DataFrame, specs: list[BinSpec]) -> WoeModel:
    """Collect the (small) bin table's WoE values into a :class:`WoeModel`."""
    woe: dict[str, dict[int, float | None]] = {}
    for r in table.where(F.col("bin_index") > 0).select("feature", "bin_index", "woe").collect():
        woe.setdefault(r["feature"], {})[int(r["bin_index"])] = r["woe"]
    return WoeModel(specs=specs, woe=woe)
