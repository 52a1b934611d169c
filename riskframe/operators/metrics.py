"""Model evaluation: KS (exact and on a grid), ROC curve and AUC, Gini,
confusion matrix and classification report.

KS, ROC and AUC all start from one aggregate, good and bad counts per
distinct probability, written once, followed by running totals over those values
(:func:`riskframe.operators.ordering.cumulative_by_value`), so no step sorts
the loan rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordering import RANGE, cumulative_by_value, in_ranges, running_by_group

LABEL = "bad_loan"
PROBA = "predicted_proba"
PROBA_DECIMALS = 12
KS_GRID = 200


def class_counts_by_value(df: DataFrame, value: str = PROBA, label: str = LABEL,
                          decimals: int | None = PROBA_DECIMALS) -> DataFrame:
    """(v, goods, bads) per distinct value, rounded so near-equal values tie."""
    v = F.col(value).cast("double")
    if decimals is not None:
        v = F.round(v, decimals)
    return (df.where(F.col(value).isNotNull() & F.col(label).isin(0, 1))
            .groupBy(v.alias("v"))
            .agg(F.count_if(F.col(label) == 0).cast("double").alias("goods"),
                 F.count_if(F.col(label) == 1).cast("double").alias("bads")))


def _class_totals(counts: DataFrame) -> tuple[float, float]:
    row = counts.agg(F.sum("goods").alias("g"), F.sum("bads").alias("b")).collect()[0]
    return float(row["g"] or 0), float(row["b"] or 0)


def ks_exact(df: DataFrame, value: str = PROBA, label: str = LABEL) -> DataFrame:
    """Greatest |F_bad(t) - F_good(t)| over observed values, and the least value reaching it."""
    spark = df.sparkSession
    counts = in_ranges(class_counts_by_value(df, value, label), "v")
    g, b = _class_totals(counts)
    if g == 0 or b == 0:
        return spark.createDataFrame([(None, None)], "ks double, ks_at double")
    cum = cumulative_by_value(counts, "v", ["goods", "bads"])
    gap = cum.select("v", F.abs(F.col("cum_bads") / F.lit(b) - F.col("cum_goods") / F.lit(g)).alias("gap"))
    best = gap.agg(F.max(F.struct("gap", -F.col("v"))).alias("best")).collect()[0]["best"]
    return spark.createDataFrame([(best[0], -best[1])], "ks double, ks_at double")


def grid_thresholds(points: int = KS_GRID) -> list[float]:
    return [i / (points - 1) for i in range(points)]


def grid_index(value: str, points: int = KS_GRID) -> Column:
    """The first of ``points`` even thresholds on [0, 1] that isn't below the value, robust to floating error."""
    n_steps = float(points - 1)
    p = F.round(F.col(value).cast("double"), PROBA_DECIMALS)
    k = F.ceil(p * F.lit(n_steps)).cast("int")
    return (F.when((k > 0) & (p <= (k - 1) / F.lit(n_steps)), k - 1)
            .when(p <= k / F.lit(n_steps), k)
            .otherwise(k + 1))


def ks_curve(df: DataFrame, value: str = PROBA, label: str = LABEL, points: int = KS_GRID) -> DataFrame:
    """Both class CDFs at ``points`` even thresholds on [0, 1], their gap and the
    first threshold of the greatest gap (the reported KS).

    Each row is counted once, at the first grid threshold not below its
    value; the grid table (``points`` rows) then carries the running sums.
    """
    spark = df.sparkSession
    idx = grid_index(value, points)
    binned = (df.where(F.col(value).isNotNull() & F.col(label).isin(0, 1))
              .select(F.greatest(F.lit(0), idx).alias("i"), F.col(label).alias("y"))
              .groupBy("i").agg(F.count_if(F.col("y") == 0).alias("goods"),
                                F.count_if(F.col("y") == 1).alias("bads"))
              .collect())
    goods = {int(r["i"]): int(r["goods"]) for r in binned}
    bads = {int(r["i"]): int(r["bads"]) for r in binned}
    G, B = sum(goods.values()), sum(bads.values())
    rows = []
    cg = cb = 0
    for i, t in enumerate(grid_thresholds(points)):
        cg += goods.get(i, 0)
        cb += bads.get(i, 0)
        fb = cb / B if B else None
        fg = cg / G if G else None
        gap = abs(fb - fg) if (B and G) else None
        rows.append([i, t, fb, fg, gap, False])
    if B and G:
        best = max(r[4] for r in rows)
        first = min(r[0] for r in rows if r[4] == best)
        rows[first][5] = True
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "i int, threshold double, cdf_bad double, cdf_good double, gap double, is_max boolean")


def roc_auc(df: DataFrame, value: str = PROBA, label: str = LABEL) -> DataFrame:
    """Exact AUC: (pairs ranked right + half the ties) / (bads * goods)."""
    spark = df.sparkSession
    counts = in_ranges(class_counts_by_value(df, value, label), "v")
    g, b = _class_totals(counts)
    if g == 0 or b == 0:
        return spark.createDataFrame([(None,)], "auc double")
    cum = cumulative_by_value(counts, "v", ["goods"])
    below = F.col("cum_goods") - F.col("goods")
    s = cum.agg(F.sum(F.col("bads") * (below + F.col("goods") / F.lit(2.0))).alias("s")).collect()[0]["s"]
    return spark.createDataFrame([(float(s) / (g * b),)], "auc double")


def ranking_by_group(df: DataFrame, keys: list[str], value: str = PROBA, label: str = LABEL) -> DataFrame:
    """Exact KS, AUC and Gini of every group in one pass: (keys, ks, auc, gini).

    A group with one class has null measures; rows with a null key, value or label are left out.
    """
    v = F.round(F.col(value).cast("double"), PROBA_DECIMALS).alias("v")
    known = df.where(F.col(value).isNotNull() & F.col(label).isin(0, 1)).dropna(subset=keys)
    counts = known.groupBy(*keys, v).agg(F.count_if(F.col(label) == 0).alias("goods"),
                                         F.count_if(F.col(label) == 1).alias("bads"))
    running = running_by_group(counts, keys, "v", ["goods", "bads"])
    return running.groupBy(*keys).agg(
        F.expr("max(abs(try_divide(cum_bads, all_bads) - try_divide(cum_goods, all_goods)))").alias("ks"),
        F.expr("try_divide(sum(bads * (cum_goods - goods / 2D)), CAST(first(all_goods) AS DOUBLE) * first(all_bads))").alias("auc")
    ).withColumn("gini", 2 * F.col("auc") - 1)


def gini_from_auc(auc: DataFrame) -> DataFrame:
    return auc.select("auc", (F.lit(2.0) * F.col("auc") - F.lit(1.0)).alias("gini"))


def roc_curve(df: DataFrame, value: str = PROBA, label: str = LABEL) -> DataFrame:
    """ROC points by descending threshold with collinear points removed.

    At the j-th largest distinct value the second difference of the false
    positive count is ``goods(v_(j+1)) - goods(v_j)`` (same for bads), so a
    point is kept when its class counts differ from those of the next smaller
    value; point 0 (the origin) and the last point are always kept.
    """
    spark = df.sparkSession
    schema = "point int, threshold double, fpr double, tpr double"
    counts = in_ranges(class_counts_by_value(df, value, label), "v")
    G, B = _class_totals(counts)
    if G == 0 or B == 0:
        return spark.createDataFrame([], schema)
    cum = cumulative_by_value(counts, "v", ["goods", "bads"], ascending=False)
    # next smaller value's counts: within a range by lead; across ranges from the range below.
    w = Window.partitionBy(RANGE).orderBy(F.col("v").desc())
    edge = (cum.groupBy(RANGE).agg(F.max_by("goods", "v").alias("ng"), F.max_by("bads", "v").alias("nb"),
                                         F.max("v").alias("top")))
    edge_rows = sorted(edge.collect(), key=lambda r: r[RANGE])
    nxt = []
    for k, r in enumerate(edge_rows):
        below_b = edge_rows[k - 1] if k > 0 else None
        nxt.append((r[RANGE], None if below_b is None else float(below_b["ng"]),
                    None if below_b is None else float(below_b["nb"])))
    nxt_df = spark.createDataFrame(nxt, f"{RANGE} int, __ng double, __nb double")
    pts = (cum.join(F.broadcast(nxt_df), RANGE, "left")
           .select("v", RANGE, "goods", "bads", "cum_goods", "cum_bads",
                   F.coalesce(F.lead("goods").over(w), F.col("__ng")).alias("next_goods"),
                   F.coalesce(F.lead("bads").over(w), F.col("__nb")).alias("next_bads")))
    kept = pts.where(F.col("next_goods").isNull()
                     | (F.col("next_goods") != F.col("goods")) | (F.col("next_bads") != F.col("bads")))
    kept = kept.select("v", "cum_goods", "cum_bads", F.lit(1.0).alias("one"), RANGE)
    numbered = cumulative_by_value(kept, "v", ["one"], ascending=False, prefix="rank_")
    body = numbered.select(F.col("rank_one").cast("int").alias("point"), F.col("v").alias("threshold"),
                           (F.col("cum_goods") / F.lit(G)).alias("fpr"), (F.col("cum_bads") / F.lit(B)).alias("tpr"))
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], schema)
    return origin.unionByName(body)


def predict_label(df: DataFrame, threshold: float = 0.5, value: str = PROBA) -> DataFrame:
    """Add prediction: 1 where the probability exceeds the threshold, else 0, also without a probability."""
    return df.withColumn("prediction", F.when(F.col(value) > F.lit(threshold), 1).otherwise(0))


def confusion_matrix(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted) with zero-filled counts."""
    spark = pred.sparkSession
    counts = pred.groupBy(F.col(label).cast("int").alias("actual"),
                          F.col(prediction).cast("int").alias("predicted")).count()
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .orderBy("actual", "predicted"))


CLASS_NAMES = ["Fully Paid", "Charged Off"]
SUMMARY_NAMES = ["accuracy", "macro avg", "weighted avg"]


def classification_report(matrix: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    spark = matrix.sparkSession
    cm = {(r["actual"], r["predicted"]): int(r["count"]) for r in matrix.collect()}
    total = sum(cm.values())

    def ratio(a, b):
        return a / b if b else 0.0

    rows = []
    stats = []
    for c, name in enumerate(CLASS_NAMES):
        tp = cm.get((c, c), 0)
        pred_c = sum(v for (a, p), v in cm.items() if p == c)
        act_c = sum(v for (a, p), v in cm.items() if a == c)
        prec, rec = ratio(tp, pred_c), ratio(tp, act_c)
        f1 = ratio(2 * prec * rec, prec + rec)
        rows.append((name, prec, rec, f1, act_c))
        stats.append((prec, rec, f1, act_c))
    acc = ratio(sum(cm.get((c, c), 0) for c in (0, 1)), total)
    rows.append(("accuracy", acc, acc, acc, total))
    rows.append(("macro avg", *[sum(s[i] for s in stats) / 2 for i in range(3)], total))
    rows.append(("weighted avg", *[ratio(sum(s[i] * s[3] for s in stats), total) for i in range(3)], total))
    return spark.createDataFrame(rows, "label string, precision double, recall double, f1 double, support bigint")
