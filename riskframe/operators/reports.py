"""Portfolio reports over the cleaned or scored loan book.

Every report is a grouped aggregate (partial aggregation before the shuffle),
optionally aligned to a fixed category list. Shares of the total use a window
over the already-aggregated rows, never over loan rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.bands import APPROVAL_CUTOFF, TIER_ORDER, income_band, score_band_sql, tier_rank
from riskframe.functions.sqltext import ident, in_list
from riskframe.functions.parsing import issue_month
from riskframe.functions.rounding import percent_half_up, ratio_half_up, round_half_even
from riskframe.operators.metrics import ranking_by_group
from riskframe.operators.ordering import position_buckets
from riskframe.operators.quantiles import RankTarget, select_ranks

LABEL = "bad_loan"
SCORE = "credit_score"
TIER = "risk_tier"


def _whole() -> Window:
    return Window.partitionBy()


def _defaults() -> Column:
    return F.sum(F.col(LABEL).cast("long")).cast("long")


def _rate_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("total_loans"), _defaults().alias("defaults")]


def default_by_income_band(cleaned: DataFrame) -> DataFrame:
    """Loans, defaults and exact-then-half-up default % per income band, lowest incomes first."""
    agg = (cleaned.groupBy(income_band(F.col("annual_inc")).alias("income_band"))
           .agg(*_rate_measures(), F.min("annual_inc").alias("__min")))
    return (agg.orderBy(F.asc_nulls_last("__min"), "income_band")
            .select("income_band", "total_loans", "defaults",
                    percent_half_up(F.col("defaults"), F.col("total_loans")).alias("default_rate_pct")))


def default_by_purpose(cleaned: DataFrame) -> DataFrame:
    """Loans, defaults and default % per purpose (null is a group), largest first."""
    return (cleaned.groupBy("purpose").agg(*_rate_measures())
            .select("purpose", "total_loans", "defaults",
                    percent_half_up(F.col("defaults"), F.col("total_loans")).alias("default_rate_pct"))
            .orderBy(F.desc("total_loans"), F.asc_nulls_last("purpose")))


def monthly_default_trend(cleaned: DataFrame) -> DataFrame:
    """Loans, defaults and default % per readable issue month, in time order."""
    return (cleaned.select(issue_month("issue_d").alias("issue_month"), LABEL)
            .where(F.col("issue_month").isNotNull())
            .groupBy("issue_month").agg(*_rate_measures())
            .select("issue_month", "total_loans", "defaults",
                    percent_half_up(F.col("defaults"), F.col("total_loans")).alias("default_rate_pct"))
            .orderBy("issue_month"))


def score_by_emp_length(scores: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Stored scores joined to cleaned applications, summarised per employment length.

    Both sides are pre-aggregated per loan before the join, so a loan with
    many copies or many stored scores becomes one row on each side and the
    pair count is the product of the two counts.
    """
    micro = (F.col("predicted_proba").cast("decimal(18,6)") * F.lit(1_000_000)).cast("long")
    per_loan_scores = scores.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.sum(F.col(SCORE).cast("long")).alias("sum_score"),
        F.count(SCORE).alias("n_score"),
        F.sum(micro).alias("sum_micro"),
        F.count("predicted_proba").alias("n_proba"))
    per_loan_apps = cleaned.groupBy("loan_id", "emp_length").agg(F.count(F.lit(1)).alias("n_apps"))
    pairs = per_loan_apps.join(per_loan_scores, "loan_id", "inner")
    m = F.col("n_apps")
    agg = pairs.groupBy("emp_length").agg(
        F.sum(m * F.col("n_scores")).alias("total_loans"),
        F.sum(m * F.coalesce(F.col("sum_score"), F.lit(0))).alias("s_score"),
        F.sum(m * F.col("n_score")).alias("c_score"),
        F.sum(m * F.coalesce(F.col("sum_micro"), F.lit(0))).alias("s_micro"),
        F.sum(m * F.col("n_proba")).alias("c_proba"))
    avg_score = ratio_half_up(F.col("s_score") * F.lit(10), F.col("c_score")) / F.lit(10.0)
    # 100 * mean(p) at 2 decimals = round(sum_micro / (100 * count)) / 100
    avg_prob = ratio_half_up(F.col("s_micro"), F.col("c_proba") * F.lit(100)) / F.lit(100.0)
    return (agg.select("emp_length", F.col("total_loans").cast("long").alias("total_loans"),
                       F.when(F.col("c_score") > 0, avg_score).alias("avg_credit_score"),
                       F.when(F.col("c_proba") > 0, avg_prob).alias("avg_default_prob_pct"))
            .orderBy(F.desc_nulls_last("avg_credit_score"), F.asc_nulls_last("emp_length")))


def tier_concentration(scores: DataFrame) -> DataFrame:
    """Count and exact-then-half-up share of stored scores per tier text, safest first."""
    agg = scores.groupBy(TIER).agg(F.count(F.lit(1)).alias("tier_count"), F.min(SCORE).alias("__min"))
    total = F.sum("tier_count").over(_whole())
    return (agg.select(TIER, "tier_count", percent_half_up(F.col("tier_count"), total).alias("pct_of_total"), "__min")
            .orderBy(F.desc_nulls_first("__min"), F.asc_nulls_first(TIER))
            .drop("__min"))


def kpi_summary(scored: DataFrame) -> DataFrame:
    """One row of headline figures; dashboard rounding (half to even)."""
    median = select_ranks(scored, [RankTarget(key="m", value=f"CAST({ident(SCORE)} AS DOUBLE)", q=0.5)])["m"].value
    cols = scored.columns
    amount = F.avg("loan_amnt") if "loan_amnt" in cols else F.lit(0.0)
    rate = F.avg("int_rate") if "int_rate" in cols else F.lit(0.0)
    agg = scored.agg(F.count(F.lit(1)).alias("total_loans"), _defaults().alias("total_defaults"),
                     F.avg(SCORE).alias("avg_score"),
                     F.count_if(F.col(SCORE) >= APPROVAL_CUTOFF).alias("approved"),
                     amount.alias("amount"), rate.alias("rate"))
    return agg.select(
        F.col("total_loans").cast("long"), F.coalesce(F.col("total_defaults"), F.lit(0)).cast("long").alias("total_defaults"),
        round_half_even(F.lit(100.0) * F.col("total_defaults") / F.col("total_loans"), 2).alias("default_rate_pct"),
        round_half_even(F.col("avg_score"), 1).alias("avg_credit_score"),
        round_half_even(F.lit(median).cast("double"), 1).alias("median_credit_score"),
        round_half_even(F.lit(100.0) * F.col("approved") / F.col("total_loans"), 1).alias("approval_rate_pct"),
        round_half_even(F.col("amount"), 0).alias("avg_loan_amount"),
        round_half_even(F.col("rate"), 2).alias("avg_interest_rate"))


def risk_tier_summary(scored: DataFrame) -> DataFrame:
    """Per tier present, best first: volume, defaults, score range, mean amount, rates."""
    amount = F.avg("loan_amnt") if "loan_amnt" in scored.columns else F.lit(None).cast("double")
    agg = (scored.where(F.col(TIER).isNotNull()).groupBy(TIER)
           .agg(F.count(F.lit(1)).alias("count"), _defaults().alias("defaults"), F.avg(SCORE).alias("avg"),
                F.min(SCORE).alias("min_score"), F.max(SCORE).alias("max_score"), amount.alias("avg_loan_amount")))
    total = F.sum("count").over(_whole())
    return (agg.select(TIER, "count", "defaults", round_half_even(F.col("avg"), 0).alias("avg_credit_score"),
                       "min_score", "max_score", "avg_loan_amount",
                       round_half_even(F.lit(100.0) * F.col("defaults") / F.col("count"), 2).alias("default_rate_pct"),
                       round_half_even(F.lit(100.0) * F.col("count") / total, 1).alias("portfolio_share_pct"),
                       tier_rank(F.col(TIER)).alias("__rank"))
            .orderBy(F.when(F.col("__rank") == 0, F.lit(99)).otherwise(F.col("__rank")), TIER).drop("__rank"))


def score_distribution(scored: DataFrame, include_max: bool = False) -> DataFrame:
    """Loans, defaults and default % per 20-point bin [300 + 20k, 320 + 20k).

    900 falls outside the last bin unless ``include_max``.
    """
    s = F.col(SCORE)
    k = F.floor((s - F.lit(300)) / F.lit(20)).cast("int")
    if include_max:
        k = F.when(s == 900, F.lit(29)).otherwise(k)
    inside = (s >= 300) & ((s < 900) | F.lit(include_max) & (s == 900))
    agg = (scored.where(inside).groupBy(k.alias("k"))
           .agg(F.count(F.lit(1)).alias("count"), _defaults().alias("defaults")))
    label = F.concat((F.lit(300) + F.col("k") * 20).cast("string"), F.lit("-"),
                     (F.lit(319) + F.col("k") * 20).cast("string"))
    return (agg.orderBy("k").select(label.alias("score_range"), "count", "defaults",
                                    round_half_even(F.lit(100.0) * F.col("defaults") / F.col("count"), 2)
                                    .alias("default_rate_pct")))


def decile_rows(scored: DataFrame, id_col: str = "loan_id") -> list[dict]:
    return position_buckets(scored, SCORE, id_col, LABEL, buckets=10)


def decile_table(scored: DataFrame) -> DataFrame:
    """Ten position buckets, best scores first, with bad rates and bad capture."""
    spark = scored.sparkSession
    rows = decile_rows(scored)
    total_bads = sum(r["bads"] for r in rows)
    out, cum = [], 0
    for r in rows:
        cum += r["bads"]
        out.append((r["bucket"], r["count"], r["bads"], r["min_score"], r["max_score"],
                    100.0 * r["bads"] / r["count"], cum, (100.0 * cum / total_bads) if total_bads else None))
    df = spark.createDataFrame(out, "decile int, count bigint, bads bigint, min_score int, max_score int, "
                                    "bad_rate double, cum_bads bigint, cum_bad_rate double")
    return df.select("decile", "count", "bads", "min_score", "max_score",
                     round_half_even(F.col("bad_rate"), 2).alias("bad_rate"), "cum_bads",
                     round_half_even(F.col("cum_bad_rate"), 2).alias("cum_bad_rate")).orderBy("decile")


def decile_analysis(scored: DataFrame) -> DataFrame:
    """The decile table with mean score, for the dashboard."""
    spark = scored.sparkSession
    rows = decile_rows(scored)
    total_bads = sum(r["bads"] for r in rows)
    out, cum = [], 0
    for r in rows:
        cum += r["bads"]
        out.append((r["bucket"], r["count"], r["bads"], r["min_score"], r["max_score"],
                    r["score_sum"] / r["count"], 100.0 * r["bads"] / r["count"], cum,
                    (100.0 * cum / total_bads) if total_bads else None))
    df = spark.createDataFrame(out, "decile int, count bigint, defaults bigint, min_score int, max_score int, "
                                    "avg double, bad double, cum_defaults bigint, cap double")
    return df.select("decile", "count", "defaults", "min_score", "max_score",
                     round_half_even(F.col("avg"), 0).alias("avg_score"),
                     round_half_even(F.col("bad"), 2).alias("bad_rate_pct"), "cum_defaults",
                     round_half_even(F.col("cap"), 2).alias("cum_bad_capture_pct")).orderBy("decile")


def grade_analysis(scored: DataFrame) -> DataFrame:
    """Per non-null grade, ascending: volume, defaults, mean score, rate, amount, default %."""
    spark = scored.sparkSession
    schema = ("grade string, count bigint, defaults bigint, avg_credit_score double, "
              "avg_interest_rate double, avg_loan_amount double, default_rate_pct double")
    if "grade" not in scored.columns:
        return spark.createDataFrame([], schema)
    rate = F.avg("int_rate") if "int_rate" in scored.columns else F.lit(None).cast("double")
    amount = F.avg("loan_amnt") if "loan_amnt" in scored.columns else F.lit(None).cast("double")
    agg = (scored.where(F.col("grade").isNotNull()).groupBy("grade")
           .agg(F.count(F.lit(1)).alias("count"), _defaults().alias("defaults"), F.avg(SCORE).alias("avg"),
                rate.alias("avg_interest_rate"), amount.alias("avg_loan_amount")))
    return (agg.select("grade", "count", "defaults", round_half_even(F.col("avg"), 0).alias("avg_credit_score"),
                       "avg_interest_rate", "avg_loan_amount",
                       round_half_even(F.lit(100.0) * F.col("defaults") / F.col("count"), 2).alias("default_rate_pct"))
            .orderBy("grade"))


def home_ownership_analysis(scored: DataFrame) -> DataFrame:
    """Per non-null ownership, largest first: volume, defaults, mean score, default %, share %."""
    spark = scored.sparkSession
    schema = ("home_ownership string, count bigint, defaults bigint, avg_credit_score double, "
              "default_rate_pct double, portfolio_share_pct double")
    if "home_ownership" not in scored.columns:
        return spark.createDataFrame([], schema)
    agg = (scored.where(F.col("home_ownership").isNotNull()).groupBy("home_ownership")
           .agg(F.count(F.lit(1)).alias("count"), _defaults().alias("defaults"), F.avg(SCORE).alias("avg")))
    total = F.sum("count").over(_whole())
    return (agg.select("home_ownership", "count", "defaults", round_half_even(F.col("avg"), 0).alias("avg_credit_score"),
                       round_half_even(F.lit(100.0) * F.col("defaults") / F.col("count"), 2).alias("default_rate_pct"),
                       round_half_even(F.lit(100.0) * F.col("count") / total, 1).alias("portfolio_share_pct"))
            .orderBy(F.desc("count"), "home_ownership"))


def _tier_grid(spark) -> DataFrame:
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(TIER_ORDER)], "__rank int, risk_tier string")


def tier_stats(scored: DataFrame) -> DataFrame:
    """All five tiers in business order: volume, defaults, default %, whole mean score."""
    agg = scored.groupBy(TIER).agg(F.count(F.lit(1)).alias("count"), _defaults().alias("defaults"),
                                   F.avg(SCORE).alias("avg"))
    return (_tier_grid(scored.sparkSession).join(agg, TIER, "left")
            .select(TIER, F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.col("defaults").cast("long").alias("defaults"),
                    round_half_even(F.lit(100.0) * F.col("defaults") / F.col("count"), 2).alias("default_rate_pct"),
                    F.rint("avg").cast("int").alias("avg_score"), "__rank")
            .orderBy("__rank").drop("__rank"))


def tier_counts(scored: DataFrame) -> DataFrame:
    """All five tiers in business order with zero-filled count and unrounded share %."""
    agg = scored.groupBy(TIER).agg(F.count(F.lit(1)).alias("count"))
    joined = (_tier_grid(scored.sparkSession).join(agg, TIER, "left")
              .select("__rank", TIER, F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    n_all = F.sum("count").over(_whole())
    return (joined.select(TIER, "count",
                          F.coalesce(F.try_divide(F.lit(100.0) * F.col("count"), n_all), F.lit(0.0)).alias("share_pct"),
                          "__rank")
            .orderBy("__rank").drop("__rank"))


def tier_outcome_counts(scored: DataFrame) -> DataFrame:
    """Loans per tier split into paid and charged-off columns."""
    return (scored.where(F.col(TIER).isNotNull()).groupBy(TIER)
            .agg(F.count_if(F.col(LABEL) == 0).cast("long").alias("paid"),
                 F.count_if(F.col(LABEL) == 1).cast("long").alias("charged_off"),
                 tier_rank(F.col(TIER)).alias("__rank"))
            .orderBy("__rank").drop("__rank"))


def default_by_score_band(scored: DataFrame) -> DataFrame:
    """Loans, defaults and unrounded default rate per score band."""
    return (scored.select(F.expr(score_band_sql(ident(SCORE))).alias("score_band"), LABEL)
            .where(F.col("score_band").isNotNull())
            .groupBy("score_band").agg(F.count(F.lit(1)).alias("loans"), _defaults().alias("defaults"))
            .select("score_band", "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_rate"))
            .orderBy("score_band"))


def approval_rate(scored: DataFrame, cutoff: int = APPROVAL_CUTOFF) -> DataFrame:
    """Approved rows, all rows and the unrounded approval %."""
    agg = scored.agg(F.count_if(F.col(SCORE) >= cutoff).cast("long").alias("approved"),
                     F.count(F.lit(1)).cast("long").alias("loans"))
    return agg.select("approved", "loans",
                      F.when(F.col("loans") > 0, F.lit(100.0) * F.col("approved") / F.col("loans"))
                      .alias("approval_rate_pct"))


def cutoff_sweep(scored: DataFrame, cutoffs: list[int] | None = None) -> DataFrame:
    """Approval % and default % among approved for each cutoff.

    Each row is counted once, under the greatest cutoff it passes; running
    sums from the highest cutoff down over that small table give the
    approved counts of every cutoff.
    """
    spark = scored.sparkSession
    cutoffs = sorted(cutoffs or list(range(500, 841, 20)))
    s = F.col(SCORE)
    top = None
    for c in reversed(cutoffs):
        top = F.when(s >= c, F.lit(c)) if top is None else top.when(s >= c, F.lit(c))
    agg = (scored.select(top.alias("cutoff"), F.col(LABEL)).groupBy("cutoff")
           .agg(F.count(F.lit(1)).alias("n"), _defaults().alias("b")).collect())
    total = sum(int(r["n"]) for r in agg)
    per = {r["cutoff"]: (int(r["n"]), int(r["b"] or 0)) for r in agg if r["cutoff"] is not None}
    rows, run_n, run_b = [], 0, 0
    for c in reversed(cutoffs):
        n, b = per.get(c, (0, 0))
        run_n += n
        run_b += b
        rows.append((c, (100.0 * run_n / total) if total else None, (100.0 * run_b / run_n) if run_n else 0.0))
    return spark.createDataFrame(sorted(rows), "cutoff int, approval_rate double, default_rate double")


def score_density(scored: DataFrame, bins: int = 50) -> DataFrame:
    """Density histogram of credit scores per outcome, each over its own range."""
    spark = scored.sparkSession
    bounds = (scored.where(F.col(SCORE).isNotNull() & F.col(LABEL).isin(0, 1)).groupBy(LABEL)
              .agg(F.min(SCORE).alias("lo"), F.max(SCORE).alias("hi"), F.count(F.lit(1)).alias("n")).collect())
    spec = {}
    for r in bounds:
        lo, hi = float(r["lo"]), float(r["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        spec[int(r[LABEL])] = (lo, hi, int(r["n"]))
    schema = "bad_loan int, bin int, bin_lower double, bin_upper double, count bigint, density double"
    if not spec:
        return spark.createDataFrame([], schema)
    x = F.col(SCORE).cast("double")
    lo_c = F.lit(None).cast("double")
    hi_c = F.lit(None).cast("double")
    for y, (lo, hi, _) in spec.items():
        lo_c = F.when(F.col(LABEL) == y, F.lit(lo)).otherwise(lo_c)
        hi_c = F.when(F.col(LABEL) == y, F.lit(hi)).otherwise(hi_c)
    width = (hi_c - lo_c) / F.lit(float(bins))
    near = F.floor((x - lo_c) / width).cast("int") + 1
    # Rounding can put a score on an edge one bin off; the published edges decide.
    edge = lambda k: lo_c + k * (hi_c - lo_c) / F.lit(float(bins))
    b = F.least(F.when(x < edge(near - 1), near - 1).when(x >= edge(near), near + 1).otherwise(near), F.lit(bins))
    counts = (scored.where(F.col(SCORE).isNotNull() & F.col(LABEL).isin(0, 1))
              .groupBy(F.col(LABEL).cast("int").alias(LABEL), b.alias("bin")).count())
    grid = spark.createDataFrame(
        [(y, k, lo + (k - 1) * (hi - lo) / bins, lo + k * (hi - lo) / bins, n, (hi - lo) / bins)
         for y, (lo, hi, n) in sorted(spec.items()) for k in range(1, bins + 1)],
        "bad_loan int, bin int, bin_lower double, bin_upper double, n bigint, w double")
    return (grid.join(counts, [LABEL, "bin"], "left")
            .select(LABEL, "bin", "bin_lower", "bin_upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"))
            .orderBy(LABEL, "bin"))


def _member_sql(values, column: str) -> str:
    """A slice list matches when it is null (all values) or holds the value exactly."""
    if values is None:
        return "TRUE"
    if len(values) == 0:
        return "FALSE"
    return f"coalesce({in_list(column, list(values))}, FALSE)"


def slice_condition_sql(risk_tiers=None, grades=None, home_ownership=None, terms=None) -> str:
    """SQL condition of one report slice; a null list allows every value, an
    empty list none, and values match exactly."""
    term_values = None if terms is None else [float(t) for t in terms if t is not None]
    return " AND ".join([_member_sql(risk_tiers, ident(TIER)), _member_sql(grades, "`grade`"),
                         _member_sql(home_ownership, "`home_ownership`"),
                         _member_sql(term_values, "CAST(`term` AS DOUBLE)")])


def slice_portfolio(scored: DataFrame, risk_tiers=None, grades=None, home_ownership=None, terms=None) -> DataFrame:
    """The scored rows inside one slice, for any report to run on."""
    return scored.where(F.expr(slice_condition_sql(risk_tiers, grades, home_ownership, terms)))


def slice_measures(scored: DataFrame, slices: DataFrame) -> DataFrame:
    """Portfolio measures under every saved slice.

    The slice table is small and fixed, so each slice becomes a literal
    membership condition and all slices are measured by conditional
    aggregates in a single scan of the scored book.
    """
    spark = scored.sparkSession
    rows = slices.collect()
    rows.sort(key=lambda r: r["slice_id"])
    out_schema = ("slice_id int, slice_name string, loans bigint, default_rate double, "
                  "approval_rate double, avg_credit_score double, avg_predicted_proba double")
    if not rows:
        return spark.createDataFrame([], out_schema)
    aggs = []
    for i, r in enumerate(rows):
        cond = slice_condition_sql(r["risk_tiers"], r["grades"], r["home_ownership"], r["terms"])
        aggs += [f"count_if({cond}) AS n{i}", f"count_if(({cond}) AND `bad_loan` = 1) AS d{i}",
                 f"count_if(({cond}) AND `credit_score` >= {APPROVAL_CUTOFF}) AS a{i}",
                 f"avg(CASE WHEN {cond} THEN `credit_score` END) AS s{i}",
                 f"avg(CASE WHEN {cond} THEN `predicted_proba` END) AS p{i}"]
    res = scored.selectExpr(*aggs).collect()[0]
    out = []
    for i, r in enumerate(rows):
        n = int(res[f"n{i}"])
        out.append((r["slice_id"], r["slice_name"], n,
                    res[f"d{i}"] / n if n else 0.0, res[f"a{i}"] / n if n else 0.0,
                    res[f"s{i}"] if n else None, res[f"p{i}"] if n else None))
    return spark.createDataFrame(out, out_schema)


SEGMENTS = ["grade", "home_ownership", "verification_status", "emp_length", "purpose", "issue_month"]


def segment_performance(scored: DataFrame) -> DataFrame:
    """How well the score separates defaults within every segment, one dimension at a time.

    A row belongs to one segment per dimension, or to none where its value is null.
    """
    members = F.explode(F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in SEGMENTS)))
    rows = (scored.withColumn("issue_month", issue_month("issue_d")).select(members.alias("segment"), LABEL, "predicted_proba")
            .select("segment.*", LABEL, "predicted_proba").where("value IS NOT NULL"))
    measures = rows.groupBy("dimension", "value").agg(
        F.count("*").alias("loans"), F.sum(LABEL).alias("defaults"), F.avg(LABEL).alias("default_rate"),
        F.avg("predicted_proba").alias("mean_proba"))
    return measures.join(ranking_by_group(rows, ["dimension", "value"]), ["dimension", "value"], "left")


SLICERS = ["risk_tier", "grade", "home_ownership", "term"]


def portfolio_cube(scored: DataFrame) -> DataFrame:
    """Additive measures for every combination of the slicers, each set of slicers named in ``grouped_by``.

    The book is read once, for its finest combinations; coarser ones are summed from those few rows.
    """
    finest = scored.groupBy(*SLICERS).agg(
        F.count("*").alias("loans"), F.sum(LABEL).alias("defaults"),
        F.count_if(F.col("credit_score") >= APPROVAL_CUTOFF).alias("approved"),
        F.sum("credit_score").alias("score_sum"), F.sum("predicted_proba").alias("proba_sum"))
    names = F.array_compact(F.array(*(F.when(F.grouping(name) == 0, name) for name in SLICERS)))
    return (finest.cube(*SLICERS)
            .agg(F.array_join(names, ",").alias("grouped_by"),
                 *(F.sum(name).alias(name) for name in ("loans", "defaults", "approved", "score_sum", "proba_sum")))
            .where("loans > 0")
            .select("grouped_by", *SLICERS, "loans", "defaults", "approved", "score_sum", "proba_sum"))


def measures_from_cube(cube: DataFrame, risk_tiers=None, grades=None, home_ownership=None, terms=None) -> DataFrame:
    """The measures of one slice, as one row, from a stored cube instead of the book.

    Only the combinations of those slicers are read that the slice restricts.
    """
    chosen = zip(SLICERS, (risk_tiers, grades, home_ownership, terms))
    grouped_by = ",".join(name for name, allowed in chosen if allowed is not None)
    rows = cube.where((F.col("grouped_by") == grouped_by)
                      & F.expr(slice_condition_sql(risk_tiers, grades, home_ownership, terms)))
    return rows.agg(F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"), *(F.sum(name).alias(name) for name in (
        "defaults", "approved", "score_sum", "proba_sum"))).selectExpr(
        "loans", "coalesce(defaults / loans, 0D) AS default_rate", "coalesce(approved / loans, 0D) AS approval_rate",
        "score_sum / loans AS avg_credit_score", "proba_sum / loans AS avg_predicted_proba")
