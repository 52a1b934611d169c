"""Model jobs: the stratified split, logistic fits, stored coefficients and
the end-to-end train-and-score flow. Each is a function of ``(spark, data_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.parsing import issue_month
from riskframe.operators import metrics, profiling, reports
from riskframe.operators.model import fit_logistic as fit_logistic_model
from riskframe.operators.sampling import StratifiedSplit, holdout_quotas
from riskframe.operators.scoring import LinearModel, fit_scale, with_probability, with_scores
from riskframe.plans.binning_jobs import fit_woe_stage
from riskframe.plans.book import loan_book
from riskframe.session import stage_path
from riskframe.sources.loans import read_table
from riskframe.sources.sinks import write_table

LABEL = "bad_loan"


def _split(feats: DataFrame) -> StratifiedSplit:
    return StratifiedSplit(label=LABEL, hash_columns=tuple(feats.columns)).fit(feats)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engineered loan assigned to train or test: exactly ceil(30%) test,
    class shares kept, repeatable with seed 42 whatever the partitioning."""
    feats = loan_book(spark, data_dir).features()
    return _split(feats).assign(feats, ["loan_id", LABEL])


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, defaults and default rate of the train and test sides."""
    feats = loan_book(spark, data_dir).features()
    # The split's sizes follow from the class counts alone.
    counts = {r[LABEL]: r["count"] for r in feats.groupBy(LABEL).count().collect()}
    n, bads = sum(counts.values()), counts.get(1, 0)
    quotas = holdout_quotas(n, counts)
    test_rows, test_bads = sum(quotas.values()), quotas.get(1, 0)
    rows = [("train", n - test_rows, bads - test_bads), ("test", test_rows, test_bads)]
    return spark.createDataFrame(
        [(s, r, d, (d / r) if r else 0.0) for s, r, d in rows],
        "split string, rows bigint, defaults bigint, default_rate double")


def v2_features(spark: SparkSession, data_dir: str) -> list[str]:
    coef = read_table(spark, data_dir, "scorecard_coefficients")
    rows = coef.where((F.col("model_version") == "v2") & (F.col("feature") != "intercept")) \
        .select("feature").distinct().collect()
    return sorted(r["feature"] for r in rows)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised (C = 1) logistic regression on the v2 model's features over all engineered loans."""
    feats = loan_book(spark, data_dir).features()
    names = v2_features(spark, data_dir)
    fit = fit_logistic_model(feats, names, LABEL)
    return spark.createDataFrame(fit.to_rows(), "feature string, coefficient double")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored coefficients per model, features ranked by coefficient, with the intercept."""
    coef = read_table(spark, data_dir, "scorecard_coefficients").dropDuplicates(["model_version", "feature"])
    body = coef.where(F.col("feature") != "intercept")
    w = Window.partitionBy("model_version").orderBy("coefficient", "feature")
    intercepts = (coef.where(F.col("feature") == "intercept")
                  .select("model_version", F.col("coefficient").alias("intercept")))
    ranked = body.select("model_version", "feature", "coefficient", F.row_number().over(w).cast("int").alias("rank"))
    icpt_rows = coef.where(F.col("feature") == "intercept").select(
        "model_version", "feature", "coefficient", F.lit(0).cast("int").alias("rank"))
    # The coefficient table is small and fixed; the window is per model.
    return (ranked.unionByName(icpt_rows).join(intercepts, "model_version", "left")
            .select("model_version", "feature", "coefficient", "rank", "intercept")
            .orderBy("model_version", "rank"))


def scorecard(feats: DataFrame):
    """Fit the WoE stage, split 70/30 by class, fit the logistic model on the
    train side and score every loan. Returns (scored rows, stage, fit, split)."""
    stage = fit_woe_stage(feats)
    matrix = stage.matrix(feats)
    woe_cols = [c for c in matrix.columns if c.endswith("_woe")]
    split = StratifiedSplit(label=LABEL, hash_columns=tuple(feats.columns)).fit(feats)
    weighted = split.weights(feats)
    train = stage.model.transform(weighted, keep=["loan_id", LABEL, "train_weight"])
    fit = fit_logistic_model(train, woe_cols, LABEL, weight_col="train_weight")
    model: LinearModel = fit.linear_model()
    with_raw = with_probability(matrix, model)
    scale = fit_scale(with_raw)
    return with_scores(with_raw, scale), stage, fit, split


def build_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE matrix split 70/30 by class, logistic fit on train, probability,
    scaled score and risk tier appended to every loan (written as a stage)."""
    feats = loan_book(spark, data_dir).features()
    scored, _, _, _ = scorecard(feats)
    return write_table(scored, stage_path(spark, "build_scorecard"))


def trained_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained scorecard as a table that can score loans elsewhere: per selected
    feature and bin its bounds, WoE and the feature's coefficient, and the intercept.

    A loan's log-odds of default are the intercept plus coefficient times WoE over
    the bins that hold its values; a missing value adds nothing."""
    _, stage, fit, _ = scorecard(loan_book(spark, data_dir).features())
    weight = dict(fit.to_rows())
    rows = [("intercept", 0, None, None, None, weight["intercept"])]
    for spec in stage.specs:
        if spec.feature in stage.selected:
            rows += [(spec.feature, k, low, high, stage.model.woe[spec.feature].get(k) or 0.0,
                      weight[f"{spec.feature}_woe"]) for k, low, high in spec.bins]
    return spark.createDataFrame(
        rows, "feature string, bin_index int, lower double, upper double, woe double, coefficient double")


def raw_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the points-to-double-odds score before it is scaled to the
    300-900 range: count, mean, population deviation, min, exact quartiles
    and max over every scored loan. The scale's end points are the min and
    max here, so this is the check that the scaling has a sane range."""
    feats = loan_book(spark, data_dir).features()
    scored, _, _, _ = scorecard(feats)
    raw = write_table(scored.select("loan_id", "raw_score"), stage_path(spark, "raw_score_summary"))
    return profiling.describe(raw, ["raw_score"], population=True).drop("column_name")


def _ranking(scored: DataFrame) -> tuple[float | None, float | None]:
    """Grid KS and exact AUC of ``predicted_proba`` against the label."""
    ks = metrics.ks_curve(scored).agg(F.max("gap")).collect()[0][0]
    auc = metrics.roc_auc(scored).collect()[0]["auc"]
    return ks, auc


def score_held_out(feats: DataFrame) -> DataFrame:
    """(split, bad_loan, predicted_proba) of every loan, by a scorecard fitted on the train side alone."""
    spark = feats.sparkSession
    sides = write_table(_split(feats).assign(feats, feats.columns), stage_path(spark, "split_book"))
    train = sides.where("split = 'train'").drop("split")
    stage = fit_woe_stage(train)
    matrix = stage.matrix(train)
    fit = fit_logistic_model(matrix, [c for c in matrix.columns if c.endswith("_woe")], LABEL)
    scored = with_probability(stage.model.transform(sides, keep=["split", LABEL]), fit.linear_model())
    return write_table(scored.select("split", LABEL, "predicted_proba"), stage_path(spark, "held_out_scores"))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid KS, AUC and Gini of the trained scorecard on the held-out test side
    of the stratified split, next to the same figures over all loans.

    Bins, feature selection and weights only see the train side, so the test row
    measures how the scorecard ranks loans it was not fitted on."""
    feats = loan_book(spark, data_dir).features()
    rows = []
    scored = score_held_out(feats)
    for side, df in (("test", scored.where("split = 'test'")), ("all", scored)):
        ks, auc = _ranking(df)
        rows.append((side, df.count(), ks, auc, None if auc is None else 2 * auc - 1))
    return spark.createDataFrame(rows, "side string, loans bigint, ks double, auc double, gini double")


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the trained scorecard on the held-out test loans, with
    the confusion matrix: how many loans of each row were predicted paid and charged off."""
    scored = score_held_out(loan_book(spark, data_dir).features()).where("split = 'test'")
    matrix = metrics.confusion_matrix(metrics.predict_label(scored))
    named = matrix.withColumn("label", F.element_at(F.array(*map(F.lit, metrics.CLASS_NAMES)), F.col("actual") + 1))
    whole = named.withColumn("label", F.explode(F.array(*map(F.lit, metrics.SUMMARY_NAMES))))
    counts = named.unionByName(whole).groupBy("label").agg(
        F.sum(F.when(F.col("predicted") == 0, F.col("count")).otherwise(0)).alias("predicted_paid"),
        F.sum(F.when(F.col("predicted") == 1, F.col("count")).otherwise(0)).alias("predicted_charged_off"))
    order = F.array_position(F.array(*map(F.lit, metrics.CLASS_NAMES + metrics.SUMMARY_NAMES)), F.col("label"))
    return metrics.classification_report(matrix).join(counts, "label").orderBy(order).select(
        "label", "predicted_paid", "predicted_charged_off", "precision", "recall", "f1", "support")


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every issue year but the first, how a model fitted on all earlier loans foretells its defaults.

    Loans without a readable issue month or with a missing feature take no part. Measures of a
    year whose earlier loans all turned out alike are null, and so is the AUC of a year of one outcome.
    """
    names = v2_features(spark, data_dir)
    dated = loan_book(spark, data_dir).features().select(
        F.substring(issue_month("issue_d"), 1, 4).cast("int").alias("issue_year"), LABEL, *names).dropna()
    dated = write_table(dated, stage_path(spark, "dated_loans"))
    years = {r.issue_year: r for r in dated.groupBy("issue_year").agg(
        F.count("*").alias("loans"), F.sum(LABEL).alias("defaults")).collect()}
    rows, scored, earlier = [], [], 0
    # One fit per calendar year of the book.
    for year in sorted(years):
        if earlier:
            fit = fit_logistic_model(dated.where(F.col("issue_year") < year), names, LABEL)
            if fit.intercept is not None:
                scored.append(with_probability(dated.where(F.col("issue_year") == year), fit.linear_model())
                              .select("issue_year", LABEL, "predicted_proba"))
            rows.append((year, earlier, years[year].loans, years[year].defaults, years[year].defaults / years[year].loans))
        earlier += years[year].loans
    tested = spark.createDataFrame(
        rows, "issue_year int, train_loans bigint, test_loans bigint, test_defaults bigint, default_rate double")
    if not scored:
        return tested.withColumns({name: F.lit(None).cast("double") for name in ("mean_proba", "auc")})
    foretold = write_table(reduce(DataFrame.unionByName, scored), stage_path(spark, "foretold_defaults"))
    return (tested.join(foretold.groupBy("issue_year").agg(F.avg("predicted_proba").alias("mean_proba")), "issue_year", "left")
            .join(metrics.ranking_by_group(foretold, ["issue_year"]).select("issue_year", "auc"), "issue_year", "left"))


def backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model version's stored scores foretold the loans' outcomes.

    A loan counts once per version, with its latest score and its latest final
    outcome; loans that lack either are left out."""
    final = read_table(spark, data_dir, "loan_book").where(F.col("loan_status").isin("Fully Paid", "Charged Off"))
    outcomes = final.groupBy("loan_id").agg(
        (F.max_by("loan_status", "loaded_at") == "Charged Off").cast("int").alias(LABEL))
    scores = (read_table(spark, data_dir, "loan_scores").where("predicted_proba is not null")
              .groupBy("model_version", "loan_id")
              .agg(F.max_by("predicted_proba", F.struct("scored_at", "score_id")).cast("double").alias("predicted_proba")))
    judged = write_table(scores.join(outcomes, "loan_id").select("model_version", LABEL, "predicted_proba"),
                         stage_path(spark, "judged_scores"))
    # KS is read at the thresholds of the pipeline's KS curve, AUC over all values.
    on_grid = judged.withColumn("threshold", metrics.grid_index("predicted_proba"))
    ks = metrics.ranking_by_group(on_grid, ["model_version"], value="threshold").select("model_version", "ks")
    auc = metrics.ranking_by_group(judged, ["model_version"]).drop("ks")
    return (judged.groupBy("model_version").agg(F.count("*").alias("loans"), F.sum(LABEL).alias("defaults"),
                                                F.avg(LABEL).alias("default_rate"), F.avg("predicted_proba").alias("mean_proba"))
            .join(ks, "model_version").join(auc, "model_version"))


def train_and_score_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records to cleaned loans, features, WoE, trained scores and metrics.

    Writes the cleaned, feature and scored stages and returns one row of
    model metrics over all scored loans."""
    book = loan_book(spark, data_dir)
    base = stage_path(spark, "train_and_score_book")
    cleaned = write_table(book.cleaned(), f"{base}/cleaned")
    feats = write_table(book.engineer().transform(cleaned), f"{base}/features")
    scored, stage, fit, _ = scorecard(feats)
    scored = write_table(scored, f"{base}/scored")
    curve = metrics.ks_curve(scored)
    ks = curve.agg(F.max("gap")).collect()[0][0]
    auc = metrics.roc_auc(scored).collect()[0]["auc"]
    appr = reports.approval_rate(scored).collect()[0]["approval_rate_pct"]
    return spark.createDataFrame(
        [(scored.count(), len(stage.selected), ",".join(stage.selected), ks, auc,
          None if auc is None else 2 * auc - 1, appr)],
        "loans bigint, features int, selected string, ks double, auc double, gini double, approval_rate_pct double")
