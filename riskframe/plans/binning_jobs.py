"""Binning jobs: feature screening, pre-bins, optimal bins, bin tables, WoE,
IV and feature selection. Each is a function of ``(spark, data_dir)``.

Jobs named "given bins" use the stored ``bin_edges`` table; ``woe_stage``
learns its own optimal bins from the book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import binning, optimal_binning, profiling, tree_prebins as trees
from riskframe.operators.features import CANDIDATE_FEATURES
from riskframe.plans.book import loan_book
from riskframe.session import stage_path
from riskframe.sources.loans import read_table
from riskframe.sources.sinks import write_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_book(spark, data_dir).features()


def _given_specs(spark: SparkSession, data_dir: str, feats: DataFrame) -> list[binning.BinSpec]:
    return binning.load_bin_specs(read_table(spark, data_dir, "bin_edges"), present=feats.columns)


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the 20 candidate features exist and vary."""
    rows = optimal_binning.screen_features(_features(spark, data_dir), CANDIDATE_FEATURES)
    return spark.createDataFrame(
        [(r["feature"], r["present"], r["non_null"], r["min_value"], r["max_value"], r["kept"]) for r in rows],
        "feature string, present boolean, non_null bigint, min_value double, max_value double, kept boolean")


def kept_features(feats: DataFrame) -> list[str]:
    return [r["feature"] for r in optimal_binning.screen_features(feats, CANDIDATE_FEATURES) if r["kept"]]


def prebin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile pre-bins of every kept candidate with good and bad counts."""
    feats = _features(spark, data_dir)
    specs = optimal_binning.quantile_prebins(feats, kept_features(feats))
    return optimal_binning.prebin_counts(feats, specs)


def tree_prebins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-bins of every kept candidate by a decision tree: one row per node, and its leaves are the bins."""
    feats = _features(spark, data_dir)
    return spark.createDataFrame(trees.grow_trees(feats, kept_features(feats)), trees.TREE_SCHEMA)


def _optimal(feats: DataFrame):
    names = kept_features(feats)
    pre_specs = optimal_binning.quantile_prebins(feats, names)
    pre = optimal_binning.prebin_counts(feats, pre_specs)
    runs = optimal_binning.optimal_merge(pre, min_share=optimal_binning.MIN_PREBIN_SHARE, allow_auto=True)
    return optimal_binning.merged_specs(pre_specs, runs)


def optimal_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV-maximising merge of each feature's pre-bins under an automatically chosen
    event-rate shape (monotone, or a peak or valley worth 10% more IV), as a bin table."""
    feats = _features(spark, data_dir)
    specs = _optimal(feats)
    return binning.binning_table(feats, specs)


def optimal_binning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The optimal bins of every varying feature with their Jensen-Shannon terms, and
    Missing, Special and Totals rows. A feature that no cut separates has one bin."""
    feats = _features(spark, data_dir)
    specs = _optimal(feats)
    known = {spec.feature for spec in specs}
    specs += [binning.BinSpec(name, [(1, None, None)]) for name in kept_features(feats) if name not in known]
    goods, bads = feats.selectExpr("count_if(bad_loan = 0)", "count_if(bad_loan = 1)").first()
    return binning.full_binning_table(binning.binning_table(feats, specs), goods, bads)


def binning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and given bin: counts, goods, bads, event rate, WoE and IV."""
    feats = _features(spark, data_dir)
    return binning.binning_table(feats, _given_specs(spark, data_dir, feats))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total IV per feature on the given bins, highest first."""
    return binning.information_value(binning_table(spark, data_dir))


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The WoE model matrix on the given bins: loan_id, bad_loan, one <feature>_woe per feature."""
    feats = _features(spark, data_dir)
    specs = _given_specs(spark, data_dir, feats)
    table = binning.binning_table(feats, specs)
    return binning.fit_woe(table, specs).transform(feats)


def select_by_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV strength label and selection (IV > 0.10) per feature."""
    return binning.select_by_iv(information_value(spark, data_dir))


def optimal_merge_given_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest-IV monotone merge of each feature's given bins."""
    feats = _features(spark, data_dir)
    specs = _given_specs(spark, data_dir, feats)
    counts = binning.binning_table(feats, specs).where(F.col("bin_index") >= 0)
    # Given bins can overlap, so the totals come from the loans, as in the binning table.
    totals = feats.selectExpr("count_if(bad_loan = 0)", "count_if(bad_loan = 1)").first()
    return optimal_binning.optimal_merge(counts, totals=tuple(totals)).orderBy("feature", "run")


def woe_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of WoE columns of the model matrix."""
    matrix = woe_transform(spark, data_dir)
    cols = [c for c in matrix.columns if c.endswith("_woe")]
    return profiling.correlation_matrix(matrix, cols, "feature_a", "feature_b")


def top_iv_features(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k features with the highest IV on the given bins."""
    iv = information_value(spark, data_dir)
    w = Window.orderBy(F.desc("iv"), F.asc("feature"))
    # information_value has one row per feature, so this window is tiny.
    return iv.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "iv").where(F.col("rank") <= k)


def iv_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected features ranked by IV, for the dashboard."""
    return (select_by_iv(spark, data_dir).where("selected")
            .select("feature", F.col("iv").alias("information_value"))
            .orderBy(F.desc("information_value"), "feature"))


def woe_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimal bins per candidate, WoE and IV, selection above 0.10; writes the
    selected WoE matrix and the IV table, and returns the IV table."""
    feats = _features(spark, data_dir)
    result = fit_woe_stage(feats)
    base = stage_path(spark, "woe_stage")
    write_table(result.matrix(feats), f"{base}/woe_matrix")
    return write_table(result.iv_table, f"{base}/iv_table").orderBy(F.desc("iv"), "feature")


class WoeStage:
    """Fitted WoE stage: optimal bin specs, their WoE model and IV selection."""

    def __init__(self, specs, model: binning.WoeModel, iv_table: DataFrame, selected: list[str]):
        self.specs = specs
        self.model = model
        self.iv_table = iv_table
        self.selected = selected

    def matrix(self, feats: DataFrame) -> DataFrame:
        """loan_id, bad_loan and the selected ``_woe`` columns, in IV order."""
        full = self.model.transform(feats)
        return full.select("loan_id", "bad_loan", *[f"{f}_woe" for f in self.selected])


def fit_woe_stage(feats: DataFrame) -> WoeStage:
    specs = _optimal(feats)
    if not specs:
        raise ValueError("no candidate feature could be binned")
    table = binning.binning_table(feats, specs)
    iv = binning.select_by_iv(binning.information_value(table))
    rows = iv.collect()
    selected = [r["feature"] for r in rows if r["selected"]]
    if not selected:
        raise ValueError("no feature passes the IV threshold")
    model = binning.fit_woe(table, specs)
    iv_table = feats.sparkSession.createDataFrame(
        [(r["feature"], r["iv"], r["strength"], r["selected"]) for r in rows],
        "feature string, iv double, strength string, selected boolean")
    return WoeStage(specs, model, iv_table, selected)
