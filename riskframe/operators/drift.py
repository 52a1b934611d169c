"""Drift between two populations, measured over shared bins.

With p and q a bin's shares of both populations, the population stability index
is ``sum((q - p) * ln(q / p))``: 0 for equal shares, and by custom a sign of
change from 0.1 and of serious change from 0.25.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sqltext import ident, slit
from riskframe.operators.binning import BinSpec, with_bins


def bin_frequencies(df: DataFrame, specs: list[BinSpec], name: str) -> DataFrame:
    """(feature, bin_index, name): values per bin in one pass. Null, NaN and values in no bin aren't counted.

    A value that several bins hold belongs to the one with the lowest index.
    """
    values = df.selectExpr(*(f"nanvl(CAST({ident(s.feature)} AS DOUBLE), CAST(NULL AS DOUBLE)) AS {ident(s.feature)}"
                             for s in specs))
    held = (ident(f"__bin_{s.feature}") if s.splits() else f"array_min({ident(f'__bin_{s.feature}')})" for s in specs)
    pairs = ", ".join(f"{slit(s.feature)}, {bin_index}" for s, bin_index in zip(specs, held))
    return (with_bins(values, specs).selectExpr(f"stack({len(specs)}, {pairs}) AS (feature, bin_index)")
            .where("bin_index > 0").groupBy("feature", "bin_index").agg(F.count("*").alias(name)))


def population_stability(base: DataFrame, new: DataFrame, specs: list[BinSpec], base_name: str = "base",
                         new_name: str = "new") -> DataFrame:
    """Counts, shares and stability term per feature and bin, with the feature's index (psi) on each of its rows.

    Bins that are empty on one side have no term, because it would be infinite; an
    empty population has shares of 0.
    """
    schema = "feature string, bin_index int"
    bins = base.sparkSession.createDataFrame([(s.feature, index) for s in specs for index, _, _ in s.bins], schema)
    sides = []
    for name, df in ((base_name, base), (new_name, new)):
        if specs:
            bins = bins.join(bin_frequencies(df, specs, f"{name}_count"), ["feature", "bin_index"], "left")
        bins = bins.withColumn(f"{name}_count", F.coalesce(f"{name}_count", F.lit(0)) if specs else F.lit(0).cast("long"))
        sides.append(f"coalesce(try_divide({name}_count, sum({name}_count) OVER (PARTITION BY feature)), 0D) AS {name}_share")
    p, q = f"{base_name}_share", f"{new_name}_share"
    # The table has one row per feature and bin.
    return (bins.selectExpr("*", *sides)
            .selectExpr("*", f"CASE WHEN {p} > 0 AND {q} > 0 THEN ({q} - {p}) * ln({q} / {p}) END AS psi_term")
            .selectExpr("*", "coalesce(sum(psi_term) OVER (PARTITION BY feature), 0D) AS psi"))
