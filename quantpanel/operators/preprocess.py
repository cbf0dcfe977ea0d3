"""Cross-sectional preprocessing of training features.

Winsorizing and z-scoring both use windows partitioned by bar time, so the
two steps share one shuffle; quantiles are exact and interpolated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions import finite_or_null
from quantpanel.operators.features import KEYS


def null_ratios(df: DataFrame, features: list[str], max_na: float = 0.10) -> DataFrame:
    """Share of NULLs per feature column and whether it passes ``max_na``.

    One aggregation pass; the result has one row per feature.  Collecting it
    fails when no feature passes.
    """
    ratios = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in features])
    stacked = ratios.unpivot([], features, "feature", "null_ratio")
    kept = F.col("null_ratio") <= F.lit(max_na)
    screened = stacked.withColumn("kept", kept)
    any_kept = screened.select(F.max(F.col("kept").cast("int"))).scalar()
    guard = F.when(any_kept == 1, F.col("kept")).otherwise(
        F.raise_error(F.lit("every feature column exceeds the NULL ratio limit")).cast("boolean"))
    return screened.select("feature", "null_ratio", guard.alias("kept"))


def winsorize(df: DataFrame, features: list[str], lower: float = 0.05,
              upper: float = 0.95) -> DataFrame:
    """Clip each feature to its per-bar-time ``lower``/``upper`` quantiles.

    NULL stays NULL (``greatest``/``least`` would skip it)."""
    by_time = Window.partitionBy("bar_time")
    out = df
    for c in features:
        q = F.percentile(F.col(c), F.array(F.lit(lower), F.lit(upper))).over(by_time)
        x = F.col(c)
        lo, hi = F.col("_q")[0], F.col("_q")[1]
        clipped = F.when(x.isNull(), x).when(x < lo, lo).when(x > hi, hi).otherwise(x)
        out = out.withColumn("_q", q).withColumn(c, clipped).drop("_q")
    return out


def zscore(df: DataFrame, features: list[str]) -> DataFrame:
    """``(x - mean) / sample std`` per bar time; undefined results give 0."""
    by_time = Window.partitionBy("bar_time")
    cols = []
    for c in df.columns:
        if c in features:
            z = F.try_divide(F.col(c) - F.avg(c).over(by_time), F.stddev_samp(c).over(by_time))
            cols.append(F.coalesce(finite_or_null(z), F.lit(0.0)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def cross_sectional(df: DataFrame, features: list[str]) -> DataFrame:
    """Winsorize then z-score each feature per bar time; the target is untouched."""
    return zscore(winsorize(df, features), features)


__all__ = ["KEYS", "null_ratios", "winsorize", "zscore", "cross_sectional"]
