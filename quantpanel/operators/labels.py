"""Forward-looking labels and training sets.

Horizons count rows per symbol.  Cross-sectional labels (rank, class) are
computed over each bar time's rows with a window partitioned by bar time; a
cross-section holds at most one row per symbol, bounded by the universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions import finite_or_null
from quantpanel.operators.features import FEATURES, KEYS, by_symbol


def forward_return_name(horizon: int) -> str:
    return f"label_forward_return_h{horizon}"


def forward_return_col(horizon: int) -> Column:
    """``close[t+h] / close[t] - 1``, NULL without ``h`` later rows or if not finite."""
    return finite_or_null(F.try_divide(F.lead("close", horizon).over(by_symbol()),
                                       F.col("close")) - F.lit(1.0))


def forward_return(bars: DataFrame, horizon: int = 5) -> DataFrame:
    """The defined forward returns of one horizon."""
    name = forward_return_name(horizon)
    return bars.select(*KEYS, forward_return_col(horizon).alias(name)).filter(F.col(name).isNotNull())


def excess_return(forward: DataFrame, benchmark: str = "IDX", horizon: int = 5) -> DataFrame:
    """Forward return minus the benchmark's at the same bar time.

    Bar times without a benchmark value drop out; the benchmark's own rows
    stay, at 0.  The benchmark side has one row per bar time, so AQE turns the
    join into a broadcast once it has measured that side.
    """
    src, name = forward_return_name(horizon), f"label_excess_h{horizon}"
    bench = (forward.filter(F.col("symbol") == benchmark)
             .select("bar_time", F.col(src).alias("_bench")))
    joined = forward.join(bench, "bar_time", "inner")
    value = F.when(F.col("symbol") == benchmark, F.lit(0.0)).otherwise(F.col(src) - F.col("_bench"))
    return joined.select(*KEYS, value.alias(name))


def rank_label(forward: DataFrame, horizon: int = 5) -> DataFrame:
    """Average ascending rank of the forward return per bar time over the
    number of rows at that bar time, in (0, 1]."""
    src = forward_return_name(horizon)
    by_time = Window.partitionBy("bar_time")
    ranked = Window.partitionBy("bar_time").orderBy(src)
    ties = F.count("*").over(Window.partitionBy("bar_time", src))
    avg_rank = F.rank().over(ranked) + (ties - F.lit(1)) / F.lit(2.0)
    return forward.select(*KEYS, (avg_rank / F.count("*").over(by_time))
                          .alias(f"label_rank_h{horizon}"))


def class_label(forward: DataFrame, horizon: int = 5, top_pct: float = 0.2,
                bottom_pct: float = 0.2) -> DataFrame:
    """+1 at or above the ``1 - top_pct`` quantile of the bar time, else -1 at
    or below the ``bottom_pct`` quantile, else 0 (interpolated quantiles)."""
    src = forward_return_name(horizon)
    by_time = Window.partitionBy("bar_time")
    q = F.percentile(F.col(src), F.array(F.lit(1.0 - top_pct), F.lit(bottom_pct))).over(by_time)
    x = F.col(src)
    cls = (F.when(x >= F.col("_q")[0], F.lit(1))
           .when(x <= F.col("_q")[1], F.lit(-1)).otherwise(F.lit(0)))
    return (forward.withColumn("_q", q)
            .select(*KEYS, cls.cast("int").alias(f"label_cls_h{horizon}")))


def training_frame(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of features and labels on the keys, complete rows only."""
    return features.join(labels, KEYS, "inner").dropna()


def repeated_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys that occur more than once, with their count."""
    keys = keys or KEYS
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def guard_unique_keys(df: DataFrame, name: str, keys: list[str] | None = None) -> DataFrame:
    """``df`` unchanged, failing the query that reads it on a repeated key.

    The check is a count over a window partitioned by the keys, inside the
    same plan: input already partitioned by symbol (every per-symbol
    feature or label) is neither shuffled nor computed a second time.
    """
    keys = keys or KEYS
    n = F.count("*").over(Window.partitionBy(*keys))
    ok = F.when(F.col("_key_rows") > 1,
                F.raise_error(F.lit(f"{name} has repeated keys"))).otherwise(F.lit(True))
    return df.withColumn("_key_rows", n).filter(ok).drop("_key_rows")


def target_column(label_columns: list[str]) -> str:
    """The first excess-return label, else the first label column."""
    for c in label_columns:
        if c.startswith("label_excess_h"):
            return c
    if not label_columns:
        raise ValueError("no label column")
    return label_columns[0]


def training_dataset(features: DataFrame, labels: DataFrame,
                     check_keys: bool = True) -> DataFrame:
    """Training rows: keys, features and the target renamed ``y_excess``.

    A repeated key in either input fails the query that reads the result.
    """
    if check_keys:
        features = guard_unique_keys(features, "features")
        labels = guard_unique_keys(labels, "labels")
    label_cols = [c for c in labels.columns if c not in KEYS]
    target = target_column(label_cols)
    feats = [c for c in features.columns if c not in KEYS]
    frame = training_frame(features.select(*KEYS, *feats), labels.select(*KEYS, target))
    return frame.select(*KEYS, *feats, F.col(target).alias("y_excess"))


__all__ = ["FEATURES", "forward_return", "excess_return", "rank_label", "class_label",
           "training_frame", "training_dataset", "guard_unique_keys",
           "repeated_keys"]
