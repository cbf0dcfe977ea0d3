"""Per-symbol time-series features of clean daily bars.

Window lengths count rows, not calendar days.  Every feature uses the same
window specification (partitioned by symbol, ordered by bar time), so stacked
features cost one shuffle and one sort.  A symbol's partition holds at most
one row per trading session, which bounds it by the calendar rather than by
the size of the data.

The Wilder average is recursive; Spark SQL has no recursive window, so it runs
as one ``applyInArrow`` pass per symbol (an exact, linear
exponential filter).  Everything else is built-in window functions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantpanel.functions import finite_or_null, nan_to_null
from quantpanel.session import ship_package

KEYS = ["symbol", "bar_time"]
FEATURES = ["momentum", "volatility", "rsi", "liquidity"]


def by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("bar_time")


def trailing(rows: int) -> Window:
    """The current row and the ``rows - 1`` before it, per symbol."""
    return by_symbol().rowsBetween(1 - rows, 0)


def volatility_col(log_return: Column, window: int = 20) -> Column:
    """Sample std of the last ``w`` log returns, NULL unless all ``w`` exist.

    ``log_return`` must be a plain column (a window result cannot nest)."""
    frame = trailing(window)
    full = F.count(log_return).over(frame) == window
    return F.when(full, F.stddev_samp(log_return).over(frame))


def liquidity_col(window: int = 20) -> Column:
    """Mean share volume of the last ``w`` rows."""
    return F.avg("volume").over(trailing(window))


def momentum(bars: DataFrame, window: int = 20) -> DataFrame:
    base = bars.withColumn("_base", F.lag("close", window).over(by_symbol()))
    ratio = F.try_divide(F.col("close"), F.col("_base")) - F.lit(1.0)
    return base.select(*KEYS, ratio.alias("_ratio")).select(
        *KEYS, finite_or_null("_ratio").alias("momentum"))


def log_return(bars: DataFrame) -> DataFrame:
    prev = bars.withColumn("_prev", F.lag("close", 1).over(by_symbol()))
    ok = (F.col("close") > 0) & (F.col("_prev") > 0)
    return prev.select(*KEYS, F.when(ok, F.ln("close") - F.ln("_prev")).alias("log_return"))


def volatility(bars: DataFrame, window: int = 20) -> DataFrame:
    with_ret = log_return(bars)
    return with_ret.select(*KEYS, volatility_col(F.col("log_return"), window).alias("volatility"))


def liquidity(bars: DataFrame, window: int = 20) -> DataFrame:
    """Mean volume over ``w`` rows; the first ``w`` rows of a symbol are removed."""
    rn = F.row_number().over(by_symbol())
    return (bars.select(*KEYS, liquidity_col(window).alias("liquidity"), rn.alias("_rn"))
            .filter(F.col("_rn") > window).drop("_rn"))


def gains_losses(bars: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Close-to-close gain and loss; both NULL on a symbol's first row."""
    with_prev = bars.withColumn("_prev", F.lag("close", 1).over(by_symbol()))
    d = F.col("close") - F.col("_prev")
    return with_prev.select(*KEYS, *(extra or []),
                            F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0)).alias("gain"),
                            F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0)).alias("loss"))


def _wilder_schema(df: DataFrame, dropped: list[str]) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in dropped]
    return T.StructType(fields + [T.StructField("avg_gain", T.DoubleType()),
                                  T.StructField("avg_loss", T.DoubleType())])


def wilder_smooth(df: DataFrame, window: int = 14, drop_inputs: bool = True) -> DataFrame:
    """Add Wilder averages ``avg_gain``/``avg_loss`` of ``gain``/``loss``.

    ``y = (1 - a) * y_prev + a * x`` with ``a = 1 / window``, seeded with the
    first non-null ``x`` and NULL before it, over each symbol's whole history.
    The input is grouped by symbol; all other columns pass through.
    """
    alpha = 1.0 / window
    dropped = ["gain", "loss"] if drop_inputs else []
    schema = _wilder_schema(df, dropped)
    names = [f.name for f in schema.fields]

    def smooth(bars: pa.Table) -> pa.Table:
        bars = bars.sort_by("bar_time")
        for name in ("gain", "loss"):
            mean = bars[name].to_pandas().ewm(alpha=alpha, adjust=False).mean()
            bars = bars.append_column(f"avg_{name}", pa.Array.from_pandas(mean))
        return bars.select(names)

    ship_package(df.sparkSession)
    known = df.select(*[nan_to_null(f.name).alias(f.name) if f.dataType == T.DoubleType() else f.name for f in df.schema.fields])
    return known.groupBy("symbol").applyInArrow(smooth, schema)


def wilder_average(bars: DataFrame, window: int = 14) -> DataFrame:
    return wilder_smooth(gains_losses(bars), window)


def rsi_col(avg_gain: Column, avg_loss: Column) -> Column:
    """``100 - 100 / (1 + G / L)``; 100 where ``L`` is 0 or the ratio is undefined."""
    rs = F.try_divide(avg_gain, avg_loss)
    value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)
    return F.when((avg_loss == 0) | rs.isNull(), F.lit(100.0)).otherwise(value)


def rsi(bars: DataFrame, window: int = 14) -> DataFrame:
    smoothed = wilder_average(bars, window)
    return smoothed.select(*KEYS, rsi_col(F.col("avg_gain"), F.col("avg_loss")).alias("rsi"))


def feature_columns(bars: DataFrame, momentum_window: int = 20, volatility_window: int = 20,
                    rsi_window: int = 14, liquidity_window: int = 20,
                    liquidity_warmup_null: bool = False) -> DataFrame:
    """Every clean bar with the four features (NULL where undefined).

    The windows run first in the JVM; the per-symbol Wilder pass then reuses
    the symbol partitioning, so the whole chain shuffles the bars once.
    With ``liquidity_warmup_null`` the first window of liquidity is NULL
    instead of the row being kept with a value.
    """
    w = by_symbol()
    lagged = bars.select(*KEYS, "close", "volume",
                         F.lag("close", 1).over(w).alias("_prev"),
                         F.lag("close", momentum_window).over(w).alias("_base"),
                         liquidity_col(liquidity_window).alias("liquidity"),
                         F.row_number().over(w).alias("_rn"))
    d = F.col("close") - F.col("_prev")
    ratio = F.try_divide(F.col("close"), F.col("_base")) - F.lit(1.0)
    log_ret = F.when((F.col("close") > 0) & (F.col("_prev") > 0),
                     F.ln("close") - F.ln("_prev"))
    stage1 = lagged.select(
        *KEYS, "liquidity", "_rn", ratio.alias("_ratio"), log_ret.alias("log_return"),
        F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0)).alias("gain"),
        F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0)).alias("loss"))
    stage2 = stage1.select(
        *KEYS, "gain", "loss", finite_or_null("_ratio").alias("momentum"),
        volatility_col(F.col("log_return"), volatility_window).alias("volatility"),
        "liquidity", "_rn")
    smoothed = wilder_smooth(stage2, rsi_window)
    liq = F.col("liquidity")
    if liquidity_warmup_null:
        liq = F.when(F.col("_rn") > liquidity_window, liq)
    return smoothed.select(
        *KEYS, "momentum", "volatility",
        rsi_col(F.col("avg_gain"), F.col("avg_loss")).alias("rsi"),
        liq.alias("liquidity"), "_rn")


def feature_matrix(bars: DataFrame, momentum_window: int = 20, volatility_window: int = 20,
                   rsi_window: int = 14, liquidity_window: int = 20) -> DataFrame:
    """Momentum, volatility, RSI and liquidity per bar, complete rows only."""
    feats = feature_columns(bars, momentum_window, volatility_window, rsi_window,
                            liquidity_window)
    complete = F.col("_rn") > liquidity_window
    for name in FEATURES:
        complete = complete & finite_or_null(F.col(name)).isNotNull()
    return feats.filter(complete).select(*KEYS, *FEATURES)
