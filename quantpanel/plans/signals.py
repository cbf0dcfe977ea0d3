"""Feature and label queries over the clean bars of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantpanel.operators import features as feat
from quantpanel.operators import labels as lab
from quantpanel.plans.common import BENCHMARK, CLEAN_BARS_CTE, clean


def momentum(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Per symbol, close over the close ``window`` rows earlier, minus one."""
    return feat.momentum(clean(spark, data_dir), window)


MOMENTUM_SQL = f"""
WITH {CLEAN_BARS_CTE},
m AS (SELECT symbol, bar_time, close / nullif(lag(close, 20) OVER w, 0) - 1 AS v
      FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY bar_time))
SELECT symbol, bar_time, CASE WHEN isfinite(v) THEN v END AS momentum FROM m
"""


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the log change of consecutive closes."""
    return feat.log_return(clean(spark, data_dir))


LOG_RETURN_CTE = """
lr AS (SELECT symbol, bar_time, close, volume,
         CASE WHEN close > 0 AND lag(close) OVER w > 0
              THEN ln(close) - ln(lag(close) OVER w) END AS log_return,
         row_number() OVER w AS rn
       FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY bar_time))"""

LOG_RETURN_SQL = f"WITH {CLEAN_BARS_CTE}, {LOG_RETURN_CTE} SELECT symbol, bar_time, log_return FROM lr"


def volatility(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Per symbol, the sample std of the last ``window`` log returns."""
    return feat.volatility(clean(spark, data_dir), window)


VOLATILITY_SQL = f"""
WITH {CLEAN_BARS_CTE}, {LOG_RETURN_CTE}
SELECT symbol, bar_time,
  CASE WHEN count(log_return) OVER w = 20 THEN stddev_samp(log_return) OVER w END AS volatility
FROM lr WINDOW w AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def wilder_average(spark: SparkSession, data_dir: str, window: int = 14) -> DataFrame:
    """Per symbol, Wilder-smoothed average gain and loss of closes."""
    return feat.wilder_average(clean(spark, data_dir), window)


def rsi(spark: SparkSession, data_dir: str, window: int = 14) -> DataFrame:
    """Per symbol, the relative strength index without warm-up."""
    return feat.rsi(clean(spark, data_dir), window)


def liquidity(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Per symbol, mean share volume over ``window`` rows after the first window."""
    return feat.liquidity(clean(spark, data_dir), window)


LIQUIDITY_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT symbol, bar_time, liquidity FROM (
  SELECT symbol, bar_time, avg(volume) OVER (PARTITION BY symbol ORDER BY bar_time
           ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS liquidity,
         row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS rn
  FROM clean) WHERE rn > 20
"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Momentum, volatility, RSI and liquidity per bar, complete rows only."""
    return feat.feature_matrix(clean(spark, data_dir))


def forward_return_label(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Per symbol and bar, the simple return over the next ``horizon`` rows."""
    return lab.forward_return(clean(spark, data_dir), horizon)


FORWARD_CTE = """
fwd AS (SELECT symbol, bar_time, label_forward_return_h5 FROM (
  SELECT symbol, bar_time,
         lead(close, 5) OVER (PARTITION BY symbol ORDER BY bar_time) / nullif(close, 0) - 1
           AS label_forward_return_h5
  FROM clean) WHERE isfinite(label_forward_return_h5))"""

FORWARD_RETURN_LABEL_SQL = f"WITH {CLEAN_BARS_CTE}, {FORWARD_CTE} SELECT * FROM fwd"


def excess_return_label(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Forward return minus the benchmark's at the same bar time."""
    fwd = lab.forward_return(clean(spark, data_dir), horizon)
    return lab.excess_return(fwd, BENCHMARK, horizon)


EXCESS_CTE = """
exc AS (SELECT f.symbol, f.bar_time,
          CASE WHEN f.symbol = 'IDX' THEN 0.0
               ELSE f.label_forward_return_h5 - b.label_forward_return_h5 END AS label_excess_h5
        FROM fwd f JOIN fwd b ON b.symbol = 'IDX' AND f.bar_time = b.bar_time)"""

EXCESS_RETURN_LABEL_SQL = f"WITH {CLEAN_BARS_CTE}, {FORWARD_CTE}, {EXCESS_CTE} SELECT * FROM exc"


def return_rank_label(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Per bar time, the average-rank fraction of each symbol's forward return."""
    return lab.rank_label(lab.forward_return(clean(spark, data_dir), horizon), horizon)


RETURN_RANK_LABEL_SQL = f"""
WITH {CLEAN_BARS_CTE}, {FORWARD_CTE}
SELECT symbol, bar_time,
  (rank() OVER (PARTITION BY bar_time ORDER BY label_forward_return_h5)
   + (count(*) OVER (PARTITION BY bar_time, label_forward_return_h5) - 1) / 2.0)
  / count(*) OVER (PARTITION BY bar_time) AS label_rank_h5
FROM fwd
"""


def return_class_label(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Per bar time, +1/0/-1 by cross-sectional quantiles of the forward return."""
    return lab.class_label(lab.forward_return(clean(spark, data_dir), horizon), horizon)


RETURN_CLASS_LABEL_SQL = f"""
WITH {CLEAN_BARS_CTE}, {FORWARD_CTE},
q AS (SELECT bar_time, quantile_cont(label_forward_return_h5, 0.8) AS hi,
             quantile_cont(label_forward_return_h5, 0.2) AS lo FROM fwd GROUP BY bar_time)
SELECT symbol, f.bar_time,
  CAST(CASE WHEN label_forward_return_h5 >= hi THEN 1
            WHEN label_forward_return_h5 <= lo THEN -1 ELSE 0 END AS INTEGER) AS label_cls_h5
FROM fwd f JOIN q USING (bar_time)
"""


def excess_labels(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    return excess_return_label(spark, data_dir, horizon)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features joined to excess-return labels, complete rows only."""
    bars = clean(spark, data_dir)
    fwd = lab.forward_return(bars, 5)
    return lab.training_frame(feat.feature_matrix(bars), lab.excess_return(fwd, BENCHMARK, 5))


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: key-checked features plus the excess-return target ``y_excess``."""
    bars = clean(spark, data_dir)
    fwd = lab.forward_return(bars, 5)
    return lab.training_dataset(feat.feature_matrix(bars), lab.excess_return(fwd, BENCHMARK, 5))
