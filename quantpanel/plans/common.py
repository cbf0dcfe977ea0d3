"""Readers shared by the queries: raw tables and the derived bar sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.sources import bars as bar_ops
from quantpanel.sources.tables import read_table

BENCHMARK = "IDX"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars of the folder's bar feed."""
    return bar_ops.clean_bars(table(spark, data_dir, "bar_feed"))


def last_session(spark: SparkSession, data_dir: str):
    """Scalar column: the newest session date of the calendar."""
    return table(spark, data_dir, "trading_days").select(F.max("session_date")).scalar()


# DuckDB view of the clean bars, shared by the reference SQL of several queries.
CLEAN_BARS_CTE = """
clean AS (
  SELECT symbol, bar_time, open, high, low, close, volume FROM (
    SELECT symbol, bar_time,
      CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
      CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
      CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
      CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
      CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
      row_number() OVER (PARTITION BY symbol, bar_time
                         ORDER BY received_at DESC, feed_seq DESC) AS rn
    FROM bar_feed)
  WHERE rn = 1 AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
)"""
