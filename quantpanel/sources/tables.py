"""Declared schemas of the raw input tables and a typed reader.

Reading with a declared schema avoids inference, keeps types stable across
files, and still lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ts, _str, _long, _dbl = T.TimestampType(), T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


BAR_FEED = _schema(
    ("feed_seq", _long), ("batch_id", _long), ("received_at", _ts), ("symbol", _str),
    ("bar_time", _ts), ("open", _dbl), ("high", _dbl), ("low", _dbl), ("close", _dbl),
    ("volume", _dbl))

BAR_REQUESTS = _schema(
    ("request_id", _long), ("symbol", _str), ("requested_at", _ts),
    ("start_date", T.DateType()), ("end_date", T.DateType()),
    ("http_status", T.IntegerType()), ("body", _str))

LISTINGS = _schema(
    ("symbol", _str), ("company_name", _str), ("sector", _str), ("exchange", _str),
    ("listed_on", T.DateType()), ("delisted_on", T.DateType()))

TRADING_DAYS = _schema(
    ("session_date", T.DateType()), ("open_time", _str), ("close_time", _str))

ACCOUNT_SNAPSHOTS = _schema(
    ("snapshot_id", _long), ("account_id", _long), ("account_number", _str),
    ("as_of", _ts), ("status", _str), ("equity", _str), ("cash", _str),
    ("buying_power", _str), ("portfolio_value", _str))

HOLDINGS = _schema(
    ("holding_id", _long), ("account_id", _long), ("as_of", _ts), ("symbol", _str),
    ("qty", _str), ("market_value", _str), ("avg_entry_price", _str),
    ("current_price", _str), ("side", _str))

BROKER_ORDERS = _schema(
    ("order_id", _long), ("account_id", _long), ("client_order_id", _str),
    ("symbol", _str), ("qty", _str), ("side", _str), ("order_type", _str),
    ("time_in_force", _str), ("status", _str), ("submitted_at", _ts),
    ("filled_at", _str), ("filled_avg_price", _str))

EQUITY_FETCHES = _schema(
    ("fetch_id", _long), ("account_id", _long), ("fetched_at", _ts),
    ("timestamps", T.ArrayType(_ts)), ("equity", T.ArrayType(_dbl)),
    ("cash", T.ArrayType(_dbl)), ("buying_power", T.ArrayType(_dbl)))

EQUITY_CACHE = _schema(
    ("account_id", _long), ("ts", _ts), ("equity", _dbl), ("cash", _dbl),
    ("buying_power", _dbl))

TARGET_WEIGHTS = _schema(
    ("target_id", _long), ("account_id", _long), ("rebalance_date", T.DateType()),
    ("symbol", _str), ("weight", _dbl))

MODEL_METRICS = _schema(
    ("ic_mean", _dbl), ("ic_std", _dbl), ("r2_mean", _dbl), ("mse_mean", _dbl),
    ("n_folds", T.IntegerType()))

MODEL_RUNS = _schema(
    ("model_id", _long), ("created_at", _ts), ("model_type", _str),
    ("feature_columns", T.ArrayType(_str)), ("metrics", MODEL_METRICS),
    ("artifact_uri", _str))

SCHEMAS: dict[str, T.StructType] = {
    "bar_feed": BAR_FEED,
    "bar_requests": BAR_REQUESTS,
    "listings": LISTINGS,
    "trading_days": TRADING_DAYS,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "holdings": HOLDINGS,
    "broker_orders": BROKER_ORDERS,
    "equity_fetches": EQUITY_FETCHES,
    "equity_cache": EQUITY_CACHE,
    "target_weights": TARGET_WEIGHTS,
    "model_runs": MODEL_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema.

    Every time in these tables is UTC, and dates, months and years are
    derived from them, so the session time zone is set to UTC first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
