"""Bar ingest queries: cleaning, duplicates, retention, sync plans,
snapshots and API payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.plans.common import CLEAN_BARS_CTE, clean, last_session, table
from quantpanel.session import run_dir
from quantpanel.sources import bars as bar_ops
from quantpanel.sources.bar_store import BarStore, is_folder

STORE_SCHEMA_BY_REQUEST = ("symbol string, bar_time timestamp, open double, high double, "
                           "low double, close double, volume double, requested_at timestamp, "
                           "request_id bigint")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated bars without rows missing a price or the volume."""
    return clean(spark, data_dir)


CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean"


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar keys delivered more than once and their number of distinct versions."""
    return bar_ops.duplicate_keys(table(spark, data_dir, "bar_feed"))


DUPLICATE_BAR_KEYS_SQL = """
SELECT symbol, bar_time, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT symbol, bar_time, open, high, low, close, volume, count(*) AS n
      FROM bar_feed GROUP BY ALL)
GROUP BY symbol, bar_time HAVING sum(n) > 1
"""


def bar_retention(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """Stored bars no older than ``days`` before the newest bar."""
    return bar_ops.bar_retention(table(spark, data_dir, "bar_feed"), days)


BAR_RETENTION_SQL = """
SELECT * FROM bar_feed
WHERE bar_time >= (SELECT max(bar_time) FROM bar_feed) - INTERVAL 180 DAY
"""


def latest_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored bar time per listed symbol."""
    return bar_ops.latest_bar_time(table(spark, data_dir, "listings"),
                                   table(spark, data_dir, "bar_feed"))


LATEST_BAR_TIME_SQL = """
SELECT l.symbol, m.latest_bar_time FROM listings l
LEFT JOIN (SELECT symbol, max(bar_time) AS latest_bar_time FROM bar_feed GROUP BY symbol) m
  ON l.symbol = m.symbol
"""


def bar_sync_plan(spark: SparkSession, data_dir: str, window_days: int = 180) -> DataFrame:
    """Date range still to fetch per active listed symbol, as of the last session."""
    return bar_ops.sync_plan(table(spark, data_dir, "listings"),
                             table(spark, data_dir, "bar_feed"),
                             last_session(spark, data_dir), window_days)


BAR_SYNC_PLAN_SQL = """
WITH cal AS (SELECT max(session_date) AS d FROM trading_days),
last AS (SELECT symbol, max(CAST(bar_time AT TIME ZONE 'UTC' AS DATE)) AS last_bar_date
         FROM bar_feed GROUP BY symbol),
plan AS (
  SELECT l.symbol, last.last_bar_date,
         CAST(coalesce(last.last_bar_date + INTERVAL 1 DAY, cal.d - INTERVAL 180 DAY) AS DATE)
           AS start_date,
         cal.d AS end_date
  FROM listings l CROSS JOIN cal LEFT JOIN last ON l.symbol = last.symbol
  WHERE l.delisted_on IS NULL OR l.delisted_on > cal.d)
SELECT * FROM plan WHERE start_date <= end_date
"""


def bar_snapshot_export(spark: SparkSession, data_dir: str, days: int = 365,
                        out_dir: str | None = None) -> DataFrame:
    """Write the last ``days`` of deduplicated bars as a month-partitioned
    snapshot and return the written rows."""
    path = out_dir or f"{run_dir(spark, 'bar_snapshot')}/snapshot"
    rows = bar_ops.snapshot_rows(table(spark, data_dir, "bar_feed"), days)
    bar_ops.write_snapshot(rows, path)
    return read_snapshot(spark, path)


def bar_gap_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges missing inside each listed symbol's stored history, to fetch again."""
    return bar_ops.missing_ranges(table(spark, data_dir, "listings"), clean(spark, data_dir),
                                  table(spark, data_dir, "trading_days"))


BAR_GAP_BACKFILL_PLAN_SQL = f"""
WITH {CLEAN_BARS_CTE},
held AS (SELECT DISTINCT symbol, CAST(bar_time AT TIME ZONE 'UTC' AS DATE) AS day FROM clean
         WHERE symbol IN (SELECT symbol FROM listings)),
numbered AS (SELECT session_date, row_number() OVER (ORDER BY session_date) AS n
             FROM (SELECT DISTINCT session_date FROM trading_days)),
missing AS (
  SELECT s.symbol, session_date, n - row_number() OVER (PARTITION BY s.symbol ORDER BY n) AS island
  FROM (SELECT symbol, min(day) AS lo, max(day) AS hi FROM held GROUP BY symbol) s
  JOIN numbered ON session_date BETWEEN lo AND hi
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.symbol = s.symbol AND h.day = session_date))
SELECT symbol, min(session_date) AS start_date, max(session_date) AS end_date, count(*) AS n_sessions
FROM missing GROUP BY symbol, island
"""


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    schema = ("symbol string, bar_time timestamp, open double, high double, low double, "
              "close double, volume double, month date")
    return spark.read.schema(schema).parquet(path)


BAR_SNAPSHOT_EXPORT_SQL = """
SELECT symbol, bar_time,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
  CAST(date_trunc('month', CAST(bar_time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_time
                                   ORDER BY received_at DESC, feed_seq DESC) AS rn
      FROM bar_feed
      WHERE bar_time >= (SELECT max(bar_time) FROM bar_feed) - INTERVAL 365 DAY)
WHERE rn = 1
"""


def bar_payload_ingest(spark: SparkSession, data_dir: str, retention_days: int = 180,
                       out_dir: str | None = None) -> DataFrame:
    """Parse landed bar API responses, quarantine unusable ones and merge the
    bars into a stored bar table; returns the merged bars."""
    root = out_dir or run_dir(spark, "bar_payload_ingest")
    requests = table(spark, data_dir, "bar_requests")
    parsed, quarantine = bar_ops.parse_payloads(requests)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    store = BarStore(spark, f"{root}/bars", ["requested_at", "request_id"],
                     STORE_SCHEMA_BY_REQUEST, retention_days)
    store.merge(parsed)
    return store.current().select(*bar_ops.BAR_KEYS, *bar_ops.BAR_VALUES, "request_id")


def payload_bars_in_range(spark: SparkSession, data_dir: str, retention_days: int | None = 180):
    """Parsed, deduplicated API bars, with retention unless ``None``."""
    bars = bar_ops.payload_bars(table(spark, data_dir, "bar_requests"))
    if retention_days is None:
        return bars
    return bar_ops.bar_retention(bars, retention_days)


PAYLOAD_BARS_CTE = """
parsed AS (
  SELECT r.request_id, r.symbol, r.requested_at, r.start_date, r.end_date,
         unnest(json_transform(r.body, '{"bars": [{"t": "VARCHAR", "o": "DOUBLE",
                "h": "DOUBLE", "l": "DOUBLE", "c": "DOUBLE", "v": "DOUBLE"}]}').bars) AS b
  FROM bar_requests r
  WHERE r.http_status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'),
bars AS (
  SELECT symbol, CAST(b.t AS TIMESTAMPTZ) AS bar_time,
         b.o AS open, b.h AS high, b.l AS low, b.c AS close, b.v AS volume,
         request_id, requested_at
  FROM parsed
  WHERE CAST(CAST(b.t AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) BETWEEN start_date AND end_date),
payload AS (
  SELECT * EXCLUDE (rn, requested_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_time
                                 ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM bars) WHERE rn = 1)"""

BAR_PAYLOAD_INGEST_SQL = f"""
WITH {PAYLOAD_BARS_CTE}
SELECT * FROM payload
WHERE bar_time >= (SELECT max(bar_time) FROM payload) - INTERVAL 180 DAY
"""


def snapshot_merge(spark: SparkSession, data_dir: str, sessions_back: int = 10) -> DataFrame:
    """Extend the bar snapshot taken before the ``sessions_back``-th latest
    session with newer API bars of the symbols it already has."""
    days = table(spark, data_dir, "trading_days")
    cutoff_day = (days.select("session_date").orderBy(F.col("session_date").desc())
                  .limit(sessions_back).select(F.min("session_date")).scalar())
    feed = table(spark, data_dir, "bar_feed")
    snap = bar_ops.latest_delivery(feed.filter(F.col("received_at") < F.to_timestamp(cutoff_day)))
    new = payload_bars_in_range(spark, data_dir, retention_days=None)
    return bar_ops.snapshot_merge(snap, new)


SNAPSHOT_MERGE_SQL = f"""
WITH {PAYLOAD_BARS_CTE},
cut AS (SELECT min(session_date) AS d FROM
        (SELECT session_date FROM trading_days ORDER BY session_date DESC LIMIT 10)),
snap AS (
  SELECT symbol, bar_time,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_time
                                     ORDER BY received_at DESC, feed_seq DESC) AS rn
        FROM bar_feed WHERE received_at < (SELECT CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' FROM cut))
  WHERE rn = 1)
SELECT *, 'snapshot' AS source FROM snap
UNION ALL
SELECT symbol, bar_time, open, high, low, close, volume, 'api' AS source FROM payload
WHERE bar_time > (SELECT max(bar_time) FROM snap)
  AND symbol IN (SELECT symbol FROM snap)
"""


def bar_stream_ingest(spark: SparkSession, data_dir: str, retention_days: int = 180,
                      out_dir: str | None = None) -> DataFrame:
    """Stream the landed bar feed into a stored bar table, one row per symbol
    and bar time, newest delivery winning, under retention."""
    from quantpanel.streaming.bar_ingest import ingest_available
    root = out_dir or run_dir(spark, "bar_stream_ingest")
    feed = f"{data_dir.rstrip('/')}/bar_feed.parquet"
    # A stream reads folders: the table itself, or the one file of that name.
    source, files = (feed, "*") if is_folder(spark, feed) else (data_dir, "bar_feed.parquet")
    return ingest_available(spark, source, f"{root}/bars", f"{root}/checkpoint",
                            retention_days, file_glob=files)


BAR_STREAM_INGEST_SQL = """
SELECT symbol, bar_time,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
  received_at, feed_seq
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_time
                                   ORDER BY received_at DESC, feed_seq DESC) AS rn
      FROM bar_feed
      WHERE bar_time >= (SELECT max(bar_time) FROM bar_feed) - INTERVAL 180 DAY)
WHERE rn = 1
"""
