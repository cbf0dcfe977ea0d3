"""Typed views of the broker's exports: balances, positions, orders and
equity histories.

Money arrives as text; it is trimmed and read as a number, and empty, NaN
or unreadable text becomes 0 (balances) or NULL (positions and orders).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantpanel.functions import parse_number
from quantpanel.sources.bars import latest_per_key

OPEN_STATUSES = ["new", "accepted", "pending_new", "partially_filled"]
BALANCE_FIELDS = ["equity", "cash", "buying_power", "portfolio_value"]
POSITION_FIELDS = ["qty", "market_value", "avg_entry_price", "current_price"]


def account_balances(snapshots: DataFrame) -> DataFrame:
    """One row per account from its latest snapshot (largest ``as_of``, then
    largest ``snapshot_id``), balances as numbers."""
    latest = latest_per_key(snapshots, ["account_id"], ["as_of", "snapshot_id"],
                            ["account_number", "status", *BALANCE_FIELDS])
    return latest.select("account_id", "account_number", "as_of", "status",
                         *[parse_number(c, 0.0).alias(c) for c in BALANCE_FIELDS])


def position_book(holdings: DataFrame) -> DataFrame:
    """Holding rows of each account's latest export, numbers typed, signs kept.

    The latest export time is a per-account aggregate joined back on
    ``(account_id, as_of)``; a very large account is split by AQE's skew join
    rather than sorted in one window task.
    """
    latest = holdings.groupBy("account_id").agg(F.max("as_of").alias("as_of"))
    current = holdings.join(latest, ["account_id", "as_of"], "left_semi")
    return current.select("holding_id", "account_id", "symbol",
                          *[parse_number(c).alias(c) for c in POSITION_FIELDS], "side")


def unique_orders(orders: DataFrame) -> DataFrame:
    """Orders with exported copies removed (rows equal in ``order_id`` are copies)."""
    return orders.dropDuplicates(["order_id"])


def parse_fill_time(c: Column | str) -> Column:
    """ISO-8601 UTC fill time; placeholders before 1678 and bad text give NULL."""
    ts = F.trim(F.col(c) if isinstance(c, str) else c).try_cast("timestamp")
    return F.when(ts >= F.lit("1678-01-01 00:00:00").cast("timestamp"), ts)


def typed_orders(orders: DataFrame) -> DataFrame:
    return unique_orders(orders).select(
        "order_id", "account_id", "symbol", parse_number("qty").alias("qty"), "side",
        "order_type", "time_in_force", "status", "submitted_at",
        parse_fill_time("filled_at").alias("filled_at"),
        parse_number("filled_avg_price").alias("filled_avg_price"))


def recent_orders(orders: DataFrame, limit: int = 50) -> DataFrame:
    """Each account's newest ``limit`` orders by ``submitted_at`` then ``order_id``.

    The ``row_number() <= limit`` filter is planned as a group limit that
    keeps only the top rows per account on the map side before the shuffle.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("account_id").orderBy(F.col("submitted_at").desc(),
                                                 F.col("order_id").desc())
    ranked = typed_orders(orders).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= limit).select(
        "account_id", "order_id", F.col("rank").cast("int").alias("rank"), "symbol", "qty",
        "side", "status", "submitted_at", "filled_at", "filled_avg_price")


def equity_history_rows(fetches: DataFrame) -> DataFrame:
    """Parallel-array equity responses as one row per ``(account_id, ts)``.

    Only fetches with a non-null equity array and four arrays of equal length
    count; the latest ``fetched_at`` then largest ``fetch_id`` wins a time.
    """
    same_size = ((F.size("timestamps") == F.size("equity")) &
                 (F.size("timestamps") == F.size("cash")) &
                 (F.size("timestamps") == F.size("buying_power")))
    usable = fetches.filter(F.col("equity").isNotNull() & same_size)
    points = usable.select(
        "account_id", "fetched_at", "fetch_id",
        F.inline(F.arrays_zip(F.col("timestamps").alias("ts"), F.col("equity").alias("equity"),
                              F.col("cash").alias("cash"),
                              F.col("buying_power").alias("buying_power"))))
    latest = latest_per_key(points.filter(F.col("ts").isNotNull()), ["account_id", "ts"],
                            ["fetched_at", "fetch_id"], ["equity", "cash", "buying_power"])
    return latest.select("account_id", "ts", "equity", "cash", "buying_power", "fetch_id")


def equity_history_fallback(accounts: DataFrame, live: DataFrame, cache: DataFrame,
                            start: Column, end: Column) -> DataFrame:
    """Per account, live history within ``[start, end]`` (UTC dates), else the
    distinct cached rows in range, else one empty ``api_failed`` row."""
    accts = accounts.select("account_id").distinct()
    in_range = F.to_date("ts").between(start, end)
    cols = ["account_id", "ts", "equity", "cash", "buying_power"]
    live_rows = (live.filter(in_range).select(*cols)
                 .join(accts, "account_id", "left_semi"))
    live_accts = live_rows.select("account_id").distinct()
    cache_rows = (cache.filter(in_range).select(*cols).distinct()
                  .join(accts, "account_id", "left_semi")
                  .join(live_accts, "account_id", "left_anti"))
    served = live_accts.unionByName(cache_rows.select("account_id").distinct())
    failed = accts.join(served, "account_id", "left_anti").select(
        "account_id", F.lit(None).cast("timestamp").alias("ts"),
        *[F.lit(None).cast("double").alias(c) for c in ("equity", "cash", "buying_power")])
    return (live_rows.withColumn("source_status", F.lit("api_success"))
            .unionByName(cache_rows.withColumn("source_status", F.lit("cache_used")))
            .unionByName(failed.withColumn("source_status", F.lit("api_failed"))))
