"""Bar ingest: deduplication, cleaning, retention, sync plans, snapshots and
API payload parsing.

Deduplication groups by ``(symbol, bar_time)`` and keeps the newest delivery
with ``max(struct(received_at, feed_seq, ...))``.  Unlike a ``row_number``
window this aggregate is partial: repeated deliveries of a hot key (the
benchmark is re-sent every session) are combined map-side before the
shuffle, so no single task ever receives all copies of a key.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantpanel.functions import nan_to_null

BAR_VALUES = ["open", "high", "low", "close", "volume"]
BAR_KEYS = ["symbol", "bar_time"]

# Declared schema of a bar API response body.
BAR_PAYLOAD = T.StructType([
    T.StructField("bars", T.ArrayType(T.StructType([
        T.StructField("t", T.StringType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]))),
    T.StructField("symbol", T.StringType()),
    T.StructField("next_page_token", T.StringType()),
])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per key: the row largest in ``order`` (compared left to right).

    Partial aggregation combines copies map-side; ties on ``order`` only occur
    between copies, which carry equal values.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in order + values])


def latest_delivery(feed: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per ``(symbol, bar_time)``: latest ``received_at``, then largest
    ``feed_seq``.  NaN values become NULL; no other cleaning."""
    order = ["received_at", "feed_seq"]
    deduped = latest_per_key(feed, BAR_KEYS, order, BAR_VALUES)
    cols = [*BAR_KEYS, *[nan_to_null(c).alias(c) for c in BAR_VALUES]]
    if keep_order:
        cols += order
    return deduped.select(*cols)


def clean_bars(feed: DataFrame) -> DataFrame:
    """Deduplicated bars without rows lacking a key, a price or the volume.

    Zero or negative prices and ``high < low`` are kept: they are facts of the
    feed, and each feature decides how to treat them.  Keys are checked
    before deduplication, which also gives every consumer of clean bars the
    same plan up to the deduplicating shuffle, so a query that derives
    features and labels from them shuffles the feed once.
    """
    keyed = feed.filter(F.col("symbol").isNotNull() & F.col("bar_time").isNotNull())
    return latest_delivery(keyed).dropna(subset=BAR_VALUES)


def duplicate_keys(feed: DataFrame) -> DataFrame:
    """Keys delivered more than once, with the number of distinct versions.

    Values are compared null-safely (two NULLs or two NaNs are equal).
    """
    # Grouping treats NULLs as equal and NaNs as equal, as a version compare must.
    per_version = feed.groupBy(*BAR_KEYS, *BAR_VALUES).agg(F.count("*").alias("n"))
    return (per_version.groupBy(*BAR_KEYS)
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count("*").cast("bigint").alias("n_versions"))
            .filter(F.col("n_rows") > 1))


def bar_retention(feed: DataFrame, days: int = 180) -> DataFrame:
    """Rows no older than ``days`` before the newest bar of the whole table.

    The newest bar time is found first (a scan of one column) and the cutoff
    enters the plan as a literal, so it is pushed into the Parquet scan and
    row groups older than the window are skipped by their statistics.
    """
    return feed.filter(F.col("bar_time") >= retention_cutoff(feed, days))


def retention_cutoff(bars: DataFrame, days: int) -> Column:
    """The time ``days`` times 24 hours before the newest bar, as a literal.

    Computed and passed on in microseconds, so that it does not depend on the time
    zone of the machine that plans the query.  NULL when there are no bars.
    """
    newest = bars.agg(F.unix_micros(F.max("bar_time"))).first()[0]
    if newest is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(newest - days * 86_400_000_000))


def latest_bar_time(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Newest stored bar time per listed symbol; NULL when none is stored."""
    newest = feed.groupBy("symbol").agg(F.max("bar_time").alias("latest_bar_time"))
    return (listings.select("symbol").distinct()
            .join(newest, "symbol", "left")
            .select("symbol", "latest_bar_time"))


def sync_plan(listings: DataFrame, feed: DataFrame, as_of: Column,
              window_days: int = 180) -> DataFrame:
    """Date range still to fetch per active listed symbol.

    Starts the day after the last stored bar date, or ``window_days`` before
    ``as_of`` for an unseen symbol, and ends at ``as_of``.  Up-to-date symbols
    give no row.
    """
    last = feed.groupBy("symbol").agg(
        F.max(F.to_date("bar_time")).alias("last_bar_date"))
    active = listings.filter(F.col("delisted_on").isNull() | (F.col("delisted_on") > as_of))
    plan = (active.select("symbol").join(last, "symbol", "left")
            .select("symbol", "last_bar_date",
                    F.coalesce(F.date_add("last_bar_date", 1),
                               F.date_sub(as_of, window_days)).alias("start_date"),
                    as_of.alias("end_date")))
    return plan.filter(F.col("start_date") <= F.col("end_date"))


def missing_ranges(listings: DataFrame, bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Ranges of sessions that listed symbols lack between their first and last bar.

    Sessions are numbered, so a range is a step of more than one between a symbol's
    neighbouring bars; the missing sessions themselves are only named, never listed.  Bars
    on other days than sessions split no range, but can be a symbol's first or last one.
    """
    sessions = trading_days.select("session_date").distinct()
    # The calendar's span bounds both tables.
    numbered = sessions.withColumn("n", F.row_number().over(Window.orderBy("session_date")).cast("long"))
    span = sessions.agg(F.min("session_date").alias("lo"), F.max("session_date").alias("hi"))
    days = (span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
            .join(numbered.withColumnRenamed("session_date", "day"), "day", "left")
            .withColumn("upto", F.max("n").over(Window.orderBy("day"))))
    held = (bars.select("symbol", F.to_date("bar_time").alias("day")).distinct()
            .join(listings.select("symbol").distinct(), "symbol", "left_semi")
            .join(days, "day", "left").crossJoin(F.broadcast(span.join(sessions.agg(F.count("*").alias("all")))))
            .withColumn("upto", F.when(F.col("day") < F.col("lo"), 0).when(F.col("day") > F.col("hi"), F.col("all"))
                        .otherwise(F.col("upto"))))
    first, last = (F.col("day") == edge("day").over(Window.partitionBy("symbol")) for edge in (F.min, F.max))
    steps = (held.withColumns({"first": first, "last": last})
             .where("n IS NOT NULL OR first OR last")
             .select("symbol", F.inline(F.when(F.col("n").isNotNull(), F.array(F.struct(F.col("n").alias("at")))).otherwise(
                 F.array_compact(F.array(F.when(F.col("first"), F.struct(F.col("upto").alias("at"))),
                                         F.when(F.col("last"), F.struct((F.col("upto") + 1).alias("at")))))))))
    gaps = (steps.withColumn("next", F.lead("at").over(Window.partitionBy("symbol").orderBy("at")))
            .where("next - at > 1")
            .select("symbol", (F.col("at") + 1).alias("start"), (F.col("next") - 1).alias("end")))
    ends = [numbered.select(F.col("n").alias(c), F.col("session_date").alias(f"{c}_date")) for c in ("start", "end")]
    return gaps.join(ends[0], "start").join(ends[1], "end").select(
        "symbol", "start_date", "end_date", (F.col("end") - F.col("start") + 1).cast("long").alias("n_sessions"))


def with_month(bars: DataFrame) -> DataFrame:
    """Adds ``month``: the first day of the bar's UTC month."""
    return bars.withColumn("month", F.trunc(F.to_date("bar_time"), "month"))


def snapshot_rows(feed: DataFrame, days: int = 365) -> DataFrame:
    """Deduplicated bars of the last ``days`` calendar days, with ``month``."""
    recent = bar_retention(feed, days)
    return with_month(latest_delivery(recent))


def write_snapshot(bars: DataFrame, path: str) -> None:
    """Write a month-partitioned Parquet snapshot, replacing any earlier one.

    Written straight from the deduplicating shuffle: every task writes its
    share of each month, so a month is spread over as many tasks as the data
    (no extra exchange, and no single task per month).
    """
    bars.write.mode("overwrite").partitionBy("month").parquet(path)


def parse_payloads(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bar API responses into parsed bars and a quarantine.

    A response is usable when its status is 200 and its body is a JSON object.
    Returns ``(bars, quarantine)``: bars carry ``request_id`` and
    ``requested_at`` and are restricted to the requested date range; the
    quarantine has one row per unusable response with a reason.
    """
    is_object = F.json_object_keys("body").isNotNull()
    reason = (F.when(F.col("http_status") != 200,
                     F.concat(F.lit("http_"), F.col("http_status").cast("string")))
              .when(F.col("body").isNull(), F.lit("empty_body"))
              .when(~is_object, F.lit("not_json_object")))
    tagged = requests.withColumn("reason", reason)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(
        "request_id", "symbol", "requested_at", "http_status", "reason")
    usable = tagged.filter(F.col("reason").isNull()).select(
        "request_id", "symbol", "requested_at", "start_date", "end_date",
        F.from_json("body", BAR_PAYLOAD).alias("payload"))
    bars = (usable
            .select("request_id", "symbol", "requested_at", "start_date", "end_date",
                    F.explode("payload.bars").alias("b"))
            .select("symbol",
                    F.col("b.t").try_cast("timestamp").alias("bar_time"),
                    nan_to_null("b.o").alias("open"), nan_to_null("b.h").alias("high"),
                    nan_to_null("b.l").alias("low"), nan_to_null("b.c").alias("close"),
                    nan_to_null("b.v").alias("volume"),
                    "request_id", "requested_at", "start_date", "end_date")
            .filter(F.to_date("bar_time").between(F.col("start_date"), F.col("end_date")))
            .drop("start_date", "end_date"))
    return bars, quarantine


def payload_bars(requests: DataFrame) -> DataFrame:
    """One bar per ``(symbol, bar_time)`` from the usable responses, the one of
    the latest ``requested_at`` then largest ``request_id`` winning."""
    bars, _ = parse_payloads(requests)
    return latest_per_key(bars, BAR_KEYS, ["requested_at", "request_id"], BAR_VALUES) \
        .select(*BAR_KEYS, *BAR_VALUES, "request_id")


def snapshot_merge(snapshot: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Extend a bar snapshot with newer bars of the symbols it already has.

    New bars count only when dated after the snapshot's newest bar overall.
    An empty snapshot gives no rows, since its newest bar time is NULL.
    """
    newest = snapshot.select(F.max("bar_time")).scalar()
    cols = [*BAR_KEYS, *BAR_VALUES]
    old = snapshot.select(*cols, F.lit("snapshot").alias("source"))
    fresh = (new_bars.filter(F.col("bar_time") > newest)
             .join(snapshot.select("symbol").distinct(), "symbol", "left_semi")
             .select(*cols, F.lit("api").alias("source")))
    return old.unionByName(fresh)
