"""Calendar and model-age gates of the daily run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trading_day_gate(trading_days: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last session, flagged open or
    closed, with the session hours when open.

    The date range is generated from one row of bounds; it is as long as the
    calendar's span, independent of any fact table.
    """
    bounds = trading_days.agg(F.min("session_date").alias("lo"), F.max("session_date").alias("hi"))
    dates = bounds.select(F.explode(F.sequence("lo", "hi")).alias("check_date"))
    sessions = trading_days.select(F.col("session_date").alias("check_date"),
                                   "open_time", "close_time").distinct()
    joined = dates.join(sessions, "check_date", "left")
    is_open = F.col("open_time").isNotNull() | F.col("close_time").isNotNull()
    message = F.when(is_open, F.format_string("Market open: %s to %s local time",
                                               "open_time", "close_time")) \
        .otherwise(F.lit("Market closed"))
    return joined.select("check_date", is_open.alias("is_open"), "open_time", "close_time",
                         message.alias("message"))


def replayed_runs(gates: DataFrame, freshness: DataFrame, first_received: Column, run_hour: int = 13) -> DataFrame:
    """Outcome of the daily job on each calendar date: skipped, failed at a stage, or ready.

    ``next_failed`` is the first failed run on that date or later.  Everything is as long
    as the calendar, so the ordered window is bounded.
    """
    run_time = F.to_timestamp(F.concat(F.col("run_date").cast("string"), F.lit(f" {run_hour:02d}:00:00")))
    stage = (F.when(~F.col("is_open"), None).when(~F.col("is_valid"), "model_age")
             .when(F.coalesce(first_received >= F.col("run_time"), F.lit(True)), "market_data"))
    status = F.when(~F.col("is_open"), "skipped").when(F.col("failed_stage").isNotNull(), "failed").otherwise("ready")
    onwards = Window.orderBy(F.desc("run_date")).rowsBetween(Window.unboundedPreceding, 0)
    return (gates.select(F.col("check_date").alias("run_date"), "is_open")
            .join(freshness.select(F.col("session_date").alias("run_date"), "is_valid").distinct(), "run_date", "left")
            .withColumn("run_time", run_time).withColumn("failed_stage", stage).withColumn("status", status)
            .withColumn("next_failed", F.min(F.when(F.col("status") == "failed", F.col("run_date"))).over(onwards))
            .select("run_date", "run_time", "status", "failed_stage", "next_failed"))


def model_freshness(trading_days: DataFrame, model_runs: DataFrame, max_days: int = 6,
                    run_hour: int = 13) -> DataFrame:
    """Per session, the newest model registered by the run time (13:00 UTC) and
    whether it is at most ``max_days`` whole days old.

    An as-of join written as one ordered timeline: models and sessions are
    unioned and each session takes the last model before it.  Both inputs
    are calendar-sized, so the single ordered window is bounded.
    """
    run_time = F.to_timestamp(F.concat(F.col("session_date").cast("string"),
                                       F.lit(f" {run_hour:02d}:00:00")))
    sessions = trading_days.select(
        "session_date", run_time.alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("model_id"),
        F.lit(None).cast("timestamp").alias("created_at"))
    models = model_runs.filter(F.col("created_at").isNotNull()).select(
        F.lit(None).cast("date").alias("session_date"), F.col("created_at").alias("t"),
        F.lit(0).alias("kind"), "model_id", "created_at")
    timeline = Window.orderBy("t", "kind", "model_id").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("kind") == 0, F.struct("model_id", "created_at")),
                    ignorenulls=True).over(timeline)
    asof = (sessions.unionByName(models).withColumn("_m", latest)
            .filter(F.col("kind") == 1))
    age = F.timestamp_diff("DAY", F.col("_m.created_at"), F.col("t")).cast("int")
    return asof.select("session_date", F.col("_m.model_id").alias("model_id"),
                       age.alias("age_days"),
                       F.coalesce(age <= max_days, F.lit(False)).alias("is_valid"))
