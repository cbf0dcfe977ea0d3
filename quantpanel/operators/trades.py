"""Realized trades: sells matched to earlier buys, and what trading cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.operators.valuation import closes_at
from quantpanel.sources.broker import typed_orders

LEAST_SHARES = 1e-6


def fifo_round_trips(orders: DataFrame) -> DataFrame:
    """One row per buy and sell matched, first in first out, per account and symbol.

    Laid end to end, the shares of all buys form a line, and so do those of all sells.
    A buy and a sell match where they overlap.  Sells beyond the open quantity have no
    place on the line: what they exceed it by is the lowest value that the running
    total of buys minus sells has reached below zero.  All of this is running totals in
    sorted windows, so no buy is ever paired with every sell.
    """
    qty = F.col("qty")
    filled = typed_orders(orders).where(
        F.col("status").eqNullSafe("filled") & F.col("side").isin("buy", "sell") & (qty > 0) & (qty < float("inf")))
    is_buy = F.col("side") == "buy"
    keys = ["account_id", "symbol"]
    upto = Window.partitionBy(*keys).orderBy("at", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    running = (filled.withColumn("at", F.coalesce("filled_at", "submitted_at"))
               .withColumn("net", F.sum(F.when(is_buy, qty).otherwise(-qty)).over(upto))
               .withColumn("bought", F.sum(F.when(is_buy, qty).otherwise(0.0)).over(upto))
               .withColumn("beyond", F.greatest(-F.min("net").over(upto), F.lit(0.0))))
    ordered = Window.partitionBy(*keys).orderBy("at", "order_id")
    new_beyond = F.col("beyond") - F.coalesce(F.lag("beyond").over(ordered), F.lit(0.0))
    running = running.withColumn("open", qty - new_beyond).where(is_buy | (F.col("open") >= LEAST_SHARES))
    # Shares sold so far, without those beyond the open quantity.
    sold = F.col("bought") - F.col("net") - F.col("beyond")
    order = F.struct("order_id", F.col("filled_avg_price").alias("price"), "at")
    line = running.select(*keys, F.when(is_buy, F.col("bought")).otherwise(sold).alias("end"), is_buy.alias("is_buy"),
                          "order_id", "at", F.when(is_buy, order).alias("buy"), F.when(~is_buy, order).alias("sell"))
    place = ["end", "is_buy", "at", "order_id"]
    forward = Window.partitionBy(*keys).orderBy(*place)
    # Read backwards, the last buy and the last sell seen are those that hold the shares up to here.
    backward = Window.partitionBy(*keys).orderBy(*map(F.desc, place)).rowsBetween(Window.unboundedPreceding, 0)
    matched = (line.withColumn("shares", F.col("end") - F.coalesce(F.lag("end").over(forward), F.lit(0.0)))
               .withColumn("buy", F.last("buy", ignorenulls=True).over(backward))
               .withColumn("sell", F.last("sell", ignorenulls=True).over(backward))
               .where((F.col("shares") >= LEAST_SHARES) & F.col("buy").isNotNull() & F.col("sell").isNotNull()))
    days = (F.unix_micros("sell.at") - F.unix_micros("buy.at")) / F.lit(86_400_000_000.0)
    return matched.select(
        *keys, F.col("buy.order_id").alias("buy_order_id"), F.col("sell.order_id").alias("sell_order_id"),
        F.col("shares").alias("qty"), (F.col("shares") * (F.col("sell.price") - F.col("buy.price"))).alias("realized_pnl"),
        days.alias("holding_days"))


def execution_costs(orders: DataFrame, bars: DataFrame) -> DataFrame:
    """Per account and month, what fills cost against the last close before the order's date.

    A positive cost is worse than the price decided on, for buys and sells alike.  Orders
    of a symbol without an earlier close are only counted.
    """
    filled = typed_orders(orders).where((F.col("status") == "filled") & F.col("side").isin("buy", "sell")
                                        & (F.col("qty") > 0) & (F.col("filled_avg_price") > 0))
    day = F.to_date("submitted_at")
    filled = filled.withColumns({"month": F.trunc(day, "month"),
                                 "at": F.timestamp_micros(F.unix_date(day).cast("long") * 86_400_000_000 - 1)})
    decided = closes_at(bars.where("close > 0"), filled.select("symbol", "at"))
    worse = F.when(F.col("side") == "buy", 1.0).otherwise(-1.0) * (F.col("filled_avg_price") - F.col("close"))
    return (filled.join(decided, ["symbol", "at"], "left").groupBy("account_id", "month")
            .agg(F.count("*").alias("n_orders"), F.count_if(F.isnull("close")).alias("n_unpriced"),
                 F.sum(F.col("qty") * F.col("close")).alias("decision_value"), F.sum(F.col("qty") * worse).alias("cost"))
            .withColumn("cost_bps", 10_000 * F.col("cost") / F.col("decision_value")))
