"""Account performance, risk and holdings analytics.

Equity metrics work on an account's non-null equity points in time order
(one per session, so an account's window is bounded by the calendar).  All
return-based metrics come from one returns frame and one aggregation per
account; each query selects the columns it needs and Catalyst prunes the
rest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions import round_half_even, sector_key

ANNUAL = 252
SQRT_ANNUAL = math.sqrt(ANNUAL)


ACCOUNT = ("account_id",)
SEEN_POINTS = 20_000  # equity points that one task copies to the sessions that can see them


def by_account(keys: tuple[str, ...] = ACCOUNT) -> Window:
    return Window.partitionBy(*keys).orderBy("ts")


def equity_points(history: DataFrame, keys: tuple[str, ...] = ACCOUNT) -> DataFrame:
    return history.filter(F.col("equity").isNotNull()).select(*keys, "ts", "equity")


def with_returns(points: DataFrame, keys: tuple[str, ...] = ACCOUNT) -> DataFrame:
    """Adds ``prev`` equity and the return ``r`` (NULL on the first point or
    when the previous equity is 0)."""
    prev = F.lag("equity").over(by_account(keys))
    return points.withColumn("prev", prev).withColumn(
        "r", F.when(F.col("prev") != 0, F.col("equity") / F.col("prev") - F.lit(1.0)))


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0.0))


def account_metrics(history: DataFrame, rf: float = 0.0, trailing: int = 30,
                    keys: tuple[str, ...] = ACCOUNT) -> DataFrame:
    """Every PnL and risk figure per account with at least one equity point.

    With more ``keys``, each of their combinations is a series of its own.
    """
    pts = with_returns(equity_points(history, keys), keys)
    last_ts = F.max("ts").over(Window.partitionBy(*keys))
    # Rank returns from the newest; points without a return sort last.
    from_end = F.row_number().over(Window.partitionBy(*keys)
                                   .orderBy(F.col("r").isNull(), F.col("ts").desc()))
    q05 = F.percentile("r", F.lit(0.05)).over(Window.partitionBy(*keys))
    peak = F.max("equity").over(by_account(keys).rowsBetween(Window.unboundedPreceding, 0))
    pts = (pts.withColumn("_year", F.to_timestamp(F.trunc(F.to_date(last_ts), "year")))
           .withColumn("_from_end", from_end)
           .withColumn("_q", q05)
           .withColumn("_peak", peak))
    r = F.col("r")
    n = F.count("equity")
    n_ret = F.count(r)
    first = F.min_by("equity", "ts")
    last = F.max_by("equity", "ts")
    base = F.min(F.when(F.col("ts") >= F.col("_year"), F.struct("ts", "equity")))["equity"]
    std = F.stddev_samp(r)
    mean = F.avg(r)
    down = F.stddev_samp(F.when(r < 0, r)) * F.lit(SQRT_ANNUAL)
    drawdown = F.when(F.col("_peak") > 0,
                      (F.col("equity") - F.col("_peak")) / F.col("_peak") * F.lit(100.0))
    days = F.timestamp_diff("DAY", F.min("ts"), F.max("ts"))
    years = F.when(days > 0, days / F.lit(365.25)).otherwise(F.lit(1.0))
    agg = pts.groupBy(*keys).agg(
        n.cast("bigint").alias("n_points"), n_ret.alias("_n_ret"),
        first.alias("starting_equity"), last.alias("current_equity"),
        F.max_by(F.col("equity") - F.col("prev"), "ts").alias("_last_move"),
        base.alias("_base"), years.alias("_years"),
        F.min(drawdown).alias("_min_dd"),
        std.alias("_std"), mean.alias("_mean"),
        F.stddev_samp(F.when(F.col("_from_end") <= trailing, r)).alias("_std_trailing"),
        F.count(F.when(r < 0, r)).alias("_n_down"), down.alias("_down"),
        F.percentile(r, F.lit(0.05)).alias("_var"),
        F.avg(F.when(r <= F.col("_q"), r)).alias("_cvar"),
        F.avg(F.abs(r)).alias("_turnover"))
    two = F.col("n_points") >= 2
    first_c, last_c, base_c = F.col("starting_equity"), F.col("current_equity"), F.col("_base")
    std_c = F.col("_std")
    numer = F.lit(float(ANNUAL)) * F.col("_mean") - F.lit(rf)
    has_ret = F.col("_n_ret") > 0
    return agg.select(
        *keys, "starting_equity", "current_equity",
        F.when(two, F.col("_last_move")).otherwise(F.lit(0.0)).alias("daily_pnl"),
        F.when(two, last_c - first_c).otherwise(F.lit(0.0)).alias("cumulative_pnl"),
        "n_points",
        F.when(two & base_c.isNotNull() & (base_c > 0),
               (last_c / base_c - F.lit(1.0)) * F.lit(100.0)).otherwise(F.lit(0.0))
        .alias("ytd_return"),
        F.when(two & (first_c > 0),
               (F.pow(last_c / first_c, F.lit(1.0) / F.col("_years")) - F.lit(1.0))
               * F.lit(100.0)).otherwise(F.lit(0.0)).alias("cagr"),
        F.when(two, _zero_if_null(F.col("_min_dd"))).otherwise(F.lit(0.0)).alias("max_drawdown"),
        F.when(has_ret, std_c * F.lit(SQRT_ANNUAL * 100.0)).otherwise(F.lit(0.0))
        .alias("volatility"),
        F.when(has_ret, F.col("_std_trailing") * F.lit(SQRT_ANNUAL * 100.0))
        .otherwise(F.lit(0.0)).alias("rolling_volatility_30d"),
        F.when(std_c > 0, numer / (std_c * F.lit(SQRT_ANNUAL))).otherwise(F.lit(0.0))
        .alias("sharpe_ratio"),
        F.when((F.col("_n_down") >= 2) & (F.col("_down") > 0), numer / F.col("_down"))
        .otherwise(F.lit(0.0)).alias("sortino_ratio"),
        F.when(has_ret, F.col("_var") * F.lit(100.0)).otherwise(F.lit(0.0)).alias("var_95"),
        F.when(has_ret, F.col("_cvar") * F.lit(100.0)).otherwise(F.lit(0.0)).alias("cvar_95"),
        F.when(has_ret, F.col("_turnover") * F.lit(100.0)).otherwise(F.lit(0.0))
        .alias("turnover"))


def report_history(live: DataFrame, cache: DataFrame, sessions: DataFrame, orders: DataFrame,
                   lookback_days: int, order_limit: int = 50) -> DataFrame:
    """Equity, risk and order figures of every account as of every past session.

    A session's series holds the points of the ``lookback_days`` before it: the live
    ones, or the cached ones if there are no live ones in that range.  So each point is
    copied to the sessions that can see it, about 21 for 30 days.  The copies stay on
    the account's partition, so the points are counted first and dealt to as many
    partitions as keep the copies in a task few.  Sessions without an equity value give
    no row.
    """
    keys = ("account_id", "report_date")
    points = (live.select("account_id", "ts", "equity", F.lit(True).alias("is_live"))
              .unionByName(cache.select("account_id", "ts", "equity", "cash", "buying_power").distinct()
                           .select("account_id", "ts", "equity", F.lit(False).alias("is_live"))))
    points = points.repartition(1 + points.count() // SEEN_POINTS, "account_id")
    day = F.to_date("ts")
    seen = (points.withColumn("report_date", F.explode(F.sequence(day, F.date_add(day, lookback_days))))
            .join(sessions.select(F.col("session_date").alias("report_date")), "report_date")
            .withColumn("any_live", F.max("is_live").over(Window.partitionBy(*keys))).where("is_live = any_live"))
    figures = account_metrics(seen, keys=keys)
    status = seen.groupBy(*keys).agg(F.when(F.max("any_live"), "api_success").otherwise("cache_used").alias("source_status"))

    # After each order, the newest orders up to it; the day's last state holds until the next order.
    newest = Window.partitionBy("account_id").orderBy("submitted_at", "order_id").rowsBetween(1 - order_limit, 0)
    states = (orders.withColumn("state", F.struct(F.count("*").over(newest).alias("n_orders"),
                                                  F.avg((F.col("status") == "filled").cast("double")).over(newest).alias("fill_rate")))
              .groupBy("account_id", F.to_date("submitted_at").alias("report_date"))
              .agg(F.max_by("state", F.struct("submitted_at", "order_id")).alias("state")))
    reports = figures.join(status, [*keys]).withColumn("figures", F.struct("*")).select(*keys, "figures")
    so_far = Window.partitionBy("account_id").orderBy("report_date", F.col("figures").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    dated = (reports.unionByName(states, allowMissingColumns=True)
             .withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("figures IS NOT NULL"))
    return dated.select("figures.*", F.coalesce("state.n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                        F.coalesce("state.fill_rate", F.lit(0.0)).alias("fill_rate"))


def drawdown_curve(history: DataFrame) -> DataFrame:
    """Equity with its running peak and percent drawdown from that peak."""
    pts = equity_points(history)
    peak = F.max("equity").over(by_account().rowsBetween(Window.unboundedPreceding, 0))
    pts = pts.withColumn("peak", peak)
    dd = F.when(F.col("peak") > 0,
                (F.col("equity") - F.col("peak")) / F.col("peak") * F.lit(100.0))
    return pts.select("account_id", "ts", "equity", "peak", dd.alias("drawdown_pct"))


def concentration(book: DataFrame, accounts: DataFrame) -> DataFrame:
    """Herfindahl index of market values per account; 1.0 with no positions
    or a zero total."""
    valued = book.filter(F.col("market_value").isNotNull())
    agg = valued.groupBy("account_id").agg(
        F.sum(F.col("market_value") * F.col("market_value")).alias("_sq"),
        F.sum("market_value").alias("_total"),
        F.count("*").alias("n_positions"))
    hhi = F.try_divide(F.col("_sq"), F.col("_total") * F.col("_total"))
    return (accounts.select("account_id").join(agg, "account_id", "left")
            .select("account_id",
                    F.when(F.col("_total").isNull() | (F.col("_total") == 0), F.lit(1.0))
                    .otherwise(F.coalesce(hhi, F.lit(1.0))).alias("hhi"),
                    F.coalesce(F.col("n_positions"), F.lit(0)).cast("bigint").alias("n_positions")))


def fill_rate(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of an account's orders whose status is exactly ``filled``."""
    agg = orders.groupBy("account_id").agg(
        F.count("*").alias("n_orders"),
        F.count_if(F.col("status") == "filled").alias("n_filled"))
    n = F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint")
    filled = F.coalesce(F.col("n_filled"), F.lit(0)).cast("bigint")
    return (accounts.select("account_id").join(agg, "account_id", "left")
            .select("account_id", n.alias("n_orders"), filled.alias("n_filled"),
                    F.when(n > 0, filled / n).otherwise(F.lit(0.0)).alias("fill_rate")))


def top_holdings(book: DataFrame, n: int = 10) -> DataFrame:
    """Largest ``n`` symbols by market value with their percent of the book."""
    per_symbol = (book.filter(F.col("market_value").isNotNull())
                  .groupBy("account_id", "symbol").agg(F.sum("market_value").alias("market_value")))
    total = F.sum("market_value").over(Window.partitionBy("account_id"))
    rank = F.row_number().over(Window.partitionBy("account_id")
                               .orderBy(F.col("market_value").desc(), F.col("symbol")))
    ranked = per_symbol.withColumn("_total", total).withColumn("rank", rank)
    return (ranked.filter((F.col("rank") <= n) & (F.col("_total") != 0))
            .select("account_id", F.col("rank").cast("int").alias("rank"), "symbol",
                    "market_value",
                    (F.col("market_value") / F.col("_total") * F.lit(100.0)).alias("weight")))


def symbol_sectors(listings: DataFrame) -> DataFrame:
    """``(symbol, sector)`` with the sector trimmed, lower-cased, UNK when blank."""
    return listings.select("symbol", sector_key("sector").alias("sector"))


def sector_weights(book: DataFrame, listings: DataFrame) -> DataFrame:
    """Percent of market value per sector, 2 places, ranked per account."""
    valued = book.filter(F.col("market_value").isNotNull()).select(
        "account_id", "symbol", "market_value")
    tagged = valued.join(symbol_sectors(listings), "symbol", "left").withColumn(
        "sector", F.coalesce(F.col("sector"), F.lit("UNK")))
    per_sector = tagged.groupBy("account_id", "sector").agg(F.sum("market_value").alias("_v"))
    total = F.sum("_v").over(Window.partitionBy("account_id"))
    weighted = (per_sector.withColumn("_total", total).filter(F.col("_total") != 0)
                .withColumn("weight", round_half_even(F.col("_v") / F.col("_total") * F.lit(100.0))))
    rank = F.row_number().over(Window.partitionBy("account_id")
                               .orderBy(F.col("weight").desc(), F.col("sector")))
    return weighted.select("account_id", "sector", "weight", rank.cast("int").alias("rank"))


def risk_flags(accounts: DataFrame, metrics: DataFrame, sectors: DataFrame,
               drawdown_limit: float = -10.0, volatility_limit: float = 25.0,
               sector_cap: float = 50.0) -> DataFrame:
    """Deep drawdown, high volatility and sectors above the cap, per account."""
    over = (sectors.filter(F.col("weight") > sector_cap).groupBy("account_id")
            .agg(F.sort_array(F.collect_list("sector")).alias("_over")))
    m = metrics.select("account_id", "max_drawdown", "volatility")
    return (accounts.select("account_id").join(m, "account_id", "left")
            .join(over, "account_id", "left")
            .select("account_id",
                    F.coalesce(F.col("max_drawdown") < drawdown_limit, F.lit(False))
                    .alias("drawdown_breach"),
                    F.coalesce(F.col("volatility") > volatility_limit, F.lit(False))
                    .alias("volatility_breach"),
                    F.coalesce(F.col("_over"), F.array().cast("array<string>"))
                    .alias("sectors_over_cap")))
