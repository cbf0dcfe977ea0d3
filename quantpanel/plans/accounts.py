"""Account queries: typed broker exports, equity histories, performance and
risk figures, holdings analytics and the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.operators import performance as perf
from quantpanel.operators import trades, valuation
from quantpanel.plans.common import CLEAN_BARS_CTE, clean, last_session, table
from quantpanel.sources import broker

REPORT_LOOKBACK_DAYS = 30


def balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker.account_balances(table(spark, data_dir, "account_snapshots"))


def book(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker.position_book(table(spark, data_dir, "holdings"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker.equity_history_rows(table(spark, data_dir, "equity_fetches"))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balances per account from the latest text snapshot."""
    return balances(spark, data_dir)


def _num(col: str, default: str = "NULL") -> str:
    v = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return f"coalesce(CASE WHEN isfinite({v}) THEN {v} END, {default})"


BALANCES_CTE = f"""
bal AS (
  SELECT account_id, account_number, as_of, status,
    {_num('equity', '0.0')} AS equity, {_num('cash', '0.0')} AS cash,
    {_num('buying_power', '0.0')} AS buying_power,
    {_num('portfolio_value', '0.0')} AS portfolio_value
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                                     ORDER BY as_of DESC, snapshot_id DESC) AS rn
        FROM account_snapshots) WHERE rn = 1)"""

ACCOUNT_BALANCES_SQL = f"WITH {BALANCES_CTE} SELECT * FROM bal"


def position_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed positions of each account's latest holdings export."""
    return book(spark, data_dir)


BOOK_CTE = f"""
book AS (
  SELECT holding_id, account_id, symbol, {_num('qty')} AS qty,
    {_num('market_value')} AS market_value, {_num('avg_entry_price')} AS avg_entry_price,
    {_num('current_price')} AS current_price, side
  FROM holdings h
  WHERE as_of = (SELECT max(as_of) FROM holdings h2 WHERE h2.account_id = h.account_id))"""

POSITION_BOOK_SQL = f"WITH {BOOK_CTE} SELECT * FROM book"


def recent_orders(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Each account's newest orders with typed quantity, fill time and price."""
    return broker.recent_orders(table(spark, data_dir, "broker_orders"), limit)


RECENT_CTE = f"""
uo AS (SELECT DISTINCT ON (order_id) * FROM broker_orders),
recent AS (
  SELECT account_id, order_id, rank, symbol, qty, side, status, submitted_at, filled_at,
         filled_avg_price FROM (
    SELECT account_id, order_id,
      CAST(row_number() OVER (PARTITION BY account_id
                              ORDER BY submitted_at DESC, order_id DESC) AS INTEGER) AS rank,
      symbol, {_num('qty')} AS qty, side, status, submitted_at,
      CASE WHEN TRY_CAST(trim(filled_at) AS TIMESTAMPTZ) >= TIMESTAMPTZ '1678-01-01 00:00:00+00'
           THEN TRY_CAST(trim(filled_at) AS TIMESTAMPTZ) END AS filled_at,
      {_num('filled_avg_price')} AS filled_avg_price
    FROM uo) WHERE rank <= 50)"""

RECENT_ORDERS_SQL = f"WITH {RECENT_CTE} SELECT * FROM recent"


def equity_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity responses of parallel arrays as one row per account and time."""
    return history(spark, data_dir)


HISTORY_CTE = """
hist AS (
  SELECT account_id, ts, equity, cash, buying_power, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, ts
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM (SELECT account_id, fetch_id, fetched_at,
                 unnest(timestamps) AS ts, unnest(equity) AS equity, unnest(cash) AS cash,
                 unnest(buying_power) AS buying_power
          FROM equity_fetches
          WHERE equity IS NOT NULL AND len(timestamps) = len(equity)
            AND len(timestamps) = len(cash) AND len(timestamps) = len(buying_power)))
  WHERE rn = 1 AND ts IS NOT NULL)"""

EQUITY_HISTORY_ROWS_SQL = f"WITH {HISTORY_CTE} SELECT * FROM hist"


def fallback(spark: SparkSession, data_dir: str,
             lookback_days: int = REPORT_LOOKBACK_DAYS) -> DataFrame:
    end = last_session(spark, data_dir)
    start = F.date_sub(end, lookback_days)
    return broker.equity_history_fallback(
        table(spark, data_dir, "account_snapshots"), history(spark, data_dir),
        table(spark, data_dir, "equity_cache"), start, end)


def equity_history_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, 30 days of live equity history, else cached, with its source."""
    return fallback(spark, data_dir)


FALLBACK_CTE = f"""
{HISTORY_CTE},
rng AS (SELECT max(session_date) AS e, max(session_date) - INTERVAL 30 DAY AS s FROM trading_days),
accts AS (SELECT DISTINCT account_id FROM account_snapshots),
live AS (SELECT h.account_id, ts, equity, cash, buying_power FROM hist h, rng
         WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) BETWEEN rng.s AND rng.e
           AND h.account_id IN (SELECT account_id FROM accts)),
cached AS (SELECT DISTINCT c.account_id, ts, equity, cash, buying_power FROM equity_cache c, rng
           WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) BETWEEN rng.s AND rng.e
             AND c.account_id IN (SELECT account_id FROM accts)
             AND c.account_id NOT IN (SELECT account_id FROM live)),
fb AS (
  SELECT *, 'api_success' AS source_status FROM live
  UNION ALL SELECT *, 'cache_used' FROM cached
  UNION ALL SELECT account_id, NULL::TIMESTAMPTZ, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
                   'api_failed' FROM accts
            WHERE account_id NOT IN (SELECT account_id FROM live)
              AND account_id NOT IN (SELECT account_id FROM cached))"""

EQUITY_HISTORY_FALLBACK_SQL = f"WITH {FALLBACK_CTE.strip()} SELECT * FROM fb"


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf.account_metrics(history(spark, data_dir))


def fifo_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sells matched to earlier buys, with realized profit and holding period."""
    return trades.fifo_round_trips(table(spark, data_dir, "broker_orders"))


def pnl_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting and current equity, latest daily and cumulative PnL."""
    return metrics(spark, data_dir).select("account_id", "starting_equity", "current_equity",
                                           "daily_pnl", "cumulative_pnl", "n_points")


def ytd_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of equity since the start of the latest point's year."""
    return metrics(spark, data_dir).select("account_id", "ytd_return")


def cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound annual growth rate of equity, in percent."""
    return metrics(spark, data_dir).select("account_id", "cagr")


def equity_drawdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity with its running peak and percent drawdown."""
    return perf.drawdown_curve(history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest percent fall of equity from a running peak."""
    return metrics(spark, data_dir).select("account_id", "max_drawdown")


def annualized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized std of daily equity returns, in percent."""
    return metrics(spark, data_dir).select("account_id", "volatility")


def trailing_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized volatility of the latest thirty daily equity returns."""
    return metrics(spark, data_dir).select("account_id", "rolling_volatility_30d")


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized Sharpe ratio of daily equity returns."""
    return metrics(spark, data_dir).select("account_id", "sharpe_ratio")


def sortino_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized Sortino ratio of daily equity returns."""
    return metrics(spark, data_dir).select("account_id", "sortino_ratio")


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical 95% value at risk of daily equity returns, in percent."""
    return metrics(spark, data_dir).select("account_id", "var_95")


def conditional_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily equity return at or below the 95% value at risk, in percent."""
    return metrics(spark, data_dir).select("account_id", "cvar_95")


def equity_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute daily equity return in percent."""
    return metrics(spark, data_dir).select("account_id", "turnover")


def metrics_sql(source_cte: str, source: str) -> str:
    """Reference SQL of every equity metric over ``source`` (account_id, ts, equity)."""
    return f"""
WITH {source_cte},
p AS (SELECT account_id, ts, equity,
        lag(equity) OVER (PARTITION BY account_id ORDER BY ts) AS prev,
        max(equity) OVER (PARTITION BY account_id ORDER BY ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
        max(ts) OVER (PARTITION BY account_id) AS last_ts
      FROM {source} WHERE equity IS NOT NULL),
r AS (SELECT *, CASE WHEN prev <> 0 THEN equity / prev - 1 END AS r,
        CASE WHEN peak > 0 THEN (equity - peak) / peak * 100 END AS dd FROM p),
rr AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY r IS NULL, ts DESC) AS k,
        quantile_cont(r, 0.05) OVER (PARTITION BY account_id) AS q FROM r),
a AS (SELECT account_id, count(*) AS n, count(r) AS nr,
        arg_min(equity, ts) AS first, arg_max(equity, ts) AS last,
        arg_max(equity - prev, ts) AS move,
        arg_min(equity, ts) FILTER (WHERE ts >= date_trunc('year', last_ts AT TIME ZONE 'UTC')
                                        AT TIME ZONE 'UTC') AS base,
        date_diff('day', min(ts), max(ts)) AS days,
        min(dd) AS mdd, stddev_samp(r) AS sd, avg(r) AS mu,
        stddev_samp(r) FILTER (WHERE k <= 30) AS sd30,
        count(r) FILTER (WHERE r < 0) AS nd, stddev_samp(r) FILTER (WHERE r < 0) * sqrt(252) AS down,
        quantile_cont(r, 0.05) AS var, avg(r) FILTER (WHERE r <= q) AS cvar,
        avg(abs(r)) AS turn
      FROM rr GROUP BY account_id)
SELECT account_id, first AS starting_equity, last AS current_equity,
  CASE WHEN n >= 2 THEN move ELSE 0.0 END AS daily_pnl,
  CASE WHEN n >= 2 THEN last - first ELSE 0.0 END AS cumulative_pnl,
  n::BIGINT AS n_points,
  CASE WHEN n >= 2 AND base > 0 THEN (last / base - 1) * 100 ELSE 0.0 END AS ytd_return,
  CASE WHEN n >= 2 AND first > 0
       THEN (pow(last / first, 1.0 / CASE WHEN days > 0 THEN days / 365.25 ELSE 1.0 END) - 1) * 100
       ELSE 0.0 END AS cagr,
  CASE WHEN n >= 2 THEN coalesce(mdd, 0.0) ELSE 0.0 END AS max_drawdown,
  CASE WHEN nr > 0 THEN sd * sqrt(252) * 100 ELSE 0.0 END AS volatility,
  CASE WHEN nr > 0 THEN sd30 * sqrt(252) * 100 ELSE 0.0 END AS rolling_volatility_30d,
  CASE WHEN sd > 0 THEN 252 * mu / (sd * sqrt(252)) ELSE 0.0 END AS sharpe_ratio,
  CASE WHEN nd >= 2 AND down > 0 THEN 252 * mu / down ELSE 0.0 END AS sortino_ratio,
  CASE WHEN nr > 0 THEN var * 100 ELSE 0.0 END AS var_95,
  CASE WHEN nr > 0 THEN cvar * 100 ELSE 0.0 END AS cvar_95,
  CASE WHEN nr > 0 THEN turn * 100 ELSE 0.0 END AS turnover
FROM a"""


ACCOUNT_METRICS_SQL = metrics_sql(HISTORY_CTE.strip(), "hist")


def _metric_sql(*cols: str) -> str:
    return f"SELECT account_id, {', '.join(cols)} FROM ({ACCOUNT_METRICS_SQL})"


PNL_METRICS_SQL = _metric_sql("starting_equity", "current_equity", "daily_pnl",
                              "cumulative_pnl", "n_points")
YTD_RETURN_SQL = _metric_sql("ytd_return")
CAGR_SQL = _metric_sql("cagr")
MAX_DRAWDOWN_SQL = _metric_sql("max_drawdown")
ANNUALIZED_VOLATILITY_SQL = _metric_sql("volatility")
TRAILING_VOLATILITY_SQL = _metric_sql("rolling_volatility_30d")
SHARPE_RATIO_SQL = _metric_sql("sharpe_ratio")
SORTINO_RATIO_SQL = _metric_sql("sortino_ratio")
VALUE_AT_RISK_SQL = _metric_sql("var_95")
CONDITIONAL_VAR_SQL = _metric_sql("cvar_95")
EQUITY_TURNOVER_SQL = _metric_sql("turnover")

EQUITY_DRAWDOWN_CURVE_SQL = f"""
WITH {HISTORY_CTE.strip()},
p AS (SELECT account_id, ts, equity, max(equity) OVER (PARTITION BY account_id ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM hist WHERE equity IS NOT NULL)
SELECT account_id, ts, equity, peak,
  CASE WHEN peak > 0 THEN (equity - peak) / peak * 100 END AS drawdown_pct FROM p
"""


def concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl index of position market values per account."""
    return perf.concentration(book(spark, data_dir), balances(spark, data_dir))


CONCENTRATION_HHI_SQL = f"""
WITH {BALANCES_CTE.strip()}, {BOOK_CTE.strip()},
a AS (SELECT account_id, sum(market_value * market_value) AS sq, sum(market_value) AS tot,
             count(*) AS n FROM book WHERE market_value IS NOT NULL GROUP BY account_id)
SELECT b.account_id,
  CASE WHEN a.tot IS NULL OR a.tot = 0 THEN 1.0 ELSE a.sq / (a.tot * a.tot) END AS hhi,
  coalesce(a.n, 0)::BIGINT AS n_positions
FROM bal b LEFT JOIN a USING (account_id)
"""


def order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each account's orders whose status is exactly ``filled``."""
    return perf.fill_rate(broker.unique_orders(table(spark, data_dir, "broker_orders")),
                          balances(spark, data_dir))


ORDER_FILL_RATE_SQL = f"""
WITH {BALANCES_CTE.strip()},
uo AS (SELECT DISTINCT ON (order_id) * FROM broker_orders),
a AS (SELECT account_id, count(*) AS n, count(*) FILTER (WHERE status = 'filled') AS f
      FROM uo GROUP BY account_id)
SELECT b.account_id, coalesce(n, 0)::BIGINT AS n_orders, coalesce(f, 0)::BIGINT AS n_filled,
  CASE WHEN coalesce(n, 0) > 0 THEN f / n ELSE 0.0 END AS fill_rate
FROM bal b LEFT JOIN a USING (account_id)
"""


def top_holdings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Largest positions by market value with their percent of the book."""
    return perf.top_holdings(book(spark, data_dir), n)


TOP_HOLDINGS_SQL = f"""
WITH {BOOK_CTE.strip()},
s AS (SELECT account_id, symbol, sum(market_value) AS market_value FROM book
      WHERE market_value IS NOT NULL GROUP BY account_id, symbol),
r AS (SELECT *, sum(market_value) OVER (PARTITION BY account_id) AS tot,
        row_number() OVER (PARTITION BY account_id ORDER BY market_value DESC, symbol) AS rk
      FROM s)
SELECT account_id, rk::INTEGER AS rank, symbol, market_value, market_value / tot * 100 AS weight
FROM r WHERE rk <= 10 AND tot <> 0
"""


def sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of market value per sector and account."""
    return perf.sector_weights(book(spark, data_dir), table(spark, data_dir, "listings"))


SECTOR_CTE = """
sec AS (SELECT symbol, CASE WHEN sector IS NULL OR trim(sector) = '' THEN 'UNK'
                            ELSE lower(trim(sector)) END AS sector FROM listings)"""

SECTOR_WEIGHTS_CTE = f"""
{BOOK_CTE.strip()}, {SECTOR_CTE.strip()},
sv AS (SELECT account_id, coalesce(sec.sector, 'UNK') AS sector, sum(market_value) AS v
       FROM book LEFT JOIN sec USING (symbol) WHERE market_value IS NOT NULL
       GROUP BY ALL),
sw AS (SELECT account_id, sector, round_even(v / tot * 100 * 100, 0) / 100 AS weight FROM (
        SELECT *, sum(v) OVER (PARTITION BY account_id) AS tot FROM sv) WHERE tot <> 0),
swr AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY weight DESC, sector)::INTEGER
          AS rank FROM sw)"""

SECTOR_WEIGHTS_SQL = f"WITH {SECTOR_WEIGHTS_CTE.strip()} SELECT * FROM swr"


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown, volatility and sector-concentration warnings per account."""
    return perf.risk_flags(balances(spark, data_dir), metrics(spark, data_dir),
                           sector_weights(spark, data_dir))


RISK_FLAGS_SQL = f"""
WITH {BALANCES_CTE.strip()}, {SECTOR_WEIGHTS_CTE.strip()},
m AS ({ACCOUNT_METRICS_SQL}),
o AS (SELECT account_id, list_sort(list(sector)) AS over FROM swr WHERE weight > 50
      GROUP BY account_id)
SELECT b.account_id, coalesce(m.max_drawdown < -10, false) AS drawdown_breach,
  coalesce(m.volatility > 25, false) AS volatility_breach,
  coalesce(o.over, []::VARCHAR[]) AS sectors_over_cap
FROM bal b LEFT JOIN m USING (account_id) LEFT JOIN o USING (account_id)
"""


RISK_FIGURES = ["daily_pnl", "cumulative_pnl", "ytd_return", "cagr", "max_drawdown", "volatility",
                "sharpe_ratio", "sortino_ratio", "var_95", "cvar_95", "turnover"]


def report_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """PnL and risk figures of the daily report over the 30-day fallback history."""
    fb = fallback(spark, data_dir)
    status = fb.groupBy("account_id").agg(F.first("source_status").alias("source_status"))
    m = perf.account_metrics(fb)
    cols = RISK_FIGURES
    failed = F.col("source_status") == "api_failed"
    return status.join(m, "account_id", "left").select(
        "account_id", "source_status",
        *[F.when(failed, F.lit(0.0)).otherwise(F.coalesce(F.col(c), F.lit(0.0))).alias(c)
          for c in cols])


REPORT_RISK_METRICS_SQL = f"""
WITH {FALLBACK_CTE.strip()},
st AS (SELECT DISTINCT account_id, source_status FROM fb),
m AS ({metrics_sql("x AS (SELECT 1)", "fb")})
SELECT st.account_id, st.source_status,
  {", ".join(f"CASE WHEN st.source_status = 'api_failed' THEN 0.0 ELSE coalesce(m.{c}, 0.0) END AS {c}"
             for c in ["daily_pnl", "cumulative_pnl", "ytd_return", "cagr", "max_drawdown",
                       "volatility", "sharpe_ratio", "sortino_ratio", "var_95", "cvar_95",
                       "turnover"])}
FROM st LEFT JOIN m USING (account_id)
"""


def report_order_summary(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Counts and fill rate over each account's most recent orders."""
    recent = broker.recent_orders(table(spark, data_dir, "broker_orders"), limit)
    accts = table(spark, data_dir, "account_snapshots").select("account_id").distinct()
    agg = recent.groupBy("account_id").agg(
        F.count("*").alias("_n"), F.count_if(F.col("status") == "filled").alias("_f"),
        F.count_if(F.col("status").isin(broker.OPEN_STATUSES)).alias("_o"),
        F.max("submitted_at").alias("last_submitted_at"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return accts.join(agg, "account_id", "left").select(
        "account_id", n.alias("n_orders"),
        F.coalesce(F.col("_f"), F.lit(0)).cast("bigint").alias("n_filled"),
        F.coalesce(F.col("_o"), F.lit(0)).cast("bigint").alias("n_open"),
        F.when(n > 0, F.col("_f") / n).otherwise(F.lit(0.0)).alias("fill_rate"),
        "last_submitted_at")


REPORT_ORDER_SUMMARY_SQL = f"""
WITH {RECENT_CTE.strip()},
accts AS (SELECT DISTINCT account_id FROM account_snapshots),
a AS (SELECT account_id, count(*) AS n, count(*) FILTER (WHERE status = 'filled') AS f,
        count(*) FILTER (WHERE status IN ('new', 'accepted', 'pending_new', 'partially_filled')) AS o,
        max(submitted_at) AS last_submitted_at FROM recent GROUP BY account_id)
SELECT account_id, coalesce(n, 0)::BIGINT AS n_orders, coalesce(f, 0)::BIGINT AS n_filled,
  coalesce(o, 0)::BIGINT AS n_open, CASE WHEN coalesce(n, 0) > 0 THEN f / n ELSE 0.0 END AS fill_rate,
  last_submitted_at
FROM accts LEFT JOIN a USING (account_id)
"""


def account_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report's equity, risk and order figures for every account and past
    session, so that a report can be drawn for any date."""
    accts = table(spark, data_dir, "account_snapshots").select("account_id").distinct()
    own = lambda df: df.join(accts, "account_id", "left_semi")
    rows = perf.report_history(own(history(spark, data_dir)), own(table(spark, data_dir, "equity_cache")),
                               table(spark, data_dir, "trading_days"),
                               broker.unique_orders(table(spark, data_dir, "broker_orders")), REPORT_LOOKBACK_DAYS)
    return rows.select("account_id", "report_date", "source_status", F.col("current_equity").alias("equity"),
                       *[F.coalesce(c, F.lit(0.0)).alias(c) for c in RISK_FIGURES], "n_orders", "fill_rate")


def intraday_equity_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's latest daily PnL, split by the symbols it holds and an unexplained rest."""
    return valuation.equity_attribution(history(spark, data_dir), book(spark, data_dir), clean(spark, data_dir))


INTRADAY_EQUITY_ATTRIBUTION_SQL = f"""
WITH {HISTORY_CTE.strip()}, {BOOK_CTE.strip()}, {CLEAN_BARS_CTE.strip()},
mv AS (SELECT account_id, min(ts) AS t0, max(ts) AS t1, arg_max(equity, ts) - arg_min(equity, ts) AS daily_pnl
       FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts DESC) AS age FROM hist WHERE equity IS NOT NULL)
       WHERE age <= 2 GROUP BY account_id HAVING count(*) = 2),
q AS (SELECT account_id, symbol, sum(qty) AS qty, t0, t1, daily_pnl FROM book JOIN mv USING (account_id) GROUP BY ALL),
f AS (SELECT q.*, clean.close AS close_from FROM q ASOF LEFT JOIN clean ON q.symbol = clean.symbol AND q.t0 >= clean.bar_time),
t AS (SELECT f.*, clean.close AS close_to FROM f ASOF LEFT JOIN clean ON f.symbol = clean.symbol AND f.t1 >= clean.bar_time),
p AS (SELECT account_id, symbol, qty, close_from, close_to, qty * (close_to - close_from) AS contribution, daily_pnl FROM t)
SELECT * FROM p
UNION ALL
SELECT account_id, NULL, NULL, NULL, NULL,
  daily_pnl - coalesce((SELECT sum(contribution) FROM p WHERE p.account_id = mv.account_id), 0), daily_pnl
FROM mv
"""


def historical_simulation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value at risk of what each account holds now, from every past move of its symbols."""
    return valuation.simulated_losses(book(spark, data_dir), clean(spark, data_dir))


HISTORICAL_SIMULATION_RISK_SQL = f"""
WITH {BOOK_CTE.strip()}, {CLEAN_BARS_CTE.strip()},
px AS (SELECT symbol, bar_time, close, close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_time) - 1 AS move
       FROM clean WHERE close > 0),
pos AS (SELECT account_id, symbol, sum(qty) * any_value(last) AS value
        FROM book LEFT JOIN (SELECT symbol, arg_max(close, bar_time) AS last FROM px GROUP BY symbol) USING (symbol)
        GROUP BY account_id, symbol),
acc AS (SELECT account_id, count(value) AS n_priced, count(*) - count(value) AS n_unpriced, sum(value) AS net_value
        FROM pos GROUP BY ALL HAVING count(value) > 0),
times AS (SELECT DISTINCT bar_time FROM px WHERE bar_time > (SELECT min(bar_time) FROM px)),
pnl AS (SELECT account_id, bar_time, sum(value * coalesce(move, 0)) AS pnl
        FROM pos CROSS JOIN times LEFT JOIN px USING (symbol, bar_time) WHERE value IS NOT NULL GROUP BY ALL),
q AS (SELECT account_id, quantile_cont(pnl, 0.05) AS var_95, min(pnl) AS worst_pnl FROM pnl GROUP BY ALL)
SELECT acc.*, var_95, (SELECT avg(pnl) FROM pnl WHERE pnl.account_id = acc.account_id AND pnl <= var_95) AS cvar_95, worst_pnl
FROM acc LEFT JOIN q USING (account_id)
"""


def execution_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trading cost each account per month, against the closes its orders were decided on."""
    return trades.execution_costs(table(spark, data_dir, "broker_orders"), clean(spark, data_dir))


EXECUTION_COST_REPORT_SQL = f"""
WITH {CLEAN_BARS_CTE.strip()},
o AS (SELECT DISTINCT ON (order_id) account_id, symbol, side, {_num('qty')} AS qty, {_num('filled_avg_price')} AS price,
        CAST(submitted_at AS DATE) AS day
      FROM broker_orders WHERE status = 'filled' AND side IN ('buy', 'sell')),
d AS (SELECT o.*, c.close FROM o ASOF LEFT JOIN
        (SELECT symbol, close, CAST(bar_time AS DATE) AS bar_day FROM clean WHERE close > 0
         QUALIFY row_number() OVER (PARTITION BY symbol, bar_day ORDER BY bar_time DESC) = 1) c
        ON o.symbol = c.symbol AND o.day > c.bar_day
      WHERE qty > 0 AND price > 0)
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_orders, count(*) - count(close) AS n_unpriced,
  sum(qty * close) AS decision_value,
  sum(CASE side WHEN 'buy' THEN qty * (price - close) ELSE qty * (close - price) END) AS cost, 10000 * cost / decision_value AS cost_bps
FROM d GROUP BY ALL
"""


def daily_account_report(spark: SparkSession, data_dir: str, top_n: int = 10,
                         order_limit: int = 50) -> DataFrame:
    """One nested report record per account: balances, 30-day PnL and risk,
    concentration, top holdings, sector weights, recent orders and fill rate,
    and the equity source used."""
    accts = table(spark, data_dir, "account_snapshots").select("account_id").distinct()
    bal = balances(spark, data_dir)
    pos = book(spark, data_dir)
    risk = report_risk_metrics(spark, data_dir)
    hhi = perf.concentration(pos, accts)
    tops = (perf.top_holdings(pos, top_n).groupBy("account_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "symbol", "market_value", "weight")))
                 .alias("top_holdings")))
    sectors = (perf.sector_weights(pos, table(spark, data_dir, "listings")).groupBy("account_id")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "sector", "weight")))
                    .alias("sector_weights")))
    recent = (broker.recent_orders(table(spark, data_dir, "broker_orders"), order_limit)
              .groupBy("account_id")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "rank", "order_id", "symbol", "qty", "side", "status", "submitted_at",
                  "filled_at", "filled_avg_price"))).alias("recent_orders")))
    summary = report_order_summary(spark, data_dir, order_limit)
    n_pos = pos.groupBy("account_id").agg(F.count("*").cast("bigint").alias("n_positions"))
    metric_cols = [c for c in risk.columns if c not in ("account_id", "source_status")]
    return (accts.join(bal, "account_id", "left").join(risk, "account_id", "left")
            .join(hhi.select("account_id", "hhi"), "account_id", "left")
            .join(tops, "account_id", "left").join(sectors, "account_id", "left")
            .join(recent, "account_id", "left").join(summary, "account_id", "left")
            .join(n_pos, "account_id", "left")
            .select("account_id",
                    F.struct("account_number", "status", "as_of", "equity", "cash",
                             "buying_power", "portfolio_value").alias("balances"),
                    "source_status", F.struct(*metric_cols).alias("performance"),
                    "hhi",
                    F.coalesce("top_holdings", F.array()).alias("top_holdings"),
                    F.coalesce("sector_weights", F.array()).alias("sector_weights"),
                    F.coalesce("recent_orders", F.array()).alias("recent_orders"),
                    "fill_rate",
                    F.coalesce(F.col("n_positions"), F.lit(0)).cast("bigint").alias("n_positions"),
                    F.col("n_orders").alias("n_recent_orders")))
