"""Portfolio queries: stand-in scores, asset selection, covariance, optimizer
inputs, weights, sector exposure and diagnostics.

The portfolio steps score assets with a fixed stand-in signal, the negative
of 20-row momentum, so they are deterministic and independent of a trained
model; the daily job swaps in model scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.operators import features as feat
from quantpanel.operators import portfolio as port
from quantpanel.operators import risk
from quantpanel.operators.performance import symbol_sectors
from quantpanel.plans.accounts import balances, book
from quantpanel.plans.common import BENCHMARK, CLEAN_BARS_CTE, clean, table
from quantpanel.session import materialize


def stand_in_scores(features: DataFrame) -> DataFrame:
    """The stand-in signal: negative momentum per feature row."""
    return features.select("symbol", "bar_time", (-F.col("momentum")).alias("score"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    features = feat.feature_matrix(clean(spark, data_dir))
    latest = materialize(port.latest_per_symbol(stand_in_scores(features)))
    return port.latest_scores(latest, BENCHMARK)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scores of every symbol with a feature row at the newest bar time."""
    return scores(spark, data_dir)


def select_top_assets(spark: SparkSession, data_dir: str, max_assets: int = 50,
                      min_expected_return: float | None = None) -> DataFrame:
    """The best ``max_assets`` stand-in scores, after an optional floor."""
    return port.select_top_assets(scores(spark, data_dir), max_assets, min_expected_return)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    # The panel reads its input several times (date count, symbol count,
    # complete dates); only the three columns it uses are stored for that.
    closes = (clean(spark, data_dir).filter(F.col("symbol") != BENCHMARK)
              .select("symbol", "bar_time", "close"))
    return materialize(risk.return_panel(materialize(closes), 252, BENCHMARK))


def return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned daily returns over the last 252 panel dates, complete dates only."""
    return panel(spark, data_dir)


PANEL_CTE = f"""
{CLEAN_BARS_CTE.strip()},
src AS (SELECT * FROM clean WHERE symbol <> 'IDX'),
d AS (SELECT bar_time, row_number() OVER (ORDER BY bar_time) - 1 AS pos
      FROM (SELECT DISTINCT bar_time FROM src)),
nd AS (SELECT count(*) AS n FROM d),
pr AS (SELECT s.symbol, d.pos, s.close FROM src s JOIN d USING (bar_time) WHERE s.close > 0),
syms AS (SELECT DISTINCT symbol FROM pr, nd WHERE pos >= n - 253),
grid AS (SELECT d.pos, d.bar_time, syms.symbol FROM d, syms, nd WHERE d.pos >= n - 253),
filled AS (SELECT g.*, (SELECT arg_max(close, p.pos) FROM pr p
                       WHERE p.symbol = g.symbol AND p.pos <= g.pos) AS close FROM grid g),
rets AS (SELECT bar_time, symbol, pos,
           close / lag(close) OVER (PARTITION BY symbol ORDER BY pos) - 1 AS ret FROM filled),
win AS (SELECT r.* FROM rets r, nd WHERE pos >= n - 252),
ok AS (SELECT pos FROM win GROUP BY pos
       HAVING count(ret) = (SELECT count(*) FROM syms)),
pan AS (SELECT bar_time, symbol, ret FROM win WHERE pos IN (SELECT pos FROM ok)
        AND (SELECT count(*) FROM ok) >= 2)"""

RETURN_PANEL_SQL = f"WITH {PANEL_CTE.strip()} SELECT * FROM pan"


def ledoit_wolf_cov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledoit-Wolf shrunk covariance of the return panel, every ordered pair."""
    return risk.ledoit_wolf(panel(spark, data_dir))


def diagonal_shrunk_cov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of the return panel with off-diagonal entries times 0.9."""
    return risk.sample_cov_shrunk_offdiag(panel(spark, data_dir), 0.9)


COV_CTE = f"""
{PANEL_CTE.strip()},
xc AS (SELECT bar_time, symbol, ret - avg(ret) OVER (PARTITION BY symbol) AS x FROM pan),
dims AS (SELECT count(DISTINCT bar_time) AS n, count(DISTINCT symbol) AS p FROM pan),
g AS (SELECT a.symbol AS symbol_i, b.symbol AS symbol_j, sum(a.x * b.x) AS g
      FROM xc a JOIN xc b USING (bar_time) GROUP BY ALL)"""

DIAGONAL_SHRUNK_COV_SQL = f"""
WITH {COV_CTE.strip()}
SELECT symbol_i, symbol_j,
  CASE WHEN symbol_i = symbol_j THEN g / (n - 1) ELSE 0.9 * g / (n - 1) END AS cov
FROM g, dims
"""

LEDOIT_WOLF_CTE = f"""
{COV_CTE.strip()},
sc AS (SELECT
  (SELECT sum(g) / max(n) FROM g, dims WHERE symbol_i = symbol_j) / max(p) AS m,
  (SELECT sum((g / n) * (g / n)) FROM g, dims) AS f,
  (SELECT sum(q * q) FROM (SELECT sum(x * x) AS q FROM xc GROUP BY bar_time)) AS four,
  max(n) AS n, max(p) AS p FROM dims),
sh AS (SELECT m, CASE WHEN b2 = 0 THEN 0.0 ELSE b2 / d2 END AS s FROM (
         SELECT m, f / p - m * m AS d2, least(f / p - m * m, (four / n - f) / (n * p)) AS b2
         FROM sc)),
lw AS (SELECT symbol_i, symbol_j,
         (1 - s) * g / (SELECT n FROM dims)
         + CASE WHEN symbol_i = symbol_j THEN s * m ELSE 0.0 END AS cov FROM g, sh)"""

LEDOIT_WOLF_COV_SQL = f"WITH {LEDOIT_WOLF_CTE.strip()} SELECT * FROM lw"


def problem_parts(spark: SparkSession, data_dir: str):
    """``(accounts, selected, cov, previous weights)`` of the portfolio step."""
    selected = materialize(port.select_top_assets(scores(spark, data_dir), 50))
    cov = materialize(risk.ledoit_wolf(panel(spark, data_dir), restrict_to=selected))
    bal = balances(spark, data_dir)
    weights = port.current_weights(book(spark, data_dir), bal)
    return bal, selected, cov, weights


def optimizer_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account scaled expected returns, covariance and previous weights."""
    return port.optimizer_inputs(*problem_parts(spark, data_dir))


def sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_sectors(table(spark, data_dir, "listings"))


def solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return port.solve_problems(*problem_parts(spark, data_dir), sectors(spark, data_dir))


def mean_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account long-only mean-variance weights with sector and turnover
    penalties; accounts with an infeasible problem give no rows."""
    return (solutions(spark, data_dir).filter(F.col("mv_weight").isNotNull())
            .select("account_id", "symbol", F.col("mv_weight").alias("weight")))


def ridge_fallback_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account closed-form ridge weights, clipped and renormalized."""
    return (solutions(spark, data_dir).filter(F.col("ridge_weight").isNotNull())
            .select("account_id", "symbol", F.col("ridge_weight").alias("weight")))


def final(spark: SparkSession, data_dir: str, sol: DataFrame | None = None) -> DataFrame:
    return port.finalize_weights(sol if sol is not None else solutions(spark, data_dir))


def finalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account target weights with the solver path and a bounds flag."""
    return final(spark, data_dir).drop("sector")


def portfolio_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account budget, turnover on the selection, largest sector and counts."""
    sol = materialize(solutions(spark, data_dir))
    return port.diagnostics(port.finalize_weights(sol), sol)
