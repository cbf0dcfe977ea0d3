"""Portfolio values, PnL by symbol and report figures over time against plain versions."""

import os
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quantpanel.operators import performance
from quantpanel.plans import accounts
from quantpanel.sources.tables import read_table
from tests.oracle import check, duckdb_result


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_attribution_matches_sql_and_sums_to_the_pnl(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = accounts.intraday_equity_attribution(spark, folder)
    check(got, accounts.INTRADAY_EQUITY_ATTRIBUTION_SQL, folder, ["account_id", "symbol"], rel=1e-7, abs_tol=1e-6)
    sums = got.groupBy("account_id").agg(F.sum("contribution").alias("all"), F.max("daily_pnl").alias("pnl")).collect()
    assert sums and all(r["all"] == pytest.approx(r.pnl, rel=1e-7, abs=1e-5) for r in sums)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_report_history_matches_a_report_of_each_date(spark, data_root, name):
    """Figures of the last session and of earlier ones, each from a report made for that date alone."""
    folder = os.path.join(data_root, name)
    got = accounts.account_report_history(spark, folder).cache()
    sessions = sorted(r[0] for r in read_table(spark, folder, "trading_days").select("session_date").collect())
    live, accts = accounts.history(spark, folder), read_table(spark, folder, "account_snapshots")
    for at in (sessions[-1], sessions[-40], sessions[-200]):
        series = accounts.broker.equity_history_fallback(accts, live, read_table(spark, folder, "equity_cache"),
                                                         F.lit(at - timedelta(30)), F.lit(at)).cache()
        wanted = {r.account_id: r for r in performance.account_metrics(series).collect()}
        status = {r.account_id: r.source_status for r in series.collect()}
        rows = {r.account_id: r for r in got.where(F.col("report_date") == F.lit(at)).collect()}
        assert rows.keys() == wanted.keys() and (rows or name == "odd")
        for account, row in rows.items():
            assert row.source_status == status[account]
            assert row.equity == wanted[account].current_equity
            assert [row[c] for c in accounts.RISK_FIGURES] == pytest.approx(
                [wanted[account][c] or 0.0 for c in accounts.RISK_FIGURES], rel=1e-9, abs=1e-9, nan_ok=True)
        orders = duckdb_result(f"""
            SELECT account_id, count(*) AS n, avg((status = 'filled')::INT) AS rate FROM (
              SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY submitted_at DESC, order_id DESC) AS age
              FROM (SELECT DISTINCT ON (order_id) * FROM broker_orders) WHERE submitted_at::DATE <= DATE '{at}')
            WHERE age <= 50 GROUP BY account_id""", folder).set_index("account_id")
        for account, row in rows.items():
            n, rate = orders.loc[account] if account in orders.index else (0, 0.0)
            assert (row.n_orders, row.fill_rate) == (n, pytest.approx(rate))
    got.unpersist()


def test_report_history_spreads_accounts_by_their_points(spark, monkeypatch, capsys):
    """Invented equity of 40 accounts over 10 days."""
    points = spark.range(400).selectExpr("id % 40 AS account_id", "timestamp_seconds(86400 * (id div 40)) AS ts", "100D + id AS equity",
                                         "0D AS cash", "0D AS buying_power")
    sessions = points.selectExpr("to_date(ts) AS session_date").distinct()
    orders = spark.createDataFrame([], "account_id long, order_id long, submitted_at timestamp, status string")
    monkeypatch.setattr(performance, "SEEN_POINTS", 50)
    reports = performance.report_history(points, points.limit(0), sessions, orders, 30)
    reports.explain()
    assert re.search(r"hashpartitioning\(account_id#\w+, 9\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert reports.count() == 400
