"""Round trips, missing ranges and the replay of daily runs against plain versions."""

import os
from collections import defaultdict, deque
from datetime import date, timedelta

import duckdb
import pytest

from quantpanel.operators.trades import fifo_round_trips
from quantpanel.plans import accounts, bars, jobs
from quantpanel.sources.broker import typed_orders
from quantpanel.sources.tables import read_table
from tests.oracle import check


def plain_round_trips(orders):
    queues, rows = defaultdict(deque), {}
    orders = [o for o in orders if o.status == "filled" and o.side in ("buy", "sell") and o.qty and 0 < o.qty < float("inf")]
    for o in sorted(orders, key=lambda o: (o.filled_at or o.submitted_at, o.order_id)):
        at, left, queue = o.filled_at or o.submitted_at, o.qty, queues[o.account_id, o.symbol]
        if o.side == "buy":
            queue.append([o, at, left])
            continue
        while queue and left > 1e-9:
            buy, bought_at, open_ = queue[0]
            shares = min(open_, left)
            left, queue[0][2] = left - shares, open_ - shares
            if queue[0][2] < 1e-9:
                queue.popleft()
            if shares >= 1e-6:
                prices = o.filled_avg_price, buy.filled_avg_price
                profit = None if None in prices else shares * (prices[0] - prices[1])
                rows[buy.order_id, o.order_id] = shares, profit, (at - bought_at).total_seconds() / 86400
    return rows


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_round_trips_match_a_queue(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = {(r.buy_order_id, r.sell_order_id): (r.qty, r.realized_pnl, r.holding_days)
           for r in accounts.fifo_round_trips(spark, folder).collect()}
    expected = plain_round_trips(typed_orders(read_table(spark, folder, "broker_orders")).collect())
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        for value, wanted in zip(got[key], row):
            assert value == (wanted if wanted is None else pytest.approx(wanted, rel=1e-6, abs=1e-6))


def test_sells_beyond_the_open_quantity_do_not_reduce_later_buys(spark):
    # Made-up orders of one account: sell 5 with nothing held, buy 10, sell 12, buy 4, sell 1.5 and 3.
    trades = [("sell", 5), ("buy", 10), ("sell", 12), ("buy", 4), ("sell", 1.5), ("sell", 3)]
    rows = [(i, 1, "c", "A", str(q), side, "market", "day", "filled", f"2024-01-0{i + 1}T10:00:00Z", "2.0")
            for i, (side, q) in enumerate(trades)]
    orders = spark.createDataFrame(rows, "order_id long, account_id long, client_order_id string, symbol string, qty string, "
                                   "side string, order_type string, time_in_force string, status string, filled_at string, "
                                   "filled_avg_price string").selectExpr("*", "TIMESTAMP '2024-01-01' AS submitted_at")
    got = {(r.buy_order_id, r.sell_order_id): r.qty for r in fifo_round_trips(orders).collect()}
    assert got == {(1, 2): 10, (3, 4): 1.5, (3, 5): 2.5}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_missing_ranges_match_listed_sessions(spark, data_root, name):
    folder = os.path.join(data_root, name)
    check(bars.bar_gap_backfill_plan(spark, folder), bars.BAR_GAP_BACKFILL_PLAN_SQL, folder, ["symbol", "start_date"])


def test_replay_cancels_each_open_order_once(spark, odd, tmp_path):
    rows = {r.run_date: r for r in jobs.daily_run_replay(spark, odd, str(tmp_path)).collect()}
    sessions = {d for d, in duckdb.sql(f"SELECT session_date FROM '{odd}/trading_days.parquet'").fetchall()}
    assert set(rows) == {min(sessions) + timedelta(i) for i in range((max(sessions) - min(sessions)).days + 1)}
    assert all((r.status == "skipped") == (d not in sessions) for d, r in rows.items())
    failed = sorted(d for d, r in rows.items() if r.status == "failed")
    expected = defaultdict(int)
    for _, at in duckdb.sql(f"""SELECT DISTINCT order_id, submitted_at AT TIME ZONE 'UTC' FROM '{odd}/broker_orders.parquet'
            WHERE status IN ('new', 'accepted', 'pending_new', 'partially_filled')""").fetchall():
        at = at.replace(tzinfo=None)
        runs = [d for d in failed if (d, 13, 0) >= (at.date(), at.hour, at.minute + (at.second + at.microsecond > 0))]
        if runs:
            expected[runs[0]] += 1
    assert failed and {d: r.n_cancelled for d, r in rows.items() if r.n_cancelled} == expected
    assert spark.read.parquet(str(tmp_path / "failures")).count() == len(failed)


def test_a_closed_day_is_skipped_and_cancels_nothing(spark, odd, tmp_path):
    out = jobs.run_daily_rebalance(spark, odd, out_dir=str(tmp_path), run_date=date(2023, 1, 1))
    assert {(r.status, r.n_to_cancel) for r in out.collect()} == {("skipped", 0)}
    assert not os.path.exists(tmp_path / "failure")
