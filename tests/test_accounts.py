import pytest

from quantpanel.plans import accounts
from tests.oracle import check

CASES = [
    ("account_balances", accounts.ACCOUNT_BALANCES_SQL, ["account_id"]),
    ("position_book", accounts.POSITION_BOOK_SQL, ["holding_id"]),
    ("recent_orders", accounts.RECENT_ORDERS_SQL, ["order_id"]),
    ("equity_history_rows", accounts.EQUITY_HISTORY_ROWS_SQL, ["account_id", "ts"]),
    ("equity_history_fallback", accounts.EQUITY_HISTORY_FALLBACK_SQL, ["account_id", "ts"]),
    ("pnl_metrics", accounts.PNL_METRICS_SQL, ["account_id"]),
    ("ytd_return", accounts.YTD_RETURN_SQL, ["account_id"]),
    ("cagr", accounts.CAGR_SQL, ["account_id"]),
    ("equity_drawdown_curve", accounts.EQUITY_DRAWDOWN_CURVE_SQL, ["account_id", "ts"]),
    ("max_drawdown", accounts.MAX_DRAWDOWN_SQL, ["account_id"]),
    ("annualized_volatility", accounts.ANNUALIZED_VOLATILITY_SQL, ["account_id"]),
    ("trailing_volatility", accounts.TRAILING_VOLATILITY_SQL, ["account_id"]),
    ("sharpe_ratio", accounts.SHARPE_RATIO_SQL, ["account_id"]),
    ("sortino_ratio", accounts.SORTINO_RATIO_SQL, ["account_id"]),
    ("value_at_risk", accounts.VALUE_AT_RISK_SQL, ["account_id"]),
    ("conditional_var", accounts.CONDITIONAL_VAR_SQL, ["account_id"]),
    ("equity_turnover", accounts.EQUITY_TURNOVER_SQL, ["account_id"]),
    ("concentration_hhi", accounts.CONCENTRATION_HHI_SQL, ["account_id"]),
    ("order_fill_rate", accounts.ORDER_FILL_RATE_SQL, ["account_id"]),
    ("top_holdings", accounts.TOP_HOLDINGS_SQL, ["account_id", "symbol"]),
    ("sector_weights", accounts.SECTOR_WEIGHTS_SQL, ["account_id", "sector"]),
    ("risk_flags", accounts.RISK_FLAGS_SQL, ["account_id"]),
    ("report_risk_metrics", accounts.REPORT_RISK_METRICS_SQL, ["account_id"]),
    ("historical_simulation_risk", accounts.HISTORICAL_SIMULATION_RISK_SQL, ["account_id"]),
    ("execution_cost_report", accounts.EXECUTION_COST_REPORT_SQL, ["account_id", "month"]),
    ("report_order_summary", accounts.REPORT_ORDER_SUMMARY_SQL, ["account_id"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_account_queries_match_reference_sql(spark, request, folder, name, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check(getattr(accounts, name)(spark, data_dir), sql, data_dir, keys, rel=1e-9, abs_tol=1e-9)


def test_daily_account_report_one_row_per_account(spark, sf001):
    rep = accounts.daily_account_report(spark, sf001)
    n_accts = accounts.table(spark, sf001, "account_snapshots").select("account_id").distinct().count()
    rows = rep.collect()
    assert len(rows) == n_accts == len({r.account_id for r in rows})
    for r in rows:
        assert len(r.top_holdings) <= 10 and len(r.recent_orders) <= 50
