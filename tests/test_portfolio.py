import numpy as np
import pandas as pd
import pytest
from quantpanel.operators import risk
from quantpanel.operators.solver import mean_variance, ridge_weights
from quantpanel.plans import portfolio
from tests.oracle import assert_frames_match, check

CASES = [
    ("return_panel", portfolio.RETURN_PANEL_SQL, ["bar_time", "symbol"]),
    ("diagonal_shrunk_cov", portfolio.DIAGONAL_SHRUNK_COV_SQL, ["symbol_i", "symbol_j"]),
    ("ledoit_wolf_cov", portfolio.LEDOIT_WOLF_COV_SQL, ["symbol_i", "symbol_j"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_risk_queries_match_reference_sql(spark, request, folder, name, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check(getattr(portfolio, name)(spark, data_dir), sql, data_dir, keys, rel=1e-7, abs_tol=1e-12)


def _lw_numpy(X):
    n, p = X.shape
    X = X - X.mean(axis=0)
    S = X.T @ X / n
    m = np.trace(S) / p
    d2 = (S ** 2).sum() / p - m * m
    b2 = min(d2, ((np.sum(X ** 2, axis=1) ** 2).sum() / n - (S ** 2).sum()) / (n * p))
    s = 0.0 if b2 == 0 else b2 / d2
    return (1 - s) * S + s * m * np.eye(p)


def test_ledoit_wolf_matches_numpy_and_is_psd(spark, sf001):
    panel = portfolio.return_panel(spark, sf001).toPandas()
    wide = panel.pivot(index="bar_time", columns="symbol", values="ret")
    expected = _lw_numpy(wide.to_numpy())
    got = portfolio.ledoit_wolf_cov(spark, sf001).toPandas()
    mat = got.pivot(index="symbol_i", columns="symbol_j", values="cov").loc[wide.columns, wide.columns]
    np.testing.assert_allclose(mat.to_numpy(), expected, rtol=1e-7, atol=1e-14)
    np.testing.assert_allclose(mat.to_numpy(), mat.to_numpy().T)
    assert np.linalg.eigvalsh(mat.to_numpy()).min() > -1e-12


def test_restricted_ledoit_wolf_equals_full_matrix_block(spark, sf001):
    panel = portfolio.return_panel(spark, sf001)
    full = risk.ledoit_wolf(panel).toPandas().set_index(["symbol_i", "symbol_j"])["cov"]
    symbols = sorted(panel.select("symbol").distinct().toPandas().symbol)[::3]
    chosen = spark.createDataFrame([(s,) for s in symbols] + [("NOT_IN_PANEL",)], "symbol string")
    part = risk.ledoit_wolf(panel, restrict_to=chosen).toPandas()
    assert len(part) == len(symbols) ** 2
    assert set(part.symbol_i) == set(symbols)
    for row in part.itertuples():
        assert row.cov == pytest.approx(full[(row.symbol_i, row.symbol_j)], rel=1e-10, abs=1e-15)


def _objective(w, mu, sigma, w_prev, sectors, lam=10.0, cap=0.5):
    exc = 0.0
    for sec in set(sectors):
        e = max(0.0, sum(w[i] for i, s in enumerate(sectors) if s == sec) - cap)
        exc += e * e + e
    return mu @ w - lam * w @ sigma @ w - 1000 * exc - 10 * np.abs(w - w_prev).sum()


def test_mean_variance_is_optimal_on_random_problems():
    rng = np.random.default_rng(7)
    for n in (10, 14, 30):
        A = rng.normal(size=(n, n))
        sigma = A @ A.T / n + 0.1 * np.eye(n)
        sigma /= np.abs(sigma).max()
        mu = rng.normal(size=n)
        mu /= np.abs(mu).max()
        w_prev = np.abs(rng.normal(size=n)) * (rng.random(n) < 0.5)
        sectors = [f"s{i % 3}" for i in range(n)]
        w = mean_variance(mu, sigma, w_prev, sectors)
        assert w is not None
        assert abs(w.sum() - 1) < 1e-8 and w.min() > -1e-8 and w.max() < 0.1 + 1e-8
        best = _objective(w, mu, sigma, w_prev, sectors)
        # No feasible random perturbation improves the objective.
        for _ in range(300):
            i, j = rng.choice(n, 2, replace=False)
            step = rng.uniform(0, 0.01)
            v = w.copy()
            v[i] += step
            v[j] -= step
            if v[i] <= 0.1 and v[j] >= 0:
                assert _objective(v, mu, sigma, w_prev, sectors) <= best + 1e-7


def test_mean_variance_infeasible_under_ten_assets():
    assert mean_variance(np.ones(5), np.eye(5), np.zeros(5), ["a"] * 5) is None


def test_ridge_weights_closed_form():
    mu = np.array([1.0, 0.5, -0.2])
    sigma = np.eye(3) * 0.5
    x = np.clip(np.linalg.pinv(sigma + 10 * np.eye(3)) @ mu, 0, 0.1)
    np.testing.assert_allclose(ridge_weights(mu, sigma), x / x.sum())
    assert ridge_weights(-np.ones(3), sigma) is None


def test_portfolio_flow_invariants(spark, sf001):
    inputs = portfolio.optimizer_inputs(spark, sf001).toPandas()
    final = portfolio.finalize_weights(spark, sf001).toPandas()
    diag = portfolio.portfolio_diagnostics(spark, sf001).toPandas()
    for acct, g in final.groupby("account_id"):
        assert abs(g.weight.sum() - 1) < 1e-6
        assert list(g.sort_values("rank").weight) == sorted(g.weight, reverse=True)
        prob = inputs[inputs.account_id == acct]
        assert set(g.symbol) <= set(prob.symbol_i)
    assert set(diag.account_id) == set(final.account_id)
    assert (diag.budget.sub(1).abs() < 1e-6).all()
    assert (inputs.mu.abs() <= 1 + 1e-12).all() and (inputs.sigma.abs() <= 1 + 1e-12).all()


def test_broadcast_if_bounded_marks_only_small_sides(spark):
    from quantpanel.operators.joins import broadcast_if_bounded
    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(50).withColumnRenamed("id", "k")
    plan = lambda df: df._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan(broadcast_if_bounded(small, 5)).lower()
    assert "broadcast" not in plan(broadcast_if_bounded(big, 5)).lower()
    joined = spark.range(100).withColumnRenamed("id", "k").join(broadcast_if_bounded(big, 5), "k")
    assert joined.count() == 50


def test_covariance_does_not_depend_on_the_block_size(spark, sf0001):
    vectors = risk.return_vectors(portfolio.panel(spark, sf0001)).cache()
    whole, cut = ({(r.symbol_i, r.symbol_j): r.g for r in risk.gram(vectors, block).collect()} for block in (1000, 3))
    assert len(whole) == vectors.count() ** 2 and whole.keys() == cut.keys()
    assert all(abs(whole[k] - cut[k]) < 1e-12 for k in whole)
