import datetime
import math

import numpy as np
import pandas as pd
import pytest

from quantpanel.operators import features as feat
from quantpanel.plans import signals
from tests.oracle import check, duckdb_result
from quantpanel.plans.common import CLEAN_BARS_CTE

KEYS = ["symbol", "bar_time"]
CASES = [
    ("momentum", signals.MOMENTUM_SQL),
    ("log_return", signals.LOG_RETURN_SQL),
    ("volatility", signals.VOLATILITY_SQL),
    ("liquidity", signals.LIQUIDITY_SQL),
    ("forward_return_label", signals.FORWARD_RETURN_LABEL_SQL),
    ("excess_return_label", signals.EXCESS_RETURN_LABEL_SQL),
    ("return_rank_label", signals.RETURN_RANK_LABEL_SQL),
    ("return_class_label", signals.RETURN_CLASS_LABEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_signal_queries_match_reference_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    check(getattr(signals, name)(spark, data_dir), sql, data_dir, KEYS, rel=1e-9, abs_tol=1e-12)


def _wilder_loop(x, alpha):
    out, y = [], None
    for v in x:
        if y is None:
            y = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
        else:
            y = (1 - alpha) * y + alpha * v
        out.append(y)
    return out


def _rsi_brute_force(clean: pd.DataFrame, window=14) -> pd.DataFrame:
    rows = []
    for sym, g in clean.sort_values("bar_time").groupby("symbol"):
        close = g["close"].tolist()
        d = [None] + [close[i] - close[i - 1] for i in range(1, len(close))]
        gain = [None if v is None else max(v, 0.0) for v in d]
        loss = [None if v is None else max(-v, 0.0) for v in d]
        ag, al = _wilder_loop(gain, 1 / window), _wilder_loop(loss, 1 / window)
        for t, G, L in zip(g["bar_time"], ag, al):
            r = 100.0 if (L is None or G is None or L == 0) else 100 - 100 / (1 + G / L)
            rows.append((sym, t, G, L, r))
    return pd.DataFrame(rows, columns=["symbol", "bar_time", "avg_gain", "avg_loss", "rsi"])


@pytest.fixture(scope="module")
def rsi_expected(sf001):
    clean = duckdb_result(f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean", sf001)
    return _rsi_brute_force(clean)


def test_wilder_average_and_rsi_match_loop(spark, sf001, rsi_expected):
    from tests.oracle import assert_frames_match
    assert_frames_match(signals.wilder_average(spark, sf001),
                        rsi_expected[["symbol", "bar_time", "avg_gain", "avg_loss"]], KEYS,
                        rel=1e-9, abs_tol=1e-9)
    assert_frames_match(signals.rsi(spark, sf001), rsi_expected[["symbol", "bar_time", "rsi"]],
                        KEYS, rel=1e-9, abs_tol=1e-9)


def test_wilder_averages_are_made_without_pandas_rows(spark, sf0001):
    plan = signals.wilder_average(spark, sf0001)._jdf.queryExecution().toString()
    assert "FlatMapGroupsInArrow" in plan and "FlatMapGroupsInPandas" not in plan


def test_feature_matrix_rows_and_values(spark, sf001, rsi_expected):
    from tests.oracle import assert_frames_match
    fm = signals.feature_matrix(spark, sf001)
    mom = duckdb_result(signals.MOMENTUM_SQL, sf001)
    vol = duckdb_result(signals.VOLATILITY_SQL, sf001)
    liq = duckdb_result(signals.LIQUIDITY_SQL, sf001)
    exp = (mom.merge(vol, on=KEYS).merge(rsi_expected[KEYS + ["rsi"]], on=KEYS)
           .merge(liq, on=KEYS))
    exp = exp.dropna()
    exp = exp[np.isfinite(exp[["momentum", "volatility", "rsi", "liquidity"]]).all(axis=1)]
    assert_frames_match(fm, exp[KEYS + ["momentum", "volatility", "rsi", "liquidity"]], KEYS,
                        rel=1e-9, abs_tol=1e-9)


def test_rsi_hand_values(spark):
    # Rising then one fall: RSI is 100 until the first loss.
    rows = [("A", datetime.datetime(2024, 1, i + 1), c, c, c, c, 1.0)
            for i, c in enumerate([10.0, 11.0, 12.0, 11.0])]
    df = spark.createDataFrame(rows, "symbol string, bar_time timestamp, open double, "
                                     "high double, low double, close double, volume double")
    out = [r.rsi for r in feat.rsi(df).orderBy("bar_time").collect()]
    assert out[:3] == [100.0, 100.0, 100.0]
    a = 1 / 14
    g = (1 - a) * 1.0 + a * 0.0
    l_ = a * 1.0
    assert out[3] == pytest.approx(100 - 100 / (1 + g / l_))


def test_features_ignore_future_bars(spark, sf0001):
    full = signals.feature_matrix(spark, sf0001)
    cut = full.agg({"bar_time": "max"}).first()[0]
    from quantpanel.plans.common import clean
    past = feat.feature_matrix(clean(spark, sf0001).filter(f"bar_time < '{cut}'"))
    a = full.filter(f"bar_time < '{cut}'").toPandas().sort_values(KEYS).reset_index(drop=True)
    b = past.toPandas().sort_values(KEYS).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_training_dataset_refuses_repeated_keys(spark):
    from quantpanel.operators import labels as lab
    schema = "symbol string, bar_time int, momentum double"
    feats = spark.createDataFrame([("A", 1, 0.1), ("A", 2, 0.2), ("B", 1, 0.3)], schema)
    labels = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 3.0)],
                                   "symbol string, bar_time int, label_excess_h5 double")
    rows = lab.training_dataset(feats, labels).orderBy("symbol", "bar_time").collect()
    assert [(r.symbol, r.bar_time, r.y_excess) for r in rows] == [
        ("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 3.0)]
    # A repeated key whose twin has no label still fails the query.
    repeated = feats.unionByName(spark.createDataFrame([("B", 1, 0.4)], schema))
    with pytest.raises(Exception, match="features has repeated keys"):
        lab.training_dataset(repeated, labels).collect()
    with pytest.raises(Exception, match="labels has repeated keys"):
        lab.training_dataset(feats, labels.unionByName(labels.limit(1))).collect()
