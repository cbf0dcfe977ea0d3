"""Signal figures of features against pandas."""

import numpy as np
import pandas as pd
import pytest

from quantpanel.operators.features import FEATURES, feature_matrix
from quantpanel.plans import modeling
from quantpanel.plans.common import clean


def plain_figures(rows: pd.DataFrame, feature: str) -> tuple:
    ics, spreads = [], []
    for _, day in rows.dropna(subset=["y"]).groupby("bar_time"):
        ranks, n = day[feature].rank(), len(day)
        if n > 1 and day[feature].nunique() > 1 and day.y.nunique() > 1:
            ics.append(ranks.corr(day.y.rank()))
        high, low = day.y[n + 1 - ranks <= n / 5], day.y[ranks <= n / 5]
        if len(high) and len(low):
            spreads.append(high.mean() - low.mean())
    return len(ics), np.mean(ics), np.std(ics), np.mean(spreads)


def test_report_matches_pandas(spark, sf001):
    got = {(r.feature, r.horizon): r[2:] for r in modeling.feature_signal_report(spark, sf001).collect()}
    assert set(got) == {(f, h) for f in FEATURES for h in (1, 5, 10, 20, 60)}
    bars = clean(spark, sf001)
    features = feature_matrix(bars).where("symbol <> 'IDX'").toPandas()
    bars = bars.select("symbol", "bar_time", "close").toPandas().sort_values(["symbol", "bar_time"])
    for feature, horizon in zip(FEATURES, (1, 5, 20, 60)):
        bars["y"] = bars.groupby("symbol").close.shift(-horizon) / bars.close - 1
        rows = features.merge(bars, on=["symbol", "bar_time"])
        assert got[feature, horizon] == pytest.approx(plain_figures(rows, feature), rel=1e-6, abs=1e-9)


def test_bars_are_not_copied_for_each_feature_and_horizon(spark, sf0001, capsys):
    modeling.feature_signal_report(spark, sf0001).explain()
    assert "Generate inline" not in capsys.readouterr().out
