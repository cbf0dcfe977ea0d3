"""Return models, preprocessing and the two jobs, with few trees to keep the tests short."""

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantpanel.operators import  preprocess
from quantpanel.operators.features import FEATURES
from quantpanel.plans import jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def planted(spark):
    """Invented rows whose target is a wave of one feature, too fine for 32 leaves of equal depth."""
    rng = np.random.default_rng(4)
    x = rng.uniform(-1, 1, (4000, 4))
    rows = [(f"S{i % 40}", i // 40, *map(float, r), float(np.sin(9 * r[0]))) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, ["symbol", "day", *FEATURES, "y_excess"]).withColumn(
        "bar_time", F.timestamp_seconds(F.col("day") * 86400)).drop("day").cache()


def test_preprocessing_matches_pandas(planted):
    frame = planted.toPandas()
    got = preprocess.winsorize(planted, FEATURES).toPandas().set_index(["symbol", "bar_time"])
    wide = frame.set_index(["symbol", "bar_time"])
    by_time = wide.groupby("bar_time")
    for c in FEATURES:
        low, high = (by_time[c].transform(lambda v, q=q: v.quantile(q)) for q in (0.05, 0.95))
        assert np.allclose(wide[c].clip(low, high), got[c].reindex(wide.index))
