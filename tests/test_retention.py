import time

import pytest

from quantpanel.sources.bars import bar_retention
from quantpanel.streaming.bar_ingest import bar_store


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_bar_on_the_cutoff_stays_across_a_clock_change(spark, tmp_path, new_york):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    feed = spark.sql("""
        SELECT 'A' symbol, t bar_time, 1D open, 1D high, 1D low, 1D close, 1D volume, t received_at, 1L feed_seq
        FROM VALUES (TIMESTAMP '2024-03-20 05:00:00'), (TIMESTAMP '2024-03-05 05:00:00'),
                    (TIMESTAMP '2024-03-05 04:59:59') AS v(t)""")
    assert bar_retention(feed, 15).count() == 2
    store = bar_store(spark, str(tmp_path / "store"), 15)
    store.merge(feed)
    assert store.current().count() == 2
    assert bar_retention(feed.limit(0), 15).count() == 0
