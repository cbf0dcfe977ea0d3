import pytest

from quantpanel.plans import bars
from tests.oracle import check

CASES = [
    ("clean_bars", bars.CLEAN_BARS_SQL, ["symbol", "bar_time"]),
    ("duplicate_bar_keys", bars.DUPLICATE_BAR_KEYS_SQL, ["symbol", "bar_time"]),
    ("bar_retention", bars.BAR_RETENTION_SQL, ["feed_seq", "symbol", "bar_time", "received_at"]),
    ("latest_bar_time", bars.LATEST_BAR_TIME_SQL, ["symbol"]),
    ("bar_sync_plan", bars.BAR_SYNC_PLAN_SQL, ["symbol"]),
    ("bar_snapshot_export", bars.BAR_SNAPSHOT_EXPORT_SQL, ["symbol", "bar_time"]),
    ("bar_payload_ingest", bars.BAR_PAYLOAD_INGEST_SQL, ["symbol", "bar_time"]),
    ("snapshot_merge", bars.SNAPSHOT_MERGE_SQL, ["symbol", "bar_time"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bar_queries_match_reference_sql(spark, request, folder, name, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check(getattr(bars, name)(spark, data_dir), sql, data_dir, keys)


def test_payload_ingest_rerun_changes_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "ingest")
    first = bars.bar_payload_ingest(spark, sf0001, out_dir=out).collect()
    second = bars.bar_payload_ingest(spark, sf0001, out_dir=out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    quarantine = spark.read.parquet(out + "/quarantine")
    assert quarantine.filter("reason IS NULL").count() == 0


def test_snapshot_export_rerun_replaces(spark, sf0001, tmp_path):
    out = str(tmp_path / "snap")
    n1 = bars.bar_snapshot_export(spark, sf0001, out_dir=out).count()
    n2 = bars.bar_snapshot_export(spark, sf0001, out_dir=out).count()
    assert n1 == n2 > 0


def test_queries_use_utc_whatever_the_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        df = bars.bar_sync_plan(spark, sf001)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        check(df, bars.BAR_SYNC_PLAN_SQL, sf001, ["symbol"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
