import os

import duckdb
import pytest

from quantpanel.plans import bars
from quantpanel.streaming.bar_ingest import bar_store, ingest_available
from tests.oracle import assert_frames_match, check, duckdb_result


def test_stream_ingest_matches_reference_sql(spark, sf001, tmp_path):
    out = bars.bar_stream_ingest(spark, sf001, out_dir=str(tmp_path / "run"))
    check(out, bars.BAR_STREAM_INGEST_SQL, sf001, ["symbol", "bar_time"])


def test_stream_is_batch_independent_and_restartable(spark, odd, tmp_path):
    # Split the odd feed into landing files by batch, streamed one file per trigger.
    src = tmp_path / "landing"
    src.mkdir()
    feed = os.path.join(odd, "bar_feed.parquet")
    batches = [r[0] for r in duckdb.sql(
        f"SELECT DISTINCT batch_id % 7 FROM '{feed}' ORDER BY 1").fetchall()]
    for b in batches:
        duckdb.sql(f"COPY (SELECT * FROM '{feed}' WHERE batch_id % 7 = {b}) "
                   f"TO '{src}/part-{b:03d}.parquet' (FORMAT parquet)")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    first = ingest_available(spark, str(src), store, ckpt, max_files_per_trigger=1)
    expected = duckdb_result(bars.BAR_STREAM_INGEST_SQL, odd)
    assert_frames_match(first, expected, ["symbol", "bar_time"])
    applied = os.listdir(f"{store}/applied")
    again = ingest_available(spark, str(src), store, ckpt, max_files_per_trigger=1)
    assert os.listdir(f"{store}/applied") == applied
    assert_frames_match(again, expected, ["symbol", "bar_time"])


def test_stream_reads_a_folder_of_part_files_like_one_file(spark, odd, tmp_path):
    feed = spark.read.parquet(os.path.join(odd, "bar_feed.parquet"))
    feed.repartition(5).write.parquet(str(tmp_path / "tables" / "bar_feed.parquet"))
    out = bars.bar_stream_ingest(spark, str(tmp_path / "tables"), out_dir=str(tmp_path / "run"))
    assert_frames_match(out, duckdb_result(bars.BAR_STREAM_INGEST_SQL, odd), ["symbol", "bar_time"])


def test_new_checkpoint_keeps_old_and_adds_new_bars(spark, odd, tmp_path):
    feed = spark.read.parquet(os.path.join(odd, "bar_feed.parquet"))
    store = str(tmp_path / "store")
    for name, part in (("old", feed.where("batch_id % 2 = 0")), ("new", feed.where("batch_id % 2 = 1"))):
        part.write.parquet(str(tmp_path / name))
        out = ingest_available(spark, str(tmp_path / name), store, str(tmp_path / f"checkpoint-{name}"))
    assert_frames_match(out, duckdb_result(bars.BAR_STREAM_INGEST_SQL, odd), ["symbol", "bar_time"])


def one_bar(spark, day, close, seq):
    return spark.sql(f"SELECT 'A' symbol, TIMESTAMP '{day} 05:00:00' bar_time, 1D open, 1D high, 1D low, {close}D close, "
                     f"1D volume, TIMESTAMP '{day} 22:00:00' received_at, {seq}L feed_seq")


def stored_files(root):
    return {str(p): p.stat().st_mtime_ns for p in (root / "bars").rglob("*.parquet")}


def closes(store):
    return sorted(r.close for r in store.current().collect())


def test_a_merge_rewrites_only_the_months_it_touches(spark, tmp_path):
    store = bar_store(spark, str(tmp_path), 180)
    store.merge(one_bar(spark, "2024-01-02", 1, 1).union(one_bar(spark, "2024-02-01", 2, 2)))
    before = stored_files(tmp_path)
    store.merge(one_bar(spark, "2024-02-02", 3, 3))
    after = stored_files(tmp_path)
    assert {p for p in before if "2024-01" in p} == {p for p in after if "2024-01" in p and before[p] == after[p]}
    assert closes(store) == [1, 2, 3]
    store.merge(one_bar(spark, "2024-08-20", 4, 4))  # the older bars are past retention now
    assert closes(store) == [4]


def test_a_batch_replayed_after_a_crash_gives_the_same_table(spark, tmp_path, monkeypatch):
    store = bar_store(spark, str(tmp_path), 180)
    store.merge(one_bar(spark, "2024-01-02", 1, 1), "batch1")
    with monkeypatch.context() as patch:
        patch.setattr(type(store), "_apply", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(one_bar(spark, "2024-01-03", 2, 2), "batch2")
    assert closes(store) == [1]
    for _ in range(2):
        store.merge(one_bar(spark, "2024-01-03", 2, 2), "batch2")
        assert closes(store) == [1, 2]
