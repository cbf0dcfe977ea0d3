"""Incremental bar ingest with Structured Streaming.

Landed bar files are read as a stream with a declared schema.  Each
micro-batch is merged into the bar store (newest delivery per
``(symbol, bar_time)`` wins, under retention) inside ``foreachBatch``, which rewrites
only the months that the batch touches.  The store records which batch of which
checkpoint it holds, so a batch replayed after a failure changes nothing, a new checkpoint adds to
what is stored, and a restarted query skips files it has already merged.  The result does not
depend on how the input is cut into batches: the newest-delivery rule is
associative, and the retention cutoff only moves forward.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from quantpanel.functions import nan_to_null
from quantpanel.sources.bar_store import BarStore
from quantpanel.sources.bars import BAR_KEYS, BAR_VALUES
from quantpanel.sources.tables import BAR_FEED

STORE_SCHEMA = ("symbol string, bar_time timestamp, open double, high double, low double, "
                "close double, volume double, received_at timestamp, feed_seq bigint")


def bar_store(spark: SparkSession, root: str, retention_days: int | None = None) -> BarStore:
    return BarStore(spark, root, ["received_at", "feed_seq"], STORE_SCHEMA, retention_days)


def start_bar_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
                     retention_days: int = 180, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest query; returns the ``StreamingQuery``."""
    reader = (spark.readStream.schema(BAR_FEED).option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    cleaned = stream.select(*BAR_KEYS, *[nan_to_null(c).alias(c) for c in BAR_VALUES],
                            "received_at", "feed_seq")
    store = bar_store(spark, store_root, retention_days)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The id that Spark gave the checkpoint when it was made.
        (metadata,) = spark.read.text(f"{checkpoint}/metadata").first()
        query_id = json.loads(metadata)["id"].replace("-", "")
        store.merge(batch, f"{query_id}x{batch_id}")

    writer = (cleaned.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_available(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
                     retention_days: int = 180, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every file not yet ingested, then return the stored bars."""
    query = start_bar_stream(spark, source_dir, store_root, checkpoint, retention_days,
                             file_glob, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return bar_store(spark, store_root, retention_days).current()
