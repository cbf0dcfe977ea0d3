"""A stored bar table keyed by ``(symbol, bar_time)`` on plain Parquet, in month folders.

A merge rewrites only the months that it adds bars to.  Their new rows are first written
under ``changes`` and then replace these months in ``bars``.  A crash in between loses
nothing: the finished change is found and applied before the next merge, and replacing a
month twice gives the same month.  ``applied`` names the batches that are in the table, so
a replayed batch changes nothing.

Bars that retention has passed are hidden from readers; their files stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.session import materialize
from quantpanel.sources.bars import BAR_KEYS, BAR_VALUES, latest_per_key, retention_cutoff, with_month


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, such as a table of several part files."""
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


class BarStore:
    """Bar table under ``root``.

    ``order`` names the columns that decide which delivery of a key wins (largest
    first); they are stored with the bar values.  With ``retention_days``, only bars
    that recent before the newest one belong to the table.
    """

    def __init__(self, spark: SparkSession, root: str, order: list[str], schema: str, retention_days: int | None = None):
        self.spark, self.root, self.order, self.schema = spark, root.rstrip("/"), order, schema
        self.retention_days = retention_days

    def _stored(self, path: str) -> DataFrame:
        schema = f"{self.schema}, month date"
        return self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else \
            self.spark.createDataFrame([], schema)

    def _recent(self, bars: DataFrame, *newer: DataFrame) -> DataFrame:
        """The bars within retention of the newest one, here or in ``newer``."""
        if self.retention_days is None:
            return bars
        # The newest month holds the newest bar, so the other months are not read for it.
        newest = self._stored(f"{self.root}/bars")
        newest = newest.where(F.col("month") == F.lit(newest.agg(F.max("month")).first()[0]))
        for other in newer:
            newest = newest.select("bar_time").union(other.select("bar_time"))
        return bars.where(F.col("bar_time") >= retention_cutoff(newest, self.retention_days))

    def current(self) -> DataFrame:
        """All stored bars within retention."""
        return self._recent(self._stored(f"{self.root}/bars")).drop("month")

    def merge(self, bars: DataFrame, batch: str | None = None) -> None:
        """Merge ``bars``, the newest delivery of each key winning.  A ``batch`` name
        (letters and digits) makes the merge happen once only."""
        for change in self._unfinished():
            self._apply(change)
        change = batch or uuid.uuid4().hex
        if exists(self.spark, f"{self.root}/applied/{change}"):
            return
        columns = [*BAR_KEYS, *BAR_VALUES, *self.order]
        incoming = materialize(with_month(bars.select(*columns)))
        incoming = self._recent(incoming, incoming)
        # As many months as the calendar has, so the list is short.
        months = [row.month for row in incoming.select("month").distinct().collect()]
        before = self._stored(f"{self.root}/bars").where(F.col("month").isin(months))
        merged = latest_per_key(before.unionByName(incoming).drop("month"), BAR_KEYS, self.order, BAR_VALUES)
        # Written from the merge's shuffle, so each month is spread over many tasks.
        with_month(merged.select(*columns)).write.mode("overwrite").partitionBy("month").parquet(
            f"{self.root}/changes/{change}")
        self._apply(change)
        fs, path, _ = _fs(self.spark, f"{self.root}/changes/{change}")
        fs.delete(path, True)

    def _unfinished(self) -> list[str]:
        """Changes that were written in full but may not be in the table."""
        folder = f"{self.root}/changes"
        if not exists(self.spark, folder):
            return []
        fs, path, _ = _fs(self.spark, folder)
        names = sorted((status.getModificationTime(), status.getPath().getName()) for status in fs.listStatus(path))
        return [name for _, name in names if exists(self.spark, f"{folder}/{name}/_SUCCESS")
                and not exists(self.spark, f"{self.root}/applied/{name}")]

    def _apply(self, change: str) -> None:
        """Replace the months of a change, and note that it is in the table."""
        (self._stored(f"{self.root}/changes/{change}").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{self.root}/bars"))
        fs, path, _ = _fs(self.spark, f"{self.root}/applied/{change}")
        fs.create(path, True).close()
