"""Line dedup: lines that many documents share stay in one document only.

The index of line keys is kept as sorted runs on levels, so that a growing
corpus never rewrites it whole.  Each batch of documents adds one run of its
own keys; when a level holds ``fan_in`` runs they are merged into one run of
the next level.  A key's documents are counted by merging the runs, and the
lines of repeated keys are then taken out by an anti-join.

A line's key is the line without white space at its ends and with A-Z in lower
case.  A null or empty text is one empty line.  Short keys are never dropped.
Rows that share a doc_id count as one document; rows without one keep all
their lines and are not counted.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.store import read, stored, write
from quantpanel.llm.text import Block, blocks, mix
from quantpanel.session import run_dir, ship_package

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 3
FAN_IN = 2
RUN = "key long, n_docs long, last_doc long"


def line_keys(block: Block, min_chars: int) -> tuple[np.ndarray, ...]:
    """Start, end, text and key hash of each line, and whether it is long enough."""
    start, end, owner = block.lines()
    solid = np.flatnonzero(~block.spaces())
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    edges = np.append(solid, len(block.data))
    first = np.minimum(edges[np.searchsorted(solid, start)], end)
    last = np.maximum(np.append(solid, -1)[np.searchsorted(solid, end) - 1] + 1, first)
    keys = block.lowered().hashes(first, last).view(np.int64)
    return start, end, owner, keys, characters[last] - characters[first] >= min_chars


def keyed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (key, doc_id) per document and distinct long line."""
    ship_package(docs.sparkSession)

    def keyed(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                _, _, owner, keys, long = line_keys(block, min_chars)
                owner, keys = owner[long], keys[long]
                _, once = np.unique(keys.view(np.uint64) ^ mix(owner.astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[once]), pa.array(ids[block.first + owner[once]])], ["key", "doc_id"])

    return (docs.where("doc_id IS NOT NULL").select("doc_id", "text")
            .mapInArrow(keyed, "key long, doc_id long"))


class LineRuns:
    """Levelled sorted runs (key, n_docs, last_doc) in a shared folder.

    ``levels`` names the runs in use.  Whoever cleans batches over several sessions
    keeps that list and passes it in again.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = FAN_IN, levels: list[list[str]] | None = None):
        self.spark, self.path, self.fan_in = spark, path, fan_in
        self.levels = [list(runs) for runs in levels or []]

    def add(self, keyed: DataFrame) -> None:
        """Add the keys of one batch of new documents as a run."""
        self._write(keyed.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.path}/run-{uuid.uuid4().hex}"
        write(run.sortWithinPartitions("key"), path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fan_in:
            merged = self._merge(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)

    def _merge(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.schema(RUN).parquet(p) for p in paths]
        none = self.spark.createDataFrame([], RUN)
        return (reduce(DataFrame.union, runs, none).groupBy("key")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def keys(self) -> DataFrame:
        """Every key with its number of documents and its largest doc_id."""
        return self._merge([p for level in self.levels for p in level])


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                   batches: int = BATCHES) -> DataFrame:
    """Per document the keys whose lines it loses: (doc_id, dropped array)."""
    spark = docs.sparkSession
    runs = LineRuns(spark, run_dir(spark, "line-runs"))
    for batch in range(batches):
        runs.add(keyed_lines(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch), min_chars))
    shared = runs.keys().where(F.col("n_docs") >= min_docs).select("key", "last_doc")
    return (keyed_lines(docs, min_chars).join(shared, "key").where("doc_id < last_doc")
            .groupBy("doc_id").agg(F.collect_set("key").alias("dropped")))


def _kept(batch: pa.RecordBatch, text: int, dropped: int, min_chars: int):
    """Of each text: the number of lines, of dropped lines, and the bytes left."""
    lists = batch.column(dropped)
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, dtype=np.int64)
    owners = np.repeat(np.arange(len(batch)), sizes).astype(np.uint64)
    unwanted = np.unique(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ mix(owners))
    for block in blocks(batch.column(text)):
        start, end, owner, keys, long = line_keys(block, min_chars)
        drop = long & np.isin(keys.view(np.uint64) ^ mix((block.first + owner).astype(np.uint64)), unwanted)
        data, first_line = block.data.tobytes(), np.searchsorted(owner, np.arange(len(block) + 1))
        for i in range(len(block)):
            lines = slice(first_line[i], first_line[i + 1])
            gone = int(drop[lines].sum())
            left = data[block.bounds[i]: block.bounds[i + 1]] if not gone else b"\n".join(
                data[s:e] for s, e, d in zip(start[lines], end[lines], drop[lines]) if not d)
            yield lines.stop - lines.start, gone, left


def _with_dropped(docs: DataFrame, lost: DataFrame) -> DataFrame:
    """The documents and, as the last column, the keys that each of them loses."""
    lost = lost.select(F.col("doc_id").alias("loser"), "dropped").alias("lost")
    name = max(docs.columns, key=len) + "_"  # taken by no column
    return docs.alias("docs").join(lost, F.col("docs.doc_id") == F.col("lost.loser"), "left").select(
        "docs.*", F.coalesce("lost.dropped", F.expr("CAST(array() AS ARRAY<LONG>)")).alias(name))


def line_report(docs: DataFrame, min_chars: int = MIN_CHARS, **rules) -> DataFrame:
    """Per document the number of lines, how many go, and the digest of the rest."""
    def report(batches):
        for batch in batches:
            rows = [(n, gone, hashlib.sha256(left).hexdigest()) for n, gone, left in _kept(batch, 1, 2, min_chars)]
            n, gone, digest = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(digest, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    docs = docs.select("doc_id", "text")
    return _with_dropped(docs, repeated_lines(docs, min_chars=min_chars, **rules)).mapInArrow(
        report, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, **rules) -> DataFrame:
    """The documents without their repeated lines; all columns stay."""
    return _without(docs, repeated_lines(docs, min_chars=min_chars, **rules), min_chars)


def clean_batch(docs: DataFrame, runs: LineRuns, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Clean new documents by the stored runs, then add their own lines to the runs.

    A line goes once the earlier documents and the batch together hold it ``min_docs``
    times.  One copy stays: with the earlier documents if they have any, else with the
    largest doc_id of the batch.  Earlier texts are not read again.
    """
    keyed = stored(keyed_lines(docs, min_chars).distinct(), "batch-lines")
    own = keyed.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
    known = runs.keys().hint("merge")
    shared = own.join(known, "key", "left").where(F.col("n") + F.coalesce("n_docs", F.lit(0)) >= min_docs)
    lost = stored(keyed.join(shared, "key").where("n_docs IS NOT NULL OR doc_id < last")
                  .groupBy("doc_id").agg(F.collect_set("key").alias("dropped")), "batch-lost-lines")
    runs.add(keyed)
    return _without(docs, lost, min_chars)


def _without(docs: DataFrame, lost: DataFrame, min_chars: int) -> DataFrame:
    at = docs.columns.index("text")

    def cleaned(batches):
        for batch in batches:
            left = [x.decode() for *_, x in _kept(batch, at, batch.num_columns - 1, min_chars)]
            columns = batch.columns[:-1]
            columns[at] = pa.array(left, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return _with_dropped(docs, lost).mapInArrow(cleaned, docs.schema)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents, over the whole folder."""
    return line_report(read(spark, data_dir, "documents"))
