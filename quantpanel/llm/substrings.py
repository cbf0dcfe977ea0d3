"""Suffix-array dedup: remove long strings that earlier documents hold.

Suffixes are ordered by their first ``LENGTH`` bytes only, in two most-significant-
digit passes.  Suffixes that start close together share their first digit: the
gram with the smallest hash in reach of the window, which equal windows always
have at the same place.  Suffixes whose digit no other document has drop out after
the first pass, with just a few numbers each shuffled.  The second pass groups the
rest by the whole window; equal groups are exactly the repeated strings, and the
smallest doc_id of a group keeps its copy.

Texts are UTF-8 bytes, and null is empty.  Strings never cross documents and are
judged on the input.  A document that equals an earlier one goes whole, without
any of this.  Texts shorter than the window stay.  Rows without a doc_id are left
out; doc_id is taken to be unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantpanel.llm.store import read, stored
from quantpanel.llm.text import Block, blocks, mix
from quantpanel.operators.joins import broadcast_if_bounded
from quantpanel.session import ship_package

LENGTH = 50
GRAM = 20                    # bytes of the first digit
REACH = LENGTH - GRAM + 1    # places of the gram within a window
DIGIT_BITS = 48              # fewer bits to shuffle; the second pass settles collisions
PART = 64                    # most windows of a run that are shuffled as one row
GROUP_ROWS = 50_000          # suffix groups that a task compares at a time
MAX_BROADCAST = 1_000_000    # ids of whole copies


def window_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one first digit: first start, length, digit."""
    n = len(block.data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(n - GRAM + 1)
    grams = block.hashes(starts, starts + GRAM)
    least, span = grams, 1
    while 2 * span <= REACH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    digit = np.minimum(least[: n - LENGTH + 1], least[REACH - span: REACH - span + n - LENGTH + 1])
    whole = np.zeros(n + 1, dtype=np.int64)
    size = np.diff(block.bounds)
    np.add.at(whole, block.bounds[:-1][size >= LENGTH], 1)
    np.add.at(whole, block.bounds[1:][size >= LENGTH] - LENGTH + 1, -1)
    inside = np.cumsum(whole)[: n - LENGTH + 1] > 0
    new = inside.copy()
    new[1:] &= (digit[1:] != digit[:-1]) | ~inside[:-1]
    edges = block.bounds[:-1][size >= LENGTH]
    new[edges] = True
    first = np.flatnonzero(new)
    ends = np.append(first[1:], n)
    length = np.minimum(ends, block.bounds[block.owner(first) + 1] - LENGTH + 1) - first
    return first, length, digit[first] >> np.uint64(64 - DIGIT_BITS)


def marks(digit: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One number per digit and text of a batch."""
    return mix(digit ^ mix(owner.astype(np.uint64)))


def first_digits(docs: DataFrame) -> DataFrame:
    """The distinct first digits of each document."""
    def digits(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                first, _, digit = window_runs(block)
                owner = block.owner(first)
                once = np.sort(np.unique(marks(digit, owner), return_index=True)[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digit[once].view(np.int64)), pa.array(ids[block.first + owner[once]])], ["digit", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(digits, "digit long, doc_id long")


def suffix_groups(docs: DataFrame, fresh: DataFrame) -> DataFrame:
    """The bytes of each run whose digit several of the ``fresh`` documents have.

    The texts come from ``docs``, all documents, whose shuffle by doc_id also
    serves the removal at the end.  Their runs are found again there, which is
    cheaper than to shuffle the place of every run with its digit.
    """
    group = Window.partitionBy("digit")
    shared = (first_digits(fresh).withColumns({"low": F.min("doc_id").over(group), "high": F.max("doc_id").over(group)})
              .where("low < high").groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list("digit").alias("digits")))

    def cut(batches):
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(), batch.column(2)
            holder = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
            wanted = marks(wanted.flatten().to_numpy(zero_copy_only=False).view(np.uint64), holder)
            for block in blocks(batch.column(1)):
                a, b = np.searchsorted(holder, [block.first, block.first + len(block)])
                first, length, digit = window_runs(block)
                own = np.isin(marks(digit, block.first + block.owner(first)), wanted[a:b])
                first, length, digit = first[own], length[own], digit[own]
                # A text of one repeated letter is a single run, so runs are cut into parts.
                parts = -(-length // PART)
                which = np.repeat(np.arange(len(first)), parts)
                part = PART * (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts))
                start, size = first[which] + part, np.minimum(length[which] - part, PART) + LENGTH - 1
                ends, owner = np.cumsum(size), block.owner(start)
                data = block.data[np.arange(size.sum()) + np.repeat(start - ends + size, size)]
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digit[which].view(np.int64)), pa.array(ids[block.first + owner]), pa.array(start - block.bounds[owner]),
                     pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)])],
                    ["digit", "doc_id", "start", "bytes"])

    return (docs.join(shared.hint("merge"), F.col("doc_id") == F.col("owner")).select("doc_id", "text", "digits")
            .mapInArrow(cut, "digit long, doc_id long, start long, bytes binary"))


def repeated_ranges(groups: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, start, end) that a smaller doc_id holds as well."""
    def second_digit(batches):
        # Windows of the last digit seen so far, for a group that goes on.
        last, seen, seen_by = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), GROUP_ROWS):
                rows = batch.slice(at, GROUP_ROWS)
                digit, ids, start = (rows.column(i).to_numpy() for i in range(3))
                (block,) = blocks(rows.column(3), 1 << 62)
                count = np.diff(block.bounds) - LENGTH + 1
                row = np.repeat(np.arange(len(rows)), count)
                step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begin = block.bounds[row] + step
                windows = block.hashes(begin, begin + LENGTH)
                if digit[0] != last:
                    seen, seen_by = seen[:0], seen_by[:0]
                # Rows come by digit and doc_id, so the first of equal windows has the smallest doc_id.
                values, first, which = np.unique(
                    np.concatenate([seen, windows]), return_index=True, return_inverse=True)
                owners = np.concatenate([seen_by, ids[row]])
                gone = owners[first][which[len(seen):]] < ids[row]
                last = digit[-1]
                carried = np.concatenate([np.full(len(seen), digit[0] == last), digit[row] == last])[first]
                seen, seen_by = values[carried], owners[first][carried]

                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone])) | (gone & (step == 0)))
                opens = edge[gone[edge]]
                closes = np.flatnonzero(gone & np.append(~gone[1:] | (step[1:] == 0), True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[opens]]), pa.array(start[row[opens]] + step[opens]),
                     pa.array(start[row[closes]] + step[closes] + LENGTH)], ["doc_id", "start", "end"])

    return (groups.repartition("digit").sortWithinPartitions("digit", "doc_id")
            .mapInArrow(second_digit, "doc_id long, start long, end long"))


def whole_copies(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, start, end) that equal one with a smaller doc_id."""
    texts = docs.select("doc_id", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("end"))
    first = texts.groupBy("digest", "end").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (texts.where(F.col("end") >= LENGTH).join(first, ["digest", "end"]).where("doc_id > first")
            .select("doc_id", F.lit(0).cast("long").alias("start"), "end"))


def removed_ranges(docs: DataFrame) -> DataFrame:
    """Per document the byte ranges to remove: (owner, ranges)."""
    copies = stored(whole_copies(docs), "copies")
    fresh = docs.join(broadcast_if_bounded(copies.select("doc_id"), MAX_BROADCAST), "doc_id", "left_anti")
    ranges = repeated_ranges(suffix_groups(docs, fresh)).union(copies)
    return ranges.groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def kept_parts(text: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """The byte ranges outside all the given ones, in order."""
    order, at = np.argsort(starts, kind="stable"), 0
    for start, end in zip(starts[order].tolist(), ends[order].tolist()):
        if start > at:
            yield at, start
        at = max(at, end)
    if at < len(text):
        yield at, len(text)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document its size, what is removed, and the digest of the rest."""
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def report(batches):
        for batch in batches:
            runs, rows = batch.column(2), []
            offsets = runs.offsets.to_numpy()
            starts, ends = (f.to_numpy(zero_copy_only=False) for f in runs.flatten().flatten())
            for i, text in enumerate(batch.column(1)):
                text, own = text.as_buffer().to_pybytes(), slice(offsets[i] - offsets[0], offsets[i + 1] - offsets[0])
                kept = list(kept_parts(text, starts[own], ends[own]))
                left = b"".join(text[a:b] for a, b in kept)
                spans = 1 + len(kept) - (kept[0][0] == 0) - (kept[-1][1] == len(text)) if kept else int(len(text) > 0)
                rows.append((len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest()))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.string()
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    none = F.expr("CAST(array() AS array<struct<start:long,end:long>>)")
    return (docs.join(removed_ranges(docs).hint("merge"), F.col("doc_id") == F.col("owner"), "left")
            .select("doc_id", "text", F.coalesce("ranges", none).alias("ranges"))
            .mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte strings of earlier documents from the folder's documents."""
    return remove_repeats(read(spark, data_dir, "documents"))
