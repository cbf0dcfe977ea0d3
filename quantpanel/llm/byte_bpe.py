"""Byte-level BPE encoding and decoding with a rank file, in two tiers.

A text is split into pre-tokens by a pattern.  A pre-token that is itself in the
vocabulary is found by a minimal perfect hash: a table with exactly one slot for
each token, so one look-up and one comparison decide it.  Any other pre-token is
merged from its bytes: the bytes are linked to their neighbours, and a heap gives
the pair of lowest rank, the leftmost first, until no pair is in the vocabulary.

Null and empty texts have no ids.  Special tokens do not exist here; their names are
ordinary text.  Rows are encoded one by one, so repeated rows have equal ids, and an
empty table gives an empty one.  Other columns are passed over, whatever their names.

The vocabulary travels to the tasks as arrays, whose size does not depend on the texts.
"""

from __future__ import annotations

import base64
import os
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.store import read
from quantpanel.llm.text import Block, blocks, mix
from quantpanel.llm.token_ids import TEXT_BYTES, PieceEncoder, kept_in_worker
from quantpanel.session import ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Contractions, words, numbers and signs with one leading space, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS_PER_BUCKET = 3
DECODED = 1 << 20     # ids decoded at once
MAX_PIECES = 150_000  # in each of two generations that a Python worker remembers
STEP = np.uint64(0x9E3779B97F4A7C15)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens with their ids, from lines of a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def hashes_of(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    (block,) = blocks(strings, 1 << 62)
    return block.hashes(block.bounds[:-1], block.bounds[1:])


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Displacements that give each of the distinct 64-bit ``keys`` a slot of its own.

    Keys fall into buckets of about three.  From the largest on, each bucket gets
    the first displacement that sends its keys to free slots.  Buckets of one key
    simply take the slots left over, written as negative numbers.
    """
    n, n_buckets = len(keys), len(keys) // KEYS_PER_BUCKET + 1
    if len(np.unique(keys)) < n:
        raise ValueError("two tokens have the same hash")
    bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    size = np.bincount(bucket, minlength=n_buckets)
    first = np.cumsum(size) - size
    free, displacement = np.ones(n, dtype=bool), np.zeros(n_buckets, dtype=np.int64)
    for b in np.argsort(-size, kind="stable")[: int((size > 1).sum())]:
        own, start, tries = keys[order[first[b]: first[b] + size[b]]], 1, 32
        while True:
            shift = np.arange(start, start + tries)
            slots = np.sort(displaced(own, shift[:, None], n), axis=1)
            fits = free[slots].all(axis=1) & (slots[:, 1:] > slots[:, :-1]).all(axis=1)
            if fits.any():
                best = int(fits.argmax())
                displacement[b], free[slots[best]] = shift[best], False
                break
            start, tries = start + tries, min(2 * tries, 1 << 14)
    displacement[size == 1] = -1 - np.flatnonzero(free)
    return displacement


def displaced(keys: np.ndarray, shift: np.ndarray, n: int) -> np.ndarray:
    return (mix(keys + shift.astype(np.uint64) * STEP) % np.uint64(n)).astype(np.int64)


def slots_of(keys: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key; a key outside the table gets one at random."""
    shift = displacement[(keys % np.uint64(len(displacement))).astype(np.int64)]
    return np.where(shift < 0, -1 - shift, displaced(keys, np.maximum(shift, 0), n))


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token by merging its bytes, the pair of lowest rank first."""
    n, rank_of = len(piece), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(ranks[pair], at, at + 2) for at in range(n - 1) if (pair := piece[at: at + 2]) in ranks]
    heapify(heap)
    while heap:
        _, at, end = heappop(heap)
        middle = after[at]
        if middle < 0 or middle >= n or after[middle] != end:
            continue  # one of the two has been merged with another neighbour
        after[at], before[end], after[middle] = end, at, -1
        left = before[at]
        if left >= 0 and (rank := rank_of(piece[left:end])) is not None:
            heappush(heap, (rank, left, end))
        if end < n and (rank := rank_of(piece[at: after[end]])) is not None:
            heappush(heap, (rank, at, after[end]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at: after[at]]])
        at = after[at]
    return ids


class RankEncoder(PieceEncoder):
    """Encodes and decodes with the vocabulary as ``shared_vocabulary`` lays it out."""

    def __init__(self, tokens: list[bytes], ids: np.ndarray, displacement: np.ndarray, pattern: str):
        import regex

        super().__init__(MAX_PIECES)
        self.split = regex.compile(pattern).findall
        self.ranks = ranks = dict(zip(tokens, ids.tolist()))
        self.tokens, self.ids, self.displacement = pa.array(tokens, pa.binary()), ids, displacement
        self.by_id = pa.array(list(map({i: t for t, i in ranks.items()}.get, range(int(ids.max(initial=-1)) + 1))), pa.binary())

    def merge(self, part: bytes) -> bytes:
        """The ids of a pre-token outside the vocabulary, which is also a piece of its own."""
        self.known[part] = ids = array("I", merged(part, self.ranks)).tobytes()
        return ids

    def learn(self, pieces: list[bytes]) -> None:
        split = [self.split(piece.decode()) for piece in pieces]
        parts = pa.array([part.encode() for found in split for part in found], pa.binary())
        if not len(parts):
            self.known.update((piece, b"") for piece in pieces)
            return
        slot = slots_of(hashes_of(parts), self.displacement, len(self.tokens))
        whole = pc.equal(self.tokens.take(pa.array(slot)), parts).to_pylist()
        raw = self.ids[slot].astype("<u4").tobytes()
        codes = [raw[4 * i: 4 * i + 4] if hit else self.known.get(part) or self.older.get(part) or self.merge(part)
                 for i, (hit, part) in enumerate(zip(whole, parts.to_pylist()))]
        end = 0
        for piece, found in zip(pieces, split):
            start, end = end, end + len(found)
            self.known[piece] = codes[start] if end == start + 1 else b"".join(codes[start:end])

    def decode(self, lists: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; none for a null."""
        tokens = self.by_id.take(lists.flatten())
        _, offsets, data = tokens.buffers()
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        ends = np.frombuffer(offsets, np.int32)[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), data])


def shared_vocabulary(spark: SparkSession, path: str, pattern: str):
    """A function that gives a task its encoder for the rank file at ``path``."""
    ship_package(spark)
    ranks = read_ranks(path)
    strings, ids = pa.array(ranks, pa.binary()), np.fromiter(ranks.values(), dtype=np.int64)
    keys = hashes_of(strings)
    displacement = perfect_hash(keys)
    order = np.argsort(slots_of(keys, displacement, len(keys)))  # tokens in order of their slots
    shared = spark.sparkContext.broadcast((strings.take(pa.array(order)).to_pylist(), ids[order], displacement, pattern))
    return lambda: kept_in_worker(f"{path} {pattern}", lambda: RankEncoder(*shared.value))


def encode_documents(docs: DataFrame, path: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids) of every text; the rank file is read where this is called."""
    encoder = shared_vocabulary(docs.sparkSession, path, pattern)

    def encode(batches):
        for batch in batches:
            for block in blocks(batch.column(1), TEXT_BYTES):
                ids, n = encoder().encode(block)
                bounds = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids, data): the bytes that each row's ids stand for."""
    encoder = shared_vocabulary(encoded.sparkSession, path, pattern)

    def decode(batches):
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy()
            group = np.cumsum(sizes) // DECODED  # rows that are decoded together
            for start, end in pairwise([*np.flatnonzero(np.diff(group, prepend=-1)), len(batch)]):
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*rows.columns, encoder().decode(rows.column(1))], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, data binary")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document of the folder, decode its ids, and give digests of both."""
    path = ranks_path()
    decoded = decode_documents(encode_documents(read(spark, data_dir, "documents"), path), path)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
