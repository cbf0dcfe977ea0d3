"""Packing: training sequences filled under several limits at once.

A sequence may hold so many tokens, so many segments and so many loss-bearing
tokens.  Sequences are filled one at a time.  Among the waiting examples that
still fit, the one whose needs have the largest dot product with the room left
goes next, so that no single limit runs out early.  When nothing fits whole, the
largest example is cut and its head closes the gap; its tail waits on.

Each task packs its own examples from a bounded pool and needs no shuffle.  Every
token lies in exactly one piece.  An example's loss-bearing tokens are its last
ones, as in a prompt with its answer.  Null texts are empty and hold just the end
id; repeated rows are packed each for itself; no rows give no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quantpanel.llm.store import read
from quantpanel.llm.text import blocks
from quantpanel.llm.token_ids import TEXT_BYTES, TokenEncoder, tokenizer_path, worker_encoder
from quantpanel.session import ship_package

POOL = 1024  # examples that wait in a task at a time
END_ID = 0
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@dataclass(frozen=True)
class Piece:
    """``length`` tokens of an example from ``start`` on, placed in a sequence."""

    example: object
    start: int
    length: int
    loss_tokens: int
    sequence: int
    offset: int


class Packer:
    """Places examples as they come; ``close`` places what still waits."""

    def __init__(self, limits: Limits = Limits(), pool: int = POOL):
        self.limits, self.pool = limits, pool
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.needs = np.zeros((2 * pool, 3))
        self.waiting: list[tuple[object, int]] = []
        self.sequence = 0

    def add(self, example: object, tokens: int, loss_tokens: int) -> Iterator[Piece]:
        """Queue an example of at least one token."""
        start, most = 0, min(self.limits.tokens, self.limits.loss_tokens)
        while tokens - start > most or tokens - start == self.limits.tokens:
            loss = max(0, start + most - max(start, tokens - loss_tokens))
            if most == self.limits.tokens:
                yield Piece(example, start, most, loss, self.sequence, 0)
                self.sequence += 1
            else:
                self._wait(example, start, most, loss)
            start += most
        if start < tokens:
            self._wait(example, start, tokens - start, min(loss_tokens, tokens - start))
        while len(self.waiting) >= self.pool:
            yield from self._fill()

    def close(self) -> Iterator[Piece]:
        while self.waiting:
            yield from self._fill()

    def _wait(self, example: object, start: int, tokens: int, loss: int) -> None:
        if len(self.waiting) == len(self.needs):
            self.needs = np.concatenate([self.needs, np.zeros_like(self.needs)])
        self.needs[len(self.waiting)] = tokens, 1, loss
        self.waiting.append((example, start))

    def _take(self, at: int) -> None:
        last = self.waiting.pop()
        if at < len(self.waiting):
            self.waiting[at] = last
            self.needs[at] = self.needs[len(self.waiting)]

    def _fill(self) -> Iterator[Piece]:
        """Fill one sequence from the pool."""
        left, offset = self.room.copy(), 0
        while self.waiting and left[0] >= 1 and left[1] >= 1:
            needs = self.needs[: len(self.waiting)]
            match = np.where((needs <= left).all(axis=1), needs @ (left / self.room ** 2), -1)
            at = int(match.argmax())
            whole = match[at] >= 0
            if not whole:
                at = int(needs[:, 0].argmax())
            tokens, _, loss = map(int, needs[at])
            example, start = self.waiting[at]
            length = tokens if whole else int(min(left[0], tokens - loss + left[2]))
            if length == 0:
                break
            held = loss if whole else max(0, length - (tokens - loss))
            yield Piece(example, start, length, held, self.sequence, offset)
            if whole:
                self._take(at)
            else:
                self.waiting[at] = example, start + length
                self.needs[at] = tokens - length, 1, loss - held
            left -= length, 1, held
            offset += length
        self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = END_ID,
                   special_as_text: bool = False, keep_encoder: bool = True) -> DataFrame:
    """Pack all texts, every token bearing loss; one row per piece.

    With ``special_as_text``, the name of a special token inside a text is ordinary text.
    Workers keep their encoder for later tasks; without ``keep_encoder`` each task makes
    its own and frees it, which leaves the memory to a job's other stages.
    """
    ship_package(docs.sparkSession)

    def rows(pieces: list[Piece], task: int) -> pa.RecordBatch:
        docs_, ids = [p.example[0] for p in pieces], [p.example[1] for p in pieces]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
            docs_, [p.start for p in pieces], [p.length for p in pieces],
            [zlib.crc32(i[p.start: p.start + p.length]) for i, p in zip(ids, pieces)],
            [len(i) for i in ids], [p.loss_tokens for p in pieces],
            [(task << 32) + p.sequence for p in pieces], [p.offset for p in pieces])],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "loss_tokens", "sequence_id", "offset"])

    def pack(batches):
        encoder = (worker_encoder if keep_encoder else TokenEncoder)(tokenizer, special_as_text)
        packer, task = Packer(limits), TaskContext.get().partitionId()
        for batch in batches:
            for block in blocks(batch.column(0), TEXT_BYTES):
                ids, lengths = encoder.encode(block, end_id)
                names = batch.column(1).slice(block.first, len(block)).to_pylist()
                placed = []
                for name, own in zip(names, np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1])):
                    placed.extend(packer.add((name, own.copy()), len(own), len(own)))
                yield rows(placed, task)
        yield rows(list(packer.close()), task)

    return docs.select("text", "doc_id").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the folder's documents into sequences of at most 1024 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_path())
