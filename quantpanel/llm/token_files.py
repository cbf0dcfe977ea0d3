"""Token ids in word-aligned binary files.

Ids are packed into 64-bit words.  The top four bits of a word select how many
ids it holds and how wide each is; an id that no width fits is an escape, kept
whole in a list of its own.  Ids are cut into blocks of ``BLOCK_IDS``; every
block starts at a known word, so blocks decode independently and, within a
block, all words of one selector decode at once.

A file is a sequence of little-endian 64-bit words: the packed words, the
escaped ids, the first word and first escape of each block, the id and the
length of each document, and six closing words with the counts of these parts
and a mark.  Documents are stored in ascending doc_id order, within a file and
from file to file.  Null texts are empty and hold just the end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quantpanel.llm.files import new_file, open_file
from quantpanel.llm.store import read
from quantpanel.llm.text import blocks
from quantpanel.llm.token_ids import TEXT_BYTES, tokenizer_path, worker_encoder
from quantpanel.session import run_dir, ship_package

END_ID = 2
BLOCK_IDS = 1024
READ_BLOCKS = 512
MARK = 0x31_4B_4F_54_5F_42_38_53
# Ids per word and bits per id of each selector; selector 0 is an escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, escaped ids, and the number of words and of escapes per block."""
    ids = ids.astype(np.uint64)
    n_blocks = -(-len(ids) // BLOCK_IDS)
    widths = np.full((n_blocks, BLOCK_IDS + int(COUNTS.max())), 255, dtype=np.uint8)
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    full = len(ids) // BLOCK_IDS
    widths[:full, :BLOCK_IDS] = bits[: full * BLOCK_IDS].reshape(full, BLOCK_IDS)
    widths[full:, : len(ids) - full * BLOCK_IDS] = bits[full * BLOCK_IDS:]

    # The selector that packs most ids from each position on, widest first.
    choice = np.zeros((n_blocks, BLOCK_IDS), dtype=np.uint8)
    highest, span = widths, 1
    for selector in range(15, 0, -1):
        count = int(COUNTS[selector])
        while span * 2 <= count:
            highest = np.maximum(highest[:, :-span], highest[:, span:])
            span *= 2
        over = np.maximum(highest[:, :BLOCK_IDS], highest[:, count - span: count - span + BLOCK_IDS])
        choice[over <= WIDTHS[selector]] = selector

    # Walk all blocks side by side, one word at a time.
    lengths = np.minimum(BLOCK_IDS, len(ids) - BLOCK_IDS * np.arange(n_blocks))
    choice, chosen = choice.reshape(-1), np.full(n_blocks * BLOCK_IDS, 255, dtype=np.uint8)
    at = np.arange(n_blocks) * BLOCK_IDS
    ends = at + lengths
    while len(at):
        chosen[at] = selector = choice[at]
        at = at + COUNTS[selector]
        at, ends = at[at < ends], ends[at < ends]
    start = np.flatnonzero(chosen != 255)
    block, selector = start // BLOCK_IDS, chosen[start]

    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector[selector > 1]):
        rows, places = np.flatnonzero(selector == s), np.arange(COUNTS[s])
        parts = ids[start[rows, None] + places] << (places * WIDTHS[s]).astype(np.uint64)
        words[rows] |= np.bitwise_or.reduce(parts, axis=1)
    escaped = selector == 0
    return (words, ids[start[escaped]], np.bincount(block, minlength=n_blocks),
            np.bincount(block[escaped], minlength=n_blocks))


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of consecutive packed words and of their escaped ids."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    start = ends - COUNTS[selector]
    ids = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint64)
    for s in np.unique(selector[selector > 1]):
        rows, places = np.flatnonzero(selector == s), np.arange(COUNTS[s])
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        ids[start[rows, None] + places] = words[rows, None] >> (places * WIDTHS[s]).astype(np.uint64) & mask
    ids[start[selector == 0]] = escapes
    return ids


class TokenFileWriter:
    """Writes ids in blocks as they come; the index is written on closing."""

    def __init__(self, folder: str):
        self.path, self.stream = new_file(folder, ".tokens")
        self.rest = np.zeros(0, dtype=np.uint64)
        self.escapes, self.blocks, self.docs, self.lengths = [], [], [], []

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(doc_ids.astype(np.int64))
        self.lengths.append(lengths.astype(np.int64))
        ids = np.concatenate([self.rest, ids.astype(np.uint64)])
        full = len(ids) - len(ids) % BLOCK_IDS
        self._write(ids[:full])
        self.rest = ids[full:]

    def _write(self, ids: np.ndarray) -> None:
        words, escapes, per_block, escapes_per_block = pack(ids)
        self.stream.write(words.astype("<u8").tobytes())
        self.escapes.append(escapes)
        self.blocks.append(np.stack([per_block, escapes_per_block]).reshape(2, -1))

    def close(self) -> dict:
        """Finish the file; returns its path, first doc_id and number of ids."""
        self._write(self.rest)
        escapes, docs, lengths = map(np.concatenate, (self.escapes, self.docs, self.lengths))
        sizes = np.concatenate(self.blocks, axis=1)
        starts = np.cumsum(sizes, axis=1) - sizes
        closing = np.array([sizes[0].sum(), len(escapes), sizes.shape[1], len(docs), lengths.sum(), MARK])
        for part in (escapes, starts, docs, lengths, closing):
            self.stream.write(np.ascontiguousarray(part).astype("<u8" if part is escapes else "<i8").tobytes())
        self.stream.close()
        return {"path": self.path, "first_doc": int(docs[0]), "n_ids": int(lengths.sum())}


class TokenFile:
    """Reads a token file a few hundred blocks at a time."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size() // 8
        n_words, n_escapes, n_blocks, n_docs, self.n_ids, mark = self._words(size - 6, 6).view("<i8").tolist()
        if mark != MARK:
            raise ValueError(f"{path} is not a complete token file")
        self.escapes = self._words(n_words, n_escapes)
        index = self._words(n_words + n_escapes, 2 * n_blocks).view("<i8").reshape(2, n_blocks)
        self.starts = np.column_stack([index, [n_words, n_escapes]])
        self.docs, self.lengths = self._words(size - 6 - 2 * n_docs, 2 * n_docs).view("<i8").reshape(2, n_docs)

    def _words(self, first: int, count: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * int(count), 8 * int(first)), dtype="<u8")

    def ids(self, first: int = 0) -> Iterator[np.ndarray]:
        """The ids in order, from block ``first`` on."""
        last = self.starts.shape[1] - 1
        for block in range(first, last, READ_BLOCKS):
            (word, escape), (word_end, escape_end) = self.starts[:, [block, min(last, block + READ_BLOCKS)]].T
            yield unpack(self._words(word, word_end - word), self.escapes[escape:escape_end])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      special_as_text: bool = False) -> list[dict]:
    """Encode all texts into files in ``folder``; returns one entry per file in
    doc_id order, with the number of ids before it.

    With ``special_as_text``, the name of a special token inside a text is ordinary text.
    """
    ship_package(docs.sparkSession)

    def write(batches):
        encoder, writer = worker_encoder(tokenizer, special_as_text), None
        for batch in batches:
            for block in blocks(batch.column(1), TEXT_BYTES):
                writer = writer or TokenFileWriter(folder)
                ids, lengths = encoder.encode(block, end_id)
                writer.add(batch.column(0).slice(block.first, len(block)).to_numpy(), lengths, ids)
        if writer:
            yield pa.RecordBatch.from_pylist([writer.close()])

    files = (docs.where("doc_id IS NOT NULL").select("doc_id", "text").repartitionByRange("doc_id")
             .sortWithinPartitions("doc_id").mapInArrow(write, "path string, first_doc long, n_ids long").collect())
    entries, start = [], 0
    for file in sorted(files, key=lambda f: f.first_doc):
        entries.append({"path": file.path, "start": start})
        start += file.n_ids
    return entries


def read_token_files(spark: SparkSession, files: list[dict]) -> DataFrame:
    """Per stored document its place among all ids, its length and checksum."""
    def scan(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path)
                ends = np.cumsum(file.lengths)
                checks, doc, at, check = np.zeros(len(ends), dtype=np.int64), 0, 0, 0
                for ids in file.ids():
                    data, base = ids.astype("<u4").tobytes(), at
                    while doc < len(ends) and at < base + len(ids):
                        upto = min(int(ends[doc]), base + len(ids))
                        check = zlib.crc32(memoryview(data)[4 * (at - base): 4 * (upto - base)], check)
                        at = upto
                        if upto == ends[doc]:
                            checks[doc], check, doc = check, 0, doc + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.docs), pa.array(start + ends - file.lengths), pa.array(file.lengths), pa.array(checks)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    ship_package(spark)
    listed = spark.createDataFrame([(f["path"], f["start"]) for f in files], "path string, start long")
    return listed.repartition(max(1, len(files))).mapInArrow(
        scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the folder's documents as token files and read them back."""
    docs = read(spark, data_dir, "documents")
    return read_token_files(spark, write_token_files(docs, run_dir(spark, "token-files"), tokenizer_path()))
