"""Benchmark decontamination: find documents that hold benchmark items.

The items form a BM25 inverted index.  Every passage of every document is a
query that asks for all items above a threshold.  A posting's impact is its
BM25 weight as a share of the item's full score, so the threshold is the part of
an item that a passage must cover.  Passages whose upper bound stays below it
are skipped in bulk; the rest run a block-max WAND search.  A hit counts as a
leak when the document holds most of the item's question and of its answer,
word by word.

Items come with an ``answer`` column, or else their last quarter is taken as the
answer.  Items of fewer than five words identify nothing and are left out, as are
null ones.  Null and empty documents hold no items.  A large benchmark is searched
in shards of bounded size, one after the other.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.store import read, shared_with_tasks
from quantpanel.llm.text import Block, blocks, chain
from quantpanel.session import ship_package

SHARD_ITEMS = 20_000
HALF = 64              # words; a passage is two halves, and the next one starts a half later
K1, B = 1.2, 0.75
COVERED = 0.5          # share of an item's score that a passage must reach
OVERLAP = 0.7          # share of the question's and of the answer's word triples
POSTING_BLOCK = 32
LONG_LIST = 16         # longer posting lists only enter the bulk bound as a sum
LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word, with A-Z in lower case."""
    start, end, owner = block.words()
    return block.lowered().hashes(start, end), owner


class ItemIndex:
    """Inverted index of item segments of at most ``HALF`` words."""

    def __init__(self, item_ids: list[int], questions: list[str], answers: list[str]):
        self.items, self.question, self.answer, segments = [], [], [], []
        for item, question, answer in zip(item_ids, questions, answers):
            words = [word_hashes(b)[0] for b in blocks(pa.array([question, answer]), 1 << 62)]
            split = len(question.split())
            words = words[0]
            if len(words) < 5:
                continue
            self.question.append(np.unique(chain(words[: split + 2], 3)))
            self.answer.append(np.unique(chain(words[max(0, split - 2):], 3)))
            parts = np.array_split(words, -(-len(words) // HALF))
            segments.extend((len(self.items), part) for part in parts)
            self.items.append(item)
        self.items = np.array(self.items, dtype=np.int64)
        self.segment_item = np.array([i for i, _ in segments], dtype=np.int64)
        self._post([words for _, words in segments])

    def _post(self, segments: list[np.ndarray]) -> None:
        n = len(segments)
        lengths = np.array([len(s) for s in segments], dtype=np.int64)
        segment = np.repeat(np.arange(n), lengths)
        words = np.concatenate([*segments, np.zeros(0, dtype=np.uint64)])
        self.terms, term = np.unique(words, return_inverse=True)
        pair, tf = np.unique(term * max(1, n) + segment, return_counts=True)
        term, self.posting = pair // max(1, n), pair % max(1, n)
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean())) if n else lengths
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[self.posting])
        self.impact = weight / np.bincount(self.posting, weights=weight, minlength=n)[self.posting]
        self.first = np.concatenate([[0], np.cumsum(df)])
        self.long = df > LONG_LIST
        self.highest = np.maximum.reduceat(self.impact, self.first[:-1]) if len(term) else self.impact
        self.long_share = np.bincount(self.posting, weights=self.impact * self.long[term], minlength=n)
        self.block_highest = [
            np.maximum.reduceat(self.impact[a:b], np.arange(0, b - a, POSTING_BLOCK))
            for a, b in zip(self.first[:-1], self.first[1:])]

    def promising(self, half: np.ndarray, term: np.ndarray, n_halves: int) -> np.ndarray:
        """Passages that may reach the threshold, from distinct (half, term) pairs.

        Terms with short lists add up per segment.  Terms with long lists add at
        most their highest impacts, and at most the segment's own share of them.
        """
        common = self.long[term]
        bound = np.bincount(half[common], weights=self.highest[term[common]], minlength=n_halves + 1)
        bound = bound[:-1] + bound[1:]
        half, term = half[~common], term[~common]
        sizes = self.first[term + 1] - self.first[term]
        ends = np.cumsum(sizes)
        entry = np.arange(sizes.sum()) + np.repeat(self.first[term] - ends + sizes, sizes)
        n = len(self.segment_item)
        keys = np.repeat(half, sizes) * n + self.posting[entry]
        keys, impact = np.concatenate([keys, keys - n]), np.tile(self.impact[entry], 2)
        keys, impact = keys[keys >= 0], impact[keys >= 0]
        pairs, which = np.unique(keys, return_inverse=True)
        score = np.bincount(which, weights=impact, minlength=len(pairs))
        reach = score + np.minimum(bound[pairs // n], self.long_share[pairs % n])
        by_common = np.flatnonzero(np.minimum(bound, self.long_share.max(initial=0)) >= COVERED)
        return np.union1d(pairs[reach >= COVERED] // n, by_common)

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All segments that the terms cover to the threshold, by block-max WAND."""
        found, ends = [], self.first[terms + 1].tolist()
        lists = [[int(self.posting[a]), int(a), k] for k, a in enumerate(self.first[terms])]
        highest = self.highest[terms]
        while lists:
            lists.sort()
            total, pivot = 0.0, -1
            for i, (_, _, k) in enumerate(lists):
                total += highest[k]
                if total >= COVERED:
                    pivot = i
                    break
            if pivot < 0:
                break
            target = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == target:
                pivot += 1
            inside = 0.0
            for _, at, k in lists[: pivot + 1]:
                first = self.first[terms[k]]
                at = first + np.searchsorted(self.posting[first: ends[k]], target)
                if at < ends[k]:
                    inside += self.block_highest[terms[k]][(at - first) // POSTING_BLOCK]
            if inside >= COVERED and lists[0][0] == target:
                score = sum(self.impact[at] for _, at, _ in lists[: pivot + 1])
                if score >= COVERED:
                    found.append((target, float(score)))
            upto = target + 1 if inside < COVERED or lists[0][0] == target else target
            moved = []
            for document, at, k in lists:
                if document < upto:
                    at += int(np.searchsorted(self.posting[at: ends[k]], upto))
                    if at == ends[k]:
                        continue
                    document = int(self.posting[at])
                moved.append([document, at, k])
            lists = moved
        return found

    def leaks(self, block: Block) -> list[tuple[int, int, float, float, float]]:
        """(text, item id, score, question overlap, answer overlap) of each leak."""
        words, owner = word_hashes(block)
        if not len(words) or not len(self.terms):
            return []
        first_word = np.searchsorted(owner, np.arange(len(block) + 1))
        # Every text has its own halves and an empty one after them, so that no
        # passage spans two texts.
        halves = np.diff(first_word) // HALF + 2
        first_half = np.cumsum(halves) - halves
        half = first_half[owner] + (np.arange(len(words)) - first_word[owner]) // HALF
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[term] == words
        pairs = np.unique(half[known] * len(self.terms) + term[known])
        half, term = pairs // len(self.terms), pairs % len(self.terms)
        best: dict[tuple[int, int], float] = {}
        for passage in self.promising(half, term, int(halves.sum())):
            a, b = np.searchsorted(half, [passage, passage + 2])
            text = int(np.searchsorted(first_half, passage, side="right")) - 1
            for segment, score in self.search(np.unique(term[a:b])):
                key = text, int(self.segment_item[segment])
                best[key] = max(score, best.get(key, 0.0))
        rows, triples = [], {}
        for (text, item), score in sorted(best.items()):
            if text not in triples:
                triples[text] = chain(words[first_word[text]: first_word[text + 1]], 3)
            question, answer = (float(np.isin(part, triples[text]).mean()) if len(part) else 1.0
                                for part in (self.question[item], self.answer[item]))
            if min(question, answer) >= OVERLAP:
                rows.append((text, int(self.items[item]), score, question, answer))
        return rows


def item_shards(items: DataFrame, shard_items: int = SHARD_ITEMS) -> list[ItemIndex]:
    """Indexes over all items, each over a bounded number of them."""
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL")
    shards = max(1, -(-items.count() // shard_items))
    answer = F.col("answer").cast("string") if "answer" in items.columns else F.lit(None).cast("string")
    items = items.select("item_id", "text", answer.alias("answer"), F.pmod(F.xxhash64("item_id"), F.lit(shards)).alias("shard"))
    indexes = []
    for shard in range(shards):
        rows = items.where(F.col("shard") == shard).orderBy("item_id", "text").collect()
        questions, answers = [], []
        for row in rows:
            words = row.text.split()
            split = len(words) if row.answer is not None else -(-3 * len(words) // 4)
            questions.append(" ".join(words[:split]))
            answers.append(" " + (row.answer if row.answer is not None else " ".join(words[split:])))
        indexes.append(ItemIndex([r.item_id for r in rows], questions, answers))
    return indexes


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    spark = docs.sparkSession
    ship_package(spark)

    def search(index):
        shared = shared_with_tasks(spark, index)

        def leaks(batches):
            index = shared()
            for batch in batches:
                for block in blocks(batch.column(0)):
                    found = index.leaks(block)
                    texts, *columns = zip(*found) if found else [()] * 5
                    ids = batch.column(1).take(pa.array([block.first + t for t in texts], pa.int64()))
                    kinds = pa.int64(), pa.float64(), pa.float64(), pa.float64()
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array(c, k) for c, k in zip(columns, kinds))],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select("text", "doc_id").mapInArrow(leaks, LEAKS)

    return reduce(DataFrame.union, map(search, item_shards(items)))


def drop_leaking_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")
    for index in item_shards(items):
        shared = shared_with_tasks(docs.sparkSession, index)

        def clean(batches, shared=shared):
            index = shared()
            for batch in batches:
                kept = np.ones(len(batch), dtype=bool)
                for block in blocks(batch.column(at)):
                    kept[[block.first + leak[0] for leak in index.leaks(block)]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaks of the folder's benchmark into its documents."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
