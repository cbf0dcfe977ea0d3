"""LM scoring with a class-based bigram model (Brown clustering).

Words are assigned to classes by the exchange algorithm: each one moves to the
class that raises the likelihood of the class bigrams most.  A text's probability
is the product of class transitions and of the words' emission from their classes,
both smoothed.

Every word seen ``LEAST`` times is clustered by its own contexts.  Only rarer words
move together with all others of the same ending, which also gives every unseen word
a class.  The contexts are counted over the whole training text before each exchange,
in tasks that only send sums by class.  The most frequent words and the endings, a
bounded number, then move one after the other.  All other words move in tasks, each by
a block of words: none of them is frequent enough to change the classes much by itself.

Word counts are exact for every word.  Those of clustered words are broadcast, at 20
bytes a word, and those of rarer words are joined.

Words are compared by 64-bit hashes, with A-Z in lower case.  Every text ends in an
end token, so null, empty and blank texts have one token.  Repeated rows are scored
each for itself.  Without training texts all words are equally unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.store import read, shared_with_tasks, stored
from quantpanel.llm.text import Block, blocks
from quantpanel.session import ship_package

CLASSES = 48
ROUNDS = 5
LEAST = 3             # times that a word is seen to be clustered by its own contexts
FRONT_SHARE = 1e-4    # words of at least this share of all tokens move one after the other
ENDINGS = 1024
END = np.uint64(1)    # stands for the end of a text, in a class of its own
ADD = 0.5
PART = 256            # units whose context sums travel in one row
FLUSH = 2_000_000     # distinct words that a counting task holds
HELD = 8_000_000      # contexts that a counting task holds


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and text of every word and of the end token of each text."""
    start, end, owner = block.words()
    low = block.lowered()
    words = low.hashes(start, end)
    ending = (low.hashes(np.maximum(start, end - 3), end) % np.uint64(ENDINGS)).astype(np.int64)
    last = np.searchsorted(owner, np.arange(len(block)), side="right")
    return np.insert(words, last, END), np.insert(ending, last, 0), np.insert(owner, last, np.arange(len(block)))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts."""
    def count(batches):
        held = [np.zeros((3, 0), dtype=np.int64)]

        def merged():
            rows = np.concatenate(held, axis=1)
            words, first, which = np.unique(rows[0], return_index=True, return_inverse=True)
            sums = np.bincount(which, weights=rows[2], minlength=len(words)).astype(np.int64)
            return np.stack([words, rows[1][first], sums])

        for batch in batches:
            for block in blocks(batch.column(0)):
                word, ending, _ = tokens(block)
                values, first, n = np.unique(word, return_index=True, return_counts=True)
                held.append(np.stack([values.view(np.int64), ending[first], n]))
            held = [merged()]
            if held[0].shape[1] > FLUSH:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], ["word", "ending", "n"])
                held = [np.zeros((3, 0), dtype=np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged()], ["word", "ending", "n"])

    return (texts.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Counts of the corpus, of its known words, and of the clustered units.

    Unit 0 is the end token, then come the most frequent words and the endings.
    These are the ``front``; behind it each known word has a unit in order of its
    hash, which stays empty for words of the front.
    """

    n_tokens: int
    n_words: int
    front: int
    known: np.ndarray        # sorted hashes of the words seen often enough
    known_count: np.ndarray
    known_unit: np.ndarray
    unit_count: np.ndarray
    unit_words: np.ndarray   # distinct words in each unit

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        known = counts.where(F.col("n") >= min(LEAST, n_tokens * FRONT_SHARE)).select("word", "n").toArrow()
        word, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy()
        order = np.argsort(word)
        word, n = word[order], n[order]
        end = int(n[word == END].sum())
        single = np.flatnonzero((n >= n_tokens * FRONT_SHARE) & (word != END))
        single = single[np.argsort(-n[single], kind="stable")]
        front = 1 + len(single) + ENDINGS
        unit = np.arange(front, front + len(word), dtype=np.int32)
        unit[single], unit[word == END] = np.arange(1, len(single) + 1), 0
        rest = counts.where(F.col("n") < min(LEAST, n_tokens * FRONT_SHARE))
        endings = rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
        by_ending = np.zeros((2, ENDINGS), dtype=np.int64)
        by_ending[:, endings["ending"].to_numpy()] = endings["n"].to_numpy(), endings["words"].to_numpy()
        own = unit >= front
        return cls(n_tokens, n_words, front, word, n, unit,
                   np.concatenate([[end], n[single], by_ending[0], n * own]),
                   np.concatenate([[min(end, 1)], np.ones(len(single), dtype=np.int64), by_ending[1], own]))

    def look_up(self, word: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit of each token, and its count or -1 where the word is rare."""
        unit, count = self.front - ENDINGS + ending, np.full(len(word), -1)
        unit[word == END] = 0
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, word), len(self.known) - 1)
            found = self.known[at] == word
            count[found] = self.known_count[at[found]]
            unit[found] = self.known_unit[at[found]]
        return unit, count


def encoded_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as its units, its rare words, and the sums of its known words."""
    shared = shared_with_tasks(docs.sparkSession, vocabulary)

    def encode(batches):
        row, vocabulary = TaskContext.get().partitionId() << 36, shared()
        for batch in batches:
            for block in blocks(batch.column(0)):
                word, ending, owner = tokens(block)
                unit, count = vocabulary.look_up(word, ending)
                n, rare = len(block), count < 0
                bounds = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
                units = pa.Array.from_buffers(pa.binary(), n, [
                    None, pa.py_buffer(4 * bounds), pa.py_buffer(unit.astype("<u4"))])
                rare_bounds = np.searchsorted(owner[rare], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(n)), *(c.slice(block.first, n) for c in batch.columns[1:]),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array(np.bincount(owner, weights=count > 0, minlength=n).astype(np.int64)),
                    pa.array(np.bincount(owner, weights=np.log10(np.where(rare, 1, count + ADD)), minlength=n)),
                    units, pa.ListArray.from_arrays(pa.array(rare_bounds), pa.array(word[rare].view(np.int64)))],
                    ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "units", "rare"])
                row += n

    return docs.select("text", "doc_id", "held_out").mapInArrow(
        encode, "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, "
                "units binary, rare array<long>")


def unit_stream(column: pa.Array) -> np.ndarray:
    """The units of all texts in a row, led by an end."""
    return np.concatenate([np.zeros(1, dtype=np.int64), *(b.data.view("<u4") for b in blocks(column, 1 << 62))])


def context_sums(encoded: DataFrame, classes: np.ndarray, front: int, n_classes: int) -> np.ndarray:
    """How often each unit of the front follows, and is followed by, each class.

    An array (unit, 2, class) over all training texts.  The units behind the front
    are summed by their class, in ``n_classes`` further rows.
    """
    spark, n_units = encoded.sparkSession, front + n_classes
    shared = spark.sparkContext.broadcast(classes)
    n_parts, shape = -(-n_units // PART), (PART, 2, n_classes)

    def total(batches):
        sums = np.zeros((2, n_parts * PART * n_classes), dtype=np.int64)
        for batch in batches:
            stream = unit_stream(batch.column(0))
            group = shared.value[stream].astype(np.int64)
            stream = np.where(stream < front, stream, front + group)
            sums[0] += np.bincount(stream[1:] * n_classes + group[:-1], minlength=sums.shape[1])
            sums[1] += np.bincount(stream[:-1] * n_classes + group[1:], minlength=sums.shape[1])
        parts = sums.reshape(2, n_parts, PART, n_classes).transpose(1, 2, 0, 3)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(n_parts), pa.int64()), pa.array([np.ascontiguousarray(p).tobytes() for p in parts])],
            ["part", "sums"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(data, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "sums"])

    schema = "part long, sums binary"
    rows = (encoded.where("NOT held_out").select("units").mapInArrow(total, schema)
            .repartition("part").mapInArrow(add, schema).collect())
    out = np.zeros((n_parts, *shape), dtype=np.int64)
    for row in rows:
        out[row.part] = np.frombuffer(row.sums, dtype=np.int64).reshape(shape)
    return out.reshape(-1, 2, n_classes)[:n_units]


def gain(now: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Growth of n log n where ``more`` is added to the count ``now``."""
    return (now + more) * np.log(np.maximum(now + more, 1)) - now * np.log(np.maximum(now, 1))


def class_pairs(sums: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class is followed by each other."""
    pairs = np.zeros((n_classes, n_classes))
    np.add.at(pairs.T, np.concatenate([classes, np.arange(n_classes)]), sums[:, 0])
    return pairs


def exchange(sums: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Move every unit of the front but the end to its best class, the most frequent first."""
    classes = classes.copy()
    pairs = class_pairs(sums, classes, n_classes)
    for unit in 1 + np.argsort(-sums[1:len(classes), 0].sum(axis=1), kind="stable"):
        before, after = sums[unit].astype(np.float64)
        total = before.sum()
        if total == 0:
            continue
        own = classes[unit]
        pairs[:, own] -= before
        pairs[own] -= after
        np.maximum(pairs, 0, out=pairs)
        score = (gain(pairs, before[:, None]).sum(axis=0) + gain(pairs, after).sum(axis=1)
                 - gain(pairs.sum(axis=0), total) - gain(pairs.sum(axis=1), total))
        score[0] = -np.inf
        best = int(score.argmax())
        pairs[:, best] += before
        pairs[best] += after
        classes[unit] = best
    return classes


def best_classes(sums: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The best class of each word, all others staying where they are.

    ``sums`` has the classes before each word and then those after it.
    """
    n_classes = len(pairs)
    word, context = np.nonzero(sums)
    if not len(word):
        return own
    n = sums[word, context]
    now = np.concatenate([pairs, pairs.T])[context]
    now[np.arange(len(word)), own[word]] -= n
    moved, first = np.unique(word, return_index=True)
    score = np.add.reduceat(gain(np.maximum(now, 0), n[:, None]), first)
    total = sums[moved, :n_classes].sum(axis=1)
    for size in (pairs.sum(axis=0), pairs.sum(axis=1)):
        left = np.tile(size, (len(moved), 1))
        left[np.arange(len(moved)), own[moved]] -= total
        score -= gain(np.maximum(left, 0), total[:, None])
    score[:, 0] = -np.inf
    best = own.copy()
    best[moved] = score.argmax(axis=1)
    return best


def exchange_words(encoded: DataFrame, classes: np.ndarray, front: int, pairs: np.ndarray) -> np.ndarray:
    """Move every word behind the front to its best class, in tasks by blocks of words."""
    spark, n_classes = encoded.sparkSession, len(pairs)
    width = 2 * n_classes
    block = (1 << 16) // width  # words whose contexts can be numbered in two bytes
    shared = spark.sparkContext.broadcast((classes, pairs))

    def summed(held):
        values, n = np.unique(np.concatenate(held), return_counts=True)
        parts, first = np.unique(values // (block * width), return_index=True)
        bounds = np.append(first, len(values)).astype(np.int32)
        binary = lambda data: pa.Array.from_buffers(pa.binary(), len(parts), [
            None, pa.py_buffer(data.itemsize * bounds), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int64()), binary((values % (block * width)).astype("<u2")), binary(n.astype("<u4"))],
            ["part", "contexts", "n"])

    def count(batches):
        held, size = [np.zeros(0, dtype=np.int64)], 0
        for batch in batches:
            stream = unit_stream(batch.column(0))
            group = shared.value[0][stream]
            at = np.flatnonzero(stream >= front)  # never first or last, where texts end
            word = (stream[at] - front) * width
            held += [word + group[at - 1], word + n_classes + group[at + 1]]
            size += 2 * len(at)
            if size > HELD:
                yield summed(held)
                held, size = held[:1], 0
        yield summed(held)

    def move(batches):
        classes, pairs = shared.value
        part, sums = None, np.zeros(block * width)

        def moved():
            own = classes[front + part * block:front + (part + 1) * block]
            best = best_classes(sums.reshape(block, width)[:len(own)], own, pairs)
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([best.tobytes()])], ["part", "classes"])

        for batch in batches:
            for key, contexts, n in zip(*(column.to_pylist() for column in batch.columns)):
                if key != part:
                    if part is not None:
                        yield moved()
                    part, sums = key, np.zeros(block * width)
                sums[np.frombuffer(contexts, "<u2")] += np.frombuffer(n, "<u4")
        if part is not None:
            yield moved()

    rows = (encoded.where("NOT held_out").select("units").mapInArrow(count, "part long, contexts binary, n binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(move, "part long, classes binary").collect())
    classes = classes.copy()
    for row in rows:
        best = np.frombuffer(row.classes, dtype=classes.dtype)
        classes[front + row.part * block:][:len(best)] = best
    return classes


@dataclass
class ClassModel:
    """Log10 transition probabilities, and each unit's class and emission divisor."""

    classes: np.ndarray
    transition: np.ndarray
    divisor: np.ndarray


def fit_classes(encoded: DataFrame, vocabulary: Vocabulary, n_classes: int = CLASSES, rounds: int = ROUNDS) -> ClassModel:
    """Cluster the units and estimate the model from the training texts."""
    front, n_units = vocabulary.front, len(vocabulary.unit_count)
    classes = np.concatenate([[0], 1 + np.arange(n_units - 1) % (n_classes - 1)]).astype(np.int16)
    between = lambda: class_pairs(context_sums(encoded, classes, 1, n_classes), classes[:1], n_classes)
    for _ in range(rounds):
        # The most frequent words start in different classes, by which the others are told apart.
        if n_units > front:
            classes = exchange_words(encoded, classes, front, between())
        classes[:front] = exchange(context_sums(encoded, classes, front, n_classes), classes[:front], n_classes)
    pairs = between()
    size = np.bincount(classes, weights=vocabulary.unit_count, minlength=n_classes)
    words = np.bincount(classes, weights=vocabulary.unit_words, minlength=n_classes)
    share = (size + ADD) / (size.sum() + ADD * n_classes)
    transition = (pairs + ADD * n_classes * share) / (pairs.sum(axis=1, keepdims=True) + ADD * n_classes)
    return ClassModel(classes, np.log10(transition), np.log10(size + ADD * (words + 1))[classes])


def score_documents(docs: DataFrame, n_classes: int = CLASSES, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every text, learnt from those not ``held_out``.

    ``base_score`` is that of a smoothed unigram model over the same counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = stored(word_counts(docs.where("NOT held_out")), "word-counts")
    vocabulary = Vocabulary.of(counts)
    encoded = stored(encoded_texts(docs, vocabulary), "encoded")
    shared = shared_with_tasks(spark, fit_classes(encoded, vocabulary, n_classes, rounds))

    def by_class(batches):
        model = shared()
        for batch in batches:
            stream = unit_stream(batch.column(batch.num_columns - 1))
            group = model.classes[stream]
            steps = model.transition[group[:-1], group[1:]] - model.divisor[stream[1:]]
            first = np.concatenate([[0], np.cumsum(batch.column(3).to_numpy())])[:-1]
            sums = np.add.reduceat(steps, first) if len(first) else steps
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums)], [*batch.schema.names[:-1], "steps"])

    stepped = encoded.select("row", "doc_id", "held_out", "n_tokens", "known", "logs", "units").mapInArrow(
        by_class, "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, steps double")
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy(F.col("row").alias("of")).agg(
                F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADD)).alias("rare_logs"), F.count("n").alias("rare_known")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    size = float(np.log10(vocabulary.n_tokens + ADD * (vocabulary.n_words + 1)))
    return stepped.join(rare, F.col("row") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(size)).alias("base_score"), (logs + F.col("steps")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the folder's documents, a fifth of them held out by their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_documents(read(spark, data_dir, "documents").withColumn("held_out", held_out))
