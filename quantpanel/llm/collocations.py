"""Phrase collocation mining over sorted streams of n-gram counts.

A task numbers the words it has read in code-point order, so that its n-grams are
plain numbers that sort like their text.  It sorts and counts them and sends each
sorted run, with its own word list, to the task that merges this share of the n-grams.
What is frequent in the end is kept as one table of counts.

Phrases are then scored by merge joins of that table with itself.  In prefix order,
where a phrase stands beside those that begin with it, a join gives the count of its
beginning; in suffix order, the count of its end.  The same two orders give the most
frequent extension of a phrase to the right and to the left.

Words are runs without blanks in lower case (A-Z only); phrases never cross
punctuation or a line end.  Every language is counted by itself; rows without one
count as ``und``.  Null and empty texts have no words, and repeated rows count each
time.  An empty table gives an empty one, and other columns are not looked at.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantpanel.llm.store import read, stored
from quantpanel.llm.text import Block, blocks, mix
from quantpanel.session import ship_package

MIN_COUNT = 10
COVERED = 50             # per cent of a phrase's occurrences in a longer one that make it redundant
TOP = 2000
SCALE = 1_000_000
RUN = 1 << 20            # words in a sorted run
BITS = 21                # per word number within a run
SLICE = 1 << 17          # n-grams dealt to shares at a time
SENT = 8                 # shares that leave a task at a time
PART_BYTES = 16_000_000  # of text whose n-grams one task merges
BREAKS = np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8)
NO_LANGUAGE = "und"


def words_in_a_row(block: Block) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a block, whether the next word continues the phrase, and each word's text."""
    block = block.lowered()
    stops = np.isin(block.data, BREAKS)
    start, end, owner = block.runs(~(stops | (block.data == 32) | (block.data == 9)))
    before = np.concatenate([[0], np.cumsum(stops)])
    linked = np.zeros(len(start), dtype=bool)
    linked[:-1] = (owner[1:] == owner[:-1]) & (before[start[1:]] == before[end[:-1]])
    return block.strings(start, end), linked, owner


def in_order(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct words in code-point order, and the number from 1 of each given word."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(1, len(order) + 1)
    return coded.dictionary.take(pa.array(order)), number[coded.indices.to_numpy()]


def sorted_run(words: pa.Array, linked: np.ndarray, starts: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Word list, n-grams and counts of the n-grams that begin at the first ``starts`` words."""
    vocabulary, one = in_order(words)
    two = np.append(one[1:], 0) * linked
    three = np.append(two[1:], 0) * linked
    one, two, three = (x[:starts].astype(np.uint64) for x in (one, two, three))
    pairs = (one << np.uint64(2 * BITS)) | (two << np.uint64(BITS))
    grams = np.concatenate([one << np.uint64(2 * BITS), pairs[two > 0], (pairs | three)[three > 0]])
    return vocabulary, *np.unique(grams, return_counts=True)


def word_numbers(grams: np.ndarray) -> np.ndarray:
    """Three rows with the word numbers of n-grams; 0 stands for no word."""
    mask = np.uint64((1 << BITS) - 1)
    return np.stack([(grams >> np.uint64(shift)) & mask for shift in (2 * BITS, BITS, 0)]).astype(np.int64)


def shares(vocabulary: pa.Array, grams: np.ndarray, counts: np.ndarray, parts: int):
    """Cut a sorted run into the shares (part, words, n-grams, counts) of the merging tasks."""
    (block,) = blocks(vocabulary, 1 << 62)
    hashes = np.concatenate([np.zeros(1, np.uint64), block.hashes(block.bounds[:-1], block.bounds[1:])])
    part = np.empty(len(grams), dtype=np.int32)
    for at in range(0, len(grams), SLICE):
        first, second, third = hashes[word_numbers(grams[at:at + SLICE])]
        part[at:at + SLICE] = mix(mix(mix(first) + second) + third) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[p]:bounds[p + 1]]
        numbers = word_numbers(grams[own])
        used = np.zeros(len(vocabulary) + 1, dtype=bool)
        used[numbers] = True
        used[0] = False
        one, two, three = (np.cumsum(used) * used)[numbers].astype(np.uint64)
        packed = (one << np.uint64(2 * BITS)) | (two << np.uint64(BITS)) | three
        words = b"\t".join(vocabulary.filter(pa.array(used[1:])).to_pylist())
        yield p, words, packed.astype("<u8").tobytes(), counts[own].astype("<u4").tobytes()


def merged_runs(runs: list[tuple[bytes, bytes, bytes]], min_count: int) -> tuple[pa.Array, np.ndarray, np.ndarray, int]:
    """Frequent phrases of merged runs, their sizes and counts, and the number of all words."""
    lists = [pa.array(words.split(b"\t"), pa.binary()) for words, _, _ in runs]
    vocabulary, number = in_order(pa.concat_arrays(lists))
    own = np.split(number.astype(np.int32), np.cumsum([len(x) for x in lists])[:-1])
    grams = np.concatenate([np.append(np.int32(0), ids)[word_numbers(np.frombuffer(g, "<u8"))]
                            for ids, (_, g, _) in zip(own, runs)], axis=1)
    counts = np.concatenate([np.frombuffer(n, "<u4") for *_, n in runs]).astype(np.int64)
    order = np.lexsort(grams[::-1])
    grams = grams[:, order]
    first = np.flatnonzero(np.append(True, (grams[:, 1:] != grams[:, :-1]).any(axis=0)))
    total, grams = np.add.reduceat(counts[order], first), grams[:, first]
    size = (grams > 0).sum(axis=0)
    n_words, frequent = int(total[size == 1].sum()), total >= min_count
    grams, total, size = grams[:, frequent], total[frequent], size[frequent]
    one, two, three = (vocabulary.take(pa.array(g - 1, mask=g == 0)).cast(pa.string()) for g in grams)
    return pc.binary_join_element_wise(one, two, three, " ", null_handling="skip"), size, total, n_words


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of one to three words that are frequent.

    Rows of size 0 have no phrase; together they hold the number of a language's words.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    parts = 1 + docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // PART_BYTES
    parts = max(parts, docs.sparkSession.sparkContext.defaultParallelism)

    def count(batches):
        held: dict[str, list[tuple[pa.Array, np.ndarray]]] = {}

        def runs():
            for lang, found in held.items():
                words = pa.concat_arrays([w for w, _ in found])
                linked = np.concatenate([x for _, x in found])
                for at in range(0, len(words), RUN):
                    ahead = slice(at, at + RUN + 2)
                    run = sorted_run(words[ahead], linked[ahead], RUN)
                    for few in batched(shares(*run, parts), SENT):
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((lang, *share) for share in few))], names)
            held.clear()

        size = 0
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            for block in blocks(batch.column(1)):
                words, linked, owner = words_in_a_row(block)
                lang = codes.indices.to_numpy()[block.first + owner]
                for code in np.unique(lang):
                    own = lang == code
                    held.setdefault(codes.dictionary[int(code)].as_py(), []).append(
                        (words.filter(pa.array(own)), linked[own]))
                size += len(words)
                if size >= RUN:
                    yield from runs()
                    size = 0
        yield from runs()

    def merge(batches):
        key, held = None, []

        def frequent():
            phrases, size, n, n_words = merged_runs(held, min_count)
            return pa.RecordBatch.from_arrays(
                [pa.array([key[0]] * (len(n) + 1)), pa.array([*phrases.to_pylist(), None], pa.string()),
                 pa.array(np.append(size, 0)), pa.array(np.append(n, n_words))], ["lang", "phrase", "size", "n"])

        for batch in batches:
            for lang, part, *run in zip(*(c.to_pylist() for c in batch.columns)):
                if held and key != (lang, part):
                    yield frequent()
                    held.clear()
                key = lang, part
                held.append(run)
        if held:
            yield frequent()

    names = ["lang", "part", "words", "grams", "counts"]
    return (docs.mapInArrow(count, "lang string, part long, words binary, grams binary, counts binary")
            .repartition(parts, "part", "lang").sortWithinPartitions("lang", "part")
            .mapInArrow(merge, "lang string, phrase string, size long, n long"))


def score(whole: str, left: str, right: str):
    """How much more often than by chance the two parts meet, in millionths, rounded down."""
    exact = [f"CAST({c} AS DECIMAL(15,0))" for c in (whole, whole, left, right)]
    return F.expr("(CAST({} AS DECIMAL(7,0)) * {} * {}) DIV ({} * {})".format(SCALE, *exact))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """Each language's best phrases of two or three words.

    A phrase is scored at the cut where its two parts belong together least; ``l`` and
    ``r`` are the counts of these parts, ``a`` that of the phrase and ``n`` that of all
    words.  Phrases that mostly occur inside one longer phrase are left out.
    """
    counts = stored(phrase_counts(docs, min_count), "phrase-counts")
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))

    def cut(size: int) -> DataFrame:
        """Phrases with all words but the last (head) and all but the first (tail)."""
        return counts.where(F.col("size") == size).select(
            "lang", "phrase", F.col("n").alias("a"), F.substring_index("phrase", " ", size - 1).alias("head"),
            F.substring_index("phrase", " ", 1 - size).alias("tail"))

    def beside(phrases: DataFrame, parts: DataFrame, end: str, **columns: str) -> DataFrame:
        """Merge-join the phrases, in the order of one end, with the counts of that end."""
        parts = parts.select("lang", F.col("phrase").alias(end), *(F.col(c).alias(n) for n, c in columns.items()))
        return phrases.join(parts.hint("merge"), ["lang", end])

    words = counts.where("size = 1")
    pairs = beside(beside(cut(2), words, "head", l="n"), words, "tail", r="n")
    triples = beside(beside(cut(3), pairs, "head", l2="a", l1="l"), pairs, "tail", r1="a", r2="r")
    by_cut = [F.struct(score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                       F.col(f"r{k}").alias("r")) for k in (1, 2)]
    triples = triples.withColumn("cut", F.least(*by_cut)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    extended = [cut(3).groupBy("lang", F.col(end).alias("phrase")).agg(F.max("a").alias("longer")) for end in ("head", "tail")]
    longest = extended[0].union(extended[1]).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    pairs = (pairs.join(longest.hint("merge"), ["lang", "phrase"], "left")
             .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
             .select("lang", "phrase", "a", "l", "r", score("a", "l", "r").alias("score")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (pairs.union(triples).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most strongly bound phrases of each language in the folder's documents."""
    return collocations(read(spark, data_dir, "documents"))
