"""N-gram Jaccard join: documents whose word shingles nearly agree.

A document's set of shingles is spread over slices by hash, and each slice keeps
the XOR of its shingles' hashes.  Two sets that differ in at most d shingles
agree in at least one of d + 1 slices, so documents meet when they share a slice
of the same size band.  A parity sketch, one bit flipped per shingle, bounds the
difference of two sets from below and rules out most that meet by chance.  What is
left forms candidate clusters, whose sets are compared shingle by shingle.

Documents with equal sets are one node from the start, so copies are never
paired.  A cluster beyond ``CHUNK`` nodes is compared in blocks by many tasks.
Null, empty and blank texts have no shingles and link with nothing; a text of
fewer words than a shingle has one shingle, all its words.
"""

from __future__ import annotations

import itertools
from bisect import bisect_right
from collections.abc import Iterator
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantpanel.llm.components import components
from quantpanel.llm.store import read, stored
from quantpanel.llm.text import Block, blocks, chain, mix
from quantpanel.operators.joins import broadcast_if_bounded
from quantpanel.session import ship_package

SEEDS = 4             # times that a set with too many empty slices is spread anew
MAX_BROADCAST = 200_000
SKETCH_BITS = 1024    # of the sketches that are compared where sets meet
CLUSTER_BITS = 4096   # of those within a cluster
CHUNK = 1000          # nodes of a cluster that one task compares with each other


def shingle_sets(block: Block, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    start, end, owner = block.words()
    words = block.lowered().hashes(start, end)
    shingles = chain(words, n)
    first = np.searchsorted(owner, np.arange(len(block) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(shingles[a: b - n + 1]) if b - a >= n else chain(words[a:b], b - a)[:1] if b > a else words[:0]


def allowed_difference(total: int, percent: int) -> int:
    """Most shingles that two linked sets of ``total`` shingles may not share."""
    return (100 - percent) * total // (100 + percent)


def size_bands(percent: int, largest: int) -> list[int]:
    """Lower bounds of bands; linked sets lie in one band or in adjacent ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(100 * bounds[-1] // percent + 1)
    return bounds


def band_slices(bounds: list[int], percent: int) -> list[tuple[int, int]]:
    """For each band the largest difference d between linked sets that meet there,
    and the number of slices: more than d by the empty ones to expect, so that two
    linked sets nearly always agree in one that is not empty."""
    slices = [(0, 0)]
    for smallest, upto in zip(bounds, bounds[2:]):
        d = allowed_difference(2 * (upto - 1), percent)
        n = d + 3
        for _ in range(8):
            empty = n * exp(-smallest / n)
            n = d + 3 + ceil(empty + 3 * sqrt(empty))
        slices.append((d, n))
    return slices


def slice_keys(shingles: np.ndarray, bounds: list[int], slices: list[tuple[int, int]]) -> np.ndarray:
    """Keys under which a set meets all sets that it may link with."""
    own, keys = bisect_right(bounds, len(shingles)) - 1, []
    for band in (own, own + 1):
        d, n = slices[band]
        if d == 0:
            continue  # only equal sets link, and those are one node
        for seed in range(SEEDS):
            spread = np.sort(mix(shingles + np.uint64(seed))) if seed else shingles
            place = ((spread >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(place, prepend=np.uint64(n)))
            parity = np.bitwise_xor.reduceat(spread, first)
            keys.append(mix(parity ^ mix(place[first] + np.uint64((band << 40) + (seed << 32)))))
            if len(first) > d:
                break  # of these, at least one agrees
    return np.concatenate([*keys, np.zeros(0, dtype=np.uint64)])


def set_nodes(sets: list[np.ndarray]) -> np.ndarray:
    """One number per set, the same for equal sets."""
    parity = np.array([np.bitwise_xor.reduce(s) if len(s) else 0 for s in sets], dtype=np.uint64)
    return mix(parity ^ mix(np.array([len(s) for s in sets], dtype=np.uint64))).view(np.int64)


def document_nodes(docs: DataFrame, n: int) -> DataFrame:
    """Per document the size of its set, its node and its parity sketch."""
    def nodes(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = list(shingle_sets(block, n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(set_nodes(sets)), pa.array([parity_sketch(s, SKETCH_BITS).tobytes() for s in sets])],
                    ["doc_id", "n_shingles", "node", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(nodes, "doc_id long, n_shingles long, node long, sketch binary")


def node_keys(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row (node, key) per set and slice that it meets others in."""
    bounds = size_bands(percent, 1 << 40)
    slices = band_slices(bounds, percent)

    def keyed(batches):
        for batch in batches:
            for block in blocks(batch.column(0)):
                sets = [s for s in shingle_sets(block, n) if len(s)]
                keys = [slice_keys(s, bounds, slices) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(set_nodes(sets), [len(k) for k in keys]) if sets else [], pa.int64()),
                     pa.array(np.concatenate([*keys, np.zeros(0, dtype=np.uint64)]).view(np.int64))], ["node", "key"])

    return docs.select("text").mapInArrow(keyed, "node long, key long")


def meetings(keys: DataFrame) -> DataFrame:
    """The distinct groups of two or more sets that share a key: (key, node).

    Near duplicates agree in most of their slices.  Keys that bring the same sets
    together become one, named by the XOR of the sets' hashes, so that sketches are
    shuffled once per group and not once per slice.
    """
    in_key = Window.partitionBy("key")
    once = (keys.withColumn("before", F.lag("node").over(in_key.orderBy("node")))
            .where("before IS NULL OR before <> node"))
    return (once.withColumns({"sets": F.count("*").over(in_key), "all": F.expr("bit_xor(xxhash64(node))").over(in_key)})
            .where("sets > 1").select(F.col("all").alias("key"), "node").distinct())


def parity_sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    """One bit flipped per shingle.  Two sketches differ in no more bits than
    their sets do in shingles."""
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def may_link(sizes: np.ndarray, sketches: np.ndarray, size: np.ndarray, sketch: np.ndarray, percent: int) -> np.ndarray:
    """False where the sketches differ in more bits than linked sets do in shingles."""
    bits = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
    return bits <= (100 - percent) * (sizes + size) // (100 + percent)


def forest(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets which may link, directly or through others."""
    group, pairs = np.arange(len(sizes)), []
    for i in range(len(sizes) - 1):
        rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        near = rest[may_link(sizes[rest], sketches[rest], sizes[i], sketches[i], percent)]
        joined, first = np.unique(group[near], return_index=True)
        pairs.extend((i, int(j)) for j in near[first])
        group[np.isin(group, joined)] = group[i]
    return pairs


def near_pairs(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all sets of one key which may link.

    ``met`` has (key, node, n_shingles, sketch).  A key with more than ``CHUNK`` sets
    may have all of them tied together unseen, which leaves more to the exact comparison.
    """
    def connect(batches):
        tied = None  # the last key that was tied unseen
        held = [np.zeros(0, np.int64)] * 3 + [np.zeros((0, SKETCH_BITS // 64), np.uint64)]
        for batch in itertools.chain(batches, [None]):
            if batch is not None and len(batch):
                (sketches,) = blocks(batch.column(3), 1 << 62)
                rows = [*(batch.column(i).to_numpy() for i in range(3)), sketches.data.view(np.uint64).reshape(len(batch), -1)]
                held = [np.concatenate(pair) for pair in zip(held, rows)]
            key, node, size, sketch = held
            # The last key may go on in the next batch.
            upto = len(key) if batch is None or not len(key) else int(np.searchsorted(key, key[-1]))
            if upto == 0 and len(key) > CHUNK:
                tied = key[0]
            # A tied key's last set stays held, so that all that follow are tied to it.
            run = 0 if tied is None else int(np.searchsorted(key, tied, side="right"))
            links = list(zip(node[:run][:-1].tolist(), node[:run][1:].tolist()))
            upto = max(upto, run - 1)
            same = run + np.flatnonzero(key[run + 1:upto] == key[run:upto][:-1])
            near = may_link(size[same], sketch[same], size[same + 1], sketch[same + 1], percent)
            links.extend(zip(node[same[near]].tolist(), node[same[near] + 1].tolist()))
            # Neighbours that differ too much may still be connected through others.
            for k in np.unique(key[same[~near]]):
                a, b = np.searchsorted(key[:upto], k), np.searchsorted(key[:upto], k, side="right")
                if b - a > 2:
                    links.extend((int(node[a + i]), int(node[a + j])) for i, j in forest(size[a:b], sketch[a:b], percent))
            held = [column[upto:] for column in held]
            links = sorted(set(links))
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return met.repartition("key").sortWithinPartitions("key", "node").mapInArrow(connect, "a long, b long")


def link_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by links: a spanning forest.

    With both sides 0 and 1 present, only pairs across the sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, side = [sets[i] for i in order], side[order]
    sizes, sketches = np.array([len(s) for s in sets]), np.array([parity_sketch(s, CLUSTER_BITS) for s in sets])
    group, links, across = np.arange(len(sets)), [], side.any() and not side.all()
    for i in range(len(sets) - 1):
        upto = int(np.searchsorted(sizes, 100 * sizes[i] // percent, side="right"))
        rest = slice(i + 1, upto)
        near = may_link(sizes[rest], sketches[rest], sizes[i], sketches[i], percent)
        near &= group[rest] != group[i]
        if across:
            near &= side[rest] != side[i]
        for j in (np.flatnonzero(near) + i + 1).tolist():
            if group[j] != group[i]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (int(sizes[i] + sizes[j]) - shared):
                    links.append((int(order[i]), int(order[j])))
                    group[group == group[j]] = group[i]
    return links


def verified_links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Exact links within each (root, first, second) block of ``members``."""
    def compare(batches):
        block_key, nodes, sides, sets = None, [], [], []

        def links():
            found = link_sets(sets, np.array(sides, dtype=np.int64), percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([nodes[pair[k]] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
            own = zip(keys, batch.column(3).to_pylist(), batch.column(4).to_pylist(),
                      (s for b in blocks(batch.column(5)) for s in shingle_sets(b, n)))
            for key, node, side, shingles in own:
                if key != block_key:
                    yield links()
                    block_key, nodes, sides, sets = key, [], [], []
                nodes.append(node)
                sides.append(side)
                sets.append(shingles)
        yield links()

    return (members.select("root", "first", "second", "node", "side", "text")
            .repartition("root", "first", "second").sortWithinPartitions("root", "first", "second")
            .mapInArrow(compare, "a long, b long"))


def in_blocks(clusters: DataFrame) -> DataFrame:
    """Every node once for each block of its cluster that it is compared in."""
    chunks = clusters.groupBy("root").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    return (clusters.join(chunks, "root").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
            .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
            .drop("chunks", "own", "other"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its set size and the smallest doc_id it reaches by
    links of at least ``percent`` per cent Jaccard similarity."""
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    nodes = stored(document_nodes(docs, words), "nodes")
    met = meetings(node_keys(docs, words, percent))
    sketches = nodes.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    near = near_pairs(met.join(sketches, "node").select("key", "node", "n_shingles", "sketch"), percent)
    holders = nodes.groupBy("node").agg(F.min("doc_id").alias("holder"))
    members = stored(in_blocks(components(near)).join(holders, "node"), "members")
    texts = docs.join(broadcast_if_bounded(members, MAX_BROADCAST), F.col("doc_id") == F.col("holder"))
    links = verified_links(texts, words, percent)
    named = nodes.drop("sketch").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return named.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates of a smaller doc_id's document."""
    found = stored(similar_documents(docs, words, percent).where("doc_id <> component_id").select("doc_id"), "near-duplicates")
    return docs.join(broadcast_if_bounded(found, MAX_BROADCAST), "doc_id", "left_anti").select(docs.columns)


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the folder's documents on three-word shingles at 90 per cent."""
    return similar_documents(read(spark, data_dir, "documents"), words=3, percent=90)
