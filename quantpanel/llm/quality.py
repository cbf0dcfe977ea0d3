"""Quality rules: a likelihood ratio between trusted and raw text.

Word unigrams and bigrams are hashed into buckets.  Two multinomials over the
buckets are counted, one over trusted documents and one over the whole corpus,
and every document gets the mean log ratio of its n-grams under the two.  Text
that looks like trusted text scores near or above zero; text full of n-grams
that trusted documents lack scores well below.  A cut chosen once from labelled
documents decides every document, together with fixed rules on length and on
repetition.

A few insults vanish in such a mean.  A second ratio, of labelled toxic documents
against all labelled ones, therefore counts in how many documents an n-gram occurs,
and judges a text by its most toxic n-grams alone, with a cut of its own.

Null texts are empty texts.  Empty and very short texts fail the fixed rules.
Rows are judged one by one, so repeated rows get equal verdicts.  Without
labelled documents of both kinds a ratio rejects nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.store import read, shared_with_tasks
from quantpanel.llm.text import Block, blocks, chain, mix, per_text
from quantpanel.session import ship_package

BUCKET_BITS = 18
PRIOR = 30.0            # pseudo-count that pulls rare buckets towards a ratio of one
MAX_LABELLED = 200_000  # labelled documents used to fit and to place the cut
CLEAN_WEIGHT = 4.0      # losing a trusted document weighs this many kept poor ones
STRONGEST = 3           # n-grams that decide whether a text is toxic
SYMBOLS = b"#*$%&|<>"

RULE_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """Log ratios of each bucket, the lowest mean ratio and the highest toxicity that are kept."""

    weights: np.ndarray
    cut: float
    toxic_weights: np.ndarray
    toxic_cut: float

    def accepts(self, block: Block, ratio: np.ndarray) -> np.ndarray:
        return (ratio >= self.cut) & (toxicity(block, self.toxic_weights) <= self.toxic_cut)


def ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and every pair of adjacent words."""
    start, end, owner = block.words()
    words = block.hashes(start, end)
    together = owner[1:] == owner[:-1]
    pairs = chain(words, 2)[together] if len(words) > 1 else words[:0]
    buckets = np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate([owner, owner[1:][together]])


def mean_ratio(block: Block, weights: np.ndarray) -> np.ndarray:
    """Mean bucket weight of each text's n-grams; zero without words."""
    bucket, owner = ngrams(block)
    n = np.bincount(owner, minlength=len(block))
    return np.bincount(owner, weights=weights[bucket], minlength=len(block)) / np.maximum(n, 1)


def distinct_ngrams(block: Block, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of n-grams in lower case, once per text; of ``chosen`` buckets only, if given."""
    bucket, owner = ngrams(block.lowered())
    if chosen is not None:
        used = chosen[bucket]
        bucket, owner = bucket[used], owner[used]
    both = np.unique((owner.astype(np.int64) << BUCKET_BITS) | bucket)
    return both & ((1 << BUCKET_BITS) - 1), both >> BUCKET_BITS


def toxicity(block: Block, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's most toxic n-grams; zero without any."""
    bucket, owner = distinct_ngrams(block, weights > 0)
    order = np.lexsort((-weights[bucket], owner))
    owner, weight = owner[order], weights[bucket[order]]
    top = np.arange(len(owner)) - np.searchsorted(owner, owner) < STRONGEST
    return np.bincount(owner[top], weights=weight[top], minlength=len(block)) / STRONGEST


def rule_counts(block: Block) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, for each text."""
    n = len(block)
    start, end, owner = block.words()
    filled = np.concatenate([[0], np.cumsum(~block.spaces())])
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    symbols = np.flatnonzero(np.isin(block.data, np.frombuffer(SYMBOLS, dtype=np.uint8)))

    line_start, line_end, line_owner = block.lines()
    worded = filled[line_end] > filled[line_start]
    lines = (block.hashes(line_start, line_end) ^ mix(line_owner.astype(np.uint64) + np.uint64(1)))[worded]
    _, first = np.unique(lines, return_index=True)
    repeated = np.ones(len(lines), dtype=bool)
    repeated[first] = False

    covered = np.zeros(len(start) + 1, dtype=np.int64)
    if len(start) >= 5:
        whole = np.flatnonzero(owner[4:] == owner[:-4])
        keys = chain(block.hashes(start, end), 5)[whole] ^ mix(owner[whole].astype(np.uint64) + np.uint64(1))
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        again = whole[times[which] > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + 5, -1)
    in_repeat = np.cumsum(covered)[:-1] > 0
    return {
        "n_words": per_text(owner, n),
        "word_chars": per_text(owner, n, characters[end] - characters[start]),
        "n_symbols": per_text(block.owner(symbols), n),
        "n_dup_lines": per_text(line_owner[worded][repeated], n),
        "n_repeat_words": per_text(owner[in_repeat], n),
    }


def fails_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than ten words, or over a fifth of them in repeated passages."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def labelled_sample(labels: DataFrame, limit: int = MAX_LABELLED) -> dict[str, np.ndarray]:
    """Ids of labelled documents, at most ``limit``, split by use.

    ``trusted`` documents (good and not toxic) train the target multinomial;
    ``good`` and ``poor`` ones, disjoint from them, place the cut.  ``toxic`` and
    ``civil`` documents are split in the same way, whatever their quality.
    """
    order = F.xxhash64("doc_id")
    is_true = lambda condition: F.coalesce(F.expr(condition), F.lit(False))
    rows = (labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)")
            .select("doc_id", is_true("quality = 1").alias("fine"), is_true("quality <> 1").alias("poor"),
                    is_true("toxic <> 0").alias("toxic"), is_true("toxic = 0").alias("civil"),
                    (order % 2 == 0).alias("fits"))
            .orderBy(order, "doc_id").limit(limit).toArrow())
    ids, fine, poor, toxic, civil, fits = (column.to_numpy() for column in rows.columns)
    pick = lambda mask: np.unique(ids[mask])
    return {"trusted": pick(fine & ~toxic & fits), "good": pick(fine & ~toxic & ~fits), "poor": pick(poor & ~fits),
            "fit_toxic": pick(toxic & fits), "fit_civil": pick(civil & fits),
            "toxic": pick(toxic & ~fits), "civil": pick(civil & ~fits)}


def log_ratio(target: np.ndarray, raw: np.ndarray, share: float) -> np.ndarray:
    """Log of how much more often than ``share`` a bucket's n-grams are the target's."""
    return np.log((target + PRIOR * share) / (share * (raw + PRIOR)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Count the n-grams of all documents and of the labelled ones, and place both cuts."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    size = 1 << BUCKET_BITS
    ids = labelled_sample(labels)
    sample = spark.sparkContext.broadcast(ids)

    def count(batches):
        raw, target, labelled, toxic = np.zeros((4, size), dtype=np.int64)
        for batch in batches:
            trusted = np.isin(_ids(batch), sample.value["trusted"])
            insults = np.isin(_ids(batch), sample.value["fit_toxic"])
            used = insults | np.isin(_ids(batch), sample.value["fit_civil"])
            for block in blocks(batch.filter(pa.array(used)).column(1)):
                bucket, owner = distinct_ngrams(block)
                labelled += np.bincount(bucket, minlength=size)
                toxic += np.bincount(bucket[insults[used][block.first + owner]], minlength=size)
            for block in blocks(batch.column(1)):
                bucket, owner = ngrams(block)
                raw += np.bincount(bucket, minlength=size)
                target += np.bincount(bucket[trusted[block.first + owner]], minlength=size)
        used = np.flatnonzero(raw + labelled)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (used, raw[used], target[used], labelled[used], toxic[used])], ["bucket", *counted])

    counted = ["raw", "target", "labelled", "toxic"]
    sums = (docs.mapInArrow(count, "bucket long, " + ", ".join(f"{c} long" for c in counted)).groupBy("bucket")
            .agg(*(F.sum(c).alias(c) for c in counted)).toArrow())
    bucket, *sums = (column.to_numpy() for column in sums.columns)
    sums = dict(zip(counted, sums))
    weights, toxic_weights = np.zeros((2, size))
    share = sums["target"].sum() / max(1, sums["raw"].sum())
    if share > 0:
        weights[bucket] = log_ratio(sums["target"], sums["raw"], share)
    if len(ids["fit_toxic"]):
        share = len(ids["fit_toxic"]) / (len(ids["fit_toxic"]) + len(ids["fit_civil"]))
        toxic_weights[bucket] = log_ratio(sums["toxic"], sums["labelled"], share)
    ratios = spark.sparkContext.broadcast((weights, toxic_weights))

    kinds = ["good", "poor", "toxic", "civil"]

    def calibrate(batches):
        for batch in batches:
            held = np.stack([np.isin(_ids(batch), sample.value[kind]) for kind in kinds])
            used = held.any(axis=0)
            scores = [np.stack([mean_ratio(b, ratios.value[0]), toxicity(b, ratios.value[1])])
                      for b in blocks(batch.filter(pa.array(used)).column(1))]
            ratio, toxic = np.concatenate([*scores, np.zeros((2, 0))], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, held[:, used]), pa.array(ratio), pa.array(toxic)], [*kinds, "ratio", "toxicity"])

    scored = docs.mapInArrow(
        calibrate, ", ".join(f"{kind} boolean" for kind in kinds) + ", ratio double, toxicity double").toArrow()
    scored = {name: scored[name].to_numpy() for name in scored.column_names}

    def cut(score, kept, dropped):
        used = scored[kept] | scored[dropped]
        return best_cut(scored[score][used], scored[kept][used])

    scored["civility"] = -scored["toxicity"]
    return QualityModel(weights, cut("ratio", "good", "poor"), toxic_weights, -cut("civility", "civil", "toxic"))


def best_cut(ratio: np.ndarray, good: np.ndarray) -> float:
    """The cut with the lowest weighted error, midway between its neighbours."""
    if not good.any() or good.all():
        return -np.inf
    order = np.argsort(ratio, kind="stable")
    ratio, good = ratio[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    passed = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    edges = np.concatenate([[True], ratio[1:] > ratio[:-1], [True]])
    k = int(np.argmin(np.where(edges, CLEAN_WEIGHT * lost + passed, np.inf)))
    if k == 0:
        return -np.inf
    return float(ratio[k - 1:k + 1].mean()) if k < len(ratio) else float(np.nextafter(ratio[-1], np.inf))


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)


def quality_verdicts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Rule counts, mean log ratio and verdict of every document."""
    ship_package(docs.sparkSession)
    shared = shared_with_tasks(docs.sparkSession, model)

    def judge(batches):
        model = shared()
        for batch in batches:
            for block in blocks(batch.column(1)):
                counts = rule_counts(block)
                failed = fails_rules(counts)
                ratio = mean_ratio(block, model.weights)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *map(pa.array, counts.values()),
                     pa.array(failed), pa.array(~failed & model.accepts(block, ratio)), pa.array(ratio)],
                    ["doc_id", *counts, "base_failed", "kept", "log_ratio"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id long, {RULE_COLUMNS}, base_failed boolean, kept boolean, log_ratio double")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    shared = shared_with_tasks(docs.sparkSession, fit_quality(docs, labels))
    at = docs.columns.index("text")

    def passing(batches):
        model = shared()
        for batch in batches:
            kept = [~fails_rules(rule_counts(b)) & model.accepts(b, mean_ratio(b, model.weights))
                    for b in blocks(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate([*kept, np.zeros(0, dtype=bool)])))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every document of the folder, trained on its labels."""
    docs = read(spark, data_dir, "documents")
    return quality_verdicts(docs, fit_quality(docs, read(spark, data_dir, "labels")))
