"""Corpus operators against plain versions, on small texts made up for the tests."""

import hashlib
import math
import pickle
import random
import types
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quantpanel.llm import (class_model, decontaminate, lines, ngram_join, packing, quality, store, substrings,
                            token_files, url_filter, warc)
from quantpanel.llm.text import blocks
from quantpanel.llm.token_ids import TokenEncoder, tokenizer_path

SHARED = "all rights reserved by the owners of this page and of every copy"


def make_texts():
    """Invented texts: copies, near copies, shared lines, blanks, nulls, odd spaces, one long text."""
    rng = random.Random(7)
    words = ["".join(rng.choices("aeioubcdrst", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    base = rng.choices(words, k=150)
    for k in range(12):
        near = list(base)
        for at in rng.sample(range(150), k % 5):
            near[at] = "changed"
        texts.append(" ".join(near))
    texts += [texts[0], texts[0], texts[45], None, None, "", " ", "\n\n", "One", "one", "Two  words", "é ü　ß x\ty",
              "<|endoftext|> is text", " ".join(rng.choices(words, k=6000))]
    texts += [f"{t}\n  {SHARED.upper() if i % 2 else SHARED} \nend {i}" for i, t in enumerate(texts[:5])]
    return list(enumerate(texts))


ROWS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that operators use themselves.
    rows = [(i, t, "x", i) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, owner long").repartition(3)


def lower_words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_match_all_pairs(docs):
    for n, percent in ((3, 90), (5, 80)):
        sets = {}
        for i, text in ROWS:
            w = lower_words(text)
            sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()
        least = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        least[a] = min(least[a], least[b])
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, n, percent).collect()}
        assert got == {i: (len(s), least[i]) for i, s in sets.items()}


def test_sets_of_a_key_in_several_batches_stay_connected(spark):
    n, rng = 12_500, np.random.default_rng(3)
    sketches = rng.integers(0, 256, (n, ngram_join.SKETCH_BITS // 8), dtype=np.uint8)
    rows = [(1 if i < n - 100 else 2, i, 200, sketches[i].tobytes()) for i in range(n)]
    met = spark.createDataFrame(rows, "key long, node long, n_shingles long, sketch binary").coalesce(1)
    pairs = {(r.a, r.b) for r in ngram_join.near_pairs(met, 80).collect()}
    assert pairs >= {(i, i + 1) for i in range(n - 101)}
    assert all(b < n - 100 for _, b in pairs)


def test_lines_match_a_dictionary_of_keys(docs):
    holders = {}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    for i, text in ROWS:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for row in lines.line_report(docs).collect():
        all_lines = (ROWS[row.doc_id][1] or "").split("\n")
        left = [x for x in all_lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped) == (len(all_lines), len(all_lines) - len(left))
        assert row.kept_sha256 == hashlib.sha256("\n".join(left).encode()).hexdigest()
    assert lines.drop_repeated_lines(docs).columns == docs.columns


def test_repeated_strings_match_a_set_of_windows(docs):
    seen, expected = set(), {}
    for i, text in ROWS:
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {p for k, w in enumerate(windows) if w in seen for p in range(k, k + 50)}
        seen.update(windows)
        left = bytes(b for p, b in enumerate(data) if p not in gone)
        expected[i] = len(data), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(left).hexdigest()
    assert {r[0]: tuple(r[1:]) for r in substrings.remove_repeats(docs).collect()} == expected


def test_token_files_and_packing_hold_the_tokenizers_ids(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    crc = lambda x: zlib.crc32(np.array(x, dtype="<u4").tobytes())
    tokenizer.encode_special_tokens = True
    as_text = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in ROWS}
    files = token_files.write_token_files(docs, str(tmp_path / "text"), tokenizer_path(), special_as_text=True)
    assert {r.doc_id: r.ids_crc32 for r in token_files.read_token_files(spark, files).collect()} == {
        i: crc(own + [2]) for i, own in as_text.items()}
    tokenizer.encode_special_tokens = False
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in ROWS}
    assert ids != as_text
    files = token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_path())
    got = {r.doc_id: r[1:] for r in token_files.read_token_files(spark, files).collect()}
    start = 0
    for i in sorted(ids):
        assert got[i] == (start, len(ids[i]) + 1, crc(ids[i] + [2]))
        start += len(ids[i]) + 1
    ends, covered = Counter(), Counter()
    for p in sorted(packing.pack_documents(docs, tokenizer_path()).collect(), key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
        covered[p.doc_id] += p.length
        assert p.ids_crc32 == crc((ids[p.doc_id] + [0])[p.start:p.start + p.length])
    assert max(ends.values()) <= 1024 and covered == {i: len(x) + 1 for i, x in ids.items()}


def test_few_words_are_encoded_at_a_time(monkeypatch):
    encoder, sizes = TokenEncoder(tokenizer_path()), []
    learn = encoder._learn_words
    monkeypatch.setattr(encoder, "_learn_words", lambda words, text: sizes.append(len(words)) or learn(words, text))
    text = " ".join(f"word{i}" for i in range(5000))
    (block,) = blocks(pa.array([text]))
    ids, _ = encoder.encode(block)
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 5000 and max(sizes) <= 2000


def test_codec_round_trip_with_escapes():
    rng = np.random.default_rng(1)
    for high in (1, 2, 60_000, 1 << 61, (1 << 64) - 1):
        ids = rng.integers(0, high, 3000, dtype=np.uint64, endpoint=True) >> rng.integers(0, 9, 3000, dtype=np.uint64)
        words, escapes, *_ = token_files.pack(ids)
        assert (token_files.unpack(words, escapes) == ids).all()


def test_packing_keeps_all_limits():
    limits = packing.Limits(tokens=100, segments=3, loss_tokens=40)
    packer, rng, used, held = packing.Packer(limits, pool=16), random.Random(3), Counter(), {}
    sizes = [(n, rng.randint(0, n)) for n in (rng.randint(1, 250) for _ in range(200))]
    pieces = [p for i, (n, loss) in enumerate(sizes) for p in packer.add(i, n, loss)] + list(packer.close())
    for p in pieces:
        used[p.example] += p.length
        total = held.setdefault(p.sequence, [0, 0, 0])
        held[p.sequence] = [total[0] + p.length, total[1] + 1, total[2] + p.loss_tokens]
    assert used == {i: n for i, (n, _) in enumerate(sizes)}
    assert sum(p.loss_tokens for p in pieces) == sum(loss for _, loss in sizes)
    assert all(t <= 100 and s <= 3 and loss <= 40 for t, s, loss in held.values())


def test_base_scores_and_held_out_gain(docs):
    counts = Counter()
    tokens = {i: lower_words(t) + [None] for i, t in ROWS}
    for i, own in tokens.items():
        counts.update(own if i % 4 else [])
    n, v = sum(counts.values()), len(counts)
    for r in class_model.score_documents(docs.selectExpr("*", "doc_id % 4 = 0 AS held_out"), 8, 2).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        assert r.score < 0


def test_rare_words_are_clustered_by_their_own_contexts(spark):
    # Invented words that all end alike: half of them stand between other neighbours than the rest.
    sides = [("red", "blue"), ("cold", "warm")]
    rows = [(i, "{} {}ending {}".format(sides[i % 2][0], i % 4000, sides[i % 2][1]), False) for i in range(16_000)]
    rows += [(20_000 + i, "red {}ending blue".format(i), True) for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scores = {r.doc_id - 20_000: r.score for r in class_model.score_documents(texts, 12, 3).where("held_out").collect()}
    assert min(scores[i] for i in range(0, 40, 2)) > max(scores[i] for i in range(1, 40, 2)) + 1


def test_rule_counts_match_plain_loops(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for r in quality.quality_verdicts(docs, quality.fit_quality(docs, labels)).collect():
        text = ROWS[r.doc_id][1] or ""
        w = text.encode().split()
        five = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        times = Counter(five)
        inside = {p for k, x in enumerate(five) if times[x] > 1 for p in range(k, k + 5)}
        filled = [x for x in text.split("\n") if x.encode().split()]
        assert r[1:6] == (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text),
                          len(filled) - len(set(filled)), len(inside))
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w)) and r.kept != r.base_failed


def test_well_written_insults_are_dropped(spark):
    # Texts and labels are made up for this test: one text in five has a single insult.
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioubcdrst", k=6)) for _ in range(300)]
    texts = [rng.sample(words, 80) for _ in range(1000)]
    for text in texts[::5]:
        text[rng.randrange(80)] = "Blockhead"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(800)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good_documents(docs, labels).collect()}
    assert not any(i % 5 == 0 for i in kept) and len(kept) > 700


def test_leaks_are_found_and_search_is_exhaustive(spark, docs):
    item = " ".join(ROWS[3][1].split()[:40])
    items = spark.createDataFrame([(1, item), (2, "words that no text has in it anywhere"), (3, None), (4, "of")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(i, 1) for i, t in ROWS if t and item in t}
    rng = np.random.default_rng(5)
    index = decontaminate.ItemIndex(list(range(60)), [" ".join(f"w{k}" for k in rng.zipf(1.5, 20) % 50) for _ in range(60)], [""] * 60)
    for _ in range(50):
        terms = np.unique(rng.integers(0, len(index.terms), 12))
        scores = np.zeros(60)
        for t in terms:
            scores[index.posting[index.first[t]:index.first[t + 1]]] += index.impact[index.first[t]:index.first[t + 1]]
        assert [s for s, _ in index.search(terms)] == np.flatnonzero(scores >= decontaminate.COVERED).tolist()


def test_archives_and_url_rules(spark, tmp_path):
    urls = ["http://A.example.com/en/1?q=2#x", "https://www.example.com/en/", "http://x.net/es/4", None, "no scheme", "http://x.org"]
    pages = spark.createDataFrame([(i, urls[i % 6], [None, "", "<p>é</p>", f"page {i}"][i % 4]) for i in range(40)],
                                  "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path / "warc"))
    rows = warc.capture_history(spark, archives, captures=7).collect()
    payload = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    first = {}
    for i in sorted(payload):
        first.setdefault(payload[i], i)
    assert {r.page_id: (r.payload_bytes, r.refers_to) for r in rows} == {
        i: (len(p), None if first[p] == i else first[p]) for i, p in payload.items()}
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys)
    runs = [sorted(random.Random(k).choices("abcdef", k=k)) for k in range(7)]
    assert list(warc.merge_runs(runs)) == sorted(sum(runs, [])) and list(warc.merge_runs([])) == []
    verdicts = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert [verdicts[i].rule for i in range(6)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None]
    assert (verdicts[0].host, verdicts[0].path, verdicts[0].verdict) == ("a.example.com", "/en/1", "block")


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert ngram_join.similar_documents(none).count() == lines.line_report(none).count() == 0
    assert substrings.remove_repeats(none).count() == packing.pack_documents(none, tokenizer_path()).count() == 0
    assert class_model.score_documents(none.selectExpr("*", "false AS held_out")).count() == 0


def test_repeated_rows_count_as_one_document(spark):
    line = "a line that is long enough to be counted"
    rows = [(1, line, "x"), (1, line, "x"), (2, line, "x"), (3, "another", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    assert sorted(map(tuple, lines.drop_repeated_lines(docs).collect())) == rows


def test_a_new_batch_is_cleaned_by_stored_line_runs(spark, tmp_path):
    first, second, third = (f"line number {i} of some length" for i in range(3))
    batch = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    runs = lines.LineRuns(spark, str(tmp_path))
    assert lines.clean_batch(batch([(1, first), (2, f"{first}\n{second}")]), runs).count() == 2
    again = lines.LineRuns(spark, str(tmp_path), levels=runs.levels)
    cleaned = lines.clean_batch(batch([(3, f"{first}\n{second}"), *((i, f"{third}\n{i}") for i in (4, 5, 6))]), again)
    assert {r.doc_id: r.text for r in cleaned.collect()} == {3: second, 4: "4", 5: "5", 6: f"{third}\n6"}
    assert {r.n_docs for r in again.keys().collect()} == {2, 3}


def test_documents_without_any_benchmark_items_stay(spark, docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(docs, items).isEmpty()
    assert decontaminate.drop_leaking_documents(docs, items).count() == len(ROWS)


def test_broadcast_objects_do_not_name_their_module(spark):
    sent = []

    class Context:
        def broadcast(self, value):
            sent.append(pickle.dumps(value))
            return types.SimpleNamespace(value=value)

    model = quality.QualityModel(np.zeros(3), 0.5, np.zeros(3), 1.0)
    assert store.shared_with_tasks(types.SimpleNamespace(sparkContext=Context()), model)().cut == 0.5
    assert b"quantpanel" not in sent[0]


def test_pipeline_keeps_the_columns_and_packs_what_is_left(spark, tmp_path):
    rng = random.Random(3)
    # Invented prose: good texts, some with copies, one with a benchmark item, and poor ones.
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(60)] + ["# $ %"] * 5
    item = " ".join(rng.choices(words, k=20))
    texts += [texts[3], texts[4], texts[5] + " " + item]
    rows = [(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(65)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept == set(range(60))
