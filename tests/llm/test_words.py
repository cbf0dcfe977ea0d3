"""Phrases, spelling variants and byte-pair encoding against plain versions, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from quantpanel.llm import byte_bpe, collocations, spelling
from quantpanel.llm.store import stored

SCHEMA = "doc_id long, text string, lang string, word string, n long, root string"  # names that operators use too


def made_up_texts():
    """Invented texts of few words, some misspelt, with blanks, nulls, repeats and odd signs."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 9))) for _ in range(60)]
    words += [w[:3] + w[4:] for w in words if len(w) > 7] + [w[:2] + "x" + w[3:] for w in words if len(w) > 6]
    words += ["The", "the", "of", "\x01the", "Éa×÷ÿ", "漢字", "don't"]
    weights = [1 / (1 + i % 67) for i in range(len(words))]
    texts = ["".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in rng.choices(words, weights, k=k))
             for k in (*range(1, 90), 5000)]
    return texts + [texts[7]] * 3 + [None, "", " ", ".", "\n\n", "<|endoftext|>", "a" * 3000, "🙂'll 12½ 　x"]


TEXTS = made_up_texts()
ROWS = [(i, t, [None, "en", "fr"][i % 3], "x", 1, "y") for i, t in enumerate(TEXTS)]
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def plain_collocations(min_count, covered, top):
    counts, rows = defaultdict(Counter), []
    for _, text, lang, *_ in ROWS:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        n, found = sum(c for p, c in count.items() if len(p) == 1), []
        kept = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        for phrase, a in kept.items():
            longer = [b for p, b in kept.items() if len(p) > len(phrase) and phrase in (p[:-1], p[1:])]
            if any(100 * b >= covered * a for b in longer):
                continue
            score, k = min((10 ** 6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        rows += [(lang, rank, phrase.decode(), -a, l, r, n, -score)
                 for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)]
    return rows


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_match_plain_counts(docs, monkeypatch, top):
    monkeypatch.setattr(collocations, "RUN", 1000)  # several sorted runs in each task
    expected = plain_collocations(3, 50, top)
    assert len(expected) >= 10
    assert sorted(map(tuple, collocations.collocations(docs, 3, top=top).collect())) == sorted(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 90_000_000_001, 90_000_000_007, 100_000_000_003
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(collocations.score("a", "l", "r")).first()
    assert row[0] == 10 ** 6 * a * a // (l * r)


def test_spelling_variants_match_all_pairs(docs):
    count = Counter(w for t in TEXTS for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= 6)
    count = {w: n for w, n in count.items() if n >= 2}

    def edits(word):
        alphabet = set("".join(count))
        for k in range(len(word) + 1):
            yield from (word[:k] + c + word[k:] for c in alphabet)
            if k < len(word):
                yield word[:k] + word[k + 1:]
                yield from (word[:k] + c + word[k + 1:] for c in alphabet)

    near = {w: {x for x in edits(w) if x in count and x != w} for w in count}
    best = {w: min(near[w], key=lambda x: (-count[x], x)) for w in count if near[w]}
    form = {w: x for w, x in best.items() if count[x] >= 2 * count[w]}
    assert len(form) > 5

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling.spelling_variants(docs, min_count=2, times=2).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == {
        w: (n, len(near[w]), form.get(w), count.get(form.get(w)), root(w)) for w, n in count.items()}


def test_long_chains_of_forms_end_at_one_root(spark):
    chain = spark.createDataFrame([(str(i), str(i + 1)) for i in range(11)] + [("x", "7")], "word string, form string")
    assert {tuple(r) for r in spelling.roots(chain).collect()} == {(w, "11") for w in ["x", *map(str, range(11))]}


def test_byte_bpe_gives_the_ids_of_the_public_library(docs):
    path = byte_bpe.ranks_path()
    encoding = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: encoding.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.data == (TEXTS[r.doc_id] or "").encode() for r in rows)


def test_perfect_hash_has_one_slot_for_each_key():
    for n in (0, 1, 2, 5000):
        keys = np.random.default_rng(n).integers(0, 2 ** 64, n, dtype=np.uint64)
        displacement = byte_bpe.perfect_hash(keys)
        assert sorted(byte_bpe.slots_of(keys, displacement, n)) == list(range(n))


def test_empty_tables_give_empty_results(spark):
    empty, path = spark.createDataFrame([], SCHEMA), byte_bpe.ranks_path()
    assert collocations.collocations(empty).isEmpty()
    assert spelling.spelling_variants(empty).isEmpty()
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(empty, path), path).isEmpty()


def test_tasks_get_short_batches_while_a_table_is_written(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["n"])

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name, None)
    got = [r.n for r in stored(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(got) == 5000 and max(got) <= 2000 and spark.conf.get(name, None) == before


def test_few_shares_leave_a_task_at_a_time():
    words = pa.array([b"w%d" % (i % 500) for i in range(4000)])
    run = collocations.sorted_run(words, np.ones(4000, dtype=bool), 3998)
    found = list(collocations.shares(*run, 40))
    assert len({p for p, *_ in found}) == len(found) > collocations.SENT
    counts = sum(int(np.frombuffer(n, "<u4").sum()) for *_, n in found)
    assert counts == run[2].sum()
