"""Spelling variant grouping: words one letter apart, found by exact signatures.

The letters of a word form a multiset, which is a binary vector: one coordinate for
each letter and occurrence.  One edit changes at most two coordinates.  The
coordinates are dealt into parts, and signatures are enumerated that leave out one
part each, so that two words one edit apart agree in at least one signature:

- A replaced letter keeps the length and all positions.  Letters are dealt by their
  position, and both changed coordinates lie in the same part.
- An inserted letter changes one coordinate, but moves the letters behind it.
  Letters are dealt by their code, and the longer word is compared with the shorter.

Words with an equal signature are joined and their edit distance is verified, so the
result is exact.  A word's form is its most frequent near word, if that is much more
frequent; following the forms to their end gives the root of a group.

Words are runs of letters up to U+00FF, with A-Z in lower case.  Null and empty texts
have none.  Every row counts, repeated ones too.  Other columns are not looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.store import stored
from quantpanel.llm.text import Block, blocks
from quantpanel.session import ship_package

MIN_LETTERS = 6
MIN_COUNT = 5
TIMES = 5          # how much more frequent than a word its form must be
BY_POSITION = 3    # parts by position, for replaced letters
BY_LETTER = 7      # parts by letter, for inserted letters
FLUSH = 1_000_000  # distinct words that a counting task holds


def letters_of(block: Block) -> np.ndarray:
    """True at the bytes of a-z and of the letters from U+00C0 to U+00FF."""
    letter, lead = (block.data >= 97) & (block.data <= 122), block.data == 0xC3
    letter |= lead
    letter[1:] |= lead[:-1]
    return letter


def long_words(block: Block, min_letters: int) -> pa.Array:
    """The words of at least ``min_letters`` letters in a block of texts."""
    block = block.lowered()
    start, end, _ = block.runs(letters_of(block))
    wide = np.concatenate([[0], np.cumsum(block.data == 0xC3)])  # these letters have two bytes
    long = end - start - wide[end] + wide[start] >= min_letters
    return block.strings(start[long], end[long])


def word_counts(texts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""
    ship_package(texts.sparkSession)

    def count(batches):
        held = []

        def merged() -> pa.Table:
            return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

        for batch in batches:
            for block in blocks(batch.column(0)):
                values, counts = long_words(block, min_letters).value_counts().flatten()
                held.append(pa.table([values, counts], ["word", "n"]))
            if sum(map(len, held)) > 2 * FLUSH:
                held = [merged()]
                if len(held[0]) > FLUSH:
                    yield from held.pop().cast(counted).to_batches()
        if held:
            yield from merged().cast(counted).to_batches()

    counted = pa.schema([("word", pa.string()), ("n", pa.int64())])
    return (texts.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def without_part(letters: Column, part: int, parts: int, by_position: bool) -> Column:
    """Hash of the multiset of letters outside one part."""
    if by_position:
        kept = F.transform(letters, lambda x, i: F.when(i % parts != part, F.concat(x, (i % parts).cast("string"))))
        return F.xxhash64(F.array_sort(F.array_compact(kept)))
    return F.xxhash64(F.array_sort(F.filter(letters, lambda x: F.ascii(x) % parts != part)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, near, near_n), in both directions, of words one edit apart."""
    letters, size = F.split("word", ""), F.length("word")

    def signed(parts: int, by_position: bool, longer: int = 0) -> DataFrame:
        signatures = [F.struct(F.lit(p).alias("part"), without_part(letters, p, parts, by_position).alias("signature"))
                      for p in range(parts)]
        return words.select("word", "n", (size - longer).alias("size"), F.inline(F.array(*signatures)))

    def joined(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        right = right.withColumnsRenamed({"word": "near", "n": "near_n"})
        return left.join(right, ["size", "part", "signature"]).where(condition).select("word", "n", "near", "near_n")

    replaced = signed(BY_POSITION, True)
    replaced = joined(replaced, replaced, "word < near AND levenshtein(word, near, 1) = 1")
    inserted = joined(signed(BY_LETTER, False, longer=1), signed(BY_LETTER, False), "levenshtein(word, near, 1) = 1")
    pairs = replaced.union(inserted).distinct()
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")))))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following the forms (word, form) of each word ends.

    Forms are ever more frequent, so there are no circles.  Each step doubles the
    distance that every word has gone.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        following = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(following, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.drop("moved")


def spelling_variants(texts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      times: int = TIMES) -> DataFrame:
    """Every word with its count, its near words, its form and the root of its group.

    Columns: word, n, n_near, form and form_n (null without a form), root.  Of equally
    frequent near words the first in code-point order is the form.
    """
    words = stored(word_counts(texts, min_letters, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = F.when(-F.col("best.order") >= times * F.col("n"), F.col("best"))
    formed = stored(words.join(near, "word", "left").withColumn("found", found).select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.col("found.near").alias("form"),
        (-F.col("found.order")).alias("form_n")), "spelling-forms")
    return (formed.join(roots(formed.where("form IS NOT NULL")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
