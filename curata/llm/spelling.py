"""Spelling variants: frequent words and the rarer words one edit away from them.

Of two words that differ by one inserted, deleted or replaced code point, the shorter is cut in two
disjoint chunks; one of them is free of the edit and stands in the other word too, at the same place or
one further. Words that share a chunk at such places meet. Where many meet, the rest of the word is cut in two
again, so no large group is ever compared word by word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.session import materialize

MIN_CHARS = 5
MIN_COUNT = 3
LETTERS = r"[A-Za-zÀ-ÿ]+"
LARGE_GROUP = 64
"""Words that meet at a chunk before the rest of the word is cut again."""
WORDS_IN_MEMORY = 300_000
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _counted(batches: Iterator[pa.RecordBatch], respell: Callable[[int, str], str] | None) -> Iterator[pa.RecordBatch]:
    words: Counter = Counter()
    find = re.compile(LETTERS).findall

    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = Counter(find((text.as_py() or "").translate(_LOWER)))
            if respell:
                spelled: Counter = Counter()  # a new one, as a changed word may equal another that is yet to be changed
                for word, n in found.items():
                    spelled[respell(doc_id, word)] += n
                found = spelled
            words.update(found)
            if len(words) > WORDS_IN_MEMORY:
                yield flushed()
                words.clear()
    yield flushed()


def count_words(docs: DataFrame, respell: Callable[[int, str], str] | None = None) -> DataFrame:
    """How often each ``word`` occurs (``n``) in the texts of ``docs`` (``doc_id``, ``text``).

    Words are maximal runs of Latin letters, with A-Z in lower case; a null text has none. ``respell``
    may change how a document spells a word.
    """
    counted = docs.select("doc_id", "text").mapInArrow(lambda batches: _counted(batches, respell), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _cut(rows: DataFrame) -> DataFrame:
    """Cut the open middle of each row's word in two chunks: one row keeps the first, the other the second.

    A row knows its first ``head`` and last ``tail`` code points to be shared; ``size`` is the length of the
    shorter word of a pair, so both words of a pair are cut at the same places.
    """
    open_part = F.col("size") - F.col("head") - F.col("tail")
    half = (open_part / 2).cast("int")
    kept = F.array(F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail")), F.struct(F.col("head").alias("head"), (F.col("tail") + open_part - half).alias("tail")))
    return rows.withColumn("kept", F.explode(kept)).select("word", "size", "longer", "kept.head", "kept.tail")


def _near_pairs(words: DataFrame, large_group: int) -> DataFrame:
    """Pairs ``a``, ``b`` of words one edit apart, each pair once."""
    size = F.length("word")
    as_either = F.array(F.struct(size.alias("size"), F.lit(False).alias("longer")), F.struct((size - 1).alias("size"), F.lit(True).alias("longer")))
    rows = words.select("word", F.explode(as_either).alias("as")).select("word", "as.size", "as.longer", F.lit(0).alias("head"), F.lit(0).alias("tail"))
    found = None
    while True:
        shared = F.struct("size", "head", "tail", F.expr("substring(word, 1, head)").alias("first"), F.expr("right(word, tail)").alias("last"))
        rows = materialize(_cut(rows).withColumn("chunk", shared), "word-chunks")
        met = rows.groupBy("chunk").agg(F.count(F.lit(1)).alias("words"), F.min("longer").alias("all_longer")).filter("words > 1 AND NOT all_longer")
        met = materialize(met.withColumn("again", (F.col("words") > large_group) & (F.col("chunk.size") - F.col("chunk.head") - F.col("chunk.tail") > 1)), "chunk-sizes")
        small = rows.join(met.filter("NOT again").select("chunk"), "chunk", "left_semi")
        one = small.filter("NOT longer").select("chunk", F.col("word").alias("a"))
        other = small.select("chunk", F.col("word").alias("b"), "longer")
        pairs = one.join(other, "chunk").filter((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")
        pairs = materialize(pairs, "near-words")
        found = pairs if found is None else found.unionByName(pairs)
        rows = rows.join(met.filter("again").select("chunk"), "chunk", "left_semi").drop("chunk")
        if met.filter("again").isEmpty():
            return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` reached from it by way of forms; each step doubles the distance looked ahead."""
    at = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(at.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if moved.filter("moved").isEmpty():
            return moved.drop("moved")
        at = moved.drop("moved")


def spelling_variants(counts: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, large_group: int = LARGE_GROUP) -> DataFrame:
    """Group words (``word``, ``n``) with the more frequent words that they are likely misspellings of.

    Takes words of at least ``min_chars`` code points and ``min_count`` occurrences. A word's ``form`` is the most
    frequent word one edit away (ties: the first in code-point order) if that occurs at least twice as often,
    else null; ``root`` is the last word reached by following forms. ``n_near`` counts the words one edit away
    and ``form_n`` is how often the form occurs. Rows that repeat a word are added up; null words are left out.
    """
    summed = counts.filter(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(summed.filter((F.length("word") >= min_chars) & (F.col("n") >= min_count)), "counted-words")
    pairs = _near_pairs(words.select("word"), large_group)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select(F.col("p.a").alias("word"), F.col("p.b").alias("near"))
    counted = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form: Column = -F.col("best.less") >= 2 * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    judged = materialize(joined, "word-forms")
    roots = _roots(judged.filter(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
