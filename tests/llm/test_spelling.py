"""Spelling variants against a comparison of every word with every other."""

import random

import pytest

from curata.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts: dict) -> set:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 2 * words[w] else None for w in words}
    found = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return found


@pytest.mark.parametrize("large_group", [2, 64])
def test_variants_equal_a_comparison_of_all_words(spark, large_group):
    pick = random.Random(3)
    counts = {"".join(pick.choice("abé") for _ in range(pick.randint(3, 8))): pick.randint(1, 400) for _ in range(500)}
    counts |= {"a" * 40: 9, "a" * 39: 100, "a" * 20 + "b" + "a" * 19: 3, "aaaaa": 7}
    rows = [(word, n) for word, n in counts.items()] + [(None, 5)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long"), large_group=large_group).collect()
    assert {tuple(row) for row in found} == brute(counts) and len(found) == len(brute(counts))


def test_words_are_runs_of_latin_letters(spark, documents):
    docs = documents([(1, "Hello, HELLO wörld1world"), (2, None), (3, ""), (4, "ÉÉ hello")])
    assert {tuple(row) for row in count_words(docs).collect()} == {("hello", 3), ("wörld", 1), ("world", 1), ("ÉÉ", 1)}
    changed = count_words(docs, lambda doc_id, word: word[1:] if doc_id == 1 else word)
    assert {tuple(row) for row in changed.collect()} == {("ello", 2), ("hello", 1), ("örld", 1), ("orld", 1), ("ÉÉ", 1)}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0


def test_each_word_is_respelled_once(spark, documents):
    docs = documents([(1, "abcde abcd abc abcd")])
    shorter = count_words(docs, lambda doc_id, word: word[:-1])
    assert {tuple(row) for row in shorter.collect()} == {("abcd", 1), ("abc", 2), ("ab", 1)}
