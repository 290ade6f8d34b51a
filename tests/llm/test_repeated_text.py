"""Removal of repeated text against a search of every string of 100 bytes."""

import random

import numpy as np
import pytest

from curata.llm import repeated_text


def brute(texts: dict) -> dict:
    seen, found = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        spans = sum(out and not before for before, out in zip([False, *gone], gone))
        found[doc_id] = (len(data), sum(gone), spans, bytes(c for c, out in zip(data, gone) if not out))
    return found


def test_cover_has_every_distance():
    distances = {(a - b) % repeated_text.PERIOD for a in repeated_text.COVER for b in repeated_text.COVER}
    assert distances == set(range(repeated_text.PERIOD))


@pytest.mark.parametrize("block_bytes", [500, 2 << 20])
def test_removal_equals_a_search_of_all_strings(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block_bytes)
    pick = random.Random(11)
    word = lambda: "".join(pick.choice("abcdé \n") for _ in range(pick.randint(1, 9)))
    passages = ["".join(word() for _ in range(60)) for _ in range(6)] + ["x" * 300, "ab" * 90]
    texts = {}
    for i in range(80):
        parts = []
        for _ in range(pick.randint(0, 4)):
            passage = pick.choice(passages)
            begin = pick.randint(0, len(passage) - 60)
            parts += [passage[begin : begin + pick.randint(60, 320)], word()]
        texts[pick.randint(0, 10**12)] = "".join(parts)
    texts |= {-3: passages[0], 10**13: passages[0], 10**13 + 1: "", 7: "y" * 100, 8: "y" * 99, 9: "y" * 101, 10: "\0" * 250}
    found = repeated_text.drop_repeats(documents([*texts.items()])).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute(texts)


def test_null_ids_and_texts_and_empty_tables(spark, documents):
    text = "".join(map(str, range(100)))
    docs = documents([(None, text), (5, text), (5, text), (6, None)])
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeated_text.drop_repeats(docs).collect())
    assert found == [(0, 190, 0), (5, 190, 190), (5, 190, 190), (6, 0, 0)]
    assert repeated_text.drop_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeated_text.drop_repeats(docs, length=20)


def test_fingerprints_depend_on_the_bytes_only():
    data = np.random.default_rng(1).integers(0, 4, 600_000).astype(np.uint8)
    data[300_000:300_200] = data[100:300]
    at = np.array([100, 150, 262_140, 300_000, 300_050])
    found = repeated_text.fingerprints(data, at, 100)
    assert found[0] == found[3] and found[1] == found[4] and len(set(found.tolist())) == 3
