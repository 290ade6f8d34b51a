"""Token operators against the libraries, on small rows made up for the tests."""

import os
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from curata.llm import packing, sentence_pieces, token_files

TEXTS = [
    (3, "Hello, World!! it's a <|startoftext|> <|STARTOFTEXT|> x<|endoftext|>, y"),
    (1, None),
    (2, ""),
    (5, "  a  b\n\nC.D, e.. "),
    (4, "Σας ΑΣ İ é, é, 's, don't. '! ▁ x▁▁y 日本語 😀 x\x00y 12. ½."),
    (7, "many words of one long text, " * 3000),
    (6, "Hello, World!!"),
]


@pytest.fixture(scope="module")
def word_ids(tokenizers):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in TEXTS}


def test_token_files_round_trip(spark, documents, tokenizers, word_ids, tmp_path):
    path = str(tmp_path / "files")
    token_files.write(documents(TEXTS), path, os.path.join(tokenizers, "word_bpe_49k.json"), end_id=2)
    found, start = {r.doc_id: r for r in token_files.read(spark, path).collect()}, 0
    for doc_id in sorted(word_ids):
        ids = [*word_ids[doc_id], 2]
        row = found[doc_id]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert [r.doc_id for r in token_files.read(spark, path, only=[6]).collect()] == [6]


def test_token_files_of_an_empty_table(spark, documents, tokenizers, tmp_path):
    path = str(tmp_path / "files")
    token_files.write(documents([]), path, os.path.join(tokenizers, "word_bpe_49k.json"), end_id=2)
    assert token_files.read(spark, path).count() == 0


def test_every_id_is_packed_once_without_gaps(documents, tokenizers, word_ids):
    rows = packing.pack(documents(TEXTS), os.path.join(tokenizers, "word_bpe_49k.json"), end_id=1, capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, ids in word_ids.items():
        own = sorted(pieces[doc_id], key=lambda row: row.start)
        assert [i for row in own for i in np.frombuffer(row.ids, "<u4").tolist()] == [*ids, 1]
        assert all(row.doc_tokens == len(ids) + 1 for row in own)
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(documents([]), os.path.join(tokenizers, "word_bpe_49k.json"), end_id=1).count() == 0


def test_few_long_documents_are_packed_in_several_groups(documents, tokenizers):
    docs = documents([(i, f"document {i} has many words, " * 200_000) for i in range(4)])
    rows = packing.pack(docs, os.path.join(tokenizers, "word_bpe_49k.json"), end_id=1).select("doc_id", "length", "doc_tokens", "sequence_id").collect()
    assert len({row.sequence_id >> 32 for row in rows}) > 1
    assert sum(row.length for row in rows) == sum({row.doc_id: row.doc_tokens for row in rows}.values())


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(5).integers(1, 100, 300)
    bins: list[list[int]] = []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        fits = next((b for b in bins if sizes[b].sum() + sizes[piece] <= 100), None)
        if fits is None:
            bins.append([piece])
        else:
            fits.append(piece)
    assert packing.first_fit_decreasing(sizes, 100) == bins


def test_pieces_equal_the_library(documents, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = sentence_pieces.with_pieces(documents(TEXTS), model)
    for row in sentence_pieces.with_decoded(encoded, model).collect():
        text = dict(TEXTS)[row.doc_id] or ""
        assert row.piece_ids == library.encode(text) and row.decoded == library.decode(library.encode(text))
    assert sentence_pieces.with_pieces(documents([]), model).count() == 0
    encoder = sentence_pieces.PieceEncoder(model)
    for word in ("▁hello", "▁▁▁▁▁▁▁the", "▁unbelievableness", "▁日本語x"):
        assert encoder.merge(word) == library.encode(word[1:].replace("▁", " "))
    words = ["▁end.\n\nNext", "▁", "▁a\x00b", "▁(x)=[y]||é\t\t1", "▁日本語.x", "▁the"]
    assert encoder.merge_all(words) == [encoder.merge(word) for word in words]
    assert len(encoder.parts) > len(words)
