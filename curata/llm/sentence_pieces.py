"""SentencePiece encoding by an agenda of adjacent symbol pairs, and decoding.

For vocabularies of merge type (byte-pair encoding with scores). No piece of such a vocabulary has
a space mark after another character, so a text is encoded word by word, and a worker keeps the
ids of words it has met. Nor can a piece reach over two neighbouring characters that no piece
holds, such as a full stop before a line break, so words are cut there and the agenda runs once for
each distinct part. Every new word is checked against the sentencepiece library.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.word_tokens import gather, slices

MARK = "▁"
MEMORY_WORDS = 700_000
MEMORY_PARTS = 300_000
_PAIRS = 1 << 22
_PLACE = (1 << 32) - 1
_LATER_SPACES = re.compile("^ |(?<= ) ")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pairs(codes: np.ndarray) -> np.ndarray:
    """A number below ``_PAIRS`` for each two neighbouring code points; different pairs may share one."""
    return (codes[:-1] * np.uint32(40503) + codes[1:]) % np.uint32(_PAIRS)


class PieceEncoder:
    """A SentencePiece model of merge type, with a memory of words.

    ``known`` numbers the words met so far; word ``i`` has the ids ``ids[begins[i]:begins[i + 1]]``.
    ``parts`` has the ids of parts of words. ``joinable`` tells pairs of neighbours that some piece holds.
    ``differing`` counts words that the library encodes otherwise; its ids are then used.
    """

    def __init__(self, path: str):
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(library.vocab_size())
        merged = [i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.pieces = {library.id_to_piece(i): i for i in merged}
        order = {score: rank for rank, score in enumerate(sorted({library.get_score(i) for i in merged}, reverse=True))}
        self.ranks = {piece: order[library.get_score(i)] * (_PLACE + 1) for piece, i in self.pieces.items()}
        if any(MARK in piece.lstrip(MARK) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that reach over the end of a word")
        self.bytes = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.joinable = np.zeros(_PAIRS, bool)
        self.joinable[_pairs(_code_points(" ".join(self.pieces)))] = True
        self.differing = 0
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.parts: dict[str, list[int]] = {}
        self.ids, self.begins = np.empty(0, np.int32), np.zeros(1, np.int64)

    def merge(self, word: str) -> list[int]:
        """Ids of a word or part of one: the adjacent pair with the best score is joined first, the leftmost of equal ones.

        The agenda holds pairs as one number each, by score and place. A pair whose symbols have changed since it
        was entered no longer has its score, and is passed over. A space stands for what is joined to its left.
        """
        ranks, symbols = self.ranks, [*word, " "]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(word)))
        pairs = enumerate(map(ranks.get, map(add, symbols, word[1:])))
        agenda = [rank + left for left, rank in pairs if rank is not None]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & _PLACE
            right = after[left]
            joined = symbols[left] + symbols[right]
            if ranks.get(joined) != entry - left:
                continue
            symbols[left], symbols[right] = joined, " "
            after[left] = following = after[right]
            before[following] = left
            rank = ranks.get(joined + symbols[following])
            if rank is not None:
                heappush(agenda, rank + left)
            previous = before[left]
            rank = ranks.get(symbols[previous] + joined)
            if rank is not None:
                heappush(agenda, rank + previous)
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self.pieces:
                ids.append(self.pieces[symbol])
            elif symbol != " ":
                ids += [self.bytes[byte] for byte in symbol.encode()]
        return ids

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Ids of each word (words have no spaces), merging every distinct part once."""
        if not words:
            return []
        codes = _code_points(" ".join(words))
        cuts = np.flatnonzero(~self.joinable[_pairs(codes)]) + 1
        cuts = cuts[(codes[cuts] != 32) & (codes[cuts - 1] != 32)]
        parts = np.insert(codes, cuts, 32).tobytes().decode("utf-32-le").split(" ")
        if len(self.parts) > MEMORY_PARTS:
            self.parts = {}
        for part in set(parts).difference(self.parts):
            self.parts[part] = self.merge(part)
        ids = list(map(self.parts.__getitem__, parts))
        ends = np.flatnonzero(codes == 32)
        last = (np.arange(1, len(words)) + np.searchsorted(cuts, ends)).tolist() + [len(parts)]
        return [ids[i] if j == i + 1 else list(chain.from_iterable(ids[i:j])) for i, j in zip([0, *last], last)]

    def _learn(self, words: list[str]) -> None:
        found = self.merge_all([MARK + word for word in words])
        for i, ids in enumerate(self.library.encode([word or " " for word in words], num_threads=1)):
            if words[i] and found[i] != ids:
                found[i] = ids
                self.differing += 1
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.int32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin (n + 1 positions).

        A text begins with a space mark of its own. Of several spaces in a row the first parts two
        words and the others begin the second one. A null or empty text has no ids.
        """
        texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
        several = pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " "))
        if pc.any(several).as_py():
            plain = texts.to_pylist()
            for i in np.flatnonzero(several.to_numpy(zero_copy_only=False)).tolist():
                plain[i] = _LATER_SPACES.sub(MARK, plain[i])
            texts = pa.array(plain, texts.type)
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.known]
        if len(self.known) + len(new) > MEMORY_WORDS:
            self._forget()
            new = distinct
        self._learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = gather(self.ids, self.begins, numbers[coded.indices.to_numpy()])
        offsets = words.offsets.to_numpy().astype(np.int64)
        begins = ends[offsets - offsets[0]]
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        if empty.any():  # an empty text has one empty word, but not its mark
            keep = np.ones(len(ids), bool)
            keep[begins[:-1][empty]] = False
            begins = begins - np.concatenate([[0], np.cumsum(empty)])
            ids = ids[keep]
        return ids, begins


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder, kept between tasks."""
    return PieceEncoder(path)


def with_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the column ``ids``: the piece ids of each text, without begin or end ids; null is empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, parts = piece_encoder(model), []
        for part in slices(texts):
            found, begins = encoder.encode(part)
            parts.append(pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(ids, encode(F.col(f"`{text}`")))


def with_decoded(docs: DataFrame, model: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the text that each row's ids stand for; null ids give an empty one."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        library = piece_encoder(model).library
        return pa.array([library.decode(row.values.to_numpy().tolist()) if row.is_valid else "" for row in rows], pa.string())

    return docs.withColumn(text, decode(F.col(f"`{ids}`")))
