"""Token ids of whole texts, encoding each distinct word once.

The tokenizer must split texts at white space and drop it, and treat A-Z as a-z; its ids for a
text are then those of the text's words in turn. Words repeat, so a worker keeps the ids of
words it has met and calls the tokenizers library for new ones only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SLICE_BYTES = 4 << 20
"""Text encoded at once; a longer text is a slice of its own."""
MEMORY_WORDS = 250_000
"""Words that a worker remembers before it starts anew."""
_MARKS = ".,;:!?*$%&#"


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string array into runs of rows with about ``most`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for low, high in zip(edges, edges[1:]):
        if high > low:
            yield texts.slice(low, high - low)


def gather(values: np.ndarray, begins: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[begins[i]:begins[i + 1]]`` of every picked ``i``; also where each begins."""
    sizes = np.diff(begins)[picked]
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
    shift = np.repeat(begins[:-1][picked] - ends[:-1], sizes)
    return values[np.arange(ends[-1]) + shift], ends


class WordTokenizer:
    """A tokenizers file with a memory of words.

    ``known`` numbers the words met so far; word ``i`` has the ids ``ids[begins[i]:begins[i + 1]]``.
    Word 0 is the empty one.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.lower_ascii = Tokenizer(self.tokenizer.model)  # the same model, without normalising
        self.lower_ascii.pre_tokenizer = self.tokenizer.pre_tokenizer
        ends = [token for token in self.tokenizer.get_vocab() if token.endswith("</w>")]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[self.tokenizer.token_to_id(token) for token in ends]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.begins = {"": 0}, np.empty(0, np.uint32), np.zeros(2, np.int64)

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.begins = np.concatenate([self.begins, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self, words: set[str]) -> None:
        """Encode new words. Those of letters only go many to a text, as the tokens that end them show where to cut.

        Words are in lower case already, so those in ASCII need no normalising.
        """
        plain = [word for word in words if word.isalpha()]
        for tokenizer, part in (
            (self.lower_ascii, [word for word in plain if word.isascii()]),
            (self.tokenizer, [word for word in plain if not word.isascii()]),
        ):
            lines = [" ".join(part[i : i + 1000]) for i in range(0, len(part), 1000)]
            found = tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(line.ids for line in found), np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(part):
                self._add(part, ids, ends)
        rest = list(words.difference(self.known))
        found = [line.ids for line in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        self._add(rest, np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([len(ids) for ids in found], dtype=np.int64))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Two known words for each word: marks after a letter are words of their own, so they are looked up apart."""
        bare = [word.rstrip(_MARKS) for word in words]
        marks = [word[len(core) :] if len(core) < len(word) else "" for word, core in zip(words, bare)]
        for i in [i for i, mark in enumerate(marks) if mark and not (bare[i][-1:].isalpha() and "<|" not in bare[i])]:
            bare[i], marks[i] = words[i], ""
        new = {*bare, *marks}.difference(self.known)
        if len(self.known) + len(new) > MEMORY_WORDS:
            self._forget()
            new = {*bare, *marks} - {""}
        if new:
            self._learn(new)
        pairs = np.empty((len(words), 2), np.int64)
        for k, part in enumerate((bare, marks)):
            pairs[:, k] = np.fromiter(map(self.known.__getitem__, part), np.int64, len(part))
        return pairs.ravel()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin (n + 1 positions); null is empty."""
        words = pc.split_pattern(texts.fill_null(""), " ")
        coded = words.flatten().dictionary_encode()
        lower = pc.if_else(pc.match_substring(coded.dictionary, "<|"), coded.dictionary, pc.ascii_lower(coded.dictionary))
        numbers = self._numbers(lower.to_numpy(zero_copy_only=False).tolist())
        distinct, begins = gather(self.ids, self.begins, numbers)
        ids, ends = gather(distinct, begins[::2], coded.indices.to_numpy())
        offsets = words.offsets.to_numpy().astype(np.int64)
        return ids, ends[offsets - offsets[0]]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept between tasks.

    Spark runs one task per core, so threads of the library's own would only take more memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
