"""64-bit hashes of words and word shingles, computed over whole Arrow batches with numpy.

Words are the longest runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Text hashed at once. A longer text is hashed in pieces, cut at white space."""

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(20_240_517).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > BLOCK_BYTES:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if not _TABLES:
        _TABLES[0] = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)
    return _TABLES[0]


def _hash_block(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word starts and word hashes of ``data``; a text begins at each of ``begins``."""
    solid = ~_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = begins[(begins > 0) & (begins < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    powers, inverse = _tables(len(data))
    sums = np.cumsum(_CODES[data] * powers[: len(data)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return starts, mix((sums[ends] - before) * inverse[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string array, and where each text's words begin (n + 1 positions).

    A null text has no words.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    if len(texts) == 0:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    begins = offsets - offsets[0]
    found, where, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):  # cut before a text's beginning or at white space, never inside a word
            cut = int(begins[np.searchsorted(begins, end, "right") - 1])
            if cut <= at:
                gaps = np.flatnonzero(_SPACE[data[at:end]])
                cut = at + int(gaps[-1]) + 1 if len(gaps) else 0
            while cut <= at:
                gap = np.flatnonzero(_SPACE[data[end : end + BLOCK_BYTES]])
                bound = int(begins[np.searchsorted(begins, end, "left")])
                end = min(end + (int(gap[0]) + 1 if len(gap) else BLOCK_BYTES), bound)
                cut = end if len(gap) or end == bound else 0
            end = cut
        low, high = np.searchsorted(begins, [at, end])
        starts, hashes = _hash_block(data[at:end], begins[low:high] - at)
        found.append(hashes)
        where.append(starts + at)
        at = end
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(where), begins)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words, begins = word_hashes(texts)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        joined = mix(joined + words[k : k + len(joined)] * np.uint64(2 * k + 1))
    for low, high in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if high - low >= size:
            own = np.sort(joined[low : high - size + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]
        elif high > low:
            short = np.full(1, high - low, np.uint64)
            for word in words[low:high]:
                short = mix(short * _BASE + word)
            yield short
        else:
            yield words[:0]
