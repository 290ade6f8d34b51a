"""Removal of text that occurs earlier in the corpus, by sorting suffixes one bucket at a time.

A suffix array of a whole corpus takes many times its size. Here only suffixes that may repeat are
sorted, and a task sorts one bucket of them at a time. A difference cover tells which: positions are
sampled so that any two equal strings of ``length`` bytes have a sampled position at the same distance
from their starts. Where the text behind no sampled position repeats, no suffix does either. Suffixes
with equal beginnings fall in one bucket and come to lie side by side in it, earliest first.

Texts are kept in blocks in the order of their ids. A block sends a bucket the fingerprints of its
suffixes and gets one bit back for each, so positions are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.word_hashes import mix
from curata.session import materialize

LENGTH = 100
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
"""Every distance below the period is that of two numbers of the cover, modulo the period."""
BLOCK_BYTES = 2 << 20
BUCKET_SUFFIXES = 3_000_000
"""Suffixes that one bucket holds on average."""
PASSES = 4
"""The buckets are dealt to so many passes over the text, one after another, so that the shuffled fingerprints take less disk."""
PIECE = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20_270_110).integers(1, 1 << 63, 256, dtype=np.uint64)
_tables: list[np.ndarray] = []

Positions = Callable[[np.ndarray], np.ndarray]


def _powers(n: int) -> list[np.ndarray]:
    if not _tables or len(_tables[0]) < n:
        bases = np.array([_BASE, pow(_BASE, -1, 1 << 64)], np.uint64)
        _tables[:] = [np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)])) for base in bases]
    return _tables


def fingerprints(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit fingerprints of ``data[i:i + length]`` for every ``i`` of the sorted ``at``."""
    found = np.empty(len(at), np.uint64)
    powers, inverse = _powers(PIECE + length)
    for low in range(0, len(data), PIECE):
        first, last = np.searchsorted(at, [low, low + PIECE])
        if first < last:
            part, i = data[low : low + PIECE + length - 1], at[first:last] - low
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_CODES[part] * powers[: len(part)], out=sums[1:])
            found[first:last] = mix((sums[i + length] - sums[i]) * inverse[i])
    return found


def with_room(sizes: np.ndarray, length: int, cover: bool = False) -> np.ndarray:
    """Positions in texts laid end to end with ``length`` bytes of their text behind them; all, or those of the cover."""
    pattern = np.ones(PERIOD, bool)
    if cover:
        pattern[:] = False
        pattern[list(COVER)] = True
    pattern = np.resize(pattern, max(0, int(sizes.max(initial=0)) - length + 1))
    chosen, at = np.zeros(int(sizes.sum()), bool), 0
    for size in sizes.tolist():
        if size >= length:
            chosen[at : at + size - length + 1] = pattern[: size - length + 1]
        at += size
    return np.flatnonzero(chosen)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts laid end to end; the numbers of blocks follow the order of the rows."""
    number = TaskContext.get().partitionId() << 32
    ids, texts, total = [], [], 0

    def block() -> pa.RecordBatch:
        columns = {"block": pa.array([number], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64()))}
        columns |= {"sizes": pa.array([[len(text) for text in texts]], pa.list_(pa.int64())), "data": pa.array([b"".join(texts)], pa.binary())}
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = (text.as_py() or "").encode()
            if texts and total + len(text) > BLOCK_BYTES:
                yield block()
                number, ids, texts, total = number + 1, [], [], 0
            ids.append(doc_id)
            texts.append(text)
            total += len(text)
    if texts:
        yield block()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, with lists and bytes as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            for name in {"sizes", "starts"} & row.keys():
                row[name] = row[name].values.to_numpy(zero_copy_only=False)
            yield row | {"block": row["block"].as_py(), "data": np.frombuffer(row["data"].as_buffer(), np.uint8)}


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _sent(batches: Iterator[pa.RecordBatch], choose: Positions, length: int, buckets: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of a block's chosen suffixes, by bucket and in the order of the text, for the buckets of this pass."""
    for row in _rows(batches):
        hashes = fingerprints(row["data"], choose(row["sizes"]), length)
        bucket = _bucket_of(hashes, buckets)
        mine = bucket % PASSES == turn
        hashes, bucket = hashes[mine], bucket[mine]
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        parts = [part.tobytes() for part in np.split(hashes[order], starts[1:])] if len(found) else []
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([row["block"]] * len(found), pa.int64()), pa.array(parts, pa.binary())], ["bucket", "block", "hashes"])


def _sorted(batches: Iterator[pa.RecordBatch], later_only: bool) -> Iterator[pa.RecordBatch]:
    """Sort one bucket after another and mark suffixes whose beginnings repeat, or only those that come later than an equal one."""
    rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()))
    for bucket, group in groupby(rows, key=lambda row: row[0]):
        _, blocks, parts = zip(*group)
        hashes = np.frombuffer(b"".join(parts), np.uint64)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        marks, equal = np.zeros(len(hashes), bool), ranked[1:] == ranked[:-1]
        marks[order[1:]] = equal
        if not later_only:
            marks[order[:-1]] |= equal
        ends = np.cumsum([len(part) // 8 for part in parts])
        bits = [np.packbits(part).tobytes() for part in np.split(marks, ends[:-1])]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array([bucket] * len(bits), pa.int64()), pa.array(bits, pa.binary())], ["block", "bucket", "bits"])


def _with_marks(texts: DataFrame, choose: Positions, length: int, buckets: int, later_only: bool) -> DataFrame:
    """Add ``marks`` to each block: the bits of its chosen suffixes, by bucket."""
    found = None
    for turn in range(PASSES):
        sent = texts.select("block", "sizes", "data").mapInArrow(partial(_sent, choose=choose, length=length, buckets=buckets, turn=turn), "bucket long, block long, hashes binary")
        dealt = sent.repartition("bucket").sortWithinPartitions("bucket", "block")
        marked = materialize(dealt.mapInArrow(partial(_sorted, later_only=later_only), "block long, bucket long, bits binary"), "suffix-marks")
        found = marked if found is None else found.unionByName(marked)
    marks = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "bits"))).alias("marks"))
    return texts.join(marks, "block")


def _marked(row: dict, choose: Positions, length: int, buckets: int) -> np.ndarray:
    """The positions of a block whose suffixes were marked."""
    at = choose(row["sizes"])
    bucket = _bucket_of(fingerprints(row["data"], at, length), buckets)
    counts, marks = np.bincount(bucket, minlength=buckets), np.zeros(len(at), bool)
    parts = [np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=counts[part["bucket"]]) for part in row["marks"].as_py()]
    marks[np.argsort(bucket, kind="stable")] = np.concatenate(parts) if parts else False
    return at[marks]


def _covered(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges."""
    edges = np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def _suspects(batches: Iterator[pa.RecordBatch], choose: Positions, length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Of each block, the runs of suffixes that may repeat, with the text they need."""
    for row in _rows(batches):
        sizes = row["sizes"]
        at = _marked(row, choose, length - PERIOD + 1, buckets)
        ends = np.cumsum(sizes)
        text_starts = (ends - sizes)[np.searchsorted(ends, at, "right")]
        possible = np.zeros(len(row["data"]) + 2, bool)
        possible[with_room(sizes, length) + 1] = True
        possible[1:-1] &= _covered(np.maximum(at - PERIOD + 1, text_starts), at + 1, len(row["data"]))
        edges = np.flatnonzero(possible[1:] != possible[:-1])
        begins, stops = edges[::2], edges[1::2] + length - 1
        data = b"".join(row["data"][begin:stop].tobytes() for begin, stop in zip(begins.tolist(), stops.tolist()))
        if len(begins):
            columns = {"block": [row["block"]], "starts": [begins], "sizes": [stops - begins], "data": [data]}
            yield pa.RecordBatch.from_pydict(columns)


def _repeats(batches: Iterator[pa.RecordBatch], choose: Positions, length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Of each block, the ranges of bytes that suffixes with an earlier copy begin with."""
    for row in _rows(batches):
        at = _marked(row, choose, length, buckets)
        ends = np.cumsum(row["sizes"])
        run = np.searchsorted(ends, at, "right")
        at = at - (ends - row["sizes"])[run] + row["starts"][run]
        if len(at):
            breaks = np.flatnonzero(np.diff(at) > length) + 1
            begins, lasts = at[np.concatenate([[0], breaks])], at[np.concatenate([breaks - 1, [len(at) - 1]])]
            yield pa.RecordBatch.from_pydict({"block": [row["block"]], "begins": [begins], "ends": [lasts + length]})


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        data, at = row["data"], 0
        gone = np.zeros(len(data), bool)
        if row["begins"].is_valid:
            gone = _covered(*(row[name].values.to_numpy() for name in ("begins", "ends")), len(data))
        found = []
        for doc_id, size in zip(row["ids"].as_py(), row["sizes"].tolist()):
            text, out = data[at : at + size], gone[at : at + size]
            removed = int(out.sum())
            runs = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum()) if removed else 0
            found.append((doc_id, size, removed, runs, (text[~out] if removed else text).tobytes()))
            at += size
        kinds = (*[pa.int64()] * 4, pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a row with a smaller ``doc_id`` (null first; equal ids by text), or further to the front
    of the same text. Strings are judged on the texts as given, may overlap and never cross texts. Returns
    one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept``, the bytes that stay; a cut may fall inside a character. A null text is empty. Two different
    strings count as equal only when their 64-bit fingerprints collide.
    """
    if length < PERIOD + 8:
        raise ValueError(f"length must be at least {PERIOD + 8}")
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = materialize(rows.mapInArrow(_blocks, "block long, ids array<long>, sizes array<long>, data binary"), "text-blocks")
    sampled = partial(with_room, length=length - PERIOD + 1, cover=True)
    buckets = _buckets(blocks, len(COVER) / PERIOD)
    marked = _with_marks(blocks, sampled, length - PERIOD + 1, buckets, later_only=False).drop("ids")
    runs = "block long, starts array<long>, sizes array<long>, data binary"
    suspects = materialize(marked.mapInArrow(partial(_suspects, choose=sampled, length=length, buckets=buckets), runs), "suspect-text")
    every = partial(with_room, length=length)
    buckets = _buckets(suspects, 1)
    marked = _with_marks(suspects, every, length, buckets, later_only=True)
    repeats = marked.mapInArrow(partial(_repeats, choose=every, length=length, buckets=buckets), "block long, begins array<long>, ends array<long>")
    return blocks.join(materialize(repeats, "repeated-ranges"), "block", "left").mapInArrow(_cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _buckets(texts: DataFrame, share: float) -> int:
    """How many buckets hold the suffixes at this share of all positions."""
    total = texts.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    return max(PASSES, -(-int(total * share) // BUCKET_SUFFIXES))
