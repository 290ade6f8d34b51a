"""Packing of tokenized documents into training sequences of one length with little padding.

Documents are dealt at random, by hash, to groups of bounded size; each group is packed on its
own by first-fit decreasing. A tournament tree over the free room of the bins finds the first bin
that holds a piece in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.token_files import encoded, id_type
from curata.llm.worker_memory import give_back

CAPACITY = 2048
GROUP_DOCUMENTS = 1024
"""Expected documents in a group, at most."""
GROUP_BYTES = 8 << 20
"""Expected UTF-8 bytes of text in a group, at most, so that long documents make more groups."""
SPARE = 16
"""Bins of a group with more room left than this are poured together."""
PIECES = "doc_id long, start long, doc_tokens long, ids binary"


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers; larger pieces are placed first, each in the first bin with room.

    Node ``i`` of the tree has the larger room of its children ``2 i`` and ``2 i + 1``; the leaves are
    the bins, all empty at first.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins: list[list[int]] = [[] for _ in sizes]
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[node - leaves].append(piece)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return [pieces for pieces in bins if pieces]


def place(sizes: np.ndarray, capacity: int = CAPACITY) -> Iterator[tuple[int, int, int, int, int]]:
    """Where each part of each piece goes: piece, first id, number of ids, bin, offset in the bin.

    Bins that first-fit decreasing leaves with much room are few; their pieces are laid end to end
    and cut at the capacity, so at most one sequence of a group has more than ``SPARE`` ids of padding.
    """
    number, loose = 0, []
    for pieces in first_fit_decreasing(sizes, capacity):
        if capacity - int(sizes[pieces].sum()) > SPARE:
            loose += pieces
            continue
        offset = 0
        for piece in pieces:
            yield piece, 0, int(sizes[piece]), number, offset
            offset += int(sizes[piece])
        number += 1
    offset = 0
    for piece in loose:
        first, left = 0, int(sizes[piece])
        while left:
            part = min(left, capacity - offset)
            yield piece, first, part, number, offset
            first, left, offset = first + part, left - part, offset + part
            if offset == capacity:
                number, offset = number + 1, 0


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int, width: np.dtype) -> Iterator[pa.RecordBatch]:
    """Pieces of at most ``capacity`` ids."""
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "doc_tokens", "ids"])

    for doc_id, ids in encoded(batches, tokenizer, end_id):
        narrow = ids.astype(width)
        rows += [(doc_id, start, len(ids), narrow[start : start + capacity].tobytes()) for start in range(0, len(ids), capacity)]
        if len(rows) >= 2000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def _pack(table: pa.Table, capacity: int, width: np.dtype) -> pa.Table:
    """Pack one group; rows are put in order first, so that a task run again gives the same bins."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
    group, doc_ids, starts, totals = (table.column(name).to_pylist() for name in ("group", "doc_id", "start", "doc_tokens"))
    pieces = [np.frombuffer(value.as_py(), width) for value in table.column("ids")]
    placed = list(place(np.array([len(ids) for ids in pieces], np.int64), capacity))
    columns = {
        "doc_id": pa.array([doc_ids[i] for i, *_ in placed], pa.int64()),
        "start": pa.array([starts[i] + first for i, first, *_ in placed], pa.int64()),
        "length": pa.array([size for _, _, size, _, _ in placed], pa.int64()),
        "doc_tokens": pa.array([totals[i] for i, *_ in placed], pa.int64()),
        "sequence_id": pa.array([(group[0] << 32) + number for *_, number, _ in placed], pa.int64()),
        "offset": pa.array([offset for *_, offset in placed], pa.int64()),
        "ids": pa.array([pieces[i][first : first + size].astype("<u4").tobytes() for i, first, size, *_ in placed], pa.binary()),
    }
    return pa.table(columns)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pack the documents (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens`` (ids of the document, ``end_id`` included), ``sequence_id``, ``offset`` in the
    sequence and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text is its end id
    alone; rows with one id are documents of their own; an empty table gives no pieces.
    """
    count, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-count // GROUP_DOCUMENTS), -(-size // GROUP_BYTES))
    texts, width = docs.select(F.col("doc_id").cast("long"), "text"), id_type(tokenizer, end_id)
    pieces = texts.mapInArrow(partial(_cut, tokenizer=tokenizer, end_id=end_id, capacity=capacity, width=width), PIECES)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

    def packed(group: pa.Table) -> pa.Table:
        bins = _pack(group, capacity, width)
        give_back()
        return bins

    return dealt.groupBy("group").applyInArrow(packed, schema)
