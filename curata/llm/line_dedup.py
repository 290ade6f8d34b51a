"""Removal of lines that many documents share.

Two Bloom filters of fixed size tell lines seen once from lines seen more often. Only lines in
the second filter are suspected repeats; only they are shuffled, to be counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.heavy_keys import join_per_key
from curata.llm.worker_memory import giving_back
from curata.session import materialize

FILTER_BITS = 1 << 26
"""Bits of each filter (8 MB). A fuller filter suspects more lines and so shuffles more, never fewer."""
MIN_CHARS = 40
MIN_DOCUMENTS = 5
SEGMENTS = 64
_SPACE = b" \t\n\x0b\f\r"


def _keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """The key of each line: stripped and with A-Z in lower case; None when it is too short."""
    keys: list[bytes | None] = []
    for line in (text or "").encode().lower().split(b"\n"):
        key = line.strip(_SPACE)
        if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
            key = None
        keys.append(key)
    return keys


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filter positions of each hash: bytes, and the bit in each."""
    size = np.uint64(bits)
    at = np.stack([hashes % size, (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) % size])
    return (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)


def _seen(batches: Iterator[pa.RecordBatch], bits: int, min_chars: int) -> Iterator[pa.RecordBatch]:
    """One task's filters, in segments: bits set once or more, and bits set again."""
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for batch in batches:
        for text in batch.column(0):
            found = {xxhash.xxh3_64_intdigest(key) for key in _keys(text.as_py(), min_chars) if key is not None}
            if found:
                at, masks = _places(np.fromiter(found, np.uint64, len(found)), bits)
                again = (once[at] & masks > 0).all(axis=0)
                np.bitwise_or.at(twice, at[:, again], masks[:, again])
                np.bitwise_or.at(once, at, masks)
    width = bits // SEGMENTS // 8
    for k in range(SEGMENTS):
        part = slice(k * width, (k + 1) * width)
        if once[part].any():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the filters of several tasks: a bit that two tasks set, or one set again, is set again."""
    filters: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for segment, *parts in zip(*(column.to_pylist() for column in batch.columns)):
            once, twice = (np.frombuffer(part, np.uint8) for part in parts)
            if segment in filters:
                before, again = filters[segment]
                filters[segment] = [before | once, again | twice | before & once]
            else:
                filters[segment] = [once, twice]
    for segment, (_, twice) in filters.items():
        yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "twice": [twice.tobytes()]})


def repeat_filter(texts: DataFrame, bits: int = FILTER_BITS, min_chars: int = MIN_CHARS) -> np.ndarray:
    """The Bloom filter of lines seen in two documents or more, from a table with one text column.

    The filter has ``bits`` bits whatever the input's size, so it may go through the driver.
    """
    seen = texts.mapInArrow(lambda batches: giving_back(_seen(batches, bits, min_chars)), "segment int, once binary, twice binary")
    merged = seen.repartition(SEGMENTS, "segment").mapInArrow(_merged, "segment int, twice binary")
    width = bits // SEGMENTS // 8
    packed = np.zeros(bits // 8, np.uint8)
    for segment, twice in merged.collect():
        packed[segment * width : (segment + 1) * width] = np.frombuffer(twice, np.uint8)
    return packed


def _digest(key: bytes) -> bytes:
    return xxhash.xxh3_128_digest(key)


def _suspects(batches: Iterator[pa.RecordBatch], packed: np.ndarray, min_chars: int) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``line`` (a 128-bit digest), once for each suspected line of a document."""
    for batch in batches:
        ids, digests = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys = list({key for key in _keys(text.as_py(), min_chars) if key is not None})
            if keys and doc_id is not None:
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
                at, masks = _places(hashes, 8 * len(packed))
                repeated = (packed[at] & masks > 0).all(axis=0)
                found = [_digest(keys[i]) for i in np.flatnonzero(repeated)]
                digests += found
                ids += [doc_id] * len(found)
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "line": pa.array(digests, pa.binary())})


def shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> DataFrame:
    """For each document that loses lines: ``doc_id`` and the digests of those ``lines``.

    ``docs`` has the columns ``doc_id`` and ``text``. A line of at least ``min_chars`` code points
    found in ``min_documents`` documents stays only in the largest ``doc_id`` that holds it.
    """
    spark = docs.sparkSession
    packed = spark.sparkContext.broadcast(repeat_filter(docs.select("text"), bits, min_chars))
    found = docs.mapInArrow(lambda batches: giving_back(_suspects(batches, packed.value, min_chars)), "doc_id long, line binary")
    suspects = materialize(found.dropDuplicates(["doc_id", "line"]), "suspected-lines")
    counted = suspects.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
    shared = materialize(counted.filter(F.col("documents") >= min_documents), "shared-lines")
    dropped = join_per_key(suspects, shared, "line", "documents", "doc_id").filter(F.col("keeper") != F.col("doc_id"))
    return dropped.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))


def _without(min_chars: int) -> Column:
    @F.arrow_udf("struct<text: string, dropped: long>")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        kept, dropped = [], []
        for text, digests in zip(texts, lines):
            if not digests.is_valid:
                kept.append(None)
                dropped.append(0)
                continue
            text, gone = text.as_py(), set(digests.as_py())
            stay = [line for line, key in zip(text.split("\n"), _keys(text, min_chars)) if key is None or _digest(key) not in gone]
            kept.append("\n".join(stay))
            dropped.append(text.count("\n") + 1 - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(dropped, pa.int64())], ["text", "dropped"])

    return without


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> DataFrame:
    """Remove shared lines from ``text``; add ``n_lines`` (before) and ``n_dropped``.

    Lines end at ``\\n``; they are compared without white space at both ends and with A-Z in lower
    case. A null or empty text is one empty line and comes back empty; a text that loses all its
    lines becomes empty. Rows with one ``doc_id`` count as one document; those with a null one
    are neither counted nor changed. Other columns stay, but for the two that are added.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    losses = shared_lines(docs.select("doc_id", "text"), min_documents, min_chars, bits)
    losses = losses.select(F.col("doc_id").alias("_loser"), F.col("lines").alias("_lines"))
    joined = docs.join(losses, docs["doc_id"] == losses["_loser"], "left")
    cleaned = joined.withColumn("_clean", _without(min_chars)(F.when(F.col("_lines").isNotNull(), F.col("text")), "_lines"))
    return cleaned.select(
        *(F.coalesce("_clean.text", "text").alias("text") if name == "text" else F.col(f"`{name}`") for name in docs.columns),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.col("_clean.dropped").alias("n_dropped"),
    )
