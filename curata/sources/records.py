r"""Records of CSV and JSON Lines objects of any size, split in parallel.

An object comes in chunks of bytes. Where a CSV record ends depends on whether a line break stands inside
quotes, and so on all text before it. Each chunk is therefore scanned once for every state it may begin in;
chaining these short summaries gives every chunk its true state and the number of its first record. Only
the pieces of records that cross a chunk's edge are then brought together.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.session import materialize

CHUNK_BYTES = 4 << 20
# What a chunk may begin in: a new record, a new field, an unquoted field, quotes, or right after a quote in quotes.
RECORD, FIELD, PLAIN, QUOTED, QUOTE = STATES = range(5)

_INSIDE = re.compile(rb'(?:[^"]++|"")*+("?)')
_NEXT = re.compile(rb'\n|(?<=[,\n])"')
_BLANK = re.compile(rb"\r?\n")


def csv_ends(data: bytes, state: int) -> tuple[list[int], int]:
    """Where records end in ``data`` that begins in ``state``, and the state it leaves.

    A quote opens a quoted field only at the field's start; a doubled one inside stands for itself.
    Blank lines are no records: they belong to the record after them.
    """
    ends: list[int] = []
    at = record = 0
    quoted = state == QUOTED or state == QUOTE and data[:1] == b'"'
    if state == QUOTE and quoted:
        at = 1
    elif state in (RECORD, FIELD) and data[:1] == b'"':
        quoted, at = True, 1
    fresh = state == RECORD
    while at < len(data):
        if quoted:
            found = _INSIDE.match(data, at)
            at, quoted = found.end(), False
            if not found[1]:
                return ends, QUOTED
            if at == len(data):
                return ends, QUOTE
            continue
        found = _NEXT.search(data, at)
        if found is None:
            break
        at = found.end()
        if found[0] == b'"':
            quoted = True
        elif not (fresh and _BLANK.fullmatch(data, record, at)):
            ends.append(at)
            fresh = True
        if not quoted:
            record = at
    if quoted:
        return ends, QUOTED
    if fresh and data[record:].strip(b"\r") == b"":
        return ends, RECORD
    return ends, FIELD if data[-1:] == b"," else PLAIN


def line_ends(data: bytes, state: int) -> tuple[list[int], int]:
    """Where lines end in ``data``, blank ones included, and whether a line is left open."""
    ends = (np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1).tolist()
    return ends, PLAIN if len(data) > (ends[-1] if ends else 0) or not ends and state != RECORD else RECORD


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"object_key": batch.column(0), "at": batch.column(1)}
        scans = [[(csv_ends if is_csv else line_ends)(data.as_py(), state) for state in STATES] for is_csv, data in zip(batch.column(2).to_pylist(), batch.column(3))]
        rows["ends"] = pa.array([[len(ends) for ends, _ in scan] for scan in scans], pa.list_(pa.int64()))
        rows["leaves"] = pa.array([[state for _, state in scan] for scan in scans], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict(rows)


def _chained(chunks: pa.Table) -> pa.Table:
    """The state and the first record of each chunk of one object, and with its last chunk the number of records."""
    state, record, found = RECORD, 0, []
    rows = chunks.sort_by("at").to_pylist()
    for row in rows:
        found.append((row["object_key"], row["at"], state, record, None))
        record, state = record + row["ends"][state], row["leaves"][state]
    found[-1] = (*found[-1][:4], record + (state != RECORD))
    kinds = (pa.string(), *[pa.int64()] * 4)
    return pa.table([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["object_key", "at", "state", "first", "records"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of a chunk; ``whole`` is false for those that may go on in another chunk."""
    for batch in batches:
        for key, at, is_csv, data, state, first in zip(*(column.to_pylist() for column in batch.columns)):
            ends, _ = (csv_ends if is_csv else line_ends)(data, state)
            pieces = [data[low:high] for low, high in zip([0, *ends], [*ends, len(data)])]
            whole = [True] * len(ends) + [False]
            whole[0] = bool(ends) and state == RECORD
            if not pieces[-1]:
                del pieces[-1], whole[-1]
            n = len(pieces)
            columns = [pa.array([key] * n, pa.string()), pa.array(range(first, first + n), pa.int64()), pa.array([at] * n, pa.int64())]
            columns += [pa.array([is_csv] * n, pa.bool_()), pa.array(pieces, pa.binary()), pa.array(whole, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["object_key", "record", "at", "is_csv", "piece", "whole"])


def chunk_states(chunks: DataFrame) -> DataFrame:
    """``object_key``, ``at``, ``state`` and ``first`` record of each chunk; ``records`` of the object with its last one."""
    summaries = chunks.select("object_key", "at", "is_csv", "data").mapInArrow(_summaries, "object_key string, at long, ends array<long>, leaves array<long>")
    return summaries.groupBy("object_key").applyInArrow(_chained, "object_key string, at long, state long, first long, records long")


def split_records(chunks: DataFrame, states: DataFrame) -> DataFrame:
    """All records of the chunks: ``object_key``, ``record`` (from 0), ``is_csv`` and ``text`` without its line end.

    ``chunks`` has ``object_key``, ``at`` (the offset of the chunk, or any number in the same order), ``is_csv`` and
    ``data``; ``states`` comes from :func:`chunk_states`. Objects missing in ``states`` are left out. Bytes that
    are not UTF-8 become U+FFFD.
    """
    placed = chunks.join(states.select("object_key", "at", "state", "first"), ["object_key", "at"])
    schema = "object_key string, record long, at long, is_csv boolean, piece binary, whole boolean"
    pieces = materialize(placed.select("object_key", "at", "is_csv", "data", "state", "first").mapInArrow(_pieces, schema), "record-pieces")
    parts = pieces.filter("NOT whole").groupBy("object_key", "record", "is_csv").agg(F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda text, part: F.concat(text, part["piece"]))
    every = pieces.filter("whole").select("object_key", "record", "is_csv", "piece").unionByName(parts.withColumn("piece", joined).drop("parts"))
    text = F.regexp_replace(F.make_valid_utf8(F.col("piece").cast("string")), r"\r?\n\z", "")
    text = F.when(F.col("is_csv"), F.regexp_replace(text, r"\A[\r\n]+", "")).otherwise(text)
    return every.select("object_key", "record", "is_csv", text.alias("text")).filter("NOT is_csv OR text != ''")


@F.arrow_udf(T.ArrayType(T.StringType()))
def csv_values(records: pa.Array) -> pa.Array:
    """The fields of each CSV record."""
    csv.field_size_limit(sys.maxsize)
    return pa.array([next(csv.reader([record.as_py()]), []) for record in records], pa.list_(pa.string()))


def named_fields(records: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """CSV records as ``object_key``, ``source_row`` (from 1) and one text column for each of ``names``.

    Each object's first record is its header and decides the order of its own fields. Missing fields are
    null; fields that are not asked for are dropped.
    """
    split = materialize(records.filter("is_csv").select("object_key", "record", csv_values("text").alias("fields")), "csv-records")
    headers = split.filter("record = 0").select("object_key", F.col("fields").alias("header"))
    rows = split.filter("record > 0").join(headers, "object_key")
    columns = [F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int")).alias(name) for name in names]
    return rows.select("object_key", F.col("record").alias("source_row"), *columns)


def content_chunks(objects: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of objects held as ``content``: ``object_key``, ``at``, ``is_csv`` and ``data``."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("content") - 1, F.lit(0)), F.lit(chunk_bytes))
    cut = objects.select("object_key", "is_csv", "content", F.explode(starts).alias("start"))
    data = F.substring("content", F.col("start") + 1, F.lit(chunk_bytes))
    return cut.select("object_key", F.col("start").cast("long").alias("at"), "is_csv", data.alias("data"))


def _lines_joined(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Lines of a file scan joined to chunks again, each within one block of a file."""
    place, at, lines, size = None, 0, [], 0

    def chunk() -> pa.RecordBatch:
        columns = [[place[0]], [at], [True], [b"".join(lines)]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.binary()))], ["object_key", "at", "is_csv", "data"])

    for batch in batches:
        for file, block, line in zip(*(column.to_pylist() for column in batch.columns)):
            if lines and ((file, block) != place or size > chunk_bytes):
                yield chunk()
                at, lines, size = at + size, [], 0
            if (file, block) != place:
                place, at = (file, block), block
            lines += (line, b"\n")
            size += len(line) + 1
    if lines:
        yield chunk()


def file_chunks(spark: SparkSession, paths, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of stored CSV files of any size, read in parallel; ``object_key`` is the file's path."""
    lines = spark.read.option("lineSep", "\n").text(paths)
    scanned = lines.select(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.col("value").cast("binary"))
    return scanned.mapInArrow(lambda batches: _lines_joined(batches, chunk_bytes), "object_key string, at long, is_csv boolean, data binary")
