"""Token files: the ids of every document, compressed one by one with a shared dictionary.

A folder of token files holds two Parquet tables. ``dictionary`` has one row: the zstandard
dictionary, its SHA-256 and the width of a stored id. ``blocks`` has blocks of documents in
ascending order: a payload of one zstandard frame per document, and an index of ids, sizes and
offsets. Any document is read by decompressing its own frame. Spark writes both tables, so a task
that is lost and run again leaves nothing behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.word_tokens import slices, word_tokenizer
from curata.llm.worker_memory import give_back

SAMPLE_DOCUMENTS = 1000
SAMPLE_TOKENS = 4096
"""The dictionary is trained on so many documents at most, up to so many ids of each."""
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
BLOCKS = (
    "part int, block int, first_token long, n_tokens long, dictionary string, doc_ids array<long>, "
    "sizes array<long>, offsets array<long>, payload binary"
)


def id_type(tokenizer: str, end_id: int) -> np.dtype:
    """The narrowest little-endian type that holds all ids."""
    largest = max(end_id, word_tokenizer(tokenizer).tokenizer.get_vocab_size() - 1)
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """``doc_id`` and ids of each row (``doc_id``, ``text``), with ``end_id`` after the text's own ids."""
    words = word_tokenizer(tokenizer)
    for batch in batches:
        doc_ids, at = batch.column(0).to_pylist(), 0
        for texts in slices(batch.column(1)):
            ids, begins = words.encode(texts)
            begins = begins.tolist()
            for low, high in zip(begins, begins[1:]):
                whole = np.empty(high - low + 1, np.uint32)
                whole[:-1], whole[-1] = ids[low:high], end_id
                yield doc_ids[at], whole
                at += 1
        give_back()


def _train(docs: DataFrame, tokenizer: str, end_id: int, width: np.dtype) -> bytes:
    """A dictionary from the documents with the smallest id hashes; raw ids when they are too few to train on."""
    chosen = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids in encoded(batches, tokenizer, end_id):
            yield pa.RecordBatch.from_pydict({"ids": [ids[:SAMPLE_TOKENS].astype(width).tobytes()]})

    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text")
    samples = sorted(row.ids for row in rows.mapInArrow(serialized, "ids binary").limit(SAMPLE_DOCUMENTS).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token files of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    Documents lie in ascending ``doc_id`` order, null ids first and rows with one id by text. A null
    or empty text has the end id alone. An empty table gives a folder without blocks.
    """
    spark, docs = docs.sparkSession, docs.select(F.col("doc_id").cast("long"), "text")
    width = id_type(tokenizer, end_id)
    dictionary = _train(docs, tokenizer, end_id, width)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, width.itemsize, bytearray(dictionary))], "sha256 string, width int, dictionary binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_shared(dictionary))
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, frames, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = [0, *accumulate(map(len, frames))]
            row = [part, number, before, sum(sizes), digest, doc_ids, sizes, offsets, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, _BLOCK_TYPES)], _BLOCK_NAMES)

        for doc_id, ids in encoded(batches, tokenizer, end_id):
            doc_ids.append(doc_id)
            sizes.append(len(ids))
            frames.append(compressor.compress(ids.astype(width).tobytes()))
            held += len(frames[-1])
            if held >= BLOCK_BYTES:
                yield block()
                number, before = number + 1, before + sum(sizes)
                doc_ids, sizes, frames, held = [], [], [], 0
        if doc_ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


_LONGS = pa.list_(pa.int64())
_BLOCK_TYPES = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), _LONGS, _LONGS, _LONGS, pa.binary())
_BLOCK_NAMES = ("part", "block", "first_token", "n_tokens", "dictionary", "doc_ids", "sizes", "offsets", "payload")


def read(spark: SparkSession, path: str, only: Iterable[int] | None = None) -> DataFrame:
    """Read token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. With ``only``, just the frames of those
    documents are decompressed. Blocks written with another dictionary are an error.
    """
    digest, width, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per task that wrote
    bases = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    wanted = None if only is None else set(only)
    if wanted is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<long>")))
    placed = blocks.join(bases, "part").select((F.col("base") + F.col("first_token")).alias("start"), "dictionary", "doc_ids", "sizes", "offsets", "payload")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_shared(bytes(dictionary)))
        for batch in batches:
            for k in range(len(batch)):
                start, used, doc_ids, sizes, offsets = (batch.column(i)[k].as_py() for i in range(5))
                if used != digest:
                    raise ValueError(f"a block needs dictionary {used}, the folder has {digest}")
                payload = memoryview(batch.column(5)[k].as_buffer())
                starts = [start, *accumulate(sizes, initial=start)][1:-1]
                picked = [i for i, doc_id in enumerate(doc_ids) if wanted is None or doc_id in wanted]
                frames = (decompressor.decompress(payload[offsets[i] : offsets[i + 1]]) for i in picked)
                ids = [np.frombuffer(frame, f"<u{width}").astype("<u4").tobytes() for frame in frames]
                columns = ([values[i] for i in picked] for values in (doc_ids, starts, sizes))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
