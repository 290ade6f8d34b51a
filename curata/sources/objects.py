"""Object integrity: sizes and SHA-256 digests of stored files against a trusted manifest.

One task hashes one large file or several small ones, so many objects are hashed in parallel. Small
files are hashed inside the JVM; larger ones are read as streams, so a file may be of any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_BYTES = 64 << 20
"""Files up to this size are hashed from memory."""
CHUNK_BYTES = 4 << 20


def open_stream(path: str) -> BinaryIO:
    """Open a file by a path as Spark names it: local, or of any store that pyarrow has a client for."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem().open_input_stream("/" + (rest or path).lstrip("/"))
    host, _, name = rest.removeprefix("//").partition("/")
    store, root = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host}/")
    return store.open_input_stream(f"{root.rstrip('/')}/{name}")


def _streamed_digests(batches: Iterator[pa.RecordBatch], opened: Callable[[str], BinaryIO]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for path in batch.column(0).to_pylist():
            digest = hashlib.sha256()
            with opened(path) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    digest.update(chunk)
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], ["path", "bytes", "sha256"])


def object_digests(
    spark: SparkSession,
    paths,
    glob: str | None = None,
    recursive: bool = False,
    whole_bytes: int = WHOLE_BYTES,
    opened: Callable[[str], BinaryIO] = open_stream,
) -> DataFrame:
    """One row per file: ``path``, ``bytes`` and hex ``sha256`` of its content.

    Files above ``whole_bytes`` are read in chunks through ``opened``, which takes a path and returns
    a binary stream; pass your own for a store that pyarrow has no client for. Empty files have no
    row, as Spark's file sources pass over them.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(paths)
    size = F.col("length").cast("bigint").alias("bytes")
    small = files.filter(F.col("length") <= whole_bytes).select("path", size, F.sha2("content", 256).alias("sha256"))
    large = files.filter(F.col("length") > whole_bytes).select("path", size)
    return small.unionByName(
        large.mapInArrow(lambda batches: _streamed_digests(batches, opened), "path string, bytes bigint, sha256 string")
    )


def verify_objects(objects: DataFrame, manifest: DataFrame, key: Column | None = None) -> DataFrame:
    """Compare stored objects with the manifest, per object key.

    ``objects`` comes from :func:`object_digests`; ``key`` maps its ``path`` to the
    manifest's ``object_key`` (default: the path itself). Status is OK, INPUT_INTEGRITY
    (size or digest differs), MISSING (listed, not stored) or UNLISTED (stored, not listed).
    A key that the manifest repeats cannot be trusted: it is INPUT_INTEGRITY, in one row with the
    smallest of its entries. With an empty manifest every stored object is UNLISTED.
    """
    stored = objects.select(
        (key if key is not None else F.col("path")).alias("object_key"),
        F.col("bytes").alias("actual_bytes"),
        F.col("sha256").alias("actual_sha256"),
    )
    entry = F.min(F.struct("bytes", "sha256"))
    listed = manifest.groupBy("object_key").agg(entry.alias("_entry"), F.count(F.lit(1)).alias("_listed"))
    listed = listed.select(
        "object_key", F.col("_entry.bytes").alias("expected_bytes"), F.col("_entry.sha256").alias("expected_sha256"), "_listed"
    )
    j = listed.join(stored.withColumn("_stored", F.lit(True)), "object_key", "full_outer")
    same = (F.col("actual_bytes") == F.col("expected_bytes")) & (
        F.lower(F.col("actual_sha256")) == F.lower(F.col("expected_sha256"))
    )
    status = (
        F.when(F.col("_stored").isNull(), "MISSING")
        .when(F.col("_listed").isNull(), "UNLISTED")
        .when(same & (F.col("_listed") == 1), "OK")
        .otherwise("INPUT_INTEGRITY")
    )
    return j.select(
        "object_key", "expected_bytes", "actual_bytes", "expected_sha256", "actual_sha256", status.alias("status")
    )
