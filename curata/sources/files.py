"""Read raw CSV and JSON Lines objects into the observation table shapes.

A physical record is (object, 1-based row): CSV rows exclude the header, JSON Lines count
every line, blank ones included. Text sources have no row index, so rows are numbered
within each file split and the splits of a file are offset by the counts of the splits
before them -- a per-split prefix sum over a table with one row per split -- instead of
sorting a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.session import materialize
from curata.sources.envelopes import FIELDS
from curata.sources.records import chunk_states, file_chunks, named_fields, split_records


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``source_object`` (the file path) and ``source_row`` (1-based order in the file).

    ``df`` must be a direct file scan: the within-split position comes from
    ``monotonically_increasing_id``, which follows the scan order of each split.
    """
    scanned = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = scanned.groupBy("_file", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = scanned.join(splits.select("_file", "_block", "_first", "_offset"), ["_file", "_block"])
    return numbered.withColumn("source_row", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")).withColumn(
        "source_object", F.col("_file")
    ).drop("_file", "_block", "_pos", "_first", "_offset")


def _keyed(df: DataFrame, object_key) -> DataFrame:
    if object_key is not None:
        df = df.withColumn("source_object", object_key(F.col("source_object")))
    return df.withColumn("copy_id", F.xxhash64("source_object", "source_row"))


def read_csv_records(spark: SparkSession, paths, object_key=None) -> DataFrame:
    """CSV objects as ``obs_records`` rows: fields matched by header name, all text.

    Each file's own header decides the order of its fields, and quoted fields may hold line breaks.
    Short rows give NULL for missing fields; unknown columns are dropped. ``object_key``
    maps the file path column to the object key (for example, a storage URI prefix).
    """
    chunks = materialize(file_chunks(spark, paths), "csv-chunks")
    rows = named_fields(split_records(chunks, materialize(chunk_states(chunks), "csv-states")), FIELDS)
    return _keyed(rows.withColumnRenamed("object_key", "source_object"), object_key)


def read_jsonl_lines(spark: SparkSession, paths, object_key=None) -> DataFrame:
    """JSON Lines objects as ``obs_lines`` rows: every line as text, none dropped."""
    raw = spark.read.text(paths).withColumnRenamed("value", "line")
    numbered = with_line_numbers(raw.select("line", "_metadata"))
    return _keyed(numbered.select("source_object", "source_row", "line"), object_key)


def strip_prefix(prefix: str, replacement: str = "") -> callable:
    """An ``object_key`` mapping that replaces a leading path prefix."""

    def key(c: Column) -> Column:
        return F.regexp_replace(c, r"^\Q" + prefix + r"\E", replacement)

    return key
