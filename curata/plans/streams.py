"""Incremental and streaming curation jobs over the observation tables.

Each job keeps its state in a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and returns the resulting table once all input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.operators import curation
from curata.session import read_table, read_with_row_identity, scratch_path
from curata.streaming import stream
from curata.streaming.incremental import IncrementalCuration


def incremental_curation(spark: SparkSession, base: str) -> DataFrame:
    """Curate batch by batch, stopping after the first batch and resuming from the commit log.

    The curated table after all batches equals a full curation of all input.
    """
    root = scratch_path(spark, "incremental")
    records = read_with_row_identity(spark, base, "obs_records")
    lines = read_with_row_identity(spark, base, "obs_lines")
    manifest = read_table(spark, base, "source_manifest")
    sensors = read_table(spark, base, "sensors")
    first = IncrementalCuration(spark, root, sensors)
    first.run(records, lines, manifest, max_batches=1)
    resumed = IncrementalCuration(spark, root, sensors)
    resumed.run(records, lines, manifest)
    return resumed.curated()


def stream_curation(spark: SparkSession, base: str) -> DataFrame:
    """Curate the observation tables as a stream; the curated table after all input."""
    state = stream.curate_stream(spark, base, scratch_path(spark, "stream-curation"))
    return curation.curated_rows(state.state())


def stream_defect_counts(spark: SparkSession, base: str) -> DataFrame:
    """Defect counts per code, revised at each micro-batch of a streaming curation."""
    state = stream.curate_stream(spark, base, scratch_path(spark, "stream-defects"))
    return state.defect_counts()


def stream_intake_counts(spark: SparkSession, base: str) -> DataFrame:
    """Envelope counts per object and parse status, maintained by a stream."""
    return stream.intake_counts_stream(spark, base, scratch_path(spark, "stream-intake"))
