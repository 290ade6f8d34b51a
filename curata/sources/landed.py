"""Intake of delivered files from their stored bytes.

A file is taken in whole or not at all: its size, SHA-256 digest and number of records must equal
what the trusted manifest lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.session import materialize
from curata.sources import envelopes as env
from curata.sources.records import chunk_states, content_chunks, named_fields, split_records

DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]{1,2})?\z"


@dataclass(frozen=True)
class Intake:
    """``status`` of every file (``object_key``, ``format``, ``bytes``, ``sha256``, ``records``, ``status``) and the ``records`` of the sound ones."""

    status: DataFrame
    records: DataFrame

    @property
    def refused(self) -> DataFrame:
        """Files that were refused or never arrived, each with its reason."""
        return self.status.filter(F.col("status") != "OK")

    @property
    def accepted(self) -> DataFrame:
        return self.status.filter(F.col("status") == "OK")

    def only(self, wanted: Column) -> Intake:
        """The same for files whose ``object_key`` meets a condition."""
        return Intake(self.status.filter(wanted), self.records.filter(wanted))


def verify_and_split(objects: DataFrame, manifest: DataFrame) -> Intake:
    """Verify delivered files (``object_key``, ``content``) against the manifest and split the sound ones into records.

    Status is INPUT_INTEGRITY when a file is not listed or its bytes differ, ROW_COUNT when it has another number
    of records than listed, MISSING when it is listed but absent, else OK. Only files with the right
    digest are read further.
    """
    listed = manifest.select(
        "object_key", F.upper("format").alias("format"), F.col("bytes").alias("listed_bytes"), F.lower("sha256").alias("listed_sha256"), F.col("records").alias("listed_records")
    )
    stored = objects.select("object_key", F.octet_length("content").cast("long").alias("bytes"), F.sha2("content", 256).alias("sha256"))
    same = (F.col("bytes") == F.col("listed_bytes")) & (F.col("sha256") == F.col("listed_sha256"))
    compared = stored.join(listed, "object_key", "full_outer").withColumn(
        "status", F.when(F.col("bytes").isNull(), "MISSING").when(same, "OK").otherwise("INPUT_INTEGRITY")
    )
    compared = materialize(compared, "delivered-objects")
    sound = compared.filter("status = 'OK'").select("object_key", (F.col("format") == "CSV").alias("is_csv"))
    chunks = content_chunks(objects.join(sound, "object_key"))
    states = materialize(chunk_states(chunks), "chunk-states")
    counts = states.filter("records IS NOT NULL").select("object_key", F.col("records").alias("found"))
    data_records = F.when(F.col("format") == "CSV", F.greatest(F.col("found") - 1, F.lit(0))).otherwise(F.col("found"))
    counted = compared.join(counts, "object_key", "left").withColumn("records", data_records)
    wrong = (F.col("status") == "OK") & ~F.col("records").eqNullSafe(F.col("listed_records"))
    status = counted.select("object_key", "format", "bytes", "sha256", "records", F.when(wrong, "ROW_COUNT").otherwise(F.col("status")).alias("status"))
    status = materialize(status, "delivery-status")
    accepted = status.filter("status = 'OK'").select("object_key")
    return Intake(status, materialize(split_records(chunks, states.join(accepted, "object_key", "left_semi")), "delivered-records"))


def observation_envelopes(intake: Intake) -> DataFrame:
    """One envelope per record of the accepted observation files, with the digest of each file's bytes."""
    csv = env.csv_fields(named_fields(intake.records, env.FIELDS).withColumnRenamed("object_key", "source_object"))
    lines = intake.records.filter("NOT is_csv").select(F.col("object_key").alias("source_object"), (F.col("record") + 1).alias("source_row"), F.col("text").alias("line"))
    stacked = csv.unionByName(env.parse_jsonl_lines(lines))
    return env.with_object_digest(stacked, intake.accepted).select(*env.ENVELOPE_COLUMNS)


def reference_rows(intake: Intake) -> tuple[DataFrame, DataFrame]:
    """Rows of the accepted registry and QA files, and the QA files refused for a value that is no decimal.

    A reference value is an optional sign, digits and at most two decimals; an empty one is null. One other
    value refuses its whole file and no other.
    """
    fields = ("sensor_id", "site", "record_id", "reference_c")
    rows = materialize(named_fields(intake.records, fields), "reference-records")
    value = F.nullif(F.col("reference_c"), F.lit(""))
    number = F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("decimal(8,2)"))
    faulty = rows.groupBy("object_key").agg(F.count_if(value.isNotNull() & number.isNull()).alias("faulty_values")).filter("faulty_values > 0")
    faulty = materialize(faulty, "refused-references")
    sound = rows.join(faulty, "object_key", "left_anti")
    is_registry = F.endswith("object_key", F.lit("/sensors.csv"))
    return sound.select(
        F.col("object_key").alias("source_object"), "source_row",
        *(F.when(is_registry, F.col(name)).alias(name) for name in fields[:2]),
        F.when(~is_registry, F.col("record_id")).alias("record_id"),
        F.when(~is_registry, number).alias("reference_c"),
    ), faulty.select("object_key", F.lit("INVALID_REFERENCE").alias("status"), "faulty_values")
