"""Curation of deliveries that each bring their own observations, sensor registry and QA sample.

A delivery is the folder of its files. It is curated on its own: its records compete only with each other
and are looked up in its own registry, so one delivery never changes another's rows. All deliveries are
processed together, with the delivery as part of every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.contract import TELEMETRY, Contract
from curata.operators import candidates as cand
from curata.operators import curation, quality
from curata.operators.registry import normalize_registry, registry_site_conflicts, site_lookup
from curata.operators.typed import typed_records
from curata.operators.versions import attach_winners

FILES = ("observations_a.csv", "observations_b.jsonl", "sensors.csv", "qa_reference.csv")
REFUSAL_SCHEMA = "delivery string, file string, reason string"


def delivery_of(object_key: str) -> Column:
    """The part of a key before its last slash; empty text for a key without one."""
    return F.regexp_extract(object_key, r"(?s)\A(.*)/", 1)


def registries_of(references: DataFrame) -> DataFrame:
    """The sensors of every delivery (``delivery``, ``sensor_id``, ``site``); an empty site counts as none."""
    rows = references.filter(F.endswith("source_object", F.lit("/sensors.csv")))
    return rows.select("delivery", "sensor_id", F.nullif("site", F.lit("")).alias("site"))


def refusals(keys: DataFrame, status: DataFrame, faulty: DataFrame, registries: DataFrame) -> DataFrame:
    """Why deliveries are refused: one row per ``delivery``, ``file`` and ``reason``.

    ``keys`` names all files ever delivered or listed, ``status`` tells how the files that count were taken in
    and ``faulty`` names the QA samples with values that are no decimals. A registry that maps a sensor to two
    sites is a REGISTRY_CONFLICT.
    """
    expected = keys.filter(F.contains("object_key", F.lit("/"))).select(delivery_of("object_key").alias("delivery")).distinct()
    expected = expected.select("delivery", F.explode(F.array(*map(F.lit, FILES))).alias("file"))
    expected = expected.withColumn("object_key", F.concat_ws("/", "delivery", "file"))
    taken_in = expected.join(status.select("object_key", "status"), "object_key", "left").select("delivery", "file", F.coalesce("status", F.lit("MISSING")).alias("reason"))
    invalid = expected.join(faulty.select("object_key", F.col("status").alias("reason")), "object_key").select("delivery", "file", "reason")
    conflicts = registry_site_conflicts(normalize_registry(registries, "delivery"), "delivery").select("delivery").distinct()
    conflicts = conflicts.select("delivery", F.lit("sensors.csv").alias("file"), F.lit("REGISTRY_CONFLICT").alias("reason"))
    return taken_in.filter("reason != 'OK'").unionByName(invalid).unionByName(conflicts)


def classify_by_delivery(envelopes: DataFrame, registries: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """Envelopes with their ``delivery``, classified as by :func:`curata.operators.curation.classify` within it."""
    # A file holds each of its rows once, so no copies need telling apart.
    flagged = curation.prekey_flags(typed_records(envelopes.withColumn("copy_id", F.lit(0).cast("long"))), contract)
    keyed = flagged.withColumn("version_key", F.concat_ws("\n", "delivery", "record_id_n"))
    sites = site_lookup(normalize_registry(registries, "delivery"), "delivery")
    return curation.judge_versions(attach_winners(keyed, key="version_key"), sites, contract, scope=("delivery",))


def outputs_by_delivery(classified: DataFrame) -> dict[str, DataFrame]:
    """The ``curated`` table and the ledgers ``quarantine`` and ``duplicates``, each row with its delivery first."""
    outputs = {
        "curated": curation.curated_rows(classified),
        "quarantine": curation.quarantine_ledger(classified),
        "duplicates": curation.duplicate_ledger(classified),
    }
    return {name: rows.select(delivery_of("source_object").alias("delivery"), "*") for name, rows in outputs.items()}


def reconcile_deliveries(received: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    """Per delivery: the ``records`` of its received files, the rows of each output, and CONSERVED or MISMATCH."""
    parts = received.select("delivery", F.lit("received").alias("part"), "records")
    for name, rows in outputs.items():
        parts = parts.unionByName(rows.select("delivery", F.lit(name).alias("part"), F.lit(1).cast("long").alias("records")))
    counts = [F.coalesce(F.sum(F.when(F.col("part") == name, F.col("records"))), F.lit(0)).alias(name) for name in ("received", *outputs)]
    total = sum((F.col(name) for name in outputs), F.lit(0))
    return parts.groupBy("delivery").agg(*counts).withColumn("status", F.when(F.col("received") == total, "CONSERVED").otherwise("MISMATCH"))


def delivery_metrics(curated: DataFrame, references: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """The eight after-curation metrics of each delivery's curated rows, by its own registry and QA sample."""
    rows = curated.withColumns({"candidate_id": F.col("delivery"), "batch_id": F.col("delivery")})
    sample = references.filter(F.endswith("source_object", F.lit("/qa_reference.csv"))).select(F.col("delivery").alias("batch_id"), "record_id", "reference_c")
    registries = registries_of(references).withColumnRenamed("delivery", "candidate_id")
    flags = quality.flags_after(rows, registries, contract, scope=("candidate_id",))
    metrics = quality.quality_metrics_after(flags, cand.reference_matches(rows, sample, contract), cand.qa_ids(rows, sample), contract)
    return metrics.withColumnRenamed("candidate_id", "delivery")
