"""Jobs over delivered files (``landed_objects``) and their trusted manifest (``landed_manifest``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import deliveries
from curata.session import materialize, read_table, scratch_path
from curata.sources import landed, sinks


def file_name() -> Column:
    """The part of a file's key after its last slash."""
    return F.substring_index("object_key", "/", -1)


def _intake(spark: SparkSession, base: str, wanted) -> landed.Intake:
    """Verify and split the files whose name, the part of the key after the last slash, is ``wanted``."""

    def of(table: str) -> DataFrame:
        return read_table(spark, base, table).filter(wanted(file_name()))

    return landed.verify_and_split(of("landed_objects"), of("landed_manifest"))


def take_in_observations(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Take in the delivered observation files and write under ``out``: ``refused``, ``envelopes`` and ``inventory``."""
    intake = _intake(spark, base, lambda name: name.startswith("observations_"))
    intake.refused.write.parquet(f"{out}/refused")
    envelopes = landed.observation_envelopes(intake)
    envelopes.write.parquet(f"{out}/envelopes")
    intake.accepted.drop("status").write.parquet(f"{out}/inventory")
    return spark.read.schema(envelopes.schema).parquet(f"{out}/envelopes")


def ingest_landed_objects(spark: SparkSession, base: str) -> DataFrame:
    """Every observation record of the delivered files that are what the manifest lists."""
    return take_in_observations(spark, base, scratch_path(spark, "intake"))


def take_in_references(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Take in the delivered sensor registries and QA samples and write under ``out``: ``refused`` and ``references``."""
    intake = _intake(spark, base, lambda name: name.isin("sensors.csv", "qa_reference.csv"))
    rows, faulty = landed.reference_rows(intake)
    intake.refused.select("object_key", "status").unionByName(faulty.select("object_key", "status")).write.parquet(f"{out}/refused")
    rows.write.parquet(f"{out}/references")
    return spark.read.schema(rows.schema).parquet(f"{out}/references")


def load_reference_files(spark: SparkSession, base: str) -> DataFrame:
    """Rows of every delivery's sensor registry and QA sample, with reference values as decimals."""
    return take_in_references(spark, base, scratch_path(spark, "references"))


def curate_delivered(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Curate every complete and sound delivery by its own sensor registry; returns the curated rows of all.

    Written under ``out``: ``refused`` (each refused delivery with every reason), ``curated``, the ledgers
    ``quarantine`` and ``duplicates``, ``reconciliation`` of each delivery's records with these three as
    they were written, and the quality ``metrics`` of each delivery with curated rows.
    """
    intake = _intake(spark, base, lambda name: name.isin(*deliveries.FILES))
    references, faulty = landed.reference_rows(intake.only(file_name().isin("sensors.csv", "qa_reference.csv")))
    references = materialize(references.withColumn("delivery", deliveries.delivery_of("source_object")), "references")
    registries = deliveries.registries_of(references)
    keys = read_table(spark, base, "landed_objects").select("object_key").unionByName(read_table(spark, base, "landed_manifest").select("object_key"))
    deliveries.refusals(keys, intake.status, faulty, registries).write.parquet(f"{out}/refused")
    refused = spark.read.schema(deliveries.REFUSAL_SCHEMA).parquet(f"{out}/refused").select("delivery").distinct()

    observations = intake.only(file_name().startswith("observations_"))
    envelopes = landed.observation_envelopes(observations).withColumn("delivery", deliveries.delivery_of("source_object"))
    classified = deliveries.classify_by_delivery(materialize(envelopes.join(refused, "delivery", "left_anti"), "envelopes"), registries)
    outputs = deliveries.outputs_by_delivery(materialize(classified, "classified-deliveries"))
    outputs["curated"].orderBy("delivery", "record_id").write.parquet(f"{out}/curated")
    written = {"curated": spark.read.schema(outputs["curated"].schema).parquet(f"{out}/curated")}
    for name in ("quarantine", "duplicates"):
        sinks.write_ledger(outputs[name], f"{out}/{name}")
        written[name] = sinks.read_ledger(spark, f"{out}/{name}", outputs[name].schema)

    received = observations.status.withColumn("delivery", deliveries.delivery_of("object_key")).join(refused, "delivery", "left_anti")
    deliveries.reconcile_deliveries(received, written).write.parquet(f"{out}/reconciliation")
    deliveries.delivery_metrics(written["curated"], references).write.parquet(f"{out}/metrics")
    return written["curated"]


def curate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows of every delivery whose four files are all present and sound."""
    return curate_delivered(spark, base, scratch_path(spark, "deliveries"))
