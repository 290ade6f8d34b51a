"""Jobs that look at the curated observations at other times, without some objects or by another contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.contract import TELEMETRY
from curata.contract_document import contract_document, read_contract
from curata.operators import what_if
from curata.operators.curation import curated_rows
from curata.operators.registry import normalize_registry
from curata.operators.series import site_hourly_series as hourly_series
from curata.plans.jobs import write_outputs
from curata.plans.observations import load_classified, verify_record_counts
from curata.session import read_table, scratch_path

# A narrower temperature range, twice the time until a row is late, and a later cutoff.
PROPOSED_CHANGES = {"temperature_range_c": {"min": 0, "max": 40}, "late_threshold_seconds": 1800, "as_of": "2026-02-10T00:00:00Z"}


def curated_history(spark: SparkSession, base: str) -> DataFrame:
    """Every released state of each business id with its period of validity."""
    return what_if.curated_history(load_classified(spark, base), read_table(spark, base, "sensors"))


def withdraw_failed_objects(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Take objects whose record count fails the manifest back out of the curated data; returns the changed rows.

    Written under ``out``: ``withdrawn`` (each such object with its status), ``changes``, and the curated
    table and both ledgers as they are without those objects.
    """
    failed = verify_record_counts(spark, base).filter(F.col("status").isin("ROW_COUNT", "UNLISTED"))
    failed.write.parquet(f"{out}/withdrawn")
    objects = spark.read.schema(failed.schema).parquet(f"{out}/withdrawn").select(F.col("object_key").alias("source_object"))
    remaining, changes = what_if.without_objects(load_classified(spark, base), objects, read_table(spark, base, "sensors"))
    changes.write.parquet(f"{out}/changes")
    write_outputs(remaining, out)
    return spark.read.schema(changes.schema).parquet(f"{out}/changes")


def withdraw_objects(spark: SparkSession, base: str) -> DataFrame:
    """Released rows that are removed, replaced or added when objects that fail the manifest are withdrawn."""
    return withdraw_failed_objects(spark, base, scratch_path(spark, "withdrawal"))


def preview_contract_change(spark: SparkSession, base: str, changes: dict = PROPOSED_CHANGES) -> DataFrame:
    """Records that come out differently once ``changes`` to fields of the contract document take effect.

    A document that breaks the contract schema raises :class:`~curata.contract_document.ContractError`.
    """
    proposed = read_contract({**contract_document(TELEMETRY), **changes})
    return what_if.contract_changes(load_classified(spark, base), read_table(spark, base, "sensors"), proposed)


def site_hourly_series(spark: SparkSession, base: str) -> DataFrame:
    """Hourly temperature series per site, with gaps and silent sensors."""
    return hourly_series(curated_rows(load_classified(spark, base)), normalize_registry(read_table(spark, base, "sensors")))
