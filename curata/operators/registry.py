"""The sensor registry as a dimension: normalised pairs, conflicts and the site lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.columns import normalize_key


class RegistryConflictError(ValueError):
    """A normalised sensor id maps to more than one site; curation must not run."""


def normalize_registry(sensors: DataFrame, *scope: str) -> DataFrame:
    """Distinct (sensor_id, site) pairs with ids trimmed of spaces and upper-cased.

    Rows whose normalised id is NULL or empty are dropped; the site is kept as given. With ``scope``
    columns, here and below, each of their values has a registry of its own.
    """
    sid = normalize_key("sensor_id")
    return (
        sensors.select(*scope, sid.alias("sensor_id"), F.col("site"))
        .filter(F.col("sensor_id").isNotNull() & (F.col("sensor_id") != ""))
        .distinct()
    )


def registry_site_conflicts(pairs: DataFrame, *scope: str) -> DataFrame:
    """Sensor ids with more than one distinct non-NULL site, with the sorted sites."""
    return (
        pairs.filter(F.col("site").isNotNull())
        .groupBy(*scope, "sensor_id")
        .agg(
            F.count_distinct("site").alias("n_sites"),
            F.array_sort(F.collect_set("site")).alias("sites"),
        )
        .filter(F.col("n_sites") > 1)
    )


def assert_consistent(pairs: DataFrame) -> None:
    """Raise :class:`RegistryConflictError` when any sensor maps to two sites."""
    conflicts = registry_site_conflicts(pairs)
    if not conflicts.isEmpty():
        first = conflicts.orderBy("sensor_id").first()
        raise RegistryConflictError(
            f"sensor {first['sensor_id']} maps to sites {list(first['sites'])}"
        )


def site_lookup(pairs: DataFrame, *scope: str) -> DataFrame:
    """One row per registered sensor: ``sensor_id``, ``site`` (NULL only if never given)."""
    return pairs.groupBy(*scope, "sensor_id").agg(F.max("site").alias("site"))
