"""Regular time series of curated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.columns import seconds_between
from curata.session import materialize


def site_hourly_series(curated: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings, mean, lowest and highest temperature per site and UTC hour, without holes.

    Each site's series runs from its first to its last hour with a reading; hours between without any have
    zero readings and NULL temperatures. ``silent_sensors`` counts the sensors that ``registry``
    (distinct ``sensor_id``, ``site``) lists for the site and that have no reading in the hour. A NULL
    site is a site of its own. Readings are added up per sensor and hour first, so no site gathers in one task.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour = F.floor(seconds_between(epoch, "event_time_utc") / 3600).cast("int")
    by_sensor = materialize(
        curated.groupBy("site", "sensor_id", hour.alias("at")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("temperature_c").alias("total"), F.min("temperature_c").alias("min_c"), F.max("temperature_c").alias("max_c")
        ),
        "sensor-hours",
    )
    spans = by_sensor.groupBy("site").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    listed = registry.groupBy("site").agg(F.count(F.lit(1)).alias("listed"))
    sites = spans.unionByName(listed, allowMissingColumns=True).groupBy("site").agg(
        F.max("first").alias("first"), F.max("last").alias("last"), F.coalesce(F.max("listed"), F.lit(0)).alias("listed")
    )
    hours = sites.filter("first IS NOT NULL").select("site", F.explode(F.sequence("first", "last")).alias("at"), "listed")
    heard = by_sensor.select("sensor_id", "at").distinct().join(registry, "sensor_id").groupBy("site", "at").agg(F.count(F.lit(1)).alias("heard"))
    # Grouping the three together, not joining them, keeps the NULL site.
    parts = hours.unionByName(by_sensor.drop("sensor_id"), allowMissingColumns=True).unionByName(heard, allowMissingColumns=True)
    joined = parts.groupBy("site", "at").agg(
        F.max("listed").alias("listed"), F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), F.sum("total").alias("total"),
        F.min("min_c").alias("min_c"), F.max("max_c").alias("max_c"), F.coalesce(F.max("heard"), F.lit(0)).alias("heard"),
    )
    return joined.filter("listed IS NOT NULL").select(
        "site", F.timestamp_add("HOUR", F.col("at"), epoch).alias("hour"), "readings",
        F.when(F.col("readings") > 0, F.col("total").cast("double") / F.col("readings")).alias("mean_c"),
        "min_c", "max_c", (F.col("listed") - F.col("heard")).alias("silent_sensors"),
    )
