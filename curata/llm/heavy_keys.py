"""Joins of many rows with one row per key, when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 2048
"""A key is heavy when it holds more than one in so many rows, so fewer than so many keys are heavy."""


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, size: str, row_id: str) -> DataFrame:
    """Left-join ``per_key``: one row per non-null ``key``, with the key's number of rows in ``size``.

    Heavy keys are few by arithmetic, whatever the input's size, and are broadcast. Their rows go
    through the shuffled join of the others under a hash of ``row_id`` in place of the key, and so do
    rows with a null key, so no task gets all rows of a heavy key; what such a hash happens to match
    is not used. ``per_key`` is read three times and should be a stored table.
    """
    total = per_key.agg(F.sum(size)).first()[0] or 0
    names = [name for name in per_key.columns if name != key]
    values = F.struct(*(F.col(name) for name in names))
    is_heavy = F.col(size) * SHARE > total
    heavy = per_key.filter(is_heavy).select(F.col(key).alias("_heavy_key"), values.alias("_heavy"))
    light = per_key.filter(~is_heavy).select(F.col(key).alias("_light_key"), values.alias("_light"))
    alone = F.col("_heavy_key").isNotNull() | F.col(key).isNull()
    dealt = F.when(alone, F.hash(row_id).cast("string").cast(rows.schema[key].dataType)).otherwise(F.col(key))
    marked = rows.join(F.broadcast(heavy), F.col(key) == F.col("_heavy_key"), "left").withColumn("_dealt", dealt)
    joined = marked.join(light, F.col("_dealt") == F.col("_light_key"), "left")
    found = F.when(F.col(key).isNotNull(), F.coalesce("_heavy", "_light"))
    return joined.select(*(F.col(name) for name in rows.columns), *(found[name].alias(name) for name in names))
