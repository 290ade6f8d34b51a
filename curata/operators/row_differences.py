"""Finding the rows in which two large, mostly equal tables differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.operators.audit import row_numbers
from curata.session import materialize

# Each level splits the ranges of the level above by this many more bits of the key's hash.
LEVEL_BITS = (12, 12)


def row_differences(old: DataFrame, new: DataFrame, *key: str) -> DataFrame:
    """Rows that one table holds more often than the other: their columns and ``surplus``, negative for rows of ``old``.

    Both tables have the same columns. Each range of key hashes is summed up first, and only ranges whose
    sums differ are split and looked at further. So equal rows are read but never shuffled, save those
    that share a last range with a changed one. Like the content digests, sums detect accidents, not tampering.
    """
    digest = {"_digest": row_numbers(old), "_at": F.xxhash64(*key)}
    sides = old.withColumns(digest | {"_sign": F.lit(-1)}).unionByName(new.withColumns(digest | {"_sign": F.lit(1)}))
    bits = 0
    for more in LEVEL_BITS:
        bits += more
        name = f"_range_{bits}"
        sides = sides.withColumn(name, F.shiftrightunsigned("_at", 64 - bits))
        sums = sides.groupBy(name).agg(F.sum(F.col("_sign") * F.col("_digest")).alias("digests"), F.sum("_sign").alias("rows"))
        differing = materialize(sums.filter("digests != 0 OR rows != 0").select(name), "differing-ranges")
        sides = sides.join(differing, name, "left_semi")
    return sides.groupBy(*old.columns).agg(F.sum("_sign").alias("surplus")).filter("surplus != 0")
