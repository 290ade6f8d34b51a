"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.session import materialize



def _to_least(pairs: DataFrame) -> DataFrame:
    """Point each node's neighbours, and the node, to the least of them all: ``node``, ``other``, ``least``.

    The minima are stored before the join, so that a node with very many neighbours can be split.
    """
    least = materialize(pairs.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    return pairs.join(least.withColumn("least", F.least("node", "least")), "node")


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``component``, for nodes of ``links`` (``a``, ``b``).

    Large-star and small-star steps by turns keep the components and shorten all paths, until
    every node points at the smallest one; the number of steps grows with the logarithm of the
    longest path. A component's smallest node has no row. Links with a null end or to itself are ignored.
    """
    found = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    found, before = materialize(found.distinct(), "links"), None
    while True:
        both = found.unionByName(found.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both).filter(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _to_least(materialize(large.distinct(), "links"))
        moved = small.filter(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        found = materialize(moved.unionByName(small.select("node", F.col("least").alias("other"))).distinct(), "links")
        now = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return found.select("node", F.col("other").alias("component"))
        before = now
