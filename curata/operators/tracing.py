"""Released rows traced back to the raw records they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.operators.candidates import RELEASED_COLUMNS
from curata.operators.curation import CURATED, DUPLICATE, QUARANTINED, curated_rows

CLASSES = ("missing", "superseded", "quarantined", "altered", "reproduced")


def trace_rows(candidates: DataFrame, classified: DataFrame) -> DataFrame:
    """Each candidate row with its ``trace``, one of :data:`CLASSES`.

    A row is looked up by the physical position it names. ``reproduced`` rows equal what curation releases for
    that record in all released columns, null equal to null only; ``altered`` ones do not. Of records
    with one position, one that curation released counts before a quarantined and a superseded one.
    """
    position = ["source_object", "source_row"]
    kept = curated_rows(classified).select(*position, F.struct(*RELEASED_COLUMNS).alias("released"))
    others = classified.filter(F.col("disposition") != CURATED)
    found = kept.select(*position, F.lit(CURATED).alias("disposition"), "released").unionByName(
        others.select(*position, "disposition"), allowMissingColumns=True
    )
    rank = F.when(F.col("disposition") == CURATED, 2).when(F.col("disposition") == QUARANTINED, 1).otherwise(0)
    records = found.groupBy(*position).agg(F.max_by(F.struct("disposition", "released"), rank).alias("record"))
    same = F.lit(True)
    for name in RELEASED_COLUMNS:
        same = same & F.col(name).eqNullSafe(F.col(f"record.released.{name}"))
    disposition = F.col("record.disposition")
    trace = (
        F.when(disposition.isNull(), "missing")
        .when(disposition == DUPLICATE, "superseded")
        .when(disposition == QUARANTINED, "quarantined")
        .when(same, "reproduced")
        .otherwise("altered")
    )
    return candidates.join(records, position, "left").withColumn("trace", trace).select("candidate_id", *RELEASED_COLUMNS, "trace")


def trace_counts(traced: DataFrame) -> DataFrame:
    """Per candidate: its rows, how many fall in each class, and whether all are reproduced."""
    counts = [F.count_if(F.col("trace") == name).alias(name) for name in CLASSES]
    counted = traced.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("rows"), *counts)
    return counted.withColumn("traceable", F.col("reproduced") == F.col("rows"))
