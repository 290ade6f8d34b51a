"""Tracing of released rows and the metric history, against plain Python over the same tables."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from curata.operators import tracing
from curata.operators.candidates import RELEASED_COLUMNS
from curata.plans import observations as obs
from curata.plans import releases as rel


def test_classes_of_the_tables_equal_a_lookup_of_each_row(spark, sf001):
    released = {(r.source_object, r.source_row): tuple(r[c] for c in RELEASED_COLUMNS) for r in obs.curate_observations(spark, sf001).collect()}
    fate = {(r.source_object, r.source_row): r.disposition for r in obs.record_dispositions(spark, sf001).collect()}
    expected = defaultdict(Counter)
    for row in spark.read.parquet(f"{sf001}/candidate_rows.parquet").collect():
        at = row.source_object, row.source_row
        if fate.get(at) == "CURATED":
            trace = "reproduced" if tuple(row[c] for c in RELEASED_COLUMNS) == released[at] else "altered"
        else:
            trace = {"DUPLICATE": "superseded", "QUARANTINED": "quarantined"}.get(fate.get(at), "missing")
        expected[row.candidate_id][trace] += 1
    found = rel.trace_candidate_rows(spark, sf001).collect()
    assert len(found) == len(expected)
    for row in found:
        counts = expected[row.candidate_id]
        assert [row[name] for name in tracing.CLASSES] == [counts[name] for name in tracing.CLASSES]
        assert row.rows == sum(counts.values()) and row.traceable == (counts["reproduced"] == row.rows)


def test_each_change_to_a_released_row_is_seen(spark, sf001):
    classified = obs.load_classified(spark, sf001)
    row = obs.curate_observations(spark, sf001).withColumn("candidate_id", F.lit("same")).limit(1)
    other = obs.record_dispositions(spark, sf001).filter("disposition != 'CURATED'").groupBy("disposition").agg(F.first(F.struct("source_object", "source_row")).alias("at"))
    moved = other.select("disposition", "at.*").withColumnsRenamed({"source_object": "o", "source_row": "n"}).join(row, F.lit(True))
    rows = row
    for name in ("site", "temperature_c", "is_late", "record_id"):
        changed = F.lit(None).cast(row.schema[name].dataType) if name != "record_id" else F.concat("record_id", F.lit(" "))
        rows = rows.unionByName(row.withColumns({name: changed, "candidate_id": F.lit(name)}))
    rows = rows.unionByName(row.withColumns({"source_row": F.lit(None).cast("bigint"), "candidate_id": F.lit("nowhere")}))
    rows = rows.unionByName(moved.withColumns({"source_object": F.col("o"), "source_row": F.col("n"), "candidate_id": F.col("disposition")}).drop("o", "n", "disposition"))
    found = {r.candidate_id: r.trace for r in tracing.trace_rows(rows, classified).collect()}
    assert found == {
        "same": "reproduced", **dict.fromkeys(("site", "temperature_c", "is_late", "record_id"), "altered"),
        "nowhere": "missing", "QUARANTINED": "quarantined", "DUPLICATE": "superseded",
    }
