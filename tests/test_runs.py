"""Runs become visible as a whole, and the rows that differ between two are found."""

import pytest
from pyspark.sql import functions as F

from curata.operators.row_differences import row_differences
from curata.plans import jobs
from curata.plans import observations as obs


def test_a_stopped_run_shows_readers_nothing(spark, sf001, tmp_path, monkeypatch):
    root, classified = str(tmp_path / "runs"), obs.load_classified(spark, sf001)
    with pytest.raises(LookupError):
        jobs.read_run(spark, root)
    assert jobs.publish_run(classified, root) == 1

    def stop(*_):
        raise KeyboardInterrupt

    part = classified.filter("source_row % 2 = 0")
    for step in ("write_curated", "write_ledger"):
        with monkeypatch.context() as patched:
            patched.setattr(jobs.sinks, step, stop)
            with pytest.raises(KeyboardInterrupt):
                jobs.publish_run(part, root)
        assert jobs.published_runs(spark, root).count() == 1
        assert jobs.read_run(spark, root)[0].count() == classified.filter("disposition = 'CURATED'").count()
    assert jobs.publish_run(part, root) == 2
    for number, records in ((1, classified), (2, part), (None, part)):
        curated, quarantine, duplicates = jobs.read_run(spark, root, number)
        assert curated.count() + quarantine.count() + duplicates.count() == records.count()


def test_changed_rows_are_found_among_many(spark):
    # Rows are made up for the test, with repeated rows and nulls.
    old = spark.range(20000).select(F.concat(F.lit("R"), F.col("id") % 15000).alias("record_id"), F.nullif(F.col("id") % 7, F.lit(3)).alias("value"))
    assert row_differences(old, old.orderBy(F.desc("value")), "record_id").isEmpty()
    more = spark.createDataFrame([("R5", 1), ("R5", 1), (None, 2), ("R9", None)], "record_id string, value long")
    new = old.filter("record_id != 'R14000'").unionByName(more)
    assert {tuple(row) for row in row_differences(old, new, "record_id").collect()} == {("R14000", 0, -1), ("R5", 1, 2), (None, 2, 1), ("R9", None, 1)}


def test_only_differing_ranges_are_compared_row_by_row(spark, monkeypatch):
    from curata.operators import row_differences as module

    old = spark.range(50000).select(F.col("id").cast("string").alias("record_id"), F.lit(1).alias("value"))
    new = old.withColumn("value", F.when(F.col("record_id") == "77", 2).otherwise(1))
    ranges = []
    store = module.materialize
    monkeypatch.setattr(module, "materialize", lambda frame, label: ranges.append(store(frame, label)) or ranges[-1])
    assert row_differences(old, new, "record_id").count() == 2
    assert [found.count() for found in ranges] == [1, 1]


def test_replays_do_not_differ(spark, sf001):
    assert obs.replay_differences(spark, sf001).isEmpty()
    assert all(row.matches for row in obs.compare_replays(spark, sf001).collect())
