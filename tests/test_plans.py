"""Physical plan checks: the shape a job must keep at any scale."""

import re

import pyarrow.parquet as pq

from curata.operators import curation, versions
from curata.operators.typed import typed_records
from curata.operators.versions import attach_winners
from curata.plans import observations as obs
from curata.session import input_state, materialize, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_shuffles_only_on_keys_and_runs_no_python(spark, sf001):
    envelopes = obs.load_envelopes(spark, sf001)
    classified = curation.classify(envelopes, read_table(spark, sf001, "sensors"), check_registry=False)
    plan = _plan(classified)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    exchanged = re.findall(r"Exchange hashpartitioning\(([^,]+)", plan)
    keys = {re.sub(r"#\d+L?", "", k) for k in exchanged}
    assert keys <= {"_join_key", "record_id_n", "sensor_id"}, keys
    assert "SinglePartition" not in plan


def test_staging_parses_lines_in_one_python_step(spark, sf001):
    from curata.session import read_with_row_identity
    from curata.sources import envelopes as env

    staged = env.stage_envelopes(
        read_with_row_identity(spark, sf001, "obs_records"),
        read_with_row_identity(spark, sf001, "obs_lines"),
        read_table(spark, sf001, "source_manifest"),
    )
    assert _plan(staged).count("ArrowEvalPython") == 1


def test_changes_of_a_table_are_seen_without_reading_it(spark, tmp_path):
    # Not Parquet: reading a row of this made-up file would fail.
    file = tmp_path / "readings.parquet"
    file.write_text("one")
    before = input_state(spark, str(tmp_path), "readings")
    assert before == input_state(spark, str(tmp_path), "readings")
    file.write_text("other")
    assert before != input_state(spark, str(tmp_path), "readings")


def test_winners_are_attached_to_the_carried_columns_only(spark, sf001):
    envelopes = obs.load_envelopes(spark, sf001)
    flagged = curation.prekey_flags(typed_records(envelopes))
    joined = attach_winners(flagged, carry=envelopes.columns)
    pointer = {"n_versions", "winner_source_object", "winner_source_row", "winner_source_sha256", "is_winner"}
    assert set(joined.columns) == {*envelopes.columns, *pointer} and joined.filter("is_winner").count() > 0


def test_a_replay_has_as_many_partitions_as_its_input_needs(spark, sf001):
    dealt = obs._reordered(read_table(spark, sf001, "obs_records"), None)
    assert re.search(r"Exchange rangepartitioning\(.*, 4\), REPARTITION_BY_COL", _plan(dealt))


def test_single_records_are_classified_without_a_shuffle(spark, sf001):
    envelopes, sensors = obs.load_envelopes(spark, sf001), read_table(spark, sf001, "sensors")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        assert "Exchange hashpartitioning" not in _plan(curation.classify(envelopes, sensors))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_versions_of_repeated_ids_are_sorted(spark, sf001, monkeypatch):
    classified, sorted_rows, rank = obs.load_classified(spark, sf001), [], versions.distributed_rank
    monkeypatch.setattr(versions, "distributed_rank", lambda rows, key: sorted_rows.append(rows.count()) or rank(rows, key))
    repeated = classified.filter("n_versions > 1").count()
    assert versions.rank_versions(classified.filter("key_eligible")).filter("version_rank = 1").count() == classified.filter("is_winner").count()
    assert sorted_rows == [repeated]


def test_judged_records_try_no_dictionary_for_values_that_hardly_repeat(spark):
    rows = spark.range(0, 200, 1, 1).selectExpr("cast(id as string) as record_id", "'C' as unit")
    stored = materialize(rows, "judged-records", ("record_id",))
    assert sorted(stored.collect()) == sorted(rows.collect())
    group = pq.ParquetFile(stored.inputFiles()[0].removeprefix("file://")).metadata.row_group(0)
    assert [group.column(i).has_dictionary_page for i in range(2)] == [False, True]
