import tempfile

from pyspark.sql import functions as F

from curata.operators import curation, defects
from curata.plans import observations as obs
from curata.session import read_table, read_with_row_identity
from curata.sources.envelopes import stage_envelopes
from curata.streaming.incremental import IncrementalCuration


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_equals_full_curation_across_stops(spark, sf001):
    root = tempfile.mkdtemp(prefix="incr-")
    records = read_with_row_identity(spark, sf001, "obs_records")
    lines = read_with_row_identity(spark, sf001, "obs_lines")
    manifest = read_table(spark, sf001, "source_manifest")
    sensors = read_table(spark, sf001, "sensors")
    first = IncrementalCuration(spark, root, sensors)
    assert first.run(records, lines, manifest, max_batches=1) == 1
    resumed = IncrementalCuration(spark, root, sensors)
    resumed.run(records, lines, manifest)
    assert resumed.run(records, lines, manifest) == 0
    full = obs.load_outputs(spark, sf001)
    assert _rows(resumed.curated()) == _rows(full.curated)
    assert _rows(resumed.quarantine()) == _rows(full.quarantine)
    assert _rows(resumed.duplicates()) == _rows(full.duplicates)
    counts = defects.defect_counts(defects.defect_rows(full.classified))
    assert _rows(resumed.defect_counts()) == _rows(counts)


def test_a_small_batch_writes_only_its_ids(spark, sf001, tmp_path, monkeypatch):
    envelopes, sensors = obs.load_envelopes(spark, sf001), read_table(spark, sf001, "sensors")
    state = IncrementalCuration(spark, str(tmp_path), sensors)
    ids = obs.latest_versions(spark, sf001).filter("record_id_n IS NOT NULL").select("record_id_n").orderBy("record_id_n").limit(5)
    few = envelopes.join(ids, F.expr("upper(trim(record_id)) = record_id_n"), "left_semi").filter("source_row % 2 = 0")
    state.commit_envelopes(envelopes.exceptAll(few), "most")
    state.commit_envelopes(few, "few")
    full = obs.load_outputs(spark, sf001)
    written = spark.read.parquet(f"{tmp_path}/state").filter("v = 2")
    assert 0 < written.count() < 50 and written.select("record_id_n").distinct().count() <= 5
    assert _rows(state.curated()) == _rows(full.curated) and _rows(state.duplicates()) == _rows(full.duplicates)
    with monkeypatch.context() as stopped:  # a run that ends before its commit
        stopped.setattr(state, "_commit", lambda *_, **__: None)
        state.commit_envelopes(few.withColumn("source_object", F.lit("later")), "lost")
    assert _rows(state.curated()) == _rows(full.curated)
    state.compact()
    assert state.last_commit() == 3 and _rows(state.quarantine()) == _rows(full.quarantine) and _rows(state.curated()) == _rows(full.curated)
    assert _rows(state.defect_counts()) == _rows(defects.defect_counts(defects.defect_rows(full.classified)))


def test_a_backlog_takes_few_commits(spark, sf001, tmp_path):
    def dealt(name):  # the stored rows, as if they had come in eight batches
        few = read_with_row_identity(spark, sf001, name).filter("source_row <= 80")
        return few.withColumn("source_object", F.format_string("landing/b%d/%s", F.col("source_row") % 8, F.lit(name)))

    records, lines = dealt("obs_records"), dealt("obs_lines")
    manifest, sensors = read_table(spark, sf001, "source_manifest"), read_table(spark, sf001, "sensors")
    state = IncrementalCuration(spark, str(tmp_path), sensors)
    assert state.run(records, lines, manifest) == 8 and state.last_commit() == 4  # of 1, 1, 2 and 4 batches
    assert state.is_committed("b7") and not state.is_committed("b8")
    full = curation.classify(stage_envelopes(records, lines, manifest), sensors)
    assert _rows(state.curated()) == _rows(curation.curated_rows(full))
    assert _rows(state.defect_counts()) == _rows(defects.defect_counts(defects.defect_rows(full)))


def _in_many_files(spark, sf001, folder, *others):
    for name in ("obs_records", "obs_lines"):
        read_table(spark, sf001, name).repartition(9, "source_row").write.parquet(f"{folder}/{name}.parquet")
    for name in others:
        read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
