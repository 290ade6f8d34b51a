"""Hand cases for curation; every record below is made up for the test."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curata.operators import curation
from curata.operators.registry import RegistryConflictError
from curata.operators.versions import possibly_among

OBJ_A = "s3://test/a.csv"
OBJ_B = "s3://test/b.jsonl"
SCHEMA = (
    "source_object string, source_row bigint, source_sha256 string, record_id string, sensor_id string, "
    "event_time string, ingest_time string, reading string, unit string, operator_email string, "
    "parse_ok boolean, raw_payload string"
)
E0 = "2026-01-05T10:00:00Z"
I0 = "2026-01-05T10:01:00Z"


def rid(n):
    return f"R{n:010d}"


def env(row, record_id, reading="20.0", unit="C", sensor="S1", event=E0, ingest=I0, obj=OBJ_A, parse_ok=True, email="a@example.org"):
    return (obj, row, "0" * 64, record_id, sensor, event, ingest, reading, unit, email, parse_ok, "{}")


@pytest.fixture(scope="module")
def sensors(spark):
    return spark.createDataFrame([("S1", "site-1"), (" s1 ", "site-1"), ("S2", None), (None, "site-x")], "sensor_id string, site string")


def classify(spark, rows, sensors):
    df = spark.createDataFrame(rows, SCHEMA)
    return {
        (r.source_object, r.source_row): r
        for r in curation.classify(df, sensors).select(
            "source_object", "source_row", "record_id_n", "disposition", "primary_reason", "all_reasons", "is_late",
            "winner_source_object", "winner_source_row", "celsius",
        ).collect()
    }


def test_hand_cases(spark, sensors):
    rows = [
        env(1, rid(1), "32.0", "F"),
        env(2, rid(2), "300.0", "K"),
        env(3, rid(3), "25.0", "C", email=""),
        env(4, rid(4), "20", "C", ingest="2026-01-05T10:00:00Z"),
        env(5, rid(4), "150", "C", ingest="2026-01-05T11:00:00Z"),
        env(6, rid(6), "-30", "C"),
        env(7, rid(7), "60", "C"),
        env(8, rid(8), "-22", "F"),
        env(9, rid(9), "140", "F"),
        env(10, rid(10), "60.004", "C"),
        env(11, rid(11), "NaN"),
        env(12, rid(12), "inf"),
        env(13, rid(13), "12d"),
        env(14, rid(14), ""),
        env(15, rid(15), unit=" "),
        env(16, rid(16), sensor=""),
        env(17, rid(17), ingest="2026-01-05T10:15:00Z"),
        env(18, rid(18), ingest="2026-01-05T10:15:01Z"),
        env(19, rid(19), ingest="2026-02-09T00:00:00Z"),
        env(20, rid(20), ingest="2026-02-09T00:00:01Z"),
        env(21, " r0000000021 "),
        env(22, rid(22) + "\n"),
        env(23, None, None, None, None, None, None, parse_ok=False, email=None),
        env(24, rid(24), parse_ok=None),
        env(25, rid(25), sensor="S9"),
        env(26, rid(26), sensor=" s1 "),
        env(27, rid(27), sensor="S2"),
    ]
    got = classify(spark, rows, sensors)
    d = {k[1]: v for k, v in got.items()}
    assert d[1].disposition == "CURATED" and abs(d[1].celsius) < 1e-12
    assert (d[2].disposition, d[2].all_reasons) == ("QUARANTINED", "UNIT")
    assert d[3].disposition == "CURATED"
    assert (d[5].disposition, d[5].primary_reason) == ("QUARANTINED", "RANGE")
    assert (d[4].disposition, d[4].primary_reason, d[4].winner_source_row) == ("DUPLICATE", "SUPERSEDED", 5)
    for r in (6, 7, 8, 9):
        assert d[r].disposition == "CURATED", r
    assert d[10].all_reasons == "RANGE"
    for r in (11, 12, 13):
        assert d[r].all_reasons == "NUMERIC", r
    assert d[14].all_reasons == "REQUIRED;NUMERIC"
    assert d[15].all_reasons == "REQUIRED;UNIT"
    assert d[16].all_reasons == "REQUIRED;REFERENCE"
    assert (d[17].disposition, d[17].is_late) == ("CURATED", False)
    assert (d[18].disposition, d[18].is_late) == ("CURATED", True)
    assert d[19].disposition == "CURATED"
    assert d[20].all_reasons == "TIME_ORDER"
    assert (d[21].record_id_n, d[21].disposition) == ("R0000000021", "CURATED")
    assert d[22].all_reasons == "KEY"
    assert d[23].all_reasons == "PARSE;KEY;INGEST_PARSE"
    assert d[24].primary_reason == "PARSE"
    assert d[25].all_reasons == "REFERENCE"
    assert d[26].disposition == "CURATED"
    assert d[27].disposition == "CURATED"


def test_ties_and_unparseable_newer_version(spark, sensors):
    rows = [
        env(1, rid(1), obj=OBJ_B),
        env(1, rid(1), obj=OBJ_A),
        env(9, rid(2)),
        env(10, rid(2)),
        env(30, rid(3), ingest="2026-01-05T10:00:00Z"),
        env(31, rid(3), ingest="not-a-time"),
    ]
    d = classify(spark, rows, sensors)
    assert d[(OBJ_A, 1)].disposition == "CURATED" and d[(OBJ_B, 1)].disposition == "DUPLICATE"
    assert d[(OBJ_A, 9)].disposition == "CURATED" and d[(OBJ_A, 10)].disposition == "DUPLICATE"
    assert d[(OBJ_A, 30)].disposition == "CURATED"
    assert (d[(OBJ_A, 31)].disposition, d[(OBJ_A, 31)].all_reasons) == ("QUARANTINED", "INGEST_PARSE")


def test_identical_copies_yield_one_winner(spark, sensors):
    rows = [env(1, rid(1)), env(1, rid(1)), env(1, rid(1))]
    df = spark.createDataFrame(rows, SCHEMA)
    out = curation.curate(df, sensors)
    assert out.curated.count() == 1
    assert out.duplicates.count() == 2


def test_empty_input_gives_empty_outputs(spark, sensors):
    out = curation.curate(spark.createDataFrame([], SCHEMA), sensors)
    assert (out.curated.count(), out.quarantine.count(), out.duplicates.count()) == (0, 0, 0)


def test_release_columns_and_values(spark, sensors):
    out = curation.curate(spark.createDataFrame([env(1, rid(1), "1.005"), env(2, rid(2), "32", "F")], SCHEMA), sensors)
    assert tuple(out.curated.columns) == curation.CURATED_COLUMNS
    vals = {r.record_id: r.temperature_c for r in out.curated.collect()}
    assert vals == {rid(1): Decimal("1.00"), rid(2): Decimal("0.00")}


def test_registry_conflict_stops_curation(spark):
    bad = spark.createDataFrame([("S1", "site-1"), ("s1", "site-2")], "sensor_id string, site string")
    with pytest.raises(RegistryConflictError):
        curation.classify(spark.createDataFrame([env(1, rid(1))], SCHEMA), bad)


def test_outputs_partition_input_and_ignore_order(spark, sensors):
    from curata.operators import audit

    rows = [env(i, rid(i % 7), str(i), "C", ingest=f"2026-01-05T10:{i % 5:02d}:00Z") for i in range(1, 60)]
    rows += [env(100, None, parse_ok=False), env(101, rid(1), "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    a = curation.curate(df, sensors)
    part = audit.audit_partition(df, a.curated, a.quarantine, a.duplicates).first()
    assert all(v == 0 for v in part.asDict().values())
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)
    b = curation.curate(shuffled, sensors)
    for x, y in ((a.curated, b.curated), (a.quarantine, b.quarantine), (a.duplicates, b.duplicates)):
        assert sorted(map(tuple, x.collect())) == sorted(map(tuple, y.collect()))


def test_odd_tables_conserve_every_record(spark, data_dir):
    import os

    from curata.operators import audit
    from curata.session import read_table, read_with_row_identity
    from curata.sources import envelopes as env

    base = os.path.join(data_dir, "odd")
    envelopes = env.stage_envelopes(
        read_with_row_identity(spark, base, "obs_records"),
        read_with_row_identity(spark, base, "obs_lines"),
        read_table(spark, base, "source_manifest"),
    )
    # The odd registry maps one sensor to two sites, which stops a real run; the check is
    # skipped here to exercise routing on NULLs, copies and repeated keys.
    classified = curation.classify(envelopes, read_table(spark, base, "sensors"), check_registry=False)
    cur, q, d = curation.curated_rows(classified), curation.quarantine_ledger(classified), curation.duplicate_ledger(classified)
    rec = audit.reconcile_counts(envelopes, cur, q, d).first()
    assert rec.status == "CONSERVED"
    part = audit.audit_partition(envelopes, cur, q, d).first()
    assert (part.lost, part.invented, part.curated_repeated_ids) == (0, 0, 0)
    assert audit.audit_winners(classified).count() == 0


def test_distributed_rank_equals_window_rank(spark, sensors):
    from curata.operators.versions import rank_versions

    # One made-up id with many versions over several partitions, plus small ids.
    rows = [env(i, rid(1), ingest=f"2026-01-05T10:{i % 60:02d}:{(i * 7) % 60:02d}Z", obj=OBJ_A if i % 3 else OBJ_B) for i in range(1, 400)]
    rows += [env(1000 + i, rid(2 + i % 5)) for i in range(20)]
    c = curation.classify(spark.createDataFrame(rows, SCHEMA).repartition(5), sensors).filter("key_eligible")
    by_rank = Window.partitionBy("record_id_n").orderBy(F.desc("ingest_ts"), "source_object", "source_row")
    window = c.select("record_id_n", "source_object", "source_row", F.row_number().over(by_rank).cast("long").alias("version_rank"))
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        split = rank_versions(c).select(*window.columns)
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, window.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    ranks = sorted(r.version_rank for r in window.filter(F.col("record_id_n") == rid(1)).collect())
    assert ranks == list(range(1, 400))


def test_empty_json_object_parses_but_fails_key_and_ingest(spark, sensors):
    from curata.sources import envelopes as env

    lines = spark.createDataFrame([("s3://t/b.jsonl", 1, "{}"), ("s3://t/b.jsonl", 2, "")], "source_object string, source_row bigint, line string")
    records = spark.createDataFrame([], "source_object string, source_row bigint, " + ", ".join(f"{f} string" for f in env.FIELDS))
    manifest = spark.createDataFrame([], "object_key string, sha256 string")
    got = {r.source_row: r.all_reasons for r in curation.classify(env.stage_envelopes(records, lines, manifest), sensors).collect()}
    assert got == {1: "KEY;INGEST_PARSE", 2: "PARSE;KEY;INGEST_PARSE"}


def test_many_repeated_ids_leave_other_records_unshuffled(spark):
    ids = spark.range(5_000_000).select(F.format_string("R%010d", "id").alias("record_id_n"), (F.col("id") < 3_500_000).alias("repeated"))
    hashes = ids.filter("repeated").select(F.xxhash64("record_id_n").alias("hash"))
    shares = possibly_among(ids, hashes).groupBy("repeated").agg(F.avg(F.col("among").cast("int")).alias("among"))
    found = {row.repeated: row.among for row in shares.collect()}
    assert found[True] == 1.0
    assert found[False] < 0.05
