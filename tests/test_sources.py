"""File readers, ledger round trip and object checks; all file contents are made up for the test."""

import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from curata.operators import curation
from curata.sources import envelopes as env
from curata.sources.files import read_csv_records, read_jsonl_lines, strip_prefix
from curata.sources.objects import object_digests, verify_objects
from curata.sources.sinks import read_ledger, write_ledger


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_line_numbers_survive_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    lines = ['{"id": "R%010d", "temperature": %d}' % (i, i) for i in range(1, 3001)]
    lines[10] = ""
    lines[11] = "not json"
    _write(folder, "b.jsonl", "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_jsonl_lines(spark, os.path.join(folder, "b.jsonl")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 3000
    assert {r.source_row: r.line for r in got} == {i + 1: line for i, line in enumerate(lines)}


def test_csv_rows_matched_by_header_and_numbered(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = "unit,reading,record_id,sensor_id,event_time,ingest_time,operator_email,extra"
    rows = ['C,"1,5",R0000000001,S1,2026-01-01T00:00:00Z,2026-01-01T00:01:00Z,a@example.org,x', "F,70,R0000000002,S2"]
    _write(folder, "a.csv", header + "\n" + "\n".join(rows) + "\n")
    got = read_csv_records(spark, os.path.join(folder, "a.csv"), strip_prefix("file:" + folder, "s3://bucket")).orderBy(
        "source_row"
    ).collect()
    assert [r.source_row for r in got] == [1, 2]
    assert got[0].source_object == "s3://bucket/a.csv"
    assert (got[0].record_id, got[0].reading, got[0].unit) == ("R0000000001", "1,5", "C")
    assert got[1].event_time is None


def test_csv_files_keep_their_own_column_order_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "a.csv", 'unit,reading,record_id\nC,1,R1\nF,"2\n,5",R2\n')
    _write(folder, "b.csv", 'record_id,unit,more\r\nR3,C,x\r\nR4\r\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        got = read_csv_records(spark, folder, strip_prefix("file:" + folder + "/")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.source_object, r.source_row, r.record_id, r.unit, r.reading) for r in got} == {
        ("a.csv", 1, "R1", "C", "1"), ("a.csv", 2, "R2", "F", "2\n,5"), ("b.csv", 1, "R3", "C", None), ("b.csv", 2, "R4", None, None),
    }


def test_ledger_csv_round_trip_keeps_values(spark):
    folder = tempfile.mkdtemp(prefix="ledger-")
    rows = [
        ("s3://o", 1, None, ' padded ', 'say "hi", ok', "line\nbreak", "", None, "C", None, None, "PARSE", "PARSE"),
        ("s3://o", 2, "a" * 64, "R1", "S1", "é", "x,y", "1", "F", "", "{}", "KEY", "KEY;INGEST_PARSE"),
    ]
    schema = (
        "source_object string, source_row bigint, source_sha256 string, record_id string, sensor_id string, "
        "event_time string, ingest_time string, reading string, unit string, operator_email string, "
        "raw_payload string, primary_reason string, all_reasons string"
    )
    df = spark.createDataFrame(rows, schema)
    write_ledger(df, os.path.join(folder, "q"))
    back = read_ledger(spark, os.path.join(folder, "q"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[1])
    assert tuple(back.columns) == curation.QUARANTINE_COLUMNS


def test_verify_objects_flags_each_kind_of_difference(spark):
    folder = tempfile.mkdtemp(prefix="objects-")
    ok = _write(folder, "ok.csv", "a,b\n1,2\n")
    tampered = _write(folder, "bad.csv", "a,b\n1,3\n")
    digest = hashlib.sha256(b"a,b\n1,2\n").hexdigest()
    manifest = spark.createDataFrame(
        [("ok.csv", 8, digest), ("bad.csv", 8, digest), ("gone.csv", 8, digest)],
        "object_key string, bytes bigint, sha256 string",
    )
    _write(folder, "extra.csv", "x\n")
    objects = object_digests(spark, folder, glob="*.csv")
    got = {r.object_key: r.status for r in verify_objects(objects, manifest, F.regexp_extract("path", r"([^/]+)$", 1)).collect()}
    assert got == {"ok.csv": "OK", "bad.csv": "INPUT_INTEGRITY", "gone.csv": "MISSING", "extra.csv": "UNLISTED"}
    assert ok and tampered
    repeated = verify_objects(objects, manifest.union(manifest.limit(1)), F.regexp_extract("path", r"([^/]+)$", 1))
    assert {r.status for r in repeated.filter("object_key = 'ok.csv'").collect()} == {"INPUT_INTEGRITY"}
    assert {r.status for r in verify_objects(objects, manifest.limit(0)).collect()} == {"UNLISTED"}


def test_large_files_are_hashed_as_streams(spark):
    folder = tempfile.mkdtemp(prefix="large objects-")
    texts = {"small.bin": "ab", "large one%20.bin": "0123456789" * 1_000_000}
    for name, text in texts.items():
        _write(folder, name, text)
    want = {(name, len(text), hashlib.sha256(text.encode()).hexdigest()) for name, text in texts.items()}
    for whole_bytes in (0, 2, 1 << 30):
        found = object_digests(spark, folder, whole_bytes=whole_bytes).collect()
        assert {(r.path.rsplit("/", 1)[1], r.bytes, r.sha256) for r in found} == want


def test_files_beyond_two_gigabytes_are_hashed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="huge-"), "zeros.bin")
    with open(path, "wb") as file:
        file.truncate((2 << 30) + 1)  # a sparse file, which takes no room on the disk
    digest, chunk = hashlib.sha256(), bytes(1 << 20)
    for _ in range(2 << 10):
        digest.update(chunk)
    digest.update(b"\0")
    found = object_digests(spark, path).first()
    assert (found.bytes, found.sha256) == ((2 << 30) + 1, digest.hexdigest())


def test_envelopes_from_files_feed_curation(spark):
    folder = tempfile.mkdtemp(prefix="env-")
    _write(folder, "a.csv", "record_id,sensor_id,event_time,ingest_time,reading,unit,operator_email\n"
           "R0000000001,S1,2026-01-01T00:00:00Z,2026-01-01T00:01:00Z,20,C,\n")
    _write(folder, "b.jsonl", '{"id": "R0000000001", "sensor": "S1", "timestamp": "2026-01-01T00:00:00Z", '
           '"arrived_at": "2026-01-01T00:02:00Z", "temperature": 68.0, "temperature_unit": "F"}\n[1]\n')
    records = read_csv_records(spark, os.path.join(folder, "a.csv"))
    lines = read_jsonl_lines(spark, os.path.join(folder, "b.jsonl"))
    manifest = spark.createDataFrame([], "object_key string, sha256 string")
    sensors = spark.createDataFrame([("S1", "site-1")], "sensor_id string, site string")
    out = curation.curate(env.stage_envelopes(records, lines, manifest), sensors)
    cur = out.curated.collect()
    assert len(cur) == 1 and cur[0].source_object.endswith("b.jsonl") and float(cur[0].temperature_c) == 20.0
    assert out.quarantine.count() == 1 and out.duplicates.count() == 1
