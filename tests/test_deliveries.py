"""Intake of the delivered files against plain Python over the same bytes."""

import csv
import hashlib
import io
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from curata.operators import curation
from curata.operators.deliveries import FILES
from curata.plans import deliveries
from curata.sources import envelopes as env
from curata.sources import landed


def _read(folder, wanted):
    """Accepted files by key: rows of a CSV as dicts, or the lines of another; and refused ones with their reason."""
    listed = {r["object_key"]: r for r in pq.read_table(f"{folder}/landed_manifest.parquet").to_pylist()}
    accepted, refused = {}, {}
    for row in pq.read_table(f"{folder}/landed_objects.parquet").to_pylist():
        key, content = row["object_key"], row["content"]
        if not wanted(key.rsplit("/", 1)[1]):
            continue
        entry = listed.get(key)
        if not entry or (len(content), hashlib.sha256(content).hexdigest()) != (entry["bytes"], entry["sha256"]):
            refused[key] = "INPUT_INTEGRITY"
            continue
        text = content.decode()
        rows = list(csv.DictReader(io.StringIO(text, newline=""))) if key.endswith(".csv") else text.removesuffix("\n").split("\n")
        if len(rows) == entry["records"]:
            accepted[key] = rows
        else:
            refused[key] = "ROW_COUNT"
    absent = {key for key in listed if wanted(key.rsplit("/", 1)[1])} - accepted.keys() - refused.keys()
    return accepted, refused | dict.fromkeys(absent, "MISSING")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_observations_equal_those_read_by_plain_python(spark, data_dir, tmp_path, tables):
    folder = os.path.join(data_dir, tables)
    accepted, refused = _read(folder, lambda name: name.startswith("observations_"))
    found = deliveries.take_in_observations(spark, folder, f"{tmp_path}/out").collect()
    expected = {(key, i) for key, rows in accepted.items() for i in range(1, len(rows) + 1)}
    assert len(found) == len(expected) and {(r.source_object, r.source_row) for r in found} == expected
    for row in found:
        record = accepted[row.source_object][row.source_row - 1]
        if isinstance(record, dict):
            assert row.parse_ok and [row[name] or "" for name in env.FIELDS] == [record.get(name) or "" for name in env.FIELDS]
        else:
            assert row.raw_payload == record
    assert {r.object_key: r.status for r in spark.read.parquet(f"{tmp_path}/out/refused").collect()} == refused
    assert {r.object_key: r.records for r in spark.read.parquet(f"{tmp_path}/out/inventory").collect()} == {k: len(v) for k, v in accepted.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_references_equal_those_read_by_plain_python(spark, data_dir, tmp_path, tables):
    folder = os.path.join(data_dir, tables)
    accepted, refused = _read(folder, lambda name: name in ("sensors.csv", "qa_reference.csv"))
    expected = set()
    for key, rows in accepted.items():
        if any(value and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", value) for value in (row.get("reference_c") for row in rows)):
            refused[key] = "INVALID_REFERENCE"
            continue
        for i, row in enumerate(rows, 1):
            value = row.get("reference_c")
            expected.add((key, i, row.get("sensor_id"), row.get("site"), row.get("record_id"), Decimal(value) if value else None))
    found = deliveries.take_in_references(spark, folder, f"{tmp_path}/out").collect()
    blank = lambda row: tuple(value if value != "" else None for value in row)
    assert len(found) == len(expected) and set(map(blank, found)) == set(map(blank, expected))
    assert {r.object_key: r.status for r in spark.read.parquet(f"{tmp_path}/out/refused").collect()} == refused


def test_one_bad_decimal_refuses_its_file_and_no_other(spark):
    # File contents are made up for the test.
    texts = {"a/qa_reference.csv": "record_id,reference_c\nR1,1.5\nR2,\n", "b/qa_reference.csv": "reference_c,record_id\n1.234,R1\n2,R2\n", "a/sensors.csv": "site,sensor_id\nx,S1\n"}
    objects = spark.createDataFrame([(k, text.encode()) for k, text in texts.items()], "object_key string, content binary")
    rows = [(k, "CSV", text.count("\n") - 1, len(text), hashlib.sha256(text.encode()).hexdigest()) for k, text in texts.items()]
    manifest = spark.createDataFrame(rows, "object_key string, format string, records long, bytes long, sha256 string")
    found, faulty = landed.reference_rows(landed.verify_and_split(objects, manifest))
    assert {(r.source_object, r.source_row, r.sensor_id, r.record_id, r.reference_c) for r in found.collect()} == {
        ("a/qa_reference.csv", 1, None, "R1", Decimal("1.50")), ("a/qa_reference.csv", 2, None, "R2", None), ("a/sensors.csv", 1, "S1", None, None),
    }
    assert [(r.object_key, r.faulty_values) for r in faulty.collect()] == [("b/qa_reference.csv", 1)]


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_deliveries_equal_curation_of_each_on_its_own(spark, data_dir, tmp_path, tables):
    folder = os.path.join(data_dir, tables)
    curated = deliveries.curate_delivered(spark, folder, f"{tmp_path}/out")
    envelopes = deliveries.take_in_observations(spark, folder, f"{tmp_path}/observations")
    accepted, _ = _read(folder, lambda name: name in FILES)
    complete = {key.rsplit("/", 1)[0] for key in accepted}
    complete = {delivery for delivery in complete if all(f"{delivery}/{name}" in accepted for name in FILES)}
    refused = {row.delivery for row in spark.read.parquet(f"{tmp_path}/out/refused").collect()}
    assert not complete & refused - {row.delivery for row in spark.read.parquet(f"{tmp_path}/out/refused").filter("reason IN ('INVALID_REFERENCE', 'REGISTRY_CONFLICT')").collect()}
    assert complete - refused and {row.delivery for row in curated.select("delivery").distinct().collect()} <= complete - refused
    for delivery in complete - refused:
        registry = spark.createDataFrame([(row["sensor_id"], row["site"] or None) for row in accepted[f"{delivery}/sensors.csv"]], "sensor_id string, site string")
        own = envelopes.filter(envelopes.source_object.isin([f"{delivery}/{name}" for name in FILES]))
        assert _rows(curated.filter(curated.delivery == delivery).drop("delivery")) == _rows(curation.curated_rows(curation.classify(own, registry)))
    reconciled = spark.read.parquet(f"{tmp_path}/out/reconciliation").collect()
    assert {row.delivery: row.received for row in reconciled} == {
        delivery: sum(len(accepted[f"{delivery}/{name}"]) for name in FILES[:2]) for delivery in complete - refused
    }
    assert {row.status for row in reconciled} == {"CONSERVED"}


def test_a_fault_refuses_its_delivery_whole_and_no_other(spark, tmp_path):
    # All file contents are made up for the test. Both sound deliveries release the same id, each by its own registry.
    header = "record_id,sensor_id,event_time,ingest_time,reading,unit,operator_email\n"
    row = "R0000000001,S1,2026-01-05T10:00:00Z,2026-01-05T10:0{}:00Z,2{},C,\n"
    sound = {"observations_a.csv": header + row.format(1, 0) + row.format(2, 1), "observations_b.jsonl": "no object\n", "sensors.csv": "sensor_id,site\nS1,north\n", "qa_reference.csv": "record_id,reference_c\nR0000000001,21.04\n"}
    folders = {
        "in/a": sound,
        "in/b": sound | {"sensors.csv": "sensor_id,site\ns1 ,south\nS1,\n", "notes.txt": "not looked at"},
        "in/conflict": sound | {"sensors.csv": "sensor_id,site\nS1,north\ns1,south\n"},
        "in/decimal": sound | {"qa_reference.csv": "record_id,reference_c\nR1,1.234\n"},
        "in/absent": {name: text for name, text in sound.items() if name != "sensors.csv"},
        "in/altered": sound,
        "in/other": {"notes.txt": "no delivery file at all"},
    }
    files = [(f"{folder}/{name}", text.encode()) for folder, texts in folders.items() for name, text in texts.items()]
    listed = [(key, "JSONL" if key.endswith("jsonl") else "CSV", text.count(b"\n") - key.endswith("csv"), len(text), hashlib.sha256(text).hexdigest()) for key, text in files]
    files = [(key, text.replace(b"north", b"nurth") if key.startswith("in/altered") else text) for key, text in files]
    spark.createDataFrame(files, "object_key string, content binary").write.parquet(f"{tmp_path}/landed_objects.parquet")
    spark.createDataFrame(listed, "object_key string, format string, records long, bytes long, sha256 string").write.parquet(f"{tmp_path}/landed_manifest.parquet")
    curated = deliveries.curate_delivered(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert {(r.delivery, r.record_id, r.site, r.temperature_c, r.source_row) for r in curated} == {
        ("in/a", "R0000000001", "north", Decimal("21.00"), 2), ("in/b", "R0000000001", "south", Decimal("21.00"), 2),
    }
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/refused").collect()} == {
        ("in/conflict", "sensors.csv", "REGISTRY_CONFLICT"), ("in/decimal", "qa_reference.csv", "INVALID_REFERENCE"),
        ("in/absent", "sensors.csv", "MISSING"), ("in/altered", "sensors.csv", "INPUT_INTEGRITY"),
        *(("in/other", name, "MISSING") for name in FILES),
    }
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/reconciliation").collect()} == {(name, 3, 1, 1, 1, "CONSERVED") for name in ("in/a", "in/b")}
    metrics = spark.read.parquet(f"{tmp_path}/out/metrics").collect()
    assert len(metrics) == 16 and {(r.numerator, r.denominator, r.status) for r in metrics} == {(1, 1, "PASS")}
