"""Integrity of candidates and delivered objects against their manifests."""

import hashlib
import os

import duckdb

from curata.operators.candidates import RELEASED_COLUMNS
from curata.plans import releases


def _row_number(row):
    """The number of a row as text values joined by unit separators, hashed by Python."""
    texts = []
    for name in RELEASED_COLUMNS:
        value = row[name]
        if value is None:
            text = "\\N"
        elif isinstance(value, bool):
            text = str(value).lower()
        else:
            text = str(value)[:19] if name.endswith("_utc") else str(value)
        texts.append(text)
    return int(hashlib.sha256("\x1f".join(texts).encode()).hexdigest()[:15], 16)


def test_candidates_are_compared_with_their_manifest(spark, data_dir):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, name)
        found = {}
        for row in spark.read.parquet(f"{folder}/candidate_rows.parquet").collect():
            rows, digest = found.get(row.candidate_id, (0, 0))
            found[row.candidate_id] = rows + 1, digest + _row_number(row)
        listed = {(m.candidate_id): (m.records, int(m.digest)) for m in spark.read.parquet(f"{folder}/candidate_manifest.parquet").collect() if m.artifact == "curated"}
        got = releases.candidate_integrity(spark, folder).collect()
        assert {r.candidate_id: (r.rows, int(r.digest)) for r in got} == found
        assert {r.candidate_id for r in got if r.reason is None} == {c for c in found if listed.get(c) == found[c]}


def test_delivered_objects_are_compared_with_their_manifest(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    stored = {r[0]: (len(r[1]), hashlib.sha256(r[1]).hexdigest()) for r in duckdb.sql(f"FROM '{folder}/landed_objects.parquet'").fetchall()}
    listed = {r[0]: (r[1], r[2]) for r in duckdb.sql(f"SELECT object_key, bytes, sha256 FROM '{folder}/landed_manifest.parquet'").fetchall()}
    want = {
        key: "MISSING" if key not in stored else "UNLISTED" if key not in listed else "OK" if stored[key] == listed[key] else "INPUT_INTEGRITY"
        for key in stored.keys() | listed.keys()
    }
    assert {r.object_key: r.status for r in releases.verify_landed_objects(spark, folder).collect()} == want
