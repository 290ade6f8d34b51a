"""record_dispositions against a brute-force, row-at-a-time implementation of the rules.

The reference below is written independently of the library in plain Python over the raw
sf0.001 tables: JSON lines through ``json.loads``, typing by regular expressions and
``datetime``, versions ranked by sorting each id's list.
"""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq

from curata.plans import observations as obs

FIELDS = ("record_id", "sensor_id", "event_time", "ingest_time", "reading", "unit", "operator_email")
KEYS = ("id", "sensor", "timestamp", "arrived_at", "temperature", "temperature_unit", "operator")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z")
AS_OF = dt.datetime(2026, 2, 9)


def _text(v):
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def parse_line(line):
    try:
        obj = json.loads(line, parse_float=str, parse_int=str, parse_constant=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return {f: _text(obj.get(k)) for f, k in zip(FIELDS, KEYS)}


def norm(v):
    return None if v is None else v.strip(" ").upper()


def blank(v):
    return v is None or v.strip(" ") == ""


def reading(v):
    if v is None:
        return None
    t = v.strip(" ")
    if NUMBER.fullmatch(t):
        return float(t)
    low = t.lower()
    if re.fullmatch(r"[+-]?nan", low):
        return math.nan
    if re.fullmatch(r"\+?inf(inity)?", low):
        return math.inf
    if re.fullmatch(r"-inf(inity)?", low):
        return -math.inf
    return None


def stamp(v):
    if v is None:
        return None
    m = TS.fullmatch(v.strip(" "))
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def brute_force(base):
    rows = []
    for r in pq.read_table(os.path.join(base, "obs_records.parquet")).to_pylist():
        rows.append(dict(r, parse_ok=True))
    for r in pq.read_table(os.path.join(base, "obs_lines.parquet")).to_pylist():
        parsed = parse_line(r["line"])
        fields = parsed or {f: None for f in FIELDS}
        rows.append(dict(fields, source_object=r["source_object"], source_row=r["source_row"], parse_ok=parsed is not None))
    registry = {
        norm(s["sensor_id"])
        for s in pq.read_table(os.path.join(base, "sensors.parquet")).to_pylist()
        if not blank(s["sensor_id"])
    }
    out, versions = {}, {}
    for r in rows:
        rid = norm(r["record_id"])
        ingest = stamp(r["ingest_time"])
        failed = []
        if not r["parse_ok"]:
            failed.append("PARSE")
        if blank(rid) or not re.fullmatch(r"R[0-9]{10}", rid):
            failed.append("KEY")
        if ingest is None:
            failed.append("INGEST_PARSE")
        key = (r["source_object"], r["source_row"])
        if failed:
            out[key] = ("QUARANTINED", failed[0], ";".join(failed))
        else:
            versions.setdefault(rid, []).append((r, ingest))
    for rid, vs in versions.items():
        vs.sort(key=lambda x: (-x[1].timestamp(), x[0]["source_object"], x[0]["source_row"]))
        for loser, _ in vs[1:]:
            out[(loser["source_object"], loser["source_row"])] = ("DUPLICATE", "SUPERSEDED", "SUPERSEDED")
        w, ingest = vs[0]
        v, unit, event = reading(w["reading"]), norm(w["unit"]), stamp(w["event_time"])
        failed = []
        if any(blank(w[f]) for f in FIELDS[:6]):
            failed.append("REQUIRED")
        numeric_bad = v is None or math.isnan(v) or math.isinf(v)
        if numeric_bad:
            failed.append("NUMERIC")
        unit_bad = unit not in ("C", "F")
        if unit_bad:
            failed.append("UNIT")
        if not numeric_bad and not unit_bad:
            c = v if unit == "C" else (v - 32.0) * 5.0 / 9.0
            if not -30.0 <= c <= 60.0:
                failed.append("RANGE")
        if event is None:
            failed.append("TIME_PARSE")
        elif not (event <= ingest <= AS_OF):
            failed.append("TIME_ORDER")
        if norm(w["sensor_id"]) not in registry:
            failed.append("REFERENCE")
        key = (w["source_object"], w["source_row"])
        out[key] = ("QUARANTINED", failed[0], ";".join(failed)) if failed else ("CURATED", None, None)
    return out


def test_dispositions_match_brute_force(spark, sf001):
    want = brute_force(sf001)
    got = {
        (r.source_object, r.source_row): (r.disposition, r.primary_reason, r.all_reasons or None)
        for r in obs.record_dispositions(spark, sf001).collect()
    }
    assert len(got) == len(want)
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:5]
