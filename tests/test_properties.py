"""Property tests on generated records (all made up by the generators below)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curata.operators import audit, curation, quality

SCHEMA = (
    "source_object string, source_row bigint, source_sha256 string, record_id string, sensor_id string, "
    "event_time string, ingest_time string, reading string, unit string, operator_email string, "
    "parse_ok boolean, raw_payload string"
)

ids = st.sampled_from(["R0000000001", " r0000000002 ", "R0000000003", "", None, "R12", "R0000000004\n"])
times = st.sampled_from(["2026-01-05T10:00:00Z", "2026-01-05T10:20:00Z", "2026-1-5T9:0:0Z", "2026-02-09T00:00:01Z", "bad", None])
readings = st.sampled_from(["20", "-40", "150", "32", "NaN", "", "12d", None, "59.999"])
units = st.sampled_from(["C", "F", " c ", "K", None])
sensors_ = st.sampled_from(["S1", " s1 ", "S9", "", None])
record = st.tuples(ids, sensors_, times, times, readings, units, st.booleans())


def _rows(recs):
    out = []
    for i, (rid, sid, ev, ing, val, unit, ok) in enumerate(recs):
        obj = "s3://t/a.csv" if i % 2 else "s3://t/b.jsonl"
        if not ok:
            rid = sid = ev = ing = val = unit = None
        out.append((obj, i + 1, "0" * 64, rid, sid, ev, ing, val, unit, None, ok, "{}"))
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=0, max_size=25), st.integers(min_value=1, max_value=5))
def test_conservation_order_and_bounds(spark, recs, parts):
    sensors = spark.createDataFrame([("S1", "site-1")], "sensor_id string, site string")
    rows = _rows(recs)
    df = spark.createDataFrame(rows, SCHEMA)
    out = curation.curate(df, sensors)
    rec = audit.reconcile_counts(df, out.curated, out.quarantine, out.duplicates).first()
    assert rec.delta == 0
    part = audit.audit_partition(df, out.curated, out.quarantine, out.duplicates).first()
    assert all(v == 0 for v in part.asDict().values())
    again = curation.curate(spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(parts), sensors)
    for a, b in ((out.curated, again.curated), (out.quarantine, again.quarantine), (out.duplicates, again.duplicates)):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for m in quality.quality_metrics_before(out.classified).collect():
        assert 0 <= m.numerator <= m.denominator
        assert (m.status == "NOT_EVALUATED") == (m.denominator == 0)
