"""Curation at other times, without some objects and by other contracts, each against a full curation of such input."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from curata.contract import TELEMETRY
from curata.contract_document import ContractError, contract_document, read_contract
from curata.operators import curation, what_if
from curata.operators.registry import normalize_registry
from curata.operators.series import site_hourly_series
from curata.plans import jobs, revisions
from curata.plans.observations import load_classified, load_envelopes, verify_record_counts
from curata.session import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return folder, load_envelopes(spark, folder), read_table(spark, folder, "sensors")


def _curated(envelopes, sensors, contract=TELEMETRY):
    return {row.record_id: row for row in curation.curated_rows(curation.classify(envelopes, sensors, contract)).collect()}


def test_history_equals_curation_at_past_moments(spark, tables):
    folder, envelopes, sensors = tables
    history = revisions.curated_history(spark, folder).collect()
    moments = sorted({row.valid_from for row in history})
    assert any(row.valid_to for row in history)
    typed = load_classified(spark, folder).select("source_object", "source_row", "copy_id", "ingest_ts")
    for moment in (moments[0], moments[len(moments) // 2], None):
        valid = [row for row in history if row.valid_to is None or (moment and row.valid_to > moment)]
        valid = [row for row in valid if moment is None or row.valid_from <= moment]
        known = envelopes
        if moment:
            known = envelopes.join(typed.filter(F.col("ingest_ts") <= F.lit(moment)), ["source_object", "source_row", "copy_id"], "left_semi")
        expected = _curated(known, sensors)
        assert len(valid) == len(expected) and {row.record_id: row[:10] for row in valid} == {key: tuple(row) for key, row in expected.items()}


def test_withdrawal_equals_curation_of_the_rest(spark, tables, tmp_path):
    folder, envelopes, sensors = tables
    changes = revisions.withdraw_failed_objects(spark, folder, f"{tmp_path}/out").collect()
    failed = {row.object_key for row in verify_record_counts(spark, folder).collect() if row.status in ("ROW_COUNT", "UNLISTED")}
    assert {row.object_key for row in spark.read.parquet(f"{tmp_path}/out/withdrawn").collect()} == failed
    expected = _curated(envelopes.filter(~F.col("source_object").isin(list(failed))), sensors)
    assert {row.record_id: row for row in jobs.read_outputs(spark, f"{tmp_path}/out")[0].collect()} == expected
    _assert_leads_to(changes, _curated(envelopes, sensors), expected)


def test_any_object_can_be_withdrawn(spark, tables):
    folder, envelopes, sensors = tables
    for (name,) in envelopes.select("source_object").distinct().orderBy("source_object").limit(3).collect():
        objects = spark.createDataFrame([(name,)], "source_object string")
        remaining, changes = what_if.without_objects(load_classified(spark, folder), objects, sensors)
        rest = envelopes.filter(F.col("source_object") != name)
        assert remaining.count() == rest.count()
        _assert_leads_to(changes.collect(), _curated(envelopes, sensors), _curated(rest, sensors))


def _assert_leads_to(changes, old, new):
    """Applying the changes to ``old`` gives ``new``, and no change is idle."""
    assert {row.record_id for row in changes} == {key for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    for row in changes:
        before, after = old.get(row.record_id), new.get(row.record_id)
        assert row.change == ("REMOVED" if after is None else "ADDED" if before is None else "REPLACED")
        assert (row.previous_source_object, row.previous_source_row) == ((before.source_object, before.source_row) if before else (None, None))
        assert tuple(row[4:]) == (tuple(after[1:]) if after else (None,) * 9)


@pytest.mark.parametrize("changes", [revisions.PROPOSED_CHANGES, {"record_id_pattern": "R[0-9]*[02468]"}, {}], ids=["limits", "ids", "none"])
def test_contract_preview_equals_two_curations(spark, tables, changes):
    folder, envelopes, sensors = tables

    def outcomes(contract):
        rows = curation.classify(envelopes, sensors, contract).collect()
        kept = lambda row: row.disposition == "CURATED"
        return {(row.source_object, row.source_row): (row.disposition, None if kept(row) else row.all_reasons, row.is_late if kept(row) else None) for row in rows}

    old, new = outcomes(TELEMETRY), outcomes(read_contract({**contract_document(TELEMETRY), **changes}))
    found = revisions.preview_contract_change(spark, folder, changes).collect()
    assert bool(found) == bool(changes)
    assert {(row.source_object, row.source_row): (tuple(row[3::2]), tuple(row[4::2])) for row in found} == {
        key: (old[key], new[key]) for key in old if old[key] != new[key]
    }


@pytest.mark.parametrize("fault", [
    {"as_of": "2026-02-10T00:00:00"}, {"supported_units": ["K"]}, {"supported_units": ["C", "C"]}, {"temperature_range_c": {"min": 5, "max": 1}},
    {"late_threshold_seconds": 1.5}, {"late_threshold_seconds": True}, {"record_id_pattern": "("}, {"primary_reason_precedence": ["KEY"]}, {"release_thresholds": {}},
], ids=str)
def test_faulty_contracts_are_refused(fault):
    with pytest.raises(ContractError, match=next(iter(fault))):
        read_contract({**contract_document(TELEMETRY), **fault})


def test_contracts_survive_their_document():
    assert read_contract(contract_document(TELEMETRY)) == TELEMETRY
    with pytest.raises(ContractError, match="as_of is missing.*release_thresholds is missing"):
        read_contract({})


def test_hourly_series_equals_plain_python(spark, tables):
    folder, _, sensors = tables
    curated = curation.curated_rows(load_classified(spark, folder))
    # Made up for the test: a sensor without a site, one that never reports, and readings before 1970.
    early = curated.limit(2).withColumns({"site": F.lit(None).cast("string"), "sensor_id": F.lit("X1"), "event_time_utc": F.expr("timestamp_ntz'1969-12-30 23:59:59' + make_dt_interval(0, 3 * CAST(rand(1) * 9 AS INT))")})
    curated = spark.createDataFrame(curated.unionByName(early).collect(), curated.schema)
    pairs = normalize_registry(sensors.unionByName(spark.createDataFrame([("X1", None), ("X2", None)], "sensor_id string, site string")))
    groups, listed, heard = defaultdict(list), defaultdict(set), defaultdict(set)
    for row in curated.collect():
        hour = row.event_time_utc.replace(minute=0, second=0)
        groups[row.site, hour].append(row.temperature_c)
        heard[hour].add(row.sensor_id)
    for row in pairs.collect():
        listed[row.site].add(row.sensor_id)
    expected = {}
    for site in {site for site, _ in groups}:
        hours = [hour for at, hour in groups if at == site]
        hour = min(hours)
        while hour <= max(hours):
            values = groups.get((site, hour), [])
            mean = float(sum(values)) / len(values) if values else None
            expected[site, hour] = (len(values), mean, min(values, default=None), max(values, default=None), len(listed[site] - heard[hour]))
            hour += dt.timedelta(hours=1)
    found = site_hourly_series(curated, pairs).collect()
    assert len(found) == len(expected) and {(row.site, row.hour): tuple(row[2:]) for row in found} == expected


def test_only_repeated_ids_have_their_periods_worked_out(spark, tables, monkeypatch):
    folder, _, sensors = tables
    classified, given, periods = load_classified(spark, folder), [], what_if.standing_periods
    monkeypatch.setattr(what_if, "standing_periods", lambda rows: given.append(rows.count()) or periods(rows))
    what_if.curated_history(classified, sensors)
    assert given == [classified.filter("n_versions > 1").count()]


def test_only_repeated_ids_are_looked_for_after_a_withdrawal(spark, tables, monkeypatch):
    folder, envelopes, sensors = tables
    classified, stored, keep = load_classified(spark, folder), {}, what_if.materialize
    monkeypatch.setattr(what_if, "materialize", lambda rows, label: stored.setdefault(label, keep(rows, label)))
    what_if.without_objects(classified, envelopes.select("source_object").limit(1), sensors)
    single = classified.filter("n_versions = 1").select("record_id_n")
    assert stored["touched-ids"].join(single, "record_id_n").isEmpty()
