"""Jobs that write their outputs return the same rows as the reports they come from."""

import pytest

from curata.plans import jobs
from curata.plans import observations as obs
from curata.plans import releases as rel

JOBS = {
    jobs.curate_and_write: obs.curate_observations,
    jobs.write_quarantine: obs.quarantine_ledger,
    jobs.write_duplicates: obs.duplicate_ledger,
    jobs.stage_and_verify: obs.stage_envelopes,
    jobs.measure_quality: obs.quality_metrics_before,
    jobs.decide_releases: rel.release_gate,
    jobs.plan_expiry: rel.plan_retention,
    jobs.catalog_outputs: jobs.build_catalog,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_written_rows_equal_the_report(spark, sf001, job):
    written, report = job(spark, sf001), JOBS[job](spark, sf001)
    assert written.dtypes == report.dtypes
    assert sorted(map(repr, written.collect())) == sorted(map(repr, report.collect()))


def test_a_run_is_appended_to_its_history(spark, sf001):
    assert jobs.record_latest_run(spark, sf001).count() == 1


def test_impossible_counts_stop_the_measurement(spark, sf001, monkeypatch):
    metrics = obs.quality_metrics_before(spark, sf001).selectExpr("* EXCEPT (numerator)", "denominator + 1 AS numerator")
    monkeypatch.setattr(obs, "quality_metrics_before", lambda *_: metrics)
    with pytest.raises(ValueError, match="impossible counts"):
        jobs.measure_quality(spark, sf001)
