import datetime as dt

from pyspark.sql import functions as F

from curata.operators import gate, governance
from curata.plans import releases as rel


def test_probes_reject_for_exactly_their_fault(spark, data_dir):
    import os

    got = rel.probe_gate(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert got, "at least one candidate passes the gate"
    want = {
        "P01": [],
        "P02": ["VALUE"],
        "P03": ["REQUIRED"],
        "P04": ["UNIQUENESS"],
        "P05": ["METADATA"],
        "P06": ["INPUT_INTEGRITY"],
        "P07": ["LINEAGE"],
        "P08": ["COVERAGE"],
    }
    for r in got:
        assert list(r.reasons) == want[r.probe_id], (r.candidate_id, r.probe_id, r.reasons)
        assert r.decision == ("PASS" if r.probe_id == "P01" else "REJECT")


def test_gate_summary_counts_every_candidate(spark, sf001):
    decisions = rel.release_gate(spark, sf001)
    summary = {r.reason: r.candidates for r in gate.gate_reason_summary(decisions).collect()}
    passed = decisions.filter(F.col("decision") == "PASS").count()
    assert summary[None] == passed
    for r in decisions.collect():
        assert r.eligible_for_review == (r.decision == "PASS") == (len(r.reasons) == 0)
        assert list(r.reasons) == sorted(set(r.reasons))


def test_retention_scenarios(spark):
    # Made-up assets: expired, expired and held, expired with an active dependant,
    # not expired, unknown clock, unknown class.
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    assets = spark.createDataFrame(
        [
            ("a1", "raw_source", t, [], [], "ACTIVE"),
            ("a2", "raw_source", t, ["hold-1"], [], "ACTIVE"),
            ("a3", "raw_source", t, [], [], "ACTIVE"),
            ("a4", "curated_candidate", dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), [], ["a3"], "ACTIVE"),
            ("a5", "raw_source", None, [], [], "ACTIVE"),
            ("a6", "unknown", t, [], [], "RETIRED"),
            ("a7", "raw_source", dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), [], [], "ACTIVE"),
        ],
        "asset_id string, data_class string, clock_at timestamp, holds array<string>, upstream_ids array<string>, state string",
    )
    policy = spark.createDataFrame(
        [("raw_source", 30), ("curated_candidate", 90)], "data_class string, retention_days int"
    )
    now = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    got = {r.asset_id: r.action for r in governance.plan_retention(assets, policy, now).collect()}
    assert got == {
        "a1": "ELIGIBLE_FOR_REVIEW",
        "a2": "KEEP_HOLD",
        "a3": "KEEP_ACTIVE_DEPENDENCY",
        "a4": "KEEP_NOT_EXPIRED",
        "a5": "KEEP_UNKNOWN_CLOCK",
        "a6": "KEEP_UNKNOWN_CLOCK",
        "a7": "ELIGIBLE_FOR_REVIEW",
    }


def test_catalog_rules(spark):
    # A made-up catalog: one clean entry and one breaking several rules.
    cols = "array<struct<name:string,type:string,meaning:string,unit:string,nullable:boolean>>"
    schema = (
        "dataset_id string, title string, purpose string, owner string, steward string, classification string, "
        "allowed_use string, location string, schema_version string, as_of string, input_manifest_sha256 string, "
        "contract_sha256 string, code_sha256 string, quality_report string, row_count bigint, "
        f"columns {cols}, retention map<string,string>, provenance map<string,string>"
    )
    good = ("d1", "t", "p", "o", "s", "Internal", "u", "l", "v1", "2026-02-09T00:00:00Z", "a" * 64, "b" * 64, "c" * 64,
            "q", 3, [("x", "string", "m", None, True)], {}, {})
    bad = ("d2", "", "p", "o", None, "Internal", "u", "l", "v1", "2026-02-09", "A" * 64, "b" * 63, "c" * 64,
           "q", -1, [(None, "string", "m", None, True)], {}, {})
    got = governance.validate_catalog(spark.createDataFrame([good, bad], schema)).collect()
    assert {(r.dataset_id, r.violation) for r in got} == {
        ("d2", "EMPTY_title"),
        ("d2", "REQUIRED_steward"),
        ("d2", "AS_OF_FORMAT"),
        ("d2", "DIGEST_input_manifest_sha256"),
        ("d2", "DIGEST_contract_sha256"),
        ("d2", "ROW_COUNT_NEGATIVE"),
        ("d2", "COLUMN_MALFORMED"),
    }


def test_downstream_closure_matches_brute_force(spark, sf001):
    edges = {(r.input_namespace, r.input_name, r.output_namespace, r.output_name) for r in rel.lineage_edges(spark, sf001).collect()}
    graph = {}
    for a, b, c, d in edges:
        graph.setdefault((a, b), set()).add((c, d))
    want = {}
    for start in graph:
        frontier, hops, seen = {start}, 0, {}
        while frontier:
            hops += 1
            nxt = set()
            for node in frontier:
                for m in graph.get(node, ()):
                    if m not in seen:
                        seen[m] = hops
                        nxt.add(m)
            frontier = nxt
        for node, h in seen.items():
            want[(start, node)] = h
    got = {((r.upstream_namespace, r.upstream_name), (r.downstream_namespace, r.downstream_name)): r.hops
           for r in rel.lineage_downstream_closure(spark, sf001).collect()}
    assert got == want


def test_downstream_closure_doubles_its_reach(spark, monkeypatch):
    from curata.operators import governance

    length, rounds = 40, []
    store = governance.materialize
    monkeypatch.setattr(governance, "materialize", lambda df, label: rounds.append(label) or store(df, label))
    edges = [("n", f"d{i}", None, f"d{i}") for i in range(length)] + [(None, f"d{i}", "n", f"d{i + 1}") for i in range(length)]
    edges += [("n", f"d{length}", "n", "d0"), ("n", "d0", "n", "d0")]  # a way back, and a dataset that feeds itself
    table = spark.createDataFrame(edges, "input_namespace string, input_name string, output_namespace string, output_name string")
    monkeypatch.setattr(governance, "lineage_edges", lambda lineage: lineage)
    found = governance.lineage_downstream_closure(table).collect()
    nodes = [node for i in range(length) for node in (("n", f"d{i}"), (None, f"d{i}"))] + [("n", f"d{length}")]
    want = {(a, b): (j - i) % len(nodes) or len(nodes) for i, a in enumerate(nodes) for j, b in enumerate(nodes)}
    want[nodes[0], nodes[0]] = 1
    assert len(found) == len(want)
    assert {((r[0], r[1]), (r[2], r[3])): r.hops for r in found} == want
    assert rounds.count("lineage-round") <= 8  # 81 hops at most


def test_written_reports_and_catalog_round_trip(spark, sf001):
    import tempfile

    from curata.operators.governance import validate_catalog
    from curata.plans import jobs

    out = tempfile.mkdtemp(prefix="reports-")
    mismatches = jobs.write_staging(spark, sf001, out + "/staging")
    assert set(r.status for r in mismatches.collect()) <= {"ROW_COUNT", "MISSING", "UNLISTED"}
    jobs.write_quality(spark, sf001, out + "/quality")
    assert spark.read.options(header=True).csv(out + "/quality/metrics").count() == 7
    jobs.write_gate_decisions(spark, sf001, out + "/gate")
    assert spark.read.json(out + "/gate/gate_decisions").count() == rel.release_gate(spark, sf001).count()
    jobs.write_retention_plan(spark, sf001, out + "/retention")
    entries = jobs.build_catalog(spark, sf001)
    jobs.append_catalog(entries, out + "/catalog", "2026-02-09T00:00:00Z",
                        {k: "a" * 64 for k in ("input_manifest_sha256", "contract_sha256", "code_sha256")})
    catalog = spark.read.parquet(out + "/catalog")
    assert catalog.count() == 3
    assert validate_catalog(catalog).count() == 0
    jobs.record_run(spark, sf001, out + "/runs", "run-1", "a" * 64, "b" * 64)
    jobs.record_run(spark, sf001, out + "/runs", "run-2", "a" * 64, "b" * 64)
    assert spark.read.parquet(out + "/runs").select("status").distinct().collect()[0].status == "CONSERVED"


def test_sensor_quality_adds_up_to_the_winner_metrics(spark, sf001):
    from curata.plans import observations as obs

    per_sensor = obs.sensor_quality(spark, sf001).collect()
    metrics = {m.rule_id: m for m in obs.quality_metrics_before(spark, sf001).collect()}
    winners = metrics["Q_VALUE_VALIDITY"].denominator
    assert sum(r.winners for r in per_sensor) == winners
    assert sum(r.invalid_readings for r in per_sensor) == winners - metrics["Q_VALUE_VALIDITY"].numerator
    assert sum(r.bad_chronology for r in per_sensor) == winners - metrics["Q_TEMPORAL_CONSISTENCY"].numerator
    unknown = sum(r.winners for r in per_sensor if not r.registered)
    assert unknown == winners - metrics["Q_REFERENTIAL_CONSISTENCY"].numerator


def test_qa_agreement_by_batch_matches_reference_matches(spark, sf001):
    matches = rel.reference_matches(spark, sf001).collect()
    per_batch = rel.qa_agreement_by_batch(spark, sf001).collect()
    assert sum(r.matched_pairs for r in per_batch) == len(matches)
    assert sum(r.agreeing_pairs for r in per_batch) == sum(1 for m in matches if m.agrees)
    for r in per_batch:
        assert 0 <= r.ids_disagreeing_everywhere <= r.matched_pairs


def _gate_world(spark):
    """A made-up world of three candidates in two batches, with catalog, lineage and manifest."""
    import datetime as dt
    from decimal import Decimal

    t = dt.datetime(2026, 1, 5, 10, 0, 0)
    rows = []
    for cid, batch in (("c-ok", "b1"), ("c-agree", "b1"), ("c-input", "b2")):
        for i in range(1, 21):
            temp = Decimal("20.00")
            if cid == "c-agree" and i <= 2:
                temp = Decimal("25.00")  # two of twenty QA ids disagree: agreement 0.90
            rows.append((cid, batch, f"R{i:010d}", "S1", "site-1", t, t, temp, False, f"s3://x/landing/{batch}/a.csv", i, "a" * 64))
    schema = (
        "candidate_id string, batch_id string, record_id string, sensor_id string, site string, "
        "event_time_utc timestamp_ntz, ingest_time_utc timestamp_ntz, temperature_c decimal(8,2), is_late boolean, "
        "source_object string, source_row bigint, source_sha256 string"
    )
    candidates = spark.createDataFrame(rows, schema)
    qa = spark.createDataFrame(
        [(f"R{i:010d}", b, Decimal("20.00")) for b in ("b1", "b2") for i in range(1, 21)],
        "record_id string, batch_id string, reference_c decimal(8,2)",
    )
    cols = [("record_id", "string", "id", None, False)]
    cat_schema = (
        "dataset_id string, title string, purpose string, owner string, steward string, classification string, "
        "allowed_use string, location string, schema_version string, as_of string, input_manifest_sha256 string, "
        "contract_sha256 string, code_sha256 string, quality_report string, row_count bigint, "
        "columns array<struct<name:string,type:string,meaning:string,unit:string,nullable:boolean>>, "
        "retention map<string,string>, provenance map<string,string>"
    )
    catalog = spark.createDataFrame(
        [(c, "t", "p", "o", "s", "Internal", "u", "l", "1", "2026-02-09T00:00:00Z", "a" * 64, "b" * 64, "c" * 64, "q", 20, cols, {}, {})
         for c in ("c-ok", "c-agree", "c-input")],
        cat_schema,
    )
    out_schema = "array<struct<namespace:string,name:string,row_count:bigint,sha256:string>>"
    events = [
        ("COMPLETE", t, "p", f"run-{c}", ("ns", "curate"), [("ns", "env")], [("ns", n, 1, "x") for n in (c, c + "/quarantine", c + "/duplicates")])
        for c in ("c-ok", "c-agree", "c-input")
    ]
    lineage = spark.createDataFrame(
        events,
        "event_type string, event_time timestamp, producer string, run_id string, job struct<namespace:string,name:string>, "
        f"inputs array<struct<namespace:string,name:string>>, outputs {out_schema}",
    )
    manifest = spark.createDataFrame(
        [("s3://x/landing/b1/a.csv", "b1", "CSV", 2, 1, "a" * 64, "", ""), ("s3://x/landing/b2/a.csv", "b2", "CSV", 3, 1, "a" * 64, "", "")],
        "object_key string, batch_id string, format string, records bigint, bytes bigint, sha256 string, as_of string, fixture_version string",
    )
    counts = spark.createDataFrame([("s3://x/landing/b1/a.csv", 2), ("s3://x/landing/b2/a.csv", 2)], "source_object string, actual_records bigint")
    return candidates, qa, catalog, lineage, manifest, counts


def test_gate_reasons_on_a_made_up_world(spark):
    from curata.operators import gate

    candidates, qa, catalog, lineage, manifest, counts = _gate_world(spark)
    got = {r.candidate_id: list(r.reasons) for r in gate.release_gate(candidates, qa, catalog, lineage, manifest, object_counts=counts).collect()}
    assert got == {"c-ok": [], "c-agree": ["AGREEMENT"], "c-input": ["INPUT_INTEGRITY"]}


def test_run_events_pair_and_flatten(spark, sf001):
    import datetime as dt
    import tempfile

    from curata.operators import governance
    from curata.plans import jobs

    out = tempfile.mkdtemp(prefix="lineage-") + "/run"
    jobs.run_curation(spark, sf001, out)
    t0 = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)
    events = jobs.record_curation_lineage(spark, out, "run-x", "b1", out + "/lineage", t0, t0 + dt.timedelta(minutes=1))
    lineage = spark.read.parquet(out + "/lineage")
    assert governance.lineage_unpaired_runs(lineage).count() == 0
    edges = governance.lineage_edges(lineage).collect()
    assert sorted(e.output_name for e in edges) == ["run-x/curated", "run-x/duplicates", "run-x/quarantine"]
    completed = events.filter("event_type = 'COMPLETE'").first()
    assert all(o.sha256 and o.row_count is not None for o in completed.outputs)


def test_file_digests_become_provenance(spark):
    import hashlib
    import os
    import tempfile

    from curata.sources.envelopes import stage_envelopes, with_file_digests
    from curata.sources.files import read_jsonl_lines
    from curata.sources.objects import object_digests

    folder = tempfile.mkdtemp(prefix="prov-")
    body = '{"id": "R0000000001"}\n'
    with open(os.path.join(folder, "b.jsonl"), "w") as f:
        f.write(body)
    lines = read_jsonl_lines(spark, os.path.join(folder, "b.jsonl"))
    records = spark.createDataFrame([], "source_object string, source_row bigint, record_id string, sensor_id string, "
                                    "event_time string, ingest_time string, reading string, unit string, operator_email string")
    env = stage_envelopes(records, lines, spark.createDataFrame([], "object_key string, sha256 string"))
    got = with_file_digests(env, object_digests(spark, folder)).first()
    assert got.source_sha256 == hashlib.sha256(body.encode()).hexdigest()


def test_publish_requires_an_approval_of_the_current_digest(spark):
    import tempfile

    from curata.operators import gate
    from curata.plans import jobs

    candidates, qa, catalog, lineage, manifest, counts = _gate_world(spark)
    decisions = gate.release_gate(candidates, qa, catalog, lineage, manifest, object_counts=counts)
    digest = {r.candidate_id: r.candidate_digest for r in jobs.candidate_digests(candidates).collect()}
    # Made-up reviews: one naming the current digest, one naming an older version.
    approvals = spark.createDataFrame(
        [("c-ok", digest["c-ok"], "APPROVED"), ("c-agree", "123", "APPROVED")],
        "candidate_id string, candidate_digest string, decision string",
    )
    root = tempfile.mkdtemp(prefix="publish-")
    manifest_rows = jobs.publish_release(spark, candidates, decisions, root, "r1", approvals).collect()
    assert [r.candidate_id for r in manifest_rows] == ["c-ok"]
    assert manifest_rows[0].digest == digest["c-ok"]
    assert all(r.verified for r in jobs.verify_release(spark, root + "/r1").collect())


def test_verify_release_catches_an_added_part_file(spark):
    import tempfile

    from curata.operators import gate
    from curata.plans import jobs

    candidates, qa, catalog, lineage, manifest, counts = _gate_world(spark)
    decisions = gate.release_gate(candidates, qa, catalog, lineage, manifest, object_counts=counts)
    root = tempfile.mkdtemp(prefix="tamper-")
    jobs.publish_release(spark, candidates, decisions, root, "r1")
    assert all(r.verified for r in jobs.verify_release(spark, root + "/r1").collect())
    # Made-up tampering of the test's own release folder: one extra row for c-ok.
    extra = candidates.filter("candidate_id = 'c-ok'").limit(1).drop("candidate_id", "batch_id")
    extra.write.mode("append").parquet(root + "/r1/data/candidate_id=c-ok")
    got = {r.candidate_id: (r.rows_match, r.digest_match, r.verified) for r in jobs.verify_release(spark, root + "/r1").collect()}
    assert got["c-ok"] == (False, False, False)


def test_unpaired_runs_name_each_issue(spark):
    import datetime as dt

    from curata.operators import governance

    t = dt.datetime(2026, 2, 9)
    # Made-up run events: ok and failed-once pair up (one start, one end); the others
    # break the pairing in each possible way.
    rows = [
        ("START", t, "ok", "curate"), ("COMPLETE", t + dt.timedelta(1), "ok", "curate"),
        ("COMPLETE", t, "no-start", "curate"),
        ("START", t, "no-end", "measure"),
        ("START", t, "failed", "gate"), ("FAIL", t + dt.timedelta(1), "failed", "gate"),
        ("FAIL", t + dt.timedelta(2), "failed", "gate"),
        ("START", t, "failed-once", "gate"), ("FAIL", t + dt.timedelta(1), "failed-once", "gate"),
        ("START", t, "twice", "curate"), ("COMPLETE", t, "twice", "curate"), ("COMPLETE", t, "twice", "curate"),
    ]
    events = spark.createDataFrame(
        [(e, ts, "p", r, ("ns", j), [], []) for e, ts, r, j in rows],
        "event_type string, event_time timestamp, producer string, run_id string, job struct<namespace:string,name:string>, "
        "inputs array<struct<namespace:string,name:string>>, "
        "outputs array<struct<namespace:string,name:string,row_count:bigint,sha256:string>>",
    )
    got = {r.run_id: (r.issue, r.job_name) for r in governance.lineage_unpaired_runs(events).collect()}
    assert got == {
        "no-start": ("NO_START", "curate"),
        "no-end": ("NO_END", "measure"),
        "failed": ("FAILED", "gate"),
        "twice": ("REPEATED", "curate"),
    }


def test_curated_output_scores_perfectly_on_the_rules_it_enforces(spark, sf001):
    got = {r.rule_id: r for r in rel.compare_quality(spark, sf001).collect()}
    assert set(got) == {
        "Q_REQUIRED_COMPLETENESS", "Q_BUSINESS_KEY_UNIQUENESS", "Q_VALUE_VALIDITY",
        "Q_REFERENTIAL_CONSISTENCY", "Q_TEMPORAL_CONSISTENCY", "Q_TIMELINESS",
    }
    for rule, r in got.items():
        if rule != "Q_TIMELINESS":
            assert r.after_value == 1.0, rule
        assert r.after_numerator <= r.after_denominator


def test_a_later_rejection_by_the_owner_keeps_a_candidate_from_being_published(spark, sf001, tmp_path):
    from pathlib import Path

    from curata.plans import jobs

    assert [r.candidate_id for r in jobs.publish_release_job(spark, sf001).collect()] == ["cand-000-000"]
    for table in Path(sf001).iterdir():
        if table.name != "owner_reviews.parquet":
            (tmp_path / table.name).symlink_to(table)
    # The later rejections are made up for the test.
    reviews = spark.read.parquet(f"{sf001}/owner_reviews.parquet")
    later = reviews.withColumns({"reviewed_at": F.col("reviewed_at") + F.expr("INTERVAL 900 DAYS"), "decision": F.lit("REJECTED")})
    reviews.unionByName(later).write.parquet(str(tmp_path / "owner_reviews.parquet"))
    assert jobs.publish_release_job(spark, str(tmp_path)).collect() == []


def test_faulty_entries_below_a_batch_count_but_not_the_batch_itself(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/catalog_entries.parquet")
    sound = governance.catalog_violations(catalog).filter(F.size("violations") == 0).select("dataset_id").distinct()
    template = catalog.join(sound, "dataset_id", "left_semi").limit(1).withColumns({"row_count": F.lit(1).cast("bigint"), "steward": F.lit("someone")})
    rows = spark.createDataFrame([("c1", "b1"), ("c2", "b2")], "candidate_id string, batch_id string")
    entries = None
    for name, columns in (("c1", "columns"), ("c2", "columns"), ("raw/b1", "NULL"), ("raw/b2/obs_a", "NULL")):
        entry = template.selectExpr("* EXCEPT (columns)", f"CAST({columns} AS {template.schema['columns'].dataType.simpleString()}) AS columns")
        entry = entry.withColumn("dataset_id", F.lit(name))
        entries = entry if entries is None else entries.unionByName(entry)
    assert {r.candidate_id for r in gate.metadata_failures(rows.groupBy("candidate_id").agg(F.count("*").alias("rows")), rows.select("candidate_id", "batch_id").distinct(), entries).collect()} == {"c2"}


def test_corrected_statistics_equal_those_of_altered_candidates(spark, sf001):
    from curata.operators.candidates import candidate_stats

    # Made up for the test: the smallest id is in the QA sample too, twice, and another id differs from one only in case.
    row = spark.read.parquet(f"{sf001}/candidate_rows.parquet").na.drop().limit(1)
    names = ["R1", "R2", "R3", "r3"]
    rows = row.select("*").withColumns({"candidate_id": F.lit("c"), "batch_id": F.lit("b"), "record_id": F.explode(F.array(*map(F.lit, names)))})
    rows = rows.withColumn("temperature_c", F.when(F.col("record_id") == "R3", 21).otherwise(20).cast("decimal(8,2)")).cache()
    qa = spark.createDataFrame([("R1", "b", 20), ("r1", "b", 25), ("R2", "b", 22), ("R3", "b", 20)], "record_id string, batch_id string, reference_c int")
    qa = qa.withColumn("reference_c", F.col("reference_c").cast("decimal(8,2)"))
    first = F.col("record_id") == "R1"
    altered = {
        "c@P01": rows,
        "c@P02": rows.withColumn("temperature_c", F.when(first, 100).otherwise(F.col("temperature_c")).cast("decimal(8,2)")),
        "c@P03": rows.withColumn("temperature_c", F.when(~first, F.col("temperature_c"))),
        "c@P04": rows.unionByName(rows.filter(first)),
        "c@P08": rows.filter("record_id != 'R2'"),
    }
    stats = candidate_stats(rows, qa).withColumn("probe_id", F.explode(F.array(*(F.lit(name[2:]) for name in altered))))
    found = gate.probed_statistics(rows, qa, stats, F.concat_ws("@", "candidate_id", "probe_id"), gate.TELEMETRY).collect()
    expected = {name: tuple(candidate_stats(changed, qa).first())[1:] for name, changed in altered.items()}
    assert {each.candidate_id: tuple(each)[1:] for each in found} == expected
