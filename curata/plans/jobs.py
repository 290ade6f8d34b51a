"""Jobs with side effects: write the curation outputs, describe them, publish and verify.

Every job writes under a folder given as an argument and never deletes anything. Manifests
are written last, so a stopped job leaves no manifest and a consumer never trusts a
half-written release.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from curata.contract import TELEMETRY, Contract
from curata.operators import audit, curation, gate
from curata.operators.candidates import RELEASED_COLUMNS
from curata.session import materialize, read_table, scratch_path
from curata.sources import sinks
from curata.sources.objects import object_digests

# Classification of each curation artifact.
CLASSIFICATION = {"curated": "Internal", "quarantine": "restricted-staging", "duplicates": "restricted-staging"}
FORMATS = {"curated": "parquet", "quarantine": "csv", "duplicates": "csv"}
# Published candidate rows and release manifest rows, read back with fixed schemas so an
# empty release (no candidate passed) reads as empty rather than failing.
RELEASE_DATA_SCHEMA = (
    "record_id string, sensor_id string, site string, event_time_utc timestamp_ntz, "
    "ingest_time_utc timestamp_ntz, temperature_c decimal(8,2), is_late boolean, source_object string, "
    "source_row bigint, source_sha256 string, candidate_id string"
)
MANIFEST_SCHEMA = (
    "candidate_id string, rows bigint, digest string, bytes bigint, part_files bigint, "
    "release_id string, published_at timestamp, gate_decision string"
)
RUN_SCHEMA = (
    "number bigint, run string, raw bigint, curated bigint, quarantined bigint, duplicates bigint, "
    "output_total bigint, delta bigint, status string"
)
# Retention policy class of each artifact.
RETENTION_CLASS = {
    "curated": "curated_candidate",
    "quarantine": "quarantine_and_duplicates",
    "duplicates": "quarantine_and_duplicates",
}


def run_curation(spark: SparkSession, base: str, out: str, contract: Contract = TELEMETRY) -> DataFrame:
    """Curate the tables under ``base`` and write the three outputs under ``out``.

    The classified rows are computed once so all three writes see the same rows; the
    reconciliation is then taken from the written outputs read back, not from the plan.
    """
    from curata.plans.observations import load_classified

    return write_outputs(load_classified(spark, base, contract), out)


def write_outputs(classified: DataFrame, out: str) -> DataFrame:
    """Write the curated table and both ledgers of classified records under ``out``, then their reconciliation."""
    spark = classified.sparkSession
    sinks.write_curated(curation.curated_rows(classified), f"{out}/curated")
    sinks.write_ledger(curation.quarantine_ledger(classified), f"{out}/quarantine")
    sinks.write_ledger(curation.duplicate_ledger(classified), f"{out}/duplicates")
    rec = audit.reconcile_counts(classified, *read_outputs(spark, out))
    rec.coalesce(1).write.mode("errorifexists").json(f"{out}/reconciliation")
    return spark.read.json(f"{out}/reconciliation")


def publish_run(classified: DataFrame, root: str) -> int:
    """Write a curation run's outputs under ``root`` and make them all visible at once; returns the run's number.

    Each run writes to a folder of its own. Readers find it through the manifest, which gets its line
    last, in one file that appears whole, so a run that stops earlier is never seen. One
    run at a time may publish under a root.
    """
    spark, run = classified.sparkSession, uuid.uuid4().hex
    reconciliation = write_outputs(classified, f"{root}/runs/{run}")
    latest = published_runs(spark, root).agg(F.max("number")).first()[0] or 0
    line = reconciliation.select(F.lit(latest + 1).alias("number"), F.lit(run).alias("run"), "*")
    line.coalesce(1).write.mode("append").json(f"{root}/manifest")
    return latest + 1


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """The manifest: every published run with its number, folder name and reconciliation."""
    try:
        return spark.read.schema(RUN_SCHEMA).json(f"{root}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUN_SCHEMA)


def read_run(spark: SparkSession, root: str, number: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The curated table and both ledgers of one published run, by default the latest."""
    runs = published_runs(spark, root)
    found = (runs if number is None else runs.filter(F.col("number") == number)).orderBy(F.desc("number")).first()
    if found is None:
        raise LookupError(f"no such published run under {root}")
    return read_outputs(spark, f"{root}/runs/{found.run}")


def read_outputs(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The curated table and both ledgers as written by :func:`run_curation`."""
    curated = spark.read.parquet(f"{out}/curated")
    q_schema = _ledger_schema(curation.QUARANTINE_COLUMNS, {"source_row": "bigint"})
    d_schema = _ledger_schema(curation.DUPLICATE_COLUMNS, {"source_row": "bigint", "winner_source_row": "bigint"})
    return (
        curated,
        sinks.read_ledger(spark, f"{out}/quarantine", q_schema),
        sinks.read_ledger(spark, f"{out}/duplicates", d_schema),
    )


def _ledger_schema(columns, types):
    from pyspark.sql import types as T

    return T.StructType(
        [T.StructField(c, T.LongType() if types.get(c) == "bigint" else T.StringType()) for c in columns]
    )


def describe_artifacts(spark: SparkSession, out: str, contract_sha256: str, code_sha256: str) -> DataFrame:
    """One row per artifact: format, records, bytes, digest, classification, part files.

    ``sha256`` combines the part files without gathering them: each part contributes the
    first 15 hex digits of SHA-256 over its name and digest, read as a number; the sum (order
    free, combined map-side) and the part count are hashed once more. It changes when any
    part's bytes, name or presence change.
    """
    files = object_digests(spark, [f"{out}/{n}" for n in FORMATS], glob="part-*", recursive=True)
    files = files.withColumn("name", F.regexp_extract("path", r"/(curated|quarantine|duplicates)/", 1)).withColumn(
        "part", F.regexp_extract("path", r"/([^/]+)$", 1)
    )
    per = files.groupBy("name").agg(
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).cast("bigint").alias("part_files"),
        F.sum(F.conv(F.substring(F.sha2(F.concat_ws(" ", "part", "sha256"), 256), 1, 15), 16, 10).cast("decimal(38,0)")).alias("_sum"),
    ).withColumn("sha256", F.sha2(F.concat_ws(" ", F.col("part_files").cast("string"), F.col("_sum").cast("string")), 256)).drop("_sum")
    curated, quarantine, duplicates = read_outputs(spark, out)
    counts = (
        curated.select(F.lit("curated").alias("name"))
        .unionByName(quarantine.select(F.lit("quarantine").alias("name")))
        .unionByName(duplicates.select(F.lit("duplicates").alias("name")))
        .groupBy("name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    )
    meta = spark.createDataFrame(
        [(n, FORMATS[n], CLASSIFICATION[n]) for n in FORMATS], "name string, format string, classification string"
    )
    return meta.join(per, "name", "left").join(counts, "name", "left").select(
        "name",
        "format",
        F.coalesce("records", F.lit(0)).alias("records"),
        "bytes",
        "sha256",
        "classification",
        "part_files",
        F.lit(contract_sha256).alias("contract_sha256"),
        F.lit(code_sha256).alias("code_sha256"),
    )


def artifact_manifest(
    spark: SparkSession, base: str, contract_sha256: str = "0" * 64, code_sha256: str = "0" * 64
) -> DataFrame:
    """Curate into a fresh folder and describe each written artifact, with reconciliation."""
    out = scratch_path(spark, "curation")
    rec = run_curation(spark, base, out)
    desc = describe_artifacts(spark, out, contract_sha256, code_sha256)
    status = rec.select(F.col("status").alias("reconciliation"), F.col("delta").alias("reconciliation_delta"))
    # ``status`` is one row; an equi-join on a constant key attaches it to every artifact.
    return desc.withColumn("_one", F.lit(1)).join(status.withColumn("_one", F.lit(1)), "_one").drop("_one")


def build_catalog(spark: SparkSession, base: str, steward: str = "data steward, curation") -> DataFrame:
    """Catalog entries for the three curation outputs: columns, row counts, classification, retention."""
    from curata.plans.observations import materialized_outputs

    out = materialized_outputs(spark, base)
    policy = read_table(spark, base, "retention_policy").select("data_class", "retention_days")
    parts = []
    for name, df in (("curated", out.curated), ("quarantine", out.quarantine), ("duplicates", out.duplicates)):
        cols = F.array(
            *[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in df.schema.fields]
        )
        parts.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("dataset_id"),
                "row_count",
                cols.alias("columns"),
                F.lit(CLASSIFICATION[name]).alias("classification"),
                F.lit(RETENTION_CLASS[name]).alias("data_class"),
                F.lit(steward).alias("steward"),
            )
        )
    entries = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return entries.join(policy, "data_class", "left").select(
        "dataset_id", "row_count", "columns", "classification", F.col("retention_days").cast("int"), "steward"
    )


def append_catalog(entries: DataFrame, catalog_path: str, as_of: str, digests: dict) -> None:
    """Append entries to the catalog table, filling the descriptive fields it requires."""
    columns = F.transform(
        "columns",
        lambda c: F.struct(
            c["name"].alias("name"),
            c["type"].alias("type"),
            F.concat(F.lit("Column "), c["name"]).alias("meaning"),
            F.lit(None).cast("string").alias("unit"),
            F.lit(True).alias("nullable"),
        ),
    )
    full = entries.withColumn("columns", columns).select(
        "dataset_id",
        F.concat(F.lit("Curation output "), F.col("dataset_id")).alias("title"),
        F.lit("Curated temperature telemetry for release review").alias("purpose"),
        F.lit("telemetry platform team").alias("owner"),
        "steward",
        "classification",
        F.lit("Release review").alias("allowed_use"),
        F.col("dataset_id").alias("location"),
        F.lit("1").alias("schema_version"),
        F.lit(as_of).alias("as_of"),
        F.lit(digests["input_manifest_sha256"]).alias("input_manifest_sha256"),
        F.lit(digests["contract_sha256"]).alias("contract_sha256"),
        F.lit(digests["code_sha256"]).alias("code_sha256"),
        F.lit("quality_report").alias("quality_report"),
        "row_count",
        "columns",
        F.create_map(F.lit("retention_days"), F.col("retention_days").cast("string")).alias("retention"),
        F.create_map(F.lit("produced_by"), F.lit("curation")).alias("provenance"),
    )
    full.write.mode("append").parquet(catalog_path)


def append_run_record(record: DataFrame, history_path: str) -> None:
    """Append a run's audit row to the run history table."""
    record.write.mode("append").parquet(history_path)


# ---------------------------------------------------------------- releases


def candidate_digests(candidates: DataFrame) -> DataFrame:
    """Per candidate: the order-independent content digest of its released columns, as text."""
    return (
        candidates.select("candidate_id", audit.row_numbers(candidates.select(*RELEASED_COLUMNS)).alias("h"))
        .groupBy("candidate_id")
        .agg(F.sum("h").cast("decimal(38,0)").cast("string").alias("candidate_digest"))
    )


def publish_release(
    spark: SparkSession,
    candidates: DataFrame,
    decisions: DataFrame,
    root: str,
    release_id: str,
    approvals: DataFrame | None = None,
) -> DataFrame:
    """Publish every gate-passing candidate under ``root/release_id``; the manifest goes last.

    With ``approvals`` (candidate_id, candidate_digest, decision), a candidate is published
    only when an APPROVED review names its current content digest, so an approval of an
    earlier version publishes nothing. The rows are written partitioned by candidate, read
    back, counted and digested; only then is the manifest written (``errorifexists``), one
    row per candidate, so an interrupted publish leaves no manifest. Nothing existing is
    overwritten.
    """
    folder = f"{root.rstrip('/')}/{release_id}"
    passing = decisions.filter(F.col("decision") == "PASS").select("candidate_id")
    if approvals is not None:
        approved = approvals.filter(F.col("decision") == "APPROVED").select("candidate_id", "candidate_digest")
        passing = passing.join(candidate_digests(candidates), "candidate_id").join(
            approved, ["candidate_id", "candidate_digest"], "left_semi"
        ).select("candidate_id")
    rows = candidates.join(passing, "candidate_id", "left_semi").select("candidate_id", *RELEASED_COLUMNS)
    rows.write.mode("errorifexists").partitionBy("candidate_id").parquet(f"{folder}/data")
    manifest = (
        release_facts(spark, folder)
        .withColumn("release_id", F.lit(release_id))
        .withColumn("published_at", F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp"))
        .join(decisions.select("candidate_id", F.col("decision").alias("gate_decision")), "candidate_id", "left")
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def release_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Per published candidate: rows, content digest, bytes and part files, as stored."""
    data = spark.read.schema(RELEASE_DATA_SCHEMA).parquet(f"{folder}/data")
    digests = data.select("candidate_id", audit.row_numbers(data.select(*RELEASED_COLUMNS)).alias("h")).groupBy(
        "candidate_id"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("h").cast("decimal(38,0)").cast("string").alias("digest"))
    files = object_digests(spark, f"{folder}/data", glob="part-*", recursive=True).withColumn(
        "candidate_id", F.url_decode(F.replace(F.regexp_extract("path", r"candidate_id=([^/]+)/", 1), F.lit("+"), F.lit("%2B")))
    )
    per = files.groupBy("candidate_id").agg(
        F.sum("bytes").cast("bigint").alias("bytes"), F.count(F.lit(1)).cast("bigint").alias("part_files")
    )
    return digests.join(per, "candidate_id", "left")


def verify_release(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer check of a published release against its manifest.

    Per candidate in the manifest: the data exists, rows, digest and bytes match, and the
    recorded gate decision is PASS; a release without a manifest verifies nothing.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest").select(
        "candidate_id",
        F.col("rows").alias("m_rows"),
        F.col("digest").alias("m_digest"),
        F.col("bytes").alias("m_bytes"),
        F.col("gate_decision"),
    )
    facts = release_facts(spark, folder).withColumn("_present", F.lit(True))
    j = manifest.join(facts, "candidate_id", "left")
    exists = F.coalesce(F.col("_present"), F.lit(False))
    rows_ok = F.coalesce(F.col("rows") == F.col("m_rows"), F.lit(False))
    digest_ok = F.coalesce(F.col("digest") == F.col("m_digest"), F.lit(False))
    bytes_ok = F.coalesce(F.col("bytes") == F.col("m_bytes"), F.lit(False))
    gate_ok = F.coalesce(F.col("gate_decision") == "PASS", F.lit(False))
    return j.select(
        "candidate_id",
        exists.alias("exists"),
        rows_ok.alias("rows_match"),
        digest_ok.alias("digest_match"),
        bytes_ok.alias("bytes_match"),
        gate_ok.alias("gate_passed"),
        (exists & rows_ok & digest_ok & bytes_ok & gate_ok).alias("verified"),
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The newest review of each candidate, with its digest as text like that of :func:`candidate_digests`."""
    newest = F.max(F.struct("reviewed_at", "review_id", F.col("candidate_digest").cast("string").alias("candidate_digest"), "decision"))
    return reviews.groupBy("candidate_id").agg(newest.alias("r")).select("candidate_id", "r.candidate_digest", "r.decision")


def publish_gate_passing(spark: SparkSession, base: str, release_id: str = "release-1") -> tuple[str, DataFrame]:
    """Gate every candidate and publish the passing ones that their owner approved; returns (release folder, manifest)."""
    from curata.plans.releases import _gate_inputs

    inputs = _gate_inputs(spark, base)
    decisions = materialize(gate.release_gate(**inputs))
    root = scratch_path(spark, "releases")
    approvals = latest_reviews(read_table(spark, base, "owner_reviews"))
    manifest = publish_release(spark, inputs["candidate_rows"], decisions, root, release_id, approvals)
    return f"{root}/{release_id}", manifest


def publish_release_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the gate-passing candidates into a fresh folder; the manifest rows."""
    return publish_gate_passing(spark, base)[1]


def verify_published(spark: SparkSession, base: str) -> DataFrame:
    """Publish the gate-passing candidates, then verify the release as a consumer would."""
    folder, _ = publish_gate_passing(spark, base)
    return verify_release(spark, folder)


# ---------------------------------------------------------------- reports


def write_staging(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the envelope table and the per-object record-count check; return the mismatches."""
    from curata.plans.observations import load_envelopes, verify_record_counts

    load_envelopes(spark, base).write.mode("errorifexists").parquet(f"{out}/envelopes")
    counts = verify_record_counts(spark, base)
    counts.write.mode("errorifexists").parquet(f"{out}/record_counts")
    return spark.read.parquet(f"{out}/record_counts").filter(F.col("status") != "OK")


def write_quality(spark: SparkSession, base: str, out: str) -> None:
    """Write the before-curation metric, funnel, defect-count and defect-sample tables."""
    from curata.plans import observations as obs

    sinks.write_results(obs.quality_metrics_before(spark, base), f"{out}/metrics", "csv", "errorifexists")
    sinks.write_results(obs.funnel_counts(spark, base), f"{out}/funnel", "json", "errorifexists")
    sinks.write_results(obs.defect_counts(spark, base), f"{out}/defect_counts", "csv", "errorifexists")
    sinks.write_results(obs.defect_samples(spark, base), f"{out}/defect_samples", "csv", "errorifexists")


def write_gate_decisions(spark: SparkSession, base: str, out: str) -> None:
    """Write one gate decision row per candidate; nothing is published or altered."""
    from curata.plans.releases import release_gate

    release_gate(spark, base).write.mode("errorifexists").json(f"{out}/gate_decisions")


def write_retention_plan(spark: SparkSession, base: str, out: str, now=None) -> None:
    """Write the retention plan as a dry run; nothing is deleted."""
    from curata.plans.releases import plan_retention

    plan_retention(spark, base, now).write.mode("errorifexists").parquet(f"{out}/retention_plan")


def record_run(spark: SparkSession, base: str, history_path: str, run_id: str, contract_sha256: str, code_sha256: str) -> None:
    """Compute a curation run's audit row and append it to the run history table."""
    from curata.plans.observations import run_record

    append_run_record(run_record(spark, base, run_id, contract_sha256, code_sha256), history_path)


def record_curation_lineage(
    spark: SparkSession, out: str, run_id: str, batch: str, lineage_path: str, started_at, completed_at,
    namespace: str = "curated",
) -> DataFrame:
    """Append START and COMPLETE events of a curation run, with its outputs' counts and digests."""
    from curata.operators.governance import run_events

    desc = describe_artifacts(spark, out, "", "")
    outputs = desc.select(
        F.lit(namespace).alias("namespace"),
        F.concat(F.lit(run_id + "/"), F.col("name")).alias("name"),
        F.col("records").alias("row_count"),
        "sha256",
    )
    events = run_events(
        spark, run_id, ("curation", "curate"), [(namespace, f"staging/{batch}/envelopes")], outputs, started_at, completed_at
    )
    events.write.mode("append").parquet(lineage_path)
    return events


# ---------------------------------------------------------------- jobs that write and return what they wrote


def curate_and_write(spark: SparkSession, base: str) -> DataFrame:
    """Curate and publish the curated table, both ledgers and the reconciliation together; the table as published."""
    from curata.plans.observations import load_classified

    root = scratch_path(spark, "curation")
    publish_run(load_classified(spark, base), root)
    return read_run(spark, root)[0]


def _write_ledger_of(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    sinks.write_ledger(rows, path)
    return sinks.read_ledger(spark, path, rows.schema)


def write_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine ledger to a fresh folder; its rows as written."""
    from curata.plans.observations import quarantine_ledger

    return _write_ledger_of(spark, quarantine_ledger(spark, base), "quarantine")


def write_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Write the duplicate ledger to a fresh folder; its rows as written."""
    from curata.plans.observations import duplicate_ledger

    return _write_ledger_of(spark, duplicate_ledger(spark, base), "duplicates")


def stage_and_verify(spark: SparkSession, base: str) -> DataFrame:
    """Write the envelope table and the check of record counts to a fresh folder; the envelopes as written."""
    out = scratch_path(spark, "staging")
    write_staging(spark, base, out)
    return spark.read.parquet(f"{out}/envelopes").drop("copy_id")


def measure_quality(spark: SparkSession, base: str) -> DataFrame:
    """Write the quality tables to a fresh folder; the metrics. Counts that cannot be true stop the job."""
    from curata.plans.observations import quality_metrics_before

    metrics = materialize(quality_metrics_before(spark, base), "quality-metrics")
    impossible = metrics.filter("numerator < 0 OR numerator > denominator").select("rule_id").collect()
    if impossible:
        raise ValueError(f"impossible counts: {sorted(row.rule_id for row in impossible)}")
    write_quality(spark, base, scratch_path(spark, "quality"))
    return metrics


def decide_releases(spark: SparkSession, base: str) -> DataFrame:
    """Write one gate decision per candidate; nothing is published or altered."""
    from curata.plans.releases import release_gate

    return materialize(release_gate(spark, base), "gate-decisions")


def plan_expiry(spark: SparkSession, base: str) -> DataFrame:
    """Write the retention plan as a dry run; nothing is deleted."""
    from curata.plans.releases import plan_retention

    return materialize(plan_retention(spark, base), "retention-plan")


def record_latest_run(spark: SparkSession, base: str) -> DataFrame:
    """Append the audit row of a curation run to a fresh run history; the history."""
    from curata.plans.observations import run_record

    path = scratch_path(spark, "run-history")
    append_run_record(run_record(spark, base), path)
    return spark.read.parquet(path)


def catalog_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Append the entries of the curation outputs to a fresh catalog; the entries."""
    entries = materialize(build_catalog(spark, base), "catalog-entries")
    contract = hashlib.sha256(repr(TELEMETRY).encode()).hexdigest()
    digests = {"input_manifest_sha256": "0" * 64, "contract_sha256": contract, "code_sha256": "0" * 64}
    append_catalog(entries, scratch_path(spark, "catalog"), TELEMETRY.as_of_text, digests)
    return entries
