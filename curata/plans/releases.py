"""Jobs over release candidates, QA samples, the catalog, lineage and storage assets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.contract import TELEMETRY, Contract
from curata.operators import candidates as cand
from curata.operators import candidate_history, gate, governance, quality, quality_history, tracing
from curata.session import materialize, read_table, scratch_path
from curata.sources import objects


def _candidates(spark, base):
    return read_table(spark, base, "candidate_rows")


def _gate_inputs(spark, base):
    return dict(
        candidate_rows=_candidates(spark, base),
        qa=read_table(spark, base, "qa_samples"),
        catalog=read_table(spark, base, "catalog_entries"),
        lineage=read_table(spark, base, "lineage_events"),
        manifest=read_table(spark, base, "source_manifest"),
        records=read_table(spark, base, "obs_records"),
        lines=read_table(spark, base, "obs_lines"),
    )


# ---------------------------------------------------------------- candidates


def flags_after(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate row re-measured from its released columns."""
    f = quality.flags_after(_candidates(spark, base), read_table(spark, base, "sensors"))
    return f.select(*quality.FLAGS_AFTER_COLUMNS)


def quality_metrics_after(spark: SparkSession, base: str, contract: Contract = TELEMETRY) -> DataFrame:
    """The eight after-curation metrics of every candidate."""
    c = _candidates(spark, base)
    qa = read_table(spark, base, "qa_samples")
    flags = quality.flags_after(c, read_table(spark, base, "sensors"), contract)
    return quality.quality_metrics_after(flags, cand.reference_matches(c, qa, contract), cand.qa_ids(c, qa), contract)


def append_quality(spark: SparkSession, base: str, history_path: str, contract: Contract = TELEMETRY) -> DataFrame:
    """Append the candidates' metrics to the history table, without those it has already; returns all measured now."""
    metrics = quality_metrics_after(spark, base, contract)
    measured = materialize(quality_history.measured_metrics(metrics, _candidates(spark, base), read_table(spark, base, "lineage_events")), "measured-metrics")
    measured.limit(0).write.mode("append").parquet(history_path)
    history = spark.read.schema(measured.schema).parquet(history_path)
    materialize(quality_history.new_measurements(measured, history), "new-measurements").write.mode("append").parquet(history_path)
    return measured


def quality_history_of(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate's metrics with their run, and how they moved since the batch's previous candidate."""
    return quality_history.with_changes(append_quality(spark, base, scratch_path(spark, "quality-history")))


def trace_candidate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per candidate, how many rows curation would release just so, and what became of the records of the others."""
    from curata.plans.observations import load_classified

    return tracing.trace_counts(tracing.trace_rows(_candidates(spark, base), load_classified(spark, base)))


def compare_quality(spark: SparkSession, base: str, contract: Contract = TELEMETRY) -> DataFrame:
    """Before and after scores of the six shared metrics for curating the observations.

    The curated output is measured as one candidate with every QA sample as its QA.
    """
    from curata.plans.observations import load_outputs

    out = load_outputs(spark, base, contract)
    before = quality.quality_metrics_before(out.classified, contract)
    as_candidate = out.curated.select(
        F.lit("curated").alias("candidate_id"), F.lit("all").alias("batch_id"), *out.curated.columns
    )
    qa = read_table(spark, base, "qa_samples").withColumn("batch_id", F.lit("all"))
    flags = quality.flags_after(as_candidate, read_table(spark, base, "sensors"), contract)
    after = quality.quality_metrics_after(
        flags, cand.reference_matches(as_candidate, qa, contract), cand.qa_ids(as_candidate, qa), contract
    )
    return quality.compare_metrics(before, after.drop("candidate_id"))


def reference_matches(spark: SparkSession, base: str) -> DataFrame:
    """Per candidate and QA id: pairs, agreement and the largest difference."""
    return cand.reference_matches(_candidates(spark, base), read_table(spark, base, "qa_samples"))


def qa_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """QA-by-candidate pairs that do not agree within tolerance."""
    return cand.qa_disagreements(_candidates(spark, base), read_table(spark, base, "qa_samples"))


def qa_agreement_by_batch(spark: SparkSession, base: str) -> DataFrame:
    """QA agreement per batch across its candidates, with ids that disagree everywhere."""
    return cand.qa_agreement_by_batch(_candidates(spark, base), read_table(spark, base, "qa_samples"))


def candidate_stats(spark: SparkSession, base: str) -> DataFrame:
    """The eleven release statistics of every candidate."""
    return cand.candidate_stats(_candidates(spark, base), read_table(spark, base, "qa_samples"))


def residual_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Late rows remaining in each candidate."""
    f = quality.flags_after(_candidates(spark, base), read_table(spark, base, "sensors"))
    return quality.residual_lateness(f)


def residual_quality(spark: SparkSession, base: str) -> DataFrame:
    """Row-level QA coverage, agreement and timely share of each candidate, with a pass flag."""
    c = _candidates(spark, base)
    f = quality.flags_after(c, read_table(spark, base, "sensors"))
    return cand.residual_quality(c, f, read_table(spark, base, "qa_samples"))


def duplicate_business_keys(spark: SparkSession, base: str) -> DataFrame:
    """Business ids repeated within a candidate."""
    return cand.duplicate_business_keys(_candidates(spark, base))


def privacy_scan(spark: SparkSession, base: str) -> DataFrame:
    """Values that look like contact data in each candidate."""
    return cand.privacy_scan(_candidates(spark, base))


def candidate_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Whether each candidate still is what its manifest describes."""
    return candidate_history.candidate_integrity(_candidates(spark, base), read_table(spark, base, "candidate_manifest"))


def diff_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Rows that differ between each candidate and the one before it in its batch."""
    return candidate_history.diff_candidates(_candidates(spark, base))


def candidate_release_history(spark: SparkSession, base: str) -> DataFrame:
    """Every gate decision over time, with the reasons that came and went."""
    return candidate_history.release_history(read_table(spark, base, "gate_decisions"))


def verify_landed_objects(spark: SparkSession, base: str) -> DataFrame:
    """Size and digest of every delivered object against the trusted manifest."""
    stored = read_table(spark, base, "landed_objects").select(
        F.col("object_key").alias("path"), F.length("content").cast("bigint").alias("bytes"), F.sha2("content", 256).alias("sha256")
    )
    return objects.verify_objects(stored, read_table(spark, base, "landed_manifest"))


# ---------------------------------------------------------------- gate


def release_gate(spark: SparkSession, base: str) -> DataFrame:
    """PASS or REJECT with every reason, per candidate."""
    return gate.release_gate(**_gate_inputs(spark, base))


def gate_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    """Candidates per rejection reason, and passes."""
    return gate.gate_reason_summary(gate.release_gate(**_gate_inputs(spark, base)))


def probe_gate(spark: SparkSession, base: str) -> DataFrame:
    """Gate decisions of each passing candidate under each injected fault."""
    return gate.probe_gate(**_gate_inputs(spark, base))


def check_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Whether completed events declare each candidate's three outputs."""
    ids = _candidates(spark, base).select("candidate_id").distinct()
    return governance.check_lineage(ids, read_table(spark, base, "lineage_events"))


# ---------------------------------------------------------------- catalog and lineage


def validate_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every rule each catalog entry breaks."""
    return governance.validate_catalog(read_table(spark, base, "catalog_entries"))


def find_dataset(spark: SparkSession, base: str, dataset_id: str = "cand-000-000") -> DataFrame:
    """Catalog entries with exactly this dataset id."""
    return governance.find_dataset(read_table(spark, base, "catalog_entries"), dataset_id)


def restricted_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Catalog entries with a restricted classification."""
    return governance.restricted_datasets(read_table(spark, base, "catalog_entries"))


def catalog_missing_entries(spark: SparkSession, base: str) -> DataFrame:
    """Curation outputs in lineage with no catalog entry."""
    return governance.catalog_missing_entries(
        read_table(spark, base, "lineage_events"), read_table(spark, base, "catalog_entries")
    )


def lineage_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct input-to-output edges of completed runs."""
    return governance.lineage_edges(read_table(spark, base, "lineage_events"))


def lineage_unpaired_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose start and end events do not pair up."""
    return governance.lineage_unpaired_runs(read_table(spark, base, "lineage_events"))


def lineage_downstream_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every dataset reachable downstream of every dataset, with shortest hops."""
    return governance.lineage_downstream_closure(read_table(spark, base, "lineage_events"))


def plan_retention(spark: SparkSession, base: str, now=None) -> DataFrame:
    """The retention action of every stored asset; a dry run."""
    when = now or _dt.datetime(2026, 5, 1, tzinfo=_dt.timezone.utc)
    return governance.plan_retention(
        read_table(spark, base, "storage_assets"), read_table(spark, base, "retention_policy"), when
    )
