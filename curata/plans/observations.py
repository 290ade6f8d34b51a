"""Jobs over the raw observation tables: staging, curation, quality and audits.

Each function takes a SparkSession and the folder holding the tables and returns a lazy
DataFrame; nothing is collected. The tables are ``obs_records`` (CSV-origin rows),
``obs_lines`` (JSON lines), ``source_manifest`` and ``sensors``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.contract import TELEMETRY, Contract
from curata.operators import audit, curation, defects, quality
from curata.operators.curation import CurationOutputs
from curata.operators.row_differences import row_differences
from curata.operators.registry import normalize_registry, registry_site_conflicts
from curata.operators.typed import TYPED_COLUMNS, typed_records
from curata.operators.versions import rank_versions as rank_eligible
from curata.session import input_state, materialize, read_table, read_with_row_identity
from curata.sources import envelopes as env


def staged_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes of both observation tables, carrying each row's stored-position identity."""
    return env.stage_envelopes(
        read_with_row_identity(spark, base, "obs_records"),
        read_with_row_identity(spark, base, "obs_lines"),
        read_table(spark, base, "source_manifest"),
    )


def load_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """:func:`staged_envelopes`, stored once, as parsing the lines is the costliest step."""
    return materialize(staged_envelopes(spark, base))


# Classified tables of this session, one per (application, tables folder, contract). A
# curation run stages and classifies its input once; every report of the run reads it.
_CLASSIFIED: dict = {}


def _run_key(spark: SparkSession, base: str, contract: Contract) -> tuple:
    state = input_state(spark, base, "obs_records", "obs_lines", "source_manifest", "sensors")
    return spark.sparkContext.applicationId, base.rstrip("/"), repr(contract), state


def load_classified(spark: SparkSession, base: str, contract: Contract = TELEMETRY) -> DataFrame:
    """The classified records of the tables under ``base``, computed once per session.

    The first call stages, classifies and stores the records as Parquet; later calls reuse
    them for as long as the files of the input tables stay the same.
    """
    key = _run_key(spark, base, contract)
    found = _CLASSIFIED.get(key)
    if found is None:
        found = curation.classify(staged_envelopes(spark, base), read_table(spark, base, "sensors"), contract)
        _CLASSIFIED[key] = found
    return found


def load_outputs(spark: SparkSession, base: str, contract: Contract = TELEMETRY) -> CurationOutputs:
    """The three outputs, all derived from the same classified rows."""
    classified = load_classified(spark, base, contract)
    return CurationOutputs(
        classified=classified,
        curated=curation.curated_rows(classified),
        quarantine=curation.quarantine_ledger(classified),
        duplicates=curation.duplicate_ledger(classified),
    )


materialized_outputs = load_outputs


# ---------------------------------------------------------------- intake


def stage_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """One envelope per physical record of both sources, with parse status and payload."""
    return load_envelopes(spark, base).select(*env.ENVELOPE_COLUMNS)


def parse_jsonl_lines(spark: SparkSession, base: str) -> DataFrame:
    """JSON lines parsed into the seven canonical fields; every line kept."""
    return env.parse_jsonl_lines(read_table(spark, base, "obs_lines"))


def harmonize_sources(spark: SparkSession, base: str) -> DataFrame:
    """Both sources under one canonical schema with a CSV or JSONL tag."""
    return env.harmonize_sources(read_table(spark, base, "obs_records"), read_table(spark, base, "obs_lines"))


def intake_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct physical keys and repeated-key rows per object and parse status."""
    return env.intake_profile(load_envelopes(spark, base))


def verify_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Physical record counts per object against the trusted manifest."""
    return env.verify_record_counts(
        read_table(spark, base, "obs_records"),
        read_table(spark, base, "obs_lines"),
        read_table(spark, base, "source_manifest"),
    )


def source_inventory(spark: SparkSession, base: str, store_id: str = "tlm-raw", retrieved_at=None) -> DataFrame:
    """The acquisition record of every received object."""
    when = retrieved_at or _dt.datetime(2026, 2, 9, tzinfo=_dt.timezone.utc)
    return env.source_inventory(
        read_table(spark, base, "obs_records"),
        read_table(spark, base, "obs_lines"),
        read_table(spark, base, "source_manifest"),
        store_id,
        when,
    )


def typed_records_of(spark: SparkSession, base: str) -> DataFrame:
    """Normalised ids and unit, lenient reading and times, for every envelope."""
    return typed_records(load_envelopes(spark, base)).select(*TYPED_COLUMNS)


# ---------------------------------------------------------------- registry


def normalize_registry_of(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalised (sensor_id, site) pairs of the registry."""
    return normalize_registry(read_table(spark, base, "sensors"))


def registry_site_conflicts_of(spark: SparkSession, base: str) -> DataFrame:
    """Sensors the registry maps to more than one site."""
    return registry_site_conflicts(normalize_registry(read_table(spark, base, "sensors")))


# ---------------------------------------------------------------- curation


def record_dispositions(spark: SparkSession, base: str) -> DataFrame:
    """Disposition and reasons of every physical record."""
    return curation.record_dispositions(load_classified(spark, base))


def curate_observations(spark: SparkSession, base: str) -> DataFrame:
    """The releasable curated table."""
    return load_outputs(spark, base).curated


def quarantine_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected physical record with payload and reasons."""
    return load_outputs(spark, base).quarantine


def duplicate_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every superseded version with its winner's position."""
    return load_outputs(spark, base).duplicates


def prekey_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records rejected before deduplication (bad id or ingest time)."""
    c = load_classified(spark, base)
    return c.filter(~F.col("fails_parse") & (F.col("fails_key") | F.col("fails_ingest_parse"))).select(
        "source_object", "source_row", "record_id_n", "fails_key", "fails_ingest_parse"
    )


def rank_versions(spark: SparkSession, base: str) -> DataFrame:
    """All key-eligible versions ranked per business id, with the winner's position."""
    c = load_classified(spark, base)
    return rank_eligible(c.filter(F.col("key_eligible")))


def latest_versions(spark: SparkSession, base: str) -> DataFrame:
    """The winner population W."""
    return quality.latest_versions(load_classified(spark, base))


def winner_rule_failures(spark: SparkSession, base: str) -> DataFrame:
    """The seven row rules on every winner, true where it fails."""
    c = load_classified(spark, base).filter(F.col("is_winner"))
    return c.select(
        "record_id_n",
        "source_object",
        "source_row",
        F.col("fails_required").alias("required"),
        F.col("fails_numeric").alias("numeric"),
        F.col("fails_unit").alias("unit"),
        F.col("fails_range").alias("range"),
        F.col("fails_time_parse").alias("time_parse"),
        F.col("fails_time_order").alias("time_order"),
        F.col("fails_reference").alias("reference"),
    )


def celsius_readings(spark: SparkSession, base: str, contract: Contract = TELEMETRY) -> DataFrame:
    """Every winner's reading in Celsius, unrounded and as released."""
    from curata.functions.columns import is_finite, release_celsius

    c = load_classified(spark, base, contract).filter(F.col("is_winner"))
    ok = is_finite("celsius") & F.col("celsius").between(F.lit(contract.min_celsius), F.lit(contract.max_celsius))
    return c.select(
        "record_id_n",
        "unit_n",
        "value_num",
        "celsius",
        F.when(ok, release_celsius("celsius")).alias("celsius_2dp"),
    )


def lateness_flags(spark: SparkSession, base: str) -> DataFrame:
    """Arrival lag and lateness flags of every winner."""
    c = load_classified(spark, base).filter(F.col("is_winner"))
    return c.select(
        "record_id_n", F.col("lag_seconds").cast("bigint").alias("lag_seconds"), "chronology_valid", "is_late", "timely"
    )


def reason_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined records per primary reason; the counts add up to the quarantine."""
    return (
        load_outputs(spark, base)
        .quarantine.groupBy("primary_reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    )


def version_depth_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Business ids by number of key-eligible versions."""
    w = load_classified(spark, base).filter(F.col("is_winner"))
    return w.groupBy(F.col("n_versions").cast("bigint").alias("n_versions")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ids")
    )


def unknown_sensor_summary(spark: SparkSession, base: str) -> DataFrame:
    """Unregistered sensors used by winners: how often, in how many objects, when."""
    from curata.functions.columns import is_blank

    w = load_classified(spark, base).filter(F.col("is_winner") & F.col("fails_reference"))
    sid = F.when(~is_blank("sensor_id_n"), F.col("sensor_id_n"))
    return w.groupBy(sid.alias("sensor_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("winners"),
        F.count_distinct("source_object").cast("bigint").alias("objects"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )


def lateness_by_object(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows, late rows and the longest lag per source object."""
    cur = load_outputs(spark, base).curated
    lag = F.timestamp_diff("SECOND", F.col("event_time_utc"), F.col("ingest_time_utc"))
    return cur.groupBy("source_object").agg(
        F.count(F.lit(1)).cast("bigint").alias("curated_rows"),
        F.count_if(F.col("is_late")).cast("bigint").alias("late_rows"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"),
    )


def approx_key_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct ids per object from a mergeable sketch (HyperLogLog++).

    Relative standard error 0.57% (2^15 registers, about 24 KB of sketch per object), so
    the 3% bound holds at five standard errors.
    """
    e = load_classified(spark, base).filter(F.col("key_eligible"))
    g = e.groupBy("source_object").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.approx_count_distinct("record_id_n", 0.008).cast("bigint").alias("approx_distinct_ids"),
    )
    return g.withColumn("approx_uniqueness", F.col("approx_distinct_ids") / F.col("records"))


def approx_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival lag per registry site."""
    w = load_classified(spark, base).filter(F.col("is_winner") & F.col("chronology_valid"))
    q = F.percentile_approx(F.col("lag_seconds"), [0.5, 0.9, 0.99], 10000)
    g = w.groupBy("site").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q"))
    return g.select(
        "site",
        "rows",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


# ---------------------------------------------------------------- quality


def flags_before(spark: SparkSession, base: str) -> DataFrame:
    """The eight quality flags of every winner."""
    return quality.flags_before(load_classified(spark, base))


def funnel_counts(spark: SparkSession, base: str) -> DataFrame:
    """The intake funnel in one row."""
    return quality.funnel_counts(load_classified(spark, base))


def quality_metrics_before(spark: SparkSession, base: str) -> DataFrame:
    """The seven before-curation metrics."""
    return quality.quality_metrics_before(load_classified(spark, base))


def quality_by_source_object(spark: SparkSession, base: str) -> DataFrame:
    """Winner flag counts per source object."""
    w = load_classified(spark, base).filter(F.col("is_winner"))
    f = w.select(
        "source_object",
        (~F.col("fails_required")).alias("required_complete"),
        (~(F.col("fails_numeric") | F.col("fails_unit") | F.col("fails_range"))).alias("value_valid"),
        "sensor_known",
        "chronology_valid",
        "timely",
        "is_late",
    )
    names = ("required_complete", "value_valid", "sensor_known", "chronology_valid", "timely", "is_late")
    return f.groupBy("source_object").agg(
        F.count(F.lit(1)).cast("bigint").alias("winners"),
        *[F.count_if(F.col(n)).cast("bigint").alias(n) for n in names],
    )


def quality_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Winner flag counts per registry site (NULL for unregistered sensors)."""
    c = load_classified(spark, base).filter(F.col("is_winner"))
    valid = ~(F.col("fails_numeric") | F.col("fails_unit") | F.col("fails_range"))
    return c.groupBy("site").agg(
        F.count(F.lit(1)).cast("bigint").alias("winners"),
        F.count_if(valid).cast("bigint").alias("value_valid"),
        F.count_if(F.col("chronology_valid")).cast("bigint").alias("chronology_valid"),
        F.count_if(F.col("timely")).cast("bigint").alias("timely"),
        F.count_if(F.col("is_late")).cast("bigint").alias("is_late"),
    )


def sensor_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor used by winners: winners, invalid readings, bad chronology, late arrivals.

    Finds faulty or misconfigured sensors. Blank sensor ids form one NULL group; a sensor
    carrying a large share of rows is combined map-side before the shuffle.
    """
    from curata.functions.columns import is_blank

    w = load_classified(spark, base).filter(F.col("is_winner"))
    sid = F.when(~is_blank("sensor_id_n"), F.col("sensor_id_n"))
    invalid = F.col("fails_numeric") | F.col("fails_unit") | F.col("fails_range")
    return w.groupBy(sid.alias("sensor_id")).agg(
        F.first("site", ignorenulls=True).alias("site"),
        F.max(F.col("sensor_known").cast("int")).cast("boolean").alias("registered"),
        F.count(F.lit(1)).cast("bigint").alias("winners"),
        F.count_if(invalid).cast("bigint").alias("invalid_readings"),
        F.count_if(~F.col("chronology_valid")).cast("bigint").alias("bad_chronology"),
        F.count_if(F.col("is_late")).cast("bigint").alias("late"),
        F.max("lag_seconds").cast("bigint").alias("max_lag_seconds"),
    )


def dispositions_summary(spark: SparkSession, base: str) -> DataFrame:
    """Retained, rejected and duplicate shares, and conservation."""
    return audit.dispositions_summary(load_classified(spark, base))


# ---------------------------------------------------------------- defects


def defect_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every (record, defect code) pair before curation."""
    return defects.defect_rows(load_classified(spark, base))


def defect_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per defect code."""
    return defects.defect_counts(defects.defect_rows(load_classified(spark, base)))


def defect_counts_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (UTC event date, defect code)."""
    return defects.defect_counts_by_day(defects.defect_rows(load_classified(spark, base), with_event_ts=True))


def defect_samples(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The first k examples of each defect code, with its total."""
    rows = defects.defect_rows(load_classified(spark, base))
    return defects.defect_samples(rows, defects.defect_counts(rows), k)


def top_defects(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The largest validity defect codes with their first sample."""
    rows = defects.defect_rows(load_classified(spark, base))
    counts = defects.defect_counts(rows)
    return defects.top_defects(counts, defects.defect_samples(rows, counts, 1), k)


# ---------------------------------------------------------------- audits


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw records against the three outputs."""
    out = materialized_outputs(spark, base)
    return audit.reconcile_counts(out.classified, out.curated, out.quarantine, out.duplicates)


def audit_partition(spark: SparkSession, base: str) -> DataFrame:
    """Overlaps, lost and invented physical keys across the outputs."""
    out = materialized_outputs(spark, base)
    return audit.audit_partition(out.classified, out.curated, out.quarantine, out.duplicates)


def audit_winners(spark: SparkSession, base: str) -> DataFrame:
    """Superseded versions that outrank their winner (empty when correct)."""
    return audit.audit_winners(load_classified(spark, base))


def content_digest(spark: SparkSession, base: str) -> DataFrame:
    """Order-independent digest and row count of each output."""
    out = materialized_outputs(spark, base)
    return (
        audit.content_digest(out.curated, "curated")
        .unionByName(audit.content_digest(out.quarantine, "quarantine"))
        .unionByName(audit.content_digest(out.duplicates, "duplicates"))
    )


def _reordered(df: DataFrame, partitions: int | None) -> DataFrame:
    keys = [F.col("source_object").desc(), F.col("source_row").desc()]
    dealt = df.repartitionByRange(*keys) if partitions is None else df.repartitionByRange(partitions, *keys)
    return dealt.sortWithinPartitions(*keys)


def _replays(spark: SparkSession, base: str, partitions: int | None) -> tuple[CurationOutputs, CurationOutputs]:
    """The outputs of curating the input as given, and reversed and repartitioned.

    The first is the session's own run, if there was one. Without ``partitions`` their number follows the input's size.
    """
    records = read_with_row_identity(spark, base, "obs_records")
    lines = read_with_row_identity(spark, base, "obs_lines")
    manifest = read_table(spark, base, "source_manifest")
    sensors = read_table(spark, base, "sensors")

    staged = env.stage_envelopes(_reordered(records, partitions), _reordered(lines, partitions), manifest)
    c = curation.classify(staged, sensors)
    again = CurationOutputs(c, curation.curated_rows(c), curation.quarantine_ledger(c), curation.duplicate_ledger(c))
    return load_outputs(spark, base), again


def replay_differences(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Curated rows that differ between two replays of the same input; empty when curation is deterministic."""
    first, second = _replays(spark, base, partitions)
    return row_differences(first.curated, second.curated, "record_id")


def compare_replays(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Curate the input as given and reversed and repartitioned; compare output digests."""

    def digests(o):
        return (
            audit.content_digest(o.curated, "curated")
            .unionByName(audit.content_digest(o.quarantine, "quarantine"))
            .unionByName(audit.content_digest(o.duplicates, "duplicates"))
        )

    first, second = _replays(spark, base, partitions)
    a = digests(first).select("output", F.col("rows").alias("rows_a"), F.col("digest").alias("digest_a"))
    b = digests(second).select(
        "output", F.col("rows").alias("rows_b"), F.col("digest").alias("digest_b")
    )
    j = a.join(b, "output", "full_outer")
    return j.select(
        "output",
        "rows_a",
        "rows_b",
        "digest_a",
        "digest_b",
        F.coalesce((F.col("rows_a") == F.col("rows_b")) & (F.col("digest_a") == F.col("digest_b")), F.lit(False)).alias(
            "matches"
        ),
    )


def audit_release_schema(spark: SparkSession, base: str) -> DataFrame:
    """Allowlist and privacy audit of the released and diagnostic outputs."""
    c = load_classified(spark, base)
    rows = defects.defect_rows(c)
    counts = defects.defect_counts(rows)
    samples = defects.defect_samples(rows, counts, 5)
    outputs = {
        "curated": curation.curated_rows(c),
        "defect_samples": samples,
        "top_defects": defects.top_defects(counts, samples, 3),
        "quality_metrics_before": quality.quality_metrics_before(c),
    }
    return audit.audit_release_schema(outputs, curation.CURATED_COLUMNS)


def run_record(
    spark: SparkSession,
    base: str,
    run_id: str = "run-curate",
    contract_sha256: str = "0" * 64,
    code_sha256: str = "0" * 64,
    contract: Contract = TELEMETRY,
) -> DataFrame:
    """The audit row of a curation run: cutoff, input size, counts and output digests."""
    out = materialized_outputs(spark, base, contract)
    rec = audit.reconcile_counts(out.classified, out.curated, out.quarantine, out.duplicates)
    inputs = out.classified.agg(F.count_distinct("source_object").cast("bigint").alias("input_objects"))
    listed = read_table(spark, base, "source_manifest").agg(F.count(F.lit(1)).cast("bigint").alias("manifest_objects"))
    late = out.curated.agg(F.count_if(F.col("is_late")).cast("bigint").alias("late_curated"))
    dig = [
        audit.content_digest(df, n).select(F.col("digest").alias(f"{n}_digest"))
        for n, df in (("curated", out.curated), ("quarantine", out.quarantine), ("duplicates", out.duplicates))
    ]
    row = audit.combine_single_rows(rec, inputs, listed, late, *dig)
    return row.select(
        F.lit(run_id).alias("run_id"),
        F.lit(contract.as_of_text).alias("as_of"),
        F.lit(contract_sha256).alias("contract_sha256"),
        F.lit(code_sha256).alias("code_sha256"),
        "input_objects",
        "manifest_objects",
        "raw",
        "curated",
        "quarantined",
        "duplicates",
        "status",
        "late_curated",
        "curated_digest",
        "quarantine_digest",
        "duplicates_digest",
    )
