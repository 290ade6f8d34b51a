"""Catalog validation and lookup, lineage checks and graph, and the retention plan.

These are jobs over tables of many datasets, runs and assets, not per-file checks: each is
a handful of filters, explodes and joins, grouped by dataset, run or asset.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.columns import coalesce_false
from curata.session import materialize

# Required catalog fields, in catalog schema order.
CATALOG_FIELDS = (
    "dataset_id",
    "title",
    "purpose",
    "owner",
    "steward",
    "classification",
    "allowed_use",
    "location",
    "schema_version",
    "as_of",
    "input_manifest_sha256",
    "contract_sha256",
    "code_sha256",
    "quality_report",
    "row_count",
    "columns",
    "retention",
    "provenance",
)
TEXT_FIELDS = (
    "dataset_id",
    "title",
    "purpose",
    "owner",
    "steward",
    "classification",
    "allowed_use",
    "location",
    "schema_version",
    "input_manifest_sha256",
    "contract_sha256",
    "code_sha256",
    "quality_report",
)
DIGEST_FIELDS = ("input_manifest_sha256", "contract_sha256", "code_sha256")
AS_OF_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
DIGEST_PATTERN = r"\A[0-9a-f]{64}\z"


# ---------------------------------------------------------------- catalog


def catalog_violations(catalog: DataFrame) -> DataFrame:
    """Each catalog row with the array of rules it breaks (empty when clean)."""
    checks = [F.when(F.col(f).isNull(), F.lit(f"REQUIRED_{f}")) for f in CATALOG_FIELDS]
    checks += [F.when(F.col(f) == "", F.lit(f"EMPTY_{f}")) for f in TEXT_FIELDS]
    checks += [F.when(~coalesce_false(F.col(f).rlike(DIGEST_PATTERN)) & F.col(f).isNotNull(), F.lit(f"DIGEST_{f}")) for f in DIGEST_FIELDS]
    checks.append(F.when(F.col("row_count") < 0, F.lit("ROW_COUNT_NEGATIVE")))
    checks.append(F.when(F.size("columns") == 0, F.lit("COLUMNS_EMPTY")))
    malformed = F.exists(
        "columns",
        lambda c: c.isNull() | c["name"].isNull() | c["type"].isNull() | c["meaning"].isNull() | c["nullable"].isNull(),
    )
    checks.append(F.when(coalesce_false(malformed), F.lit("COLUMN_MALFORMED")))
    checks.append(
        F.when(F.col("as_of").isNotNull() & ~F.col("as_of").rlike(AS_OF_PATTERN), F.lit("AS_OF_FORMAT"))
    )
    return catalog.withColumn("violations", F.array_compact(F.array(*checks)))


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """One row per (dataset_id, violation); repeated entries are checked separately."""
    return (
        catalog_violations(catalog)
        .select("dataset_id", F.explode("violations").alias("violation"))
        .distinct()
    )


def find_dataset(catalog: DataFrame, dataset_id: str) -> DataFrame:
    """Catalog rows whose id equals ``dataset_id`` exactly."""
    return catalog.filter(F.col("dataset_id") == F.lit(dataset_id)).select(
        "dataset_id", "title", "steward", "classification", "location", "as_of", "row_count"
    )


def is_restricted(c: Column) -> Column:
    """Classification text starting with 'restricted', whatever its case or padding."""
    return coalesce_false(F.lower(F.trim(c)).startswith("restricted"))


def restricted_datasets(catalog: DataFrame) -> DataFrame:
    """Every catalog row with a restricted classification, repeats included."""
    return catalog.filter(is_restricted(F.col("classification"))).select(
        "dataset_id", "classification", "location", "steward"
    )


# ---------------------------------------------------------------- lineage


def complete_events(lineage: DataFrame) -> DataFrame:
    """Events of type COMPLETE."""
    return lineage.filter(F.col("event_type") == "COMPLETE")


def lineage_outputs(lineage: DataFrame) -> DataFrame:
    """(run_id, job_name, namespace, name) of outputs of COMPLETE events."""
    return complete_events(lineage).select(
        "run_id", F.col("job.name").alias("job_name"), F.explode("outputs").alias("o")
    ).select("run_id", "job_name", F.col("o.namespace").alias("namespace"), F.col("o.name").alias("name"))


def lineage_edges(lineage: DataFrame) -> DataFrame:
    """Distinct input-to-output edges of COMPLETE events, one per run and job."""
    ev = complete_events(lineage).select(
        "run_id", F.col("job.name").alias("job_name"), "inputs", "outputs"
    )
    ins = ev.select("run_id", "job_name", "outputs", F.explode("inputs").alias("i"))
    pairs = ins.select("run_id", "job_name", "i", F.explode("outputs").alias("o"))
    return pairs.select(
        "run_id",
        "job_name",
        F.col("i.namespace").alias("input_namespace"),
        F.col("i.name").alias("input_name"),
        F.col("o.namespace").alias("output_namespace"),
        F.col("o.name").alias("output_name"),
    ).distinct()


def lineage_unpaired_runs(lineage: DataFrame) -> DataFrame:
    """Runs whose START and terminal events do not pair up, with the kind of issue."""
    g = lineage.groupBy("run_id").agg(
        F.count_if(F.col("event_type") == "START").cast("bigint").alias("starts"),
        F.count_if(F.col("event_type") == "COMPLETE").cast("bigint").alias("completes"),
        F.count_if(F.col("event_type") == "FAIL").cast("bigint").alias("fails"),
        F.min_by(F.col("job.name"), F.struct("event_time", F.col("job.name"))).alias("job_name"),
    )
    ends = F.col("completes") + F.col("fails")
    issue = (
        F.when(F.col("starts") == 0, "NO_START")
        .when(ends == 0, "NO_END")
        .when((F.col("fails") > 0) & (F.col("completes") == 0), "FAILED")
        .otherwise("REPEATED")
    )
    return g.filter((F.col("starts") != 1) | (ends != 1)).select(
        "run_id", "job_name", "starts", "completes", "fails", issue.alias("issue")
    )


def check_lineage(candidate_ids: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per candidate: whether completed events list all three curation outputs.

    ``has_complete`` asks for any output name starting with the candidate id; the names'
    prefixes are exploded (bounded by name length) so this is an equi-join, not a scan of
    every candidate against every name.
    """
    names = lineage_outputs(lineage).select("name").distinct()
    prefixes = names.select(
        F.explode(F.expr("transform(sequence(1, length(name)), i -> substring(name, 1, i))")).alias("candidate_id")
    ).distinct().withColumn("has_complete", F.lit(True))
    required = candidate_ids.select(
        "candidate_id",
        F.explode(
            F.array(
                F.col("candidate_id"),
                F.concat(F.col("candidate_id"), F.lit("/quarantine")),
                F.concat(F.col("candidate_id"), F.lit("/duplicates")),
            )
        ).alias("name"),
    )
    missing = (
        required.join(names, "name", "left_anti")
        .groupBy("candidate_id")
        .agg(F.array_sort(F.collect_list("name")).alias("missing_outputs"))
    )
    out = candidate_ids.join(prefixes, "candidate_id", "left").join(missing, "candidate_id", "left")
    missing_col = F.coalesce(F.col("missing_outputs"), F.array().cast("array<string>"))
    has = coalesce_false(F.col("has_complete"))
    return out.select(
        "candidate_id",
        has.alias("has_complete"),
        missing_col.alias("missing_outputs"),
        (has & (F.size(missing_col) == 0)).alias("lineage_ok"),
    )


def catalog_missing_entries(lineage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Outputs of completed curate runs with no catalog entry of exactly that id."""
    outs = lineage_outputs(lineage).filter(F.col("job_name") == "curate")
    known = catalog.select(F.col("dataset_id").alias("name")).distinct()
    return (
        outs.join(known, "name", "left_anti")
        .groupBy("name")
        .agg(F.count_distinct("run_id").cast("bigint").alias("runs"))
    )


def run_events(
    spark,
    run_id: str,
    job: tuple,
    inputs: list,
    outputs: DataFrame,
    started_at,
    completed_at,
    producer: str = "curata",
) -> DataFrame:
    """A run's paired START and COMPLETE events, in the lineage table's shape.

    ``outputs`` has ``namespace``, ``name``, ``row_count`` and ``sha256`` per written
    dataset (one row each); it is collected into the COMPLETE event's output list.
    """
    out_list = outputs.agg(
        F.collect_list(
            F.struct("namespace", "name", F.col("row_count").cast("bigint").alias("row_count"), "sha256")
        ).alias("outputs")
    )
    ins = F.array(*[F.struct(F.lit(ns).alias("namespace"), F.lit(n).alias("name")) for ns, n in inputs])
    base = out_list.select(
        F.lit(producer).alias("producer"),
        F.lit(run_id).alias("run_id"),
        F.struct(F.lit(job[0]).alias("namespace"), F.lit(job[1]).alias("name")).alias("job"),
        ins.alias("inputs"),
        "outputs",
    )
    start = base.select(
        F.lit("START").alias("event_type"), F.lit(started_at).cast("timestamp").alias("event_time"),
        "producer", "run_id", "job", "inputs", F.filter("outputs", lambda o: F.lit(False)).alias("outputs"),
    )
    complete = base.select(
        F.lit("COMPLETE").alias("event_type"), F.lit(completed_at).cast("timestamp").alias("event_time"),
        "producer", "run_id", "job", "inputs", "outputs",
    )
    return start.unionByName(complete)


def lineage_downstream_closure(lineage: DataFrame) -> DataFrame:
    """Every (upstream, downstream) pair reachable by one or more edges, with shortest hops.

    Each round doubles the distance covered. With all pairs up to ``reached`` hops known, a pair up to
    twice as far apart has on its shortest path a dataset exactly ``reached`` hops from its start, so
    pairs that far apart are joined with all known ones. A chain of 1,000 datasets takes 11 rounds. A
    round without new pairs is the last. A null namespace or name is a value like others.
    """
    first = lineage_edges(lineage).select(
        F.col("input_namespace").alias("un"),
        F.col("input_name").alias("u"),
        F.col("output_namespace").alias("dn"),
        F.col("output_name").alias("d"),
    )
    ends = first.columns
    rounds = [materialize(first.distinct().withColumn("hops", F.lit(1).cast("bigint")), "lineage-edges")]
    reached = 1
    while True:
        reach = reduce(DataFrame.unionByName, rounds)
        far = rounds[-1].filter(F.col("hops") == reached)
        onward = reach.select(*(F.col(name).alias(f"o_{name}") for name in reach.columns))
        meets = F.col("dn").eqNullSafe(F.col("o_un")) & F.col("d").eqNullSafe(F.col("o_u"))
        hops = (F.col("hops") + F.col("o_hops")).alias("hops")
        pairs = far.join(onward, meets).select("un", "u", F.col("o_dn").alias("dn"), F.col("o_d").alias("d"), hops)
        nearest = pairs.groupBy(*ends).agg(F.min("hops").alias("hops"))
        seen = reach.select(*(F.col(name).alias(f"s_{name}") for name in ends))
        known = reduce(Column.__and__, (F.col(name).eqNullSafe(F.col(f"s_{name}")) for name in ends))
        new = materialize(nearest.join(seen, known, "left_anti"), "lineage-round")
        if new.isEmpty():
            break
        rounds.append(new)
        reached *= 2
    return reach.select(
        F.col("un").alias("upstream_namespace"),
        F.col("u").alias("upstream_name"),
        F.col("dn").alias("downstream_namespace"),
        F.col("d").alias("downstream_name"),
        "hops",
    )


# ---------------------------------------------------------------- retention


def plan_retention(assets: DataFrame, policy: DataFrame, now: _dt.datetime) -> DataFrame:
    """The first applicable action for every asset; a dry run that deletes nothing.

    Actions: KEEP_HOLD (holds present), KEEP_ACTIVE_DEPENDENCY (an ACTIVE asset lists it
    upstream), KEEP_UNKNOWN_CLOCK (no clock or no policy), KEEP_NOT_EXPIRED, else
    ELIGIBLE_FOR_REVIEW. Expired means ``now >= clock_at + retention_days``.
    """
    pol = policy.select("data_class", "retention_days")
    needed = (
        assets.filter(F.col("state") == "ACTIVE")
        .select(F.explode("upstream_ids").alias("asset_id"))
        .distinct()
        .withColumn("_needed", F.lit(True))
    )
    j = assets.join(pol, "data_class", "left").join(needed, "asset_id", "left")
    expires = F.when(
        F.col("clock_at").isNotNull() & F.col("retention_days").isNotNull(),
        # Days of 86,400 seconds, so the deadline does not depend on the session time zone.
        F.timestamp_add("SECOND", F.col("retention_days").cast("bigint") * 86400, F.col("clock_at")),
    )
    now_lit = F.lit(now).cast("timestamp")
    expired = coalesce_false(now_lit >= F.col("expires_at"))
    action = (
        F.when(F.size(F.coalesce(F.col("holds"), F.array())) > 0, "KEEP_HOLD")
        .when(coalesce_false(F.col("_needed")), "KEEP_ACTIVE_DEPENDENCY")
        .when(F.col("expires_at").isNull(), "KEEP_UNKNOWN_CLOCK")
        .when(~F.col("expired"), "KEEP_NOT_EXPIRED")
        .otherwise("ELIGIBLE_FOR_REVIEW")
    )
    return (
        j.withColumn("expires_at", expires)
        .withColumn("expired", expired)
        .select("asset_id", "data_class", "expires_at", "expired", action.alias("action"))
    )

