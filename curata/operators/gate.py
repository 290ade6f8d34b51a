"""The release gate: PASS or REJECT per candidate with every applicable reason.

All reasons are collected, none short-circuits. A pass makes a candidate eligible for
review; the gate never publishes or alters a candidate.

Probes (:func:`probe_gate`) inject one known fault at a time into each passing candidate's statistics
and metadata and run the same gate over all of them at once: their candidate and batch ids are renamed
``<id>@<probe>``, so probes never meet each other's rows in any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.contract import TELEMETRY, Contract
from curata.functions.columns import coalesce_false, is_blank, normalize_key
from curata.operators.candidates import (
    STATISTIC_COUNTS,
    candidate_batches,
    candidate_stats,
    candidate_values,
    near_matches,
    qa_rows_of_candidates,
    release_statistics,
)
from curata.operators.governance import catalog_violations, check_lineage
from curata.session import materialize
from curata.sources.envelopes import compare_record_counts, object_record_counts

GATE_REASONS = (
    "AGREEMENT",
    "COVERAGE",
    "INPUT_INTEGRITY",
    "LINEAGE",
    "METADATA",
    "REQUIRED",
    "UNIQUENESS",
    "VALUE",
)


def owners(name) -> Column:
    """The ids that a dataset's name may belong to: itself and all that it continues after a ``/``."""
    parts = F.split(name, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def metadata_failures(stats: DataFrame, batches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidates whose catalog metadata fails: one ``candidate_id`` per failing candidate.

    Fails when no entry has the candidate's id, when such an entry has a blank steward or a
    row count other than the candidate's rows, or when any entry of the candidate (its id,
    ids under ``<id>/`` and ids under ``raw/<batch>/``) breaks a catalog rule.
    """
    rows = stats.select("candidate_id", F.col("rows").alias("_rows"))
    own = catalog.select(F.col("dataset_id").alias("candidate_id"), "steward", "row_count")
    no_entry = rows.join(own, "candidate_id", "left_anti").select("candidate_id")
    bad_entry = (
        rows.join(own, "candidate_id")
        .filter(is_blank("steward") | ~coalesce_false(F.col("row_count") == F.col("_rows")))
        .select("candidate_id")
    )
    own_fail = no_entry.unionByName(bad_entry)
    bad_entries = catalog_violations(catalog).filter(F.size("violations") > 0).select("dataset_id")
    by_candidate = bad_entries.select(F.explode(owners("dataset_id")).alias("candidate_id")).distinct()
    by_batch = (
        bad_entries.filter(F.col("dataset_id").startswith("raw/"))
        .select(F.expr("substring(dataset_id, 5)").alias("name"))
        .select("name", F.explode(owners("name")).alias("batch_id"))
        .filter("batch_id != name")
        .select("batch_id")
        .distinct()
        .join(batches, "batch_id")
        .select("candidate_id")
    )
    ids = batches.select("candidate_id").distinct()
    flagged = own_fail.unionByName(by_candidate.join(ids, "candidate_id", "left_semi")).unionByName(by_batch)
    return flagged.distinct()


def integrity_failures(batches: DataFrame, counts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Candidates whose batch has a manifest object that is short, long or missing.

    ``counts`` holds the physical records per object (:func:`object_record_counts`).
    """
    bad = compare_record_counts(counts, manifest).filter(F.col("status").isin("ROW_COUNT", "MISSING"))
    bad_batches = bad.join(manifest.select("object_key", "batch_id"), "object_key").select("batch_id").distinct()
    return batches.join(bad_batches, "batch_id").select("candidate_id").distinct()


def release_gate(
    candidate_rows: DataFrame,
    qa: DataFrame,
    catalog: DataFrame,
    lineage: DataFrame,
    manifest: DataFrame,
    records: DataFrame | None = None,
    lines: DataFrame | None = None,
    contract: Contract = TELEMETRY,
    object_counts: DataFrame | None = None,
) -> DataFrame:
    """One decision row per candidate: decision, sorted distinct reasons, review eligibility.

    Input integrity compares the manifest with physical record counts per object, taken
    from ``records`` and ``lines`` or given directly as ``object_counts``.
    """
    if object_counts is None:
        object_counts = object_record_counts(records, lines)
    stats = materialize(candidate_stats(candidate_rows, qa, contract), "candidate-stats")
    batches = materialize(candidate_batches(candidate_rows), "candidate-batches")
    return decide(stats, batches, catalog, lineage, manifest, object_counts, contract)


def decide(
    stats: DataFrame, batches: DataFrame, catalog: DataFrame, lineage: DataFrame, manifest: DataFrame, object_counts: DataFrame, contract: Contract = TELEMETRY
) -> DataFrame:
    """:func:`release_gate` from the candidates' statistics and their (candidate_id, batch_id) pairs."""
    th = contract.thresholds
    stat_reasons = stats.select(
        "candidate_id",
        F.array_compact(
            F.array(
                F.when(F.col("required_failure_rows") > 0, F.lit("REQUIRED")),
                F.when(F.col("out_of_range_rows") > 0, F.lit("VALUE")),
                F.when(F.col("duplicate_rows") > 0, F.lit("UNIQUENESS")),
                F.when(~coalesce_false(F.col("qa_coverage") >= F.lit(th["Q_REFERENCE_COVERAGE"])), F.lit("COVERAGE")),
                F.when(~coalesce_false(F.col("qa_agreement") >= F.lit(th["Q_REFERENCE_AGREEMENT"])), F.lit("AGREEMENT")),
            )
        ).alias("r"),
    )
    ids = stats.select("candidate_id")
    tagged = [
        metadata_failures(stats, batches, catalog).withColumn("reason", F.lit("METADATA")),
        check_lineage(ids, lineage).filter(~F.col("lineage_ok")).select("candidate_id").withColumn("reason", F.lit("LINEAGE")),
        integrity_failures(batches, object_counts, manifest).withColumn("reason", F.lit("INPUT_INTEGRITY")),
        stat_reasons.select("candidate_id", F.explode("r").alias("reason")),
    ]
    reasons = tagged[0]
    for t in tagged[1:]:
        reasons = reasons.unionByName(t)
    grouped = reasons.groupBy("candidate_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    out = ids.join(grouped, "candidate_id", "left")
    rs = F.coalesce(F.col("reasons"), F.array().cast("array<string>"))
    decision = F.when(F.size(rs) > 0, "REJECT").otherwise("PASS")
    return out.select(
        "candidate_id", decision.alias("decision"), rs.alias("reasons"), (decision == "PASS").alias("eligible_for_review")
    )


def gate_reason_summary(decisions: DataFrame) -> DataFrame:
    """Candidates per rejection reason, plus a NULL-reason row counting passes."""
    per_reason = decisions.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates")
    )
    passed = decisions.agg(F.count_if(F.col("decision") == "PASS").cast("bigint").alias("candidates")).select(
        F.lit(None).cast("string").alias("reason"), "candidates"
    )
    return per_reason.unionByName(passed)


PROBES = ("P01", "P02", "P03", "P04", "P05", "P06", "P07", "P08")


def probe_gate(
    candidate_rows: DataFrame,
    qa: DataFrame,
    catalog: DataFrame,
    lineage: DataFrame,
    manifest: DataFrame,
    records: DataFrame,
    lines: DataFrame,
    contract: Contract = TELEMETRY,
) -> DataFrame:
    """Gate decisions for each passing candidate under each probe's injected fault.

    P01 none; P02 and P03 set the temperature of the row with the smallest record_id to
    100.00 and NULL; P04 repeats that row; P05 blanks the steward of its catalog entry;
    P06 raises the manifest count of one object of its batch by one; P07 drops the
    candidate's own output from completed events; P08 removes the candidate row of one QA
    id (a disagreeing id when there is one, so agreement does not move). Every probe keeps
    the catalog row count equal to the copy's rows.

    No candidate is copied: a probe changes the rows of one id, and the candidate's statistics are
    corrected by what that id adds to them before and after.
    """
    counts = object_record_counts(records, lines)
    stats = materialize(candidate_stats(candidate_rows, qa, contract), "candidate-stats")
    batches = materialize(candidate_batches(candidate_rows), "candidate-batches")
    base = decide(stats, batches, catalog, lineage, manifest, counts, contract)
    # One row per passing candidate: computed once, then shared by every probe below.
    passing = materialize(base.filter(F.col("decision") == "PASS").select("candidate_id"))
    pc = passing.select("candidate_id", F.explode(F.array(*[F.lit(p) for p in PROBES])).alias("probe_id"))
    copy_id = F.concat(F.col("candidate_id"), F.lit("@"), F.col("probe_id"))
    probed = probed_statistics(candidate_rows.join(passing, "candidate_id", "left_semi"), qa, stats.join(pc, "candidate_id"), copy_id, contract)
    probed = materialize(probed, "probed-stats")

    # Manifest and catalog copies follow the renamed batch and candidate ids.
    cb = batches.join(pc, "candidate_id").withColumn("_copy", copy_id)
    batch_copy = cb.select(F.col("_copy").alias("candidate_id"), F.concat(F.col("batch_id"), F.lit("@"), F.col("_copy")).alias("batch_id"))
    man = manifest.join(cb, "batch_id")
    first_obj = man.groupBy("_copy").agg(F.min("object_key").alias("_first_obj"))
    man = man.join(first_obj, "_copy")
    man_copy = man.select(
        F.concat(F.col("object_key"), F.lit("@"), F.col("_copy")).alias("object_key"),
        F.concat(F.col("batch_id"), F.lit("@"), F.col("_copy")).alias("batch_id"),
        "format",
        F.when((F.col("probe_id") == "P06") & (F.col("object_key") == F.col("_first_obj")), F.col("records") + 1)
        .otherwise(F.col("records"))
        .alias("records"),
        "bytes",
        "sha256",
        "as_of",
        "fixture_version",
    )
    # Per-object record counts follow the renamed object keys of each copy.
    obj_copy = man.select(
        F.col("object_key").alias("source_object"), F.concat(F.col("object_key"), F.lit("@"), F.col("_copy")).alias("_ck")
    )
    counts_copy = counts.join(obj_copy, "source_object").select(F.col("_ck").alias("source_object"), "actual_records")

    cat_cand = catalog.withColumn("_owner", F.explode(owners("dataset_id"))).join(pc.withColumnRenamed("candidate_id", "_owner"), "_owner")
    cat_cand = cat_cand.withColumn("_copy", F.concat(F.col("_owner"), F.lit("@"), F.col("probe_id")))
    cat_cand = cat_cand.join(probed.select(F.col("candidate_id").alias("_copy"), F.col("rows").alias("_rows")), "_copy", "left")
    is_own = F.col("dataset_id") == F.col("_owner")
    renamed_id = F.concat(F.col("_copy"), F.expr("substring(dataset_id, length(_owner) + 1)"))
    cat_cand = cat_cand.withColumns(
        {
            "steward": F.when(is_own & (F.col("probe_id") == "P05"), F.lit(None).cast("string")).otherwise(F.col("steward")),
            "row_count": F.when(is_own, F.col("_rows").cast("bigint")).otherwise(F.col("row_count")),
            "dataset_id": renamed_id,
        }
    ).select(*catalog.columns)
    raw_owners = F.explode(owners(F.expr("substring(dataset_id, 5)")))
    raw_entries = catalog.filter(F.col("dataset_id").startswith("raw/")).withColumn("_b", raw_owners)
    raw_copy = raw_entries.join(cb.withColumnRenamed("batch_id", "_b"), "_b").withColumn(
        "dataset_id", F.concat(F.lit("raw/"), F.col("_b"), F.lit("@"), F.col("_copy"), F.expr("substring(dataset_id, length(_b) + 5)"))
    ).select(*catalog.columns)
    cat_copy = cat_cand.unionByName(raw_copy)

    # Completed events, numbered once and kept: both branches below must see the same numbers.
    ev = materialize(lineage.filter(F.col("event_type") == "COMPLETE").withColumn("_eid", F.monotonically_increasing_id()))
    ev_out = ev.select("_eid", F.explode("outputs").alias("o"))
    ev_out = ev_out.withColumn("_owner", F.explode(owners("o.name"))).join(pc.withColumnRenamed("candidate_id", "_owner"), "_owner")
    ev_out = ev_out.filter(~((F.col("probe_id") == "P07") & (F.col("o.name") == F.col("_owner"))))
    ev_out = ev_out.withColumn(
        "o",
        F.struct(
            F.col("o.namespace").alias("namespace"),
            F.concat(F.col("_owner"), F.lit("@"), F.col("probe_id"), F.expr("substring(o.name, length(_owner) + 1)")).alias("name"),
            F.col("o.row_count").alias("row_count"),
            F.col("o.sha256").alias("sha256"),
        ),
    )
    lin_copy = ev_out.groupBy("_eid", "probe_id", "_owner").agg(F.collect_list("o").alias("outputs")).join(
        ev.drop("outputs"), "_eid"
    ).select(*[c if c != "outputs" else "outputs" for c in lineage.columns])

    # Each copied input is read several times by the gate; compute each once. They hold metadata only.
    copies = [materialize(df) for df in (batch_copy, cat_copy, lin_copy, man_copy, counts_copy)]
    decisions = decide(probed, *copies, contract)
    # The probe id follows the last '@', so candidate ids may contain '@' themselves.
    return decisions.select(
        F.regexp_extract("candidate_id", r"^(.*)@([^@]*)$", 1).alias("candidate_id"),
        F.regexp_extract("candidate_id", r"^(.*)@([^@]*)$", 2).alias("probe_id"),
        "decision",
        "reasons",
    )


def probed_statistics(rows: DataFrame, qa: DataFrame, stats: DataFrame, copy_id: Column, contract: Contract) -> DataFrame:
    """Statistics of every probe's changed candidate, named by ``copy_id``.

    ``rows`` are those of the passing candidates, in which each stored id is unique and no value missing;
    ``stats`` has their statistics once per probe.
    """
    values = candidate_values(rows)
    first = rows.groupBy("candidate_id").agg(F.min("record_id").alias("_first"))
    changed = first.select(
        "candidate_id", normalize_key("_first").alias("id_n"), "_first", F.explode(F.array(*map(F.lit, ("P02", "P03", "P04")))).alias("probe_id")
    )
    # P08 takes the rows of a disagreeing QA id if there is one.
    held = qa_rows_of_candidates(rows, qa).join(values.select("candidate_id", "id_n").distinct(), ["candidate_id", "id_n"], "left_semi")
    agreeing = near_matches(values, held, ["candidate_id", "id_n"], "temperature_c", "reference_c", contract)
    agreeing = agreeing.select("candidate_id", "id_n").distinct().withColumn("_agrees", F.lit(True))
    picked = (
        held.select("candidate_id", "id_n").distinct().join(agreeing, ["candidate_id", "id_n"], "left")
        .groupBy("candidate_id")
        .agg(F.min(F.struct(coalesce_false("_agrees"), "id_n")).alias("_p"))
        .select("candidate_id", "_p.id_n", F.lit("P08").alias("probe_id"))
    )
    ids = changed.unionByName(picked, allowMissingColumns=True)
    keyed = rows.withColumn("id_n", normalize_key("record_id")).join(ids, ["candidate_id", "id_n"])
    before = materialize(keyed.withColumn("candidate_id", copy_id), "probed-ids")
    hit, probe = F.col("record_id") == F.col("_first"), F.col("probe_id")
    value = F.when(hit & (probe == "P02"), F.lit("100.00").cast("decimal(8,2)")).when(hit & (probe == "P03"), F.lit(None)).otherwise(F.col("temperature_c"))
    times = F.when(hit & (probe == "P04"), 2).otherwise(1)
    after = before.filter(probe != "P08").withColumns({"temperature_c": value, "_copies": F.explode(F.array_repeat(F.lit(0), times))})
    sample = qa.withColumn("id_n", normalize_key("record_id")).join(before.select("batch_id", "id_n").distinct(), ["batch_id", "id_n"], "left_semi")

    def signed(frame: DataFrame, sign: int) -> DataFrame:
        # The QA sample itself stays as it is.
        return frame.select("candidate_id", *((F.lit(0 if name == "qa_rows" else sign) * F.col(name)).alias(name) for name in STATISTIC_COUNTS))

    parts = stats.select(copy_id.alias("candidate_id"), *STATISTIC_COUNTS)
    parts = parts.unionByName(signed(candidate_stats(after, sample, contract), 1)).unionByName(signed(candidate_stats(before, sample, contract), -1))
    return release_statistics(parts.groupBy("candidate_id").agg(*(F.sum(name).alias(name) for name in STATISTIC_COUNTS)))
