"""Release-candidate statistics and QA reference matching.

QA reference readings apply to the batch they name; a candidate is matched with the QA
rows of its batch on trimmed, upper-cased ids, and values agree when they differ by at
most the contract's tolerance in exact decimal.

Matching never materialises every pair of an id: each side is first reduced to per-id
statistics or distinct values, and "is any value within tolerance" joins on buckets of
the tolerance's width, so one id with many rows on both sides stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.contract import TELEMETRY, Contract
from curata.functions.columns import coalesce_false, normalize_key
from curata.operators.quality import count_if

RELEASED_COLUMNS = (
    "record_id",
    "sensor_id",
    "site",
    "event_time_utc",
    "ingest_time_utc",
    "temperature_c",
    "is_late",
    "source_object",
    "source_row",
    "source_sha256",
)
STRING_COLUMNS = ("record_id", "sensor_id", "site", "source_object", "source_sha256")


def candidate_batches(candidates: DataFrame) -> DataFrame:
    """Distinct (candidate_id, batch_id) pairs."""
    return candidates.select("candidate_id", "batch_id").distinct()


def qa_rows_of_candidates(candidates: DataFrame, qa: DataFrame) -> DataFrame:
    """Every QA row of each candidate's batch: candidate_id, id_n, reference_c."""
    return (
        qa.select("batch_id", normalize_key("record_id").alias("id_n"), "reference_c")
        .join(candidate_batches(candidates), "batch_id")
        .select("candidate_id", "id_n", "reference_c")
    )


def candidate_values(candidates: DataFrame) -> DataFrame:
    """Candidate rows with a non-NULL normalised id: candidate_id, id_n, temperature_c."""
    return candidates.select(
        "candidate_id", normalize_key("record_id").alias("id_n"), "temperature_c"
    ).filter(F.col("id_n").isNotNull())


def _tolerance(contract: Contract) -> Column:
    return F.lit(contract.qa_tolerance).cast("decimal(8,2)")


def _bucket(c: Column, contract: Contract) -> Column:
    return F.floor(c / _tolerance(contract)).cast("bigint")


def near_matches(left: DataFrame, right: DataFrame, keys, lcol: str, rcol: str, contract: Contract) -> DataFrame:
    """Distinct (keys, rcol) rows of ``right`` with some ``left`` value within tolerance.

    Both sides are reduced to distinct non-NULL values, then joined on the key plus a bucket
    of the tolerance's width (the right side probes its own and both neighbouring buckets),
    so each value meets only values near it.
    """
    lv = left.select(*keys, F.col(lcol).alias("_l")).filter(F.col("_l").isNotNull()).distinct()
    rv = right.select(*keys, F.col(rcol).alias("_r")).filter(F.col("_r").isNotNull()).distinct()
    lv = lv.withColumn("_b", _bucket(F.col("_l"), contract))
    rv = rv.withColumn("_b", F.explode(F.array(*[_bucket(F.col("_r"), contract) + d for d in (-1, 0, 1)])))
    hits = lv.join(rv, [*keys, "_b"]).filter(F.abs(F.col("_l") - F.col("_r")) <= _tolerance(contract))
    return hits.select(*keys, F.col("_r").alias(rcol)).distinct()


def reference_matches(candidates: DataFrame, qa: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """Per (candidate_id, record_id) present on both sides: pairs, agreement, largest gap.

    An id agrees when every QA-by-candidate pair has both values and differs by at most the
    tolerance; the largest difference over all pairs is reached at the extremes of the two
    sides, so per-side min and max decide it without forming the pairs.
    """
    c = candidate_values(candidates).groupBy("candidate_id", "id_n").agg(
        F.count(F.lit(1)).alias("n_c"),
        count_if(F.col("temperature_c").isNull()).alias("null_c"),
        F.min("temperature_c").alias("min_c"),
        F.max("temperature_c").alias("max_c"),
    )
    q = qa_rows_of_candidates(candidates, qa).groupBy("candidate_id", "id_n").agg(
        F.count(F.lit(1)).alias("n_q"),
        count_if(F.col("reference_c").isNull()).alias("null_q"),
        F.min("reference_c").alias("min_q"),
        F.max("reference_c").alias("max_q"),
    )
    j = c.join(q, ["candidate_id", "id_n"])
    gap = F.greatest(F.col("max_c") - F.col("min_q"), F.col("max_q") - F.col("min_c")).cast("decimal(9,2)")
    agrees = (F.col("null_c") == 0) & (F.col("null_q") == 0) & coalesce_false(gap <= _tolerance(contract))
    return j.select(
        "candidate_id",
        F.col("id_n").alias("record_id"),
        (F.col("n_c") * F.col("n_q")).cast("bigint").alias("pairs"),
        agrees.alias("agrees"),
        gap.alias("max_abs_diff"),
    )


def qa_ids(candidates: DataFrame, qa: DataFrame) -> DataFrame:
    """Distinct (candidate_id, record_id) QA ids of each candidate's batch."""
    return (
        qa_rows_of_candidates(candidates, qa)
        .filter(F.col("id_n").isNotNull())
        .select("candidate_id", F.col("id_n").alias("record_id"))
        .distinct()
    )


def qa_disagreements(candidates: DataFrame, qa: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """Every QA-by-candidate pair that fails to agree, repeated rows giving repeated pairs.

    The test runs once per distinct (value, reference) pair of an id; the failing pairs are
    then joined back to the rows on each side (NULL-safe), so repeats come out of ordinary
    joins instead of being built in one row.
    """
    keys = ["candidate_id", "id_n"]
    c_rows = candidate_values(candidates)
    q_rows = qa_rows_of_candidates(candidates, qa).filter(F.col("id_n").isNotNull())
    c_vals = c_rows.select(*keys, "temperature_c").distinct()
    q_vals = q_rows.select(*keys, "reference_c").distinct()
    diff = F.abs(F.col("temperature_c") - F.col("reference_c")).cast("decimal(9,2)")
    bad = c_vals.join(q_vals, keys).filter(diff.isNull() | (diff > _tolerance(contract)))
    with_c = bad.alias("b").join(
        c_rows.alias("c"),
        (F.col("b.candidate_id") == F.col("c.candidate_id"))
        & (F.col("b.id_n") == F.col("c.id_n"))
        & F.col("b.temperature_c").eqNullSafe(F.col("c.temperature_c")),
    ).select("b.candidate_id", "b.id_n", "b.temperature_c", "b.reference_c")
    pairs = with_c.alias("p").join(
        q_rows.alias("q"),
        (F.col("p.candidate_id") == F.col("q.candidate_id"))
        & (F.col("p.id_n") == F.col("q.id_n"))
        & F.col("p.reference_c").eqNullSafe(F.col("q.reference_c")),
    ).select("p.candidate_id", "p.id_n", "p.temperature_c", "p.reference_c")
    return pairs.select(
        "candidate_id",
        F.col("id_n").alias("record_id"),
        "temperature_c",
        "reference_c",
        F.abs(F.col("temperature_c") - F.col("reference_c")).cast("decimal(9,2)").alias("abs_diff"),
    )


def candidate_stats(candidates: DataFrame, qa: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """The eleven release statistics of every candidate.

    Coverage and agreement are over all QA rows of the batch (repeats included); an id
    agrees when some pair is within tolerance.
    """
    any_null = F.lit(False)
    for col in RELEASED_COLUMNS:
        any_null = any_null | F.col(col).isNull()
    t = F.col("temperature_c")
    base = candidates.groupBy("candidate_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("record_id").cast("bigint").alias("distinct_record_ids"),
        count_if(t.isNull()).alias("null_temperature_rows"),
        count_if(t.isNotNull() & ((t < F.lit(contract.min_celsius)) | (t > F.lit(contract.max_celsius)))).alias(
            "out_of_range_rows"
        ),
        count_if(any_null).alias("required_failure_rows"),
    )
    qa_all = qa_rows_of_candidates(candidates, qa)
    keys = ["candidate_id", "id_n"]
    # One row per (candidate, QA id) with its QA row count, then flags for "the candidate has
    # this id" and "some pair of this id is within tolerance", and one aggregate over them.
    per_id = qa_all.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    held = candidate_values(candidates).select(*keys).distinct().withColumn("_m", F.lit(True))
    near = (
        near_matches(candidate_values(candidates), qa_all, keys, "temperature_c", "reference_c", contract)
        .select(*keys)
        .distinct()
        .withColumn("_a", F.lit(True))
    )
    flagged = per_id.join(held, keys, "left").join(near, keys, "left")
    qa_stats = flagged.groupBy("candidate_id").agg(
        F.sum("_n").cast("bigint").alias("qa_rows"),
        count_if(F.col("id_n").isNotNull() & F.col("_m")).alias("qa_matched_ids"),
        count_if(F.col("_a")).alias("qa_agreeing_ids"),
    )
    return release_statistics(base.join(qa_stats, "candidate_id", "left").fillna(0, ["qa_rows", "qa_matched_ids", "qa_agreeing_ids"]))


# What the release statistics are made of. Each is a sum over a candidate's normalised ids, so it can be
# corrected by what one id adds to it.
STATISTIC_COUNTS = (
    "rows",
    "distinct_record_ids",
    "null_temperature_rows",
    "out_of_range_rows",
    "required_failure_rows",
    "qa_rows",
    "qa_matched_ids",
    "qa_agreeing_ids",
)


def release_statistics(counts: DataFrame) -> DataFrame:
    """The eleven release statistics from :data:`STATISTIC_COUNTS` per candidate."""
    qa_rows = F.col("qa_rows")
    return counts.select(
        "candidate_id",
        "rows",
        "distinct_record_ids",
        (F.col("rows") - F.col("distinct_record_ids")).alias("duplicate_rows"),
        "null_temperature_rows",
        "out_of_range_rows",
        "required_failure_rows",
        "qa_rows",
        "qa_matched_ids",
        "qa_agreeing_ids",
        F.when(qa_rows > 0, F.col("qa_matched_ids") / qa_rows).alias("qa_coverage"),
        F.when(qa_rows > 0, F.col("qa_agreeing_ids") / qa_rows).alias("qa_agreement"),
    )


def residual_quality(candidates: DataFrame, flags: DataFrame, qa: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """Row-level QA coverage and agreement and the share of timely rows, with a pass flag.

    ``flags`` is :func:`curata.operators.quality.flags_after` of the same candidates.
    """
    qa_all = qa_rows_of_candidates(candidates, qa)
    q_groups = qa_all.groupBy("candidate_id", "id_n", "reference_c").agg(F.count(F.lit(1)).alias("n"))
    cand_ids = candidate_values(candidates).select("candidate_id", "id_n").distinct().withColumn("_m", F.lit(True))
    near = near_matches(candidate_values(candidates), qa_all, ["candidate_id", "id_n"], "temperature_c", "reference_c", contract)
    near = near.withColumn("_a", F.lit(True))
    g = q_groups.join(cand_ids, ["candidate_id", "id_n"], "left").join(
        near, ["candidate_id", "id_n", "reference_c"], "left"
    )
    qa_stats = g.groupBy("candidate_id").agg(
        F.sum("n").cast("bigint").alias("qa_rows"),
        F.sum(F.when(coalesce_false(F.col("_m")), F.col("n")).otherwise(0)).cast("bigint").alias("matched_rows"),
        F.sum(F.when(coalesce_false(F.col("_a")), F.col("n")).otherwise(0)).cast("bigint").alias("agreeing_rows"),
    )
    timely = flags.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("rows"), count_if(~F.col("is_late")).alias("not_late")
    )
    out = timely.join(qa_stats, "candidate_id", "left").fillna(0, ["qa_rows", "matched_rows", "agreeing_rows"])
    coverage = F.when(F.col("qa_rows") > 0, F.col("matched_rows") / F.col("qa_rows"))
    agreement = F.when(F.col("matched_rows") > 0, F.col("agreeing_rows") / F.col("matched_rows")).otherwise(F.lit(0.0))
    not_late = F.when(F.col("rows") > 0, F.col("not_late") / F.col("rows"))
    th = contract.thresholds
    passed = coalesce_false(
        (coverage >= F.lit(th["Q_REFERENCE_COVERAGE"]))
        & (agreement >= F.lit(th["Q_REFERENCE_AGREEMENT"]))
        & (not_late >= F.lit(th["Q_TIMELINESS"]))
    )
    return out.select(
        "candidate_id",
        "qa_rows",
        "matched_rows",
        "agreeing_rows",
        coverage.alias("coverage"),
        agreement.alias("agreement"),
        not_late.alias("not_late_share"),
        passed.alias("passed"),
    )


def duplicate_business_keys(candidates: DataFrame) -> DataFrame:
    """(candidate_id, normalised record_id) occurring more than once; NULL ids ignored."""
    return (
        candidate_values(candidates)
        .groupBy("candidate_id", F.col("id_n").alias("record_id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .filter(F.col("rows") > 1)
    )


def privacy_scan(candidates: DataFrame) -> DataFrame:
    """Per candidate: non-NULL string values and those containing '@' (contact data)."""
    present = sum((F.col(c).isNotNull().cast("bigint") for c in STRING_COLUMNS), F.lit(0).cast("bigint"))
    at_sign = sum(
        (coalesce_false(F.col(c).contains("@")).cast("bigint") for c in STRING_COLUMNS), F.lit(0).cast("bigint")
    )
    return candidates.groupBy("candidate_id").agg(
        F.sum(present).cast("bigint").alias("string_values"), F.sum(at_sign).cast("bigint").alias("at_sign_values")
    )


def qa_agreement_by_batch(candidates: DataFrame, qa: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """Per batch: QA rows, candidates, matched and agreeing (candidate, id) pairs, and QA ids
    that disagree in every candidate holding them -- suspects for a bad QA sample rather than
    a bad candidate.
    """
    matches = reference_matches(candidates, qa, contract).join(candidate_batches(candidates), "candidate_id")
    per_id = matches.groupBy("batch_id", "record_id").agg(
        F.count(F.lit(1)).alias("holders"), count_if(F.col("agrees")).alias("agreeing_holders")
    )
    per_batch_ids = per_id.groupBy("batch_id").agg(
        F.sum("holders").cast("bigint").alias("matched_pairs"),
        F.sum("agreeing_holders").cast("bigint").alias("agreeing_pairs"),
        count_if(F.col("agreeing_holders") == 0).alias("ids_disagreeing_everywhere"),
    )
    batches = candidate_batches(candidates).groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates")
    )
    qa_rows = qa.groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("qa_rows"))
    out = batches.join(qa_rows, "batch_id", "left").join(per_batch_ids, "batch_id", "left").fillna(
        0, ["qa_rows", "matched_pairs", "agreeing_pairs", "ids_disagreeing_everywhere"]
    )
    return out.select(
        "batch_id",
        "candidates",
        "qa_rows",
        "matched_pairs",
        "agreeing_pairs",
        F.when(F.col("matched_pairs") > 0, F.col("agreeing_pairs") / F.col("matched_pairs")).alias("agreement"),
        "ids_disagreeing_everywhere",
    )
