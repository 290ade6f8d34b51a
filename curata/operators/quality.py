"""Quality measurement before and after curation.

A metric is a numerator, a denominator and a named cohort. A zero denominator gives a
NULL value and ``NOT_EVALUATED`` (an empty cohort is never a pass), a metric without a
threshold is ``OBSERVED``, and otherwise it is ``PASS`` when value >= threshold, else
``FAIL``. There is no composite score. All counts of one side come from one aggregate,
reshaped into metric rows, so the classified rows are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.contract import TELEMETRY, Contract, contract_cutoff
from curata.functions.columns import coalesce_false, is_blank, normalize_key, seconds_between
from curata.operators.registry import normalize_registry

METRIC_COLUMNS = (
    "rule_id",
    "metric_name",
    "cohort",
    "numerator",
    "denominator",
    "value",
    "threshold",
    "severity",
    "status",
)

# Metric definitions: rule id, name, cohort text.
METRIC_NAMES = {
    "Q_REQUIRED_COMPLETENESS": "Required field completeness",
    "Q_INTAKE_REQUIRED_FAILURES": "Intake required-field failures",
    "Q_BUSINESS_KEY_UNIQUENESS": "Business key uniqueness",
    "Q_VALUE_VALIDITY": "Temperature value validity",
    "Q_REFERENTIAL_CONSISTENCY": "Sensor referential consistency",
    "Q_TEMPORAL_CONSISTENCY": "Temporal consistency",
    "Q_TIMELINESS": "Timeliness",
    "Q_REFERENCE_AGREEMENT": "QA reference agreement",
    "Q_REFERENCE_COVERAGE": "QA reference coverage",
}

SHARED_RULES = (
    "Q_REQUIRED_COMPLETENESS",
    "Q_BUSINESS_KEY_UNIQUENESS",
    "Q_VALUE_VALIDITY",
    "Q_REFERENTIAL_CONSISTENCY",
    "Q_TEMPORAL_CONSISTENCY",
    "Q_TIMELINESS",
)


def count_if(c: Column) -> Column:
    """Rows where the condition holds (NULL counts as false), as bigint."""
    return F.count_if(coalesce_false(c)).cast("bigint")


# ---------------------------------------------------------------- before curation


def latest_versions(classified: DataFrame) -> DataFrame:
    """The winner population W: one newest key-eligible version per business id."""
    return classified.filter(F.col("is_winner")).select(
        "record_id_n",
        "source_object",
        "source_row",
        "sensor_id_n",
        "unit_n",
        "value_num",
        "event_ts",
        "ingest_ts",
    )


def flags_before(classified: DataFrame) -> DataFrame:
    """The eight never-NULL quality flags of every winner."""
    return classified.filter(F.col("is_winner")).select(
        "record_id_n",
        (~F.col("fails_required")).alias("required_complete"),
        (~F.col("fails_numeric")).alias("finite_numeric"),
        (~F.col("fails_unit")).alias("unit_supported"),
        F.col("sensor_known"),
        F.col("chronology_valid"),
        (~(F.col("fails_numeric") | F.col("fails_unit") | F.col("fails_range"))).alias("value_valid"),
        F.col("timely"),
        F.col("is_late"),
    )


def _intake_required_missing() -> Column:
    blank = [is_blank(f) for f in ("record_id", "sensor_id", "event_time", "ingest_time", "reading", "unit")]
    out = blank[0]
    for b in blank[1:]:
        out = out | b
    return out


def funnel_counts(classified: DataFrame) -> DataFrame:
    """The intake funnel in one row, from one aggregate over the classified records."""
    parsed = ~F.col("fails_parse")
    agg = classified.agg(
        F.count(F.lit(1)).cast("bigint").alias("raw"),
        count_if(F.col("fails_parse")).alias("parse_failures"),
        count_if(parsed & (F.col("fails_key") | F.col("fails_ingest_parse"))).alias("key_rejected"),
        count_if(F.col("key_eligible")).alias("key_eligible"),
        count_if(F.col("is_winner")).alias("winners"),
        count_if(parsed & _intake_required_missing()).alias("intake_required_failures"),
        count_if(F.col("is_winner") & F.col("is_late")).alias("late_winners"),
    )
    return agg.select(
        "raw",
        "parse_failures",
        (F.col("raw") - F.col("parse_failures")).alias("parsed"),
        "key_rejected",
        "key_eligible",
        "winners",
        (F.col("key_eligible") - F.col("winners")).alias("duplicate_excess"),
        "intake_required_failures",
        "late_winners",
    )


def score_metrics(counts: DataFrame) -> DataFrame:
    """Add ``value`` and ``status`` to metric counts; raise on impossible counts.

    ``counts`` has ``numerator``, ``denominator``, ``threshold`` and any other columns,
    which are kept. A count below 0 or a numerator above its denominator fails the job.
    """
    n, d, t = F.col("numerator"), F.col("denominator"), F.col("threshold")
    checked = F.when(
        (n < 0) | (d < 0) | (n > d),
        F.raise_error(F.concat(F.lit("impossible metric counts for "), F.col("rule_id"))),
    ).otherwise(n)
    value = F.when(d > 0, checked.cast("double") / d.cast("double"))
    status = (
        F.when(d == 0, F.lit("NOT_EVALUATED"))
        .when(t.isNull(), F.lit("OBSERVED"))
        .when(value >= t, F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )
    return counts.withColumns({"value": value, "status": status})


def _metric(rule: str, cohort: str, num: str, den: str, contract: Contract, severity: str = "BLOCK", threshold=True):
    th = contract.thresholds.get(rule) if threshold else None
    return F.struct(
        F.lit(rule).alias("rule_id"),
        F.lit(METRIC_NAMES[rule]).alias("metric_name"),
        F.lit(cohort).alias("cohort"),
        F.col(num).cast("bigint").alias("numerator"),
        F.col(den).cast("bigint").alias("denominator"),
        F.lit(th).cast("double").alias("threshold"),
        F.lit(severity).alias("severity"),
    )


def quality_metrics_before(classified: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """The seven before-curation metrics, over winners W unless stated."""
    w = F.col("is_winner")
    parsed = ~F.col("fails_parse")
    agg = classified.agg(
        count_if(w).alias("winners"),
        count_if(F.col("key_eligible")).alias("key_eligible"),
        count_if(parsed).alias("parsed"),
        count_if(parsed & _intake_required_missing()).alias("intake_required_failures"),
        count_if(w & ~F.col("fails_required")).alias("required_complete"),
        count_if(w & ~(F.col("fails_numeric") | F.col("fails_unit") | F.col("fails_range"))).alias("value_valid"),
        count_if(w & F.col("sensor_known")).alias("sensor_known"),
        count_if(w & F.col("chronology_valid")).alias("chronology_valid"),
        count_if(w & F.col("timely")).alias("timely"),
    )
    rows = F.array(
        _metric("Q_BUSINESS_KEY_UNIQUENESS", "Key-eligible records before deduplication", "winners", "key_eligible", contract),
        _metric("Q_INTAKE_REQUIRED_FAILURES", "Parsed intake", "intake_required_failures", "parsed", contract, "INFO", False),
        _metric("Q_REFERENTIAL_CONSISTENCY", "Deterministic winners W", "sensor_known", "winners", contract),
        _metric("Q_REQUIRED_COMPLETENESS", "Deterministic winners W", "required_complete", "winners", contract),
        _metric("Q_TEMPORAL_CONSISTENCY", "Deterministic winners W", "chronology_valid", "winners", contract),
        _metric("Q_TIMELINESS", "Chronologically valid winners W", "timely", "chronology_valid", contract),
        _metric("Q_VALUE_VALIDITY", "Deterministic winners W", "value_valid", "winners", contract),
    )
    return score_metrics(agg.select(F.inline(rows))).select(*METRIC_COLUMNS)


# ---------------------------------------------------------------- after curation


def flags_after(candidates: DataFrame, sensors: DataFrame, contract: Contract = TELEMETRY, scope: tuple[str, ...] = ()) -> DataFrame:
    """Re-measure candidate rows from their own released columns.

    Keys are re-normalised and lateness is recomputed; the stored ``is_late`` is ignored. With ``scope``
    columns, a row's sensor must be registered in its own scope.
    """
    registered = (
        normalize_registry(sensors, *scope)
        .select(F.col("sensor_id").alias("sensor_id_n"), *scope)
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    rows = candidates.withColumns(
        {"record_id_n": normalize_key("record_id"), "sensor_id_n": normalize_key("sensor_id")}
    )
    joined = rows.join(registered, ["sensor_id_n", *scope], "left")
    ev, ing, temp = F.col("event_time_utc"), F.col("ingest_time_utc"), F.col("temperature_c")
    as_of = contract_cutoff(contract)
    both = ev.isNotNull() & ing.isNotNull()
    chrono = coalesce_false(both & (ev <= ing) & (ing <= as_of))
    lag = seconds_between(ev, ing)
    limit = F.lit(contract.late_threshold_seconds)
    finite = temp.isNotNull()
    in_range = coalesce_false(temp.between(F.lit(contract.min_celsius), F.lit(contract.max_celsius)))
    return joined.select(
        "candidate_id",
        "batch_id",
        "source_object",
        "source_row",
        "record_id_n",
        "temperature_c",
        (~is_blank("record_id") & ~is_blank("sensor_id") & both & finite).alias("required_complete"),
        finite.alias("finite_numeric"),
        (finite & in_range).alias("value_valid"),
        coalesce_false(F.col("_known")).alias("sensor_known"),
        chrono.alias("chronology_valid"),
        (chrono & coalesce_false(lag <= limit)).alias("timely"),
        (chrono & coalesce_false(lag > limit)).alias("is_late"),
    )


FLAGS_AFTER_COLUMNS = (
    "candidate_id",
    "source_object",
    "source_row",
    "record_id_n",
    "required_complete",
    "finite_numeric",
    "value_valid",
    "sensor_known",
    "chronology_valid",
    "timely",
    "is_late",
)


def after_counts(flags: DataFrame) -> DataFrame:
    """Per candidate: rows, flag counts and distinct non-NULL ids, in one aggregate."""
    return flags.groupBy("candidate_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("record_id_n").cast("bigint").alias("distinct_ids"),
        count_if(F.col("required_complete")).alias("required_complete"),
        count_if(F.col("value_valid")).alias("value_valid"),
        count_if(F.col("sensor_known")).alias("sensor_known"),
        count_if(F.col("chronology_valid")).alias("chronology_valid"),
        count_if(F.col("timely")).alias("timely"),
        count_if(F.col("is_late")).alias("is_late"),
    )


def quality_metrics_after(flags: DataFrame, qa_matches: DataFrame, qa_ids: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """The eight after-curation metrics per candidate.

    ``flags`` comes from :func:`flags_after`; ``qa_matches`` is
    :func:`curata.operators.candidates.reference_matches` and ``qa_ids`` has one row per
    (candidate_id, record_id) of distinct QA ids of the candidate's batch.
    """
    counts = after_counts(flags)
    qa = qa_ids.groupBy("candidate_id").agg(F.count(F.lit(1)).cast("bigint").alias("qa_ids"))
    matched = qa_matches.groupBy("candidate_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("matched"),
        count_if(F.col("agrees")).alias("agreeing"),
    )
    allc = (
        counts.join(qa, "candidate_id", "left")
        .join(matched, "candidate_id", "left")
        .fillna(0, ["qa_ids", "matched", "agreeing"])
    )
    cohort = "Candidate rows"
    rows = F.array(
        _metric("Q_BUSINESS_KEY_UNIQUENESS", cohort, "distinct_ids", "rows", contract),
        _metric("Q_REFERENCE_AGREEMENT", "Matched QA ids", "agreeing", "matched", contract),
        _metric("Q_REFERENCE_COVERAGE", "Distinct QA ids of the batch", "matched", "qa_ids", contract),
        _metric("Q_REFERENTIAL_CONSISTENCY", cohort, "sensor_known", "rows", contract),
        _metric("Q_REQUIRED_COMPLETENESS", cohort, "required_complete", "rows", contract),
        _metric("Q_TEMPORAL_CONSISTENCY", cohort, "chronology_valid", "rows", contract),
        _metric("Q_TIMELINESS", "Chronologically valid candidate rows", "timely", "chronology_valid", contract),
        _metric("Q_VALUE_VALIDITY", cohort, "value_valid", "rows", contract),
    )
    exploded = allc.select("candidate_id", F.inline(rows))
    return score_metrics(exploded).select("candidate_id", *METRIC_COLUMNS)


def compare_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Numerator, denominator and value of the shared rules, side by side."""
    b = before.filter(F.col("rule_id").isin(list(SHARED_RULES))).select(
        "rule_id",
        F.col("numerator").alias("before_numerator"),
        F.col("denominator").alias("before_denominator"),
        F.col("value").alias("before_value"),
    )
    a = after.filter(F.col("rule_id").isin(list(SHARED_RULES))).select(
        "rule_id",
        F.col("numerator").alias("after_numerator"),
        F.col("denominator").alias("after_denominator"),
        F.col("value").alias("after_value"),
    )
    return b.join(a, "rule_id")


def residual_lateness(flags: DataFrame) -> DataFrame:
    """Late rows left in each candidate, over its chronologically valid rows."""
    agg = flags.groupBy("candidate_id").agg(
        count_if(F.col("is_late")).alias("late_rows"),
        count_if(F.col("chronology_valid")).alias("chronology_valid_rows"),
    )
    return agg.withColumn(
        "late_fraction",
        F.when(F.col("chronology_valid_rows") > 0, F.col("late_rows") / F.col("chronology_valid_rows")),
    )
