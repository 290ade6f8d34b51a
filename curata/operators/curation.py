"""Curation: classify every physical record, then route it to exactly one output.

The flow is one classified DataFrame with a ``disposition`` column:

* stage 1 (every record): ``PARSE``, ``KEY``, ``INGEST_PARSE``; a failure quarantines it;
* records passing stage 1 are versions of their business id; every version but the winner
  is a ``DUPLICATE`` and is never validated (an invalid newest version is quarantined and
  an older valid one is not promoted);
* stage 2 (winners only): ``REQUIRED``, ``NUMERIC``, ``UNIT``, ``RANGE``, ``TIME_PARSE``,
  ``TIME_ORDER``, ``REFERENCE``; any failure quarantines the winner, else it is ``CURATED``.

``primary_reason`` is the first failed rule in precedence order and ``all_reasons`` joins
every failed rule of the record's stage with ``;``. Late rows are kept and flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.contract import PREKEY_RULES, ROW_RULES, TELEMETRY, Contract, contract_cutoff
from curata.functions.columns import (
    coalesce_false,
    is_blank,
    is_finite,
    release_celsius,
    seconds_between,
    to_celsius,
)
from curata.operators.registry import assert_consistent, normalize_registry, site_lookup
from curata.operators.typed import typed_records
from curata.operators.versions import as_only_versions, attach_winners, by_repetition
from curata.session import materialize
from curata.sources.envelopes import FIELDS, with_copy_id

CURATED = "CURATED"
QUARANTINED = "QUARANTINED"
DUPLICATE = "DUPLICATE"
SUPERSEDED = "SUPERSEDED"

CURATED_COLUMNS = (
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
QUARANTINE_COLUMNS = (
    "source_object",
    "source_row",
    "source_sha256",
    *FIELDS,
    "raw_payload",
    "primary_reason",
    "all_reasons",
)
DUPLICATE_COLUMNS = (
    "source_object",
    "source_row",
    "source_sha256",
    *FIELDS,
    "winner_source_object",
    "winner_source_row",
    "winner_source_sha256",
    "reason",
    "raw_payload",
)
# Columns that must never reach released or diagnostic outputs.
RESTRICTED_COLUMNS = ("operator_email", "raw_payload")

# Columns with about as many values as there are records.
DISTINCT_COLUMNS = ("record_id", "record_id_n", "event_time", "event_ts", "ingest_time", "ingest_ts", "operator_email", "raw_payload", "copy_id")

# Flag column of each rule.
RULE_FLAGS = {
    "PARSE": "fails_parse",
    "KEY": "fails_key",
    "INGEST_PARSE": "fails_ingest_parse",
    "REQUIRED": "fails_required",
    "NUMERIC": "fails_numeric",
    "UNIT": "fails_unit",
    "RANGE": "fails_range",
    "TIME_PARSE": "fails_time_parse",
    "TIME_ORDER": "fails_time_order",
    "REFERENCE": "fails_reference",
}


def _full_match(c: Column, pattern: str) -> Column:
    return c.rlike(r"\A(?:" + pattern + r")\z")


def prekey_flags(typed: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """Stage 1 flags on every record, plus ``key_eligible`` (passes all three)."""
    fails_parse = ~coalesce_false(F.col("parse_ok"))
    fails_key = is_blank("record_id_n") | ~coalesce_false(
        _full_match(F.col("record_id_n"), contract.record_id_pattern)
    )
    fails_ingest = F.col("ingest_ts").isNull()
    return typed.withColumns(
        {
            "fails_parse": fails_parse,
            "fails_key": fails_key,
            "fails_ingest_parse": fails_ingest,
        }
    ).withColumn(
        "key_eligible", ~(F.col("fails_parse") | F.col("fails_key") | F.col("fails_ingest_parse"))
    )


def measure_columns(contract: Contract = TELEMETRY) -> dict:
    """Celsius, lag and the lateness flags, from typed values (never NULL flags)."""
    as_of = contract_cutoff(contract)
    both = F.col("event_ts").isNotNull() & F.col("ingest_ts").isNotNull()
    chrono = coalesce_false(
        both & (F.col("event_ts") <= F.col("ingest_ts")) & (F.col("ingest_ts") <= as_of)
    )
    lag = F.when(both, seconds_between("event_ts", "ingest_ts"))
    limit = F.lit(contract.late_threshold_seconds)
    return {
        "celsius": to_celsius("value_num", "unit_n"),
        "lag_seconds": lag,
        "chronology_valid": chrono,
        "is_late": chrono & coalesce_false(lag > limit),
        "timely": chrono & coalesce_false(lag <= limit),
    }


def row_rule_flags(contract: Contract = TELEMETRY) -> dict:
    """Stage 2 flags as expressions over typed values, ``celsius`` and ``sensor_known``."""
    required = [is_blank(f) for f in ("record_id", "sensor_id", "event_time", "ingest_time", "reading", "unit")]
    fails_required = required[0]
    for r in required[1:]:
        fails_required = fails_required | r
    fails_numeric = ~is_finite("value_num")
    fails_unit = ~coalesce_false(F.col("unit_n").isin(list(contract.supported_units)))
    in_range = F.col("celsius").between(F.lit(contract.min_celsius), F.lit(contract.max_celsius))
    fails_range = ~fails_numeric & ~fails_unit & ~coalesce_false(in_range)
    both = F.col("event_ts").isNotNull() & F.col("ingest_ts").isNotNull()
    as_of = contract_cutoff(contract)
    ordered = (F.col("event_ts") <= F.col("ingest_ts")) & (F.col("ingest_ts") <= as_of)
    return {
        "fails_required": fails_required,
        "fails_numeric": fails_numeric,
        "fails_unit": fails_unit,
        "fails_range": fails_range,
        "fails_time_parse": F.col("event_ts").isNull(),
        "fails_time_order": both & ~coalesce_false(ordered),
        "fails_reference": ~F.col("sensor_known"),
    }


def reasons_array(rules) -> Column:
    """Failed rules, in precedence order, as an array of reason names."""
    return F.array_compact(F.array(*[F.when(F.col(RULE_FLAGS[r]), F.lit(r)) for r in rules]))


def classify(
    envelopes: DataFrame, sensors: DataFrame, contract: Contract = TELEMETRY, check_registry: bool = True, stored: bool = False
) -> DataFrame:
    """Every envelope with its typed values, flags, winner pointer, disposition and reasons.

    ``sensors`` is the raw registry; it is normalised here, and a sensor mapped to two
    sites raises :class:`~curata.operators.registry.RegistryConflictError`.

    Identical copies of a physical record are told apart by ``copy_id``. Envelopes read
    with their stored row identity carry it; other input is numbered here.

    The envelopes are read once: every record is judged as if it were its id's only version, and
    stored. For most that is the result. Only versions of repeated ids are shuffled to find their
    winners, and judged again. Envelopes that are ``stored`` already, with their ``copy_id``, are
    read again instead of storing the judged records.
    """
    pairs = normalize_registry(sensors)
    if check_registry:
        assert_consistent(pairs)
    envelopes, sites = with_copy_id(envelopes), site_lookup(pairs)
    flagged = prekey_flags(typed_records(envelopes), contract)
    judged = judge_versions(flagged.withColumn("is_winner", F.col("key_eligible")), sites, contract)
    judged = judged if stored else materialize(judged, "judged-records", DISTINCT_COLUMNS)
    alone, repeated = by_repetition(judged)
    # Typed values are derived again behind the join: that costs less than shuffling them.
    versions = attach_winners(repeated, carry=envelopes.columns)
    again = materialize(judge_versions(prekey_flags(typed_records(versions), contract), sites, contract), "judged-versions")
    return again.unionByName(as_only_versions(alone))


def judge_versions(versions: DataFrame, sites: DataFrame, contract: Contract = TELEMETRY, scope: tuple[str, ...] = ()) -> DataFrame:
    """Measures, row rules, disposition and reasons of typed records whose ``is_winner`` is set.

    The row rules apply to every record marked as winner, so any choice of standing versions can be
    judged, also again under another contract. ``sites`` has one row per registered sensor; with
    ``scope`` columns, a record is looked up among the sensors of its own scope only.
    """
    lookup = sites.select(
        F.col("sensor_id").alias("_reg_sensor"), F.col("site"), F.lit(True).alias("_registered"),
        *(F.col(name).alias(f"_reg_{name}") for name in scope),
    )
    # Only winners match the registry. The registry is a dimension: Catalyst broadcasts
    # it when its statistics are small, and otherwise adaptive execution splits the
    # partition of a hot sensor (or of NULL sensors) on the record side.
    same = (F.col("sensor_id_n") == F.col("_reg_sensor")) & F.col("is_winner")
    for name in scope:
        same = same & (F.col(name) == F.col(f"_reg_{name}"))
    with_site = versions.drop("site").join(lookup, same, "left").drop("_reg_sensor", *(f"_reg_{name}" for name in scope))
    measured = with_site.withColumn("sensor_known", coalesce_false(F.col("_registered"))).drop("_registered")
    measured = measured.withColumns(measure_columns(contract))
    rules = row_rule_flags(contract)
    # Stage 2 flags apply to winners only; others carry false.
    measured = measured.withColumns({k: F.col("is_winner") & v for k, v in rules.items()})

    pre = reasons_array(PREKEY_RULES)
    row = reasons_array(ROW_RULES)
    disposition = (
        F.when(~F.col("key_eligible"), F.lit(QUARANTINED))
        .when(~F.col("is_winner"), F.lit(DUPLICATE))
        .when(F.size(row) > 0, F.lit(QUARANTINED))
        .otherwise(F.lit(CURATED))
    )
    reasons = (
        F.when(~F.col("key_eligible"), pre)
        .when(~F.col("is_winner"), F.array(F.lit(SUPERSEDED)))
        .when(F.size(row) > 0, row)
    )
    return measured.withColumns({"disposition": disposition, "_reasons": reasons}).withColumns(
        {
            "primary_reason": F.try_element_at(F.col("_reasons"), F.lit(1)),
            "all_reasons": F.array_join(F.col("_reasons"), ";"),
        }
    ).drop("_reasons")


def record_dispositions(classified: DataFrame) -> DataFrame:
    """What happened to every physical record, and why."""
    return classified.select(
        "source_object", "source_row", "record_id_n", "disposition", "primary_reason", "all_reasons"
    )


def curated_rows(classified: DataFrame, *more: str) -> DataFrame:
    """Valid winners as the ten released columns, then ``more`` ones; restricted fields never appear."""
    return classified.filter(F.col("disposition") == CURATED).select(
        F.col("record_id_n").alias("record_id"),
        F.col("sensor_id_n").alias("sensor_id"),
        F.col("site"),
        F.col("event_ts").alias("event_time_utc"),
        F.col("ingest_ts").alias("ingest_time_utc"),
        release_celsius("celsius").alias("temperature_c"),
        F.col("is_late"),
        F.col("source_object"),
        F.col("source_row"),
        F.col("source_sha256"),
        *more,
    )


def _ledger_fields() -> list:
    shown = {"record_id": "record_id_n", "sensor_id": "sensor_id_n", "unit": "unit_n"}
    return [F.col(shown.get(f, f)).alias(f) for f in FIELDS]


def quarantine_ledger(classified: DataFrame) -> DataFrame:
    """Rejected records: pre-key failures and invalid winners, with raw payload and reasons."""
    return classified.filter(F.col("disposition") == QUARANTINED).select(
        "source_object",
        "source_row",
        "source_sha256",
        *_ledger_fields(),
        "raw_payload",
        "primary_reason",
        "all_reasons",
    )


def duplicate_ledger(classified: DataFrame) -> DataFrame:
    """Superseded versions, each pointing to the version that won its business id."""
    return classified.filter(F.col("disposition") == DUPLICATE).select(
        "source_object",
        "source_row",
        "source_sha256",
        *_ledger_fields(),
        "winner_source_object",
        "winner_source_row",
        "winner_source_sha256",
        F.lit(SUPERSEDED).alias("reason"),
        "raw_payload",
    )


@dataclass(frozen=True)
class CurationOutputs:
    """The classified records and the three disjoint outputs derived from them."""

    classified: DataFrame
    curated: DataFrame
    quarantine: DataFrame
    duplicates: DataFrame


def curate(envelopes: DataFrame, sensors: DataFrame, contract: Contract = TELEMETRY) -> CurationOutputs:
    """Classify once and derive the curated table and both ledgers from the same rows."""
    classified = classify(envelopes, sensors, contract)
    return CurationOutputs(
        classified=classified,
        curated=curated_rows(classified),
        quarantine=quarantine_ledger(classified),
        duplicates=duplicate_ledger(classified),
    )
