"""Contracts as JSON documents, checked in full before they are used."""

from __future__ import annotations

import datetime as dt
import re

from curata.contract import PRECEDENCE, TELEMETRY, Contract

SCHEMA_VERSION = "research-telemetry-v1"
UNITS = ("C", "F")
# The name of each release threshold in a document, and the metric that it belongs to.
THRESHOLD_RULES = {
    "required_completeness": "Q_REQUIRED_COMPLETENESS",
    "business_key_uniqueness": "Q_BUSINESS_KEY_UNIQUENESS",
    "value_validity": "Q_VALUE_VALIDITY",
    "sensor_consistency": "Q_REFERENTIAL_CONSISTENCY",
    "chronology": "Q_TEMPORAL_CONSISTENCY",
    "timeliness": "Q_TIMELINESS",
    "qa_coverage": "Q_REFERENCE_COVERAGE",
    "qa_agreement": "Q_REFERENCE_AGREEMENT",
}
# Curation ranks versions and names reasons in this way only, so a document must ask for just that.
DEDUPLICATION = {"business_key": ["record_id"], "order": ["ingest_time_utc DESC NULLS LAST", "source_object ASC", "source_row ASC"]}


class ContractError(ValueError):
    """A contract document breaks its schema; the message lists every fault."""


def contract_document(contract: Contract) -> dict:
    """The document that :func:`read_contract` turns into ``contract``."""
    return {
        "schema_version": SCHEMA_VERSION,
        "as_of": contract.as_of_text,
        "supported_units": list(contract.supported_units),
        "temperature_range_c": {"min": contract.min_celsius, "max": contract.max_celsius},
        "late_threshold_seconds": contract.late_threshold_seconds,
        "record_id_pattern": contract.record_id_pattern,
        "deduplication": DEDUPLICATION,
        "primary_reason_precedence": list(PRECEDENCE),
        "release_thresholds": {name: contract.thresholds[rule] for name, rule in THRESHOLD_RULES.items()},
    }


def _is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool) and abs(value) < float("inf")


def _is_time(value) -> bool:
    try:
        return dt.datetime.fromisoformat(value).tzinfo is not None
    except (TypeError, ValueError):
        return False


def _is_pattern(value) -> bool:
    try:
        return isinstance(value, str) and bool(re.compile(value))
    except re.error:
        return False


def _is_range(value) -> bool:
    return isinstance(value, dict) and value.keys() == {"min", "max"} and all(map(_is_number, value.values())) and value["min"] <= value["max"]


def _are_units(value) -> bool:
    return isinstance(value, list) and bool(value) and all(unit in UNITS for unit in value) and len(set(value)) == len(value)


def _are_thresholds(value) -> bool:
    return isinstance(value, dict) and value.keys() == THRESHOLD_RULES.keys() and all(_is_number(share) and 0 <= share <= 1 for share in value.values())


CHECKS = {
    "schema_version": (lambda value: value == SCHEMA_VERSION, f"must be {SCHEMA_VERSION}"),
    "as_of": (_is_time, "must be a date and time with its offset"),
    "supported_units": (_are_units, "must list C, F or both, each once"),
    "temperature_range_c": (_is_range, "must hold the numbers min and max, in this order of size, and nothing else"),
    "late_threshold_seconds": (lambda value: type(value) is int and value >= 0, "must be a whole number from 0"),
    "record_id_pattern": (_is_pattern, "must be a regular expression"),
    "deduplication": (lambda value: value == DEDUPLICATION, f"must be {DEDUPLICATION}"),
    "primary_reason_precedence": (lambda value: value == list(PRECEDENCE), f"must be {list(PRECEDENCE)}"),
    "release_thresholds": (_are_thresholds, f"must give a share from 0 to 1 for each of {', '.join(THRESHOLD_RULES)}"),
}


def read_contract(document: dict) -> Contract:
    """The contract that a document states; :class:`ContractError` if it breaks the schema in any field."""
    faults = [f"{name} is missing" if name not in document else f"{name} {rule}" for name, (holds, rule) in CHECKS.items() if name not in document or not holds(document[name])]
    if faults:
        raise ContractError("; ".join(faults))
    return Contract(
        as_of=dt.datetime.fromisoformat(document["as_of"]).astimezone(dt.timezone.utc).replace(tzinfo=None),
        supported_units=tuple(document["supported_units"]),
        min_celsius=float(document["temperature_range_c"]["min"]),
        max_celsius=float(document["temperature_range_c"]["max"]),
        late_threshold_seconds=document["late_threshold_seconds"],
        record_id_pattern=document["record_id_pattern"],
        qa_tolerance=TELEMETRY.qa_tolerance,
        thresholds={rule: document["release_thresholds"][name] for name, rule in THRESHOLD_RULES.items()},
    )
