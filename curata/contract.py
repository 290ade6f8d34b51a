"""The curation contract: cutoff, units, range, lateness, key pattern and thresholds.

A contract is a frozen value. Operators turn its fields into literals, so Catalyst
folds them into the plan; nothing is read from the clock.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, field, replace

# Reasons of the ten curation rules, in precedence order (first is primary).
PRECEDENCE = (
    "PARSE",
    "KEY",
    "INGEST_PARSE",
    "REQUIRED",
    "NUMERIC",
    "UNIT",
    "RANGE",
    "TIME_PARSE",
    "TIME_ORDER",
    "REFERENCE",
)

# Stage 1 rules run on every record; stage 2 rules only on the winning version.
PREKEY_RULES = PRECEDENCE[:3]
ROW_RULES = PRECEDENCE[3:]

# Release thresholds by metric rule id (value must be >= threshold to pass).
DEFAULT_THRESHOLDS = {
    "Q_REQUIRED_COMPLETENESS": 1.0,
    "Q_BUSINESS_KEY_UNIQUENESS": 1.0,
    "Q_VALUE_VALIDITY": 1.0,
    "Q_REFERENTIAL_CONSISTENCY": 1.0,
    "Q_TEMPORAL_CONSISTENCY": 1.0,
    "Q_TIMELINESS": 0.95,
    "Q_REFERENCE_AGREEMENT": 0.95,
    "Q_REFERENCE_COVERAGE": 1.0,
}


@dataclass(frozen=True)
class Contract:
    """What a curated record must satisfy, and how versions are ordered.

    ``as_of`` is the fixed evaluation cutoff as a UTC wall-clock time; ``record_id_pattern``
    must fully match the normalised business id. Ranges are inclusive and in Celsius.
    """

    as_of: _dt.datetime = _dt.datetime(2026, 2, 9, 0, 0, 0)
    supported_units: tuple[str, ...] = ("C", "F")
    min_celsius: float = -30.0
    max_celsius: float = 60.0
    late_threshold_seconds: int = 900
    record_id_pattern: str = r"R[0-9]{10}"
    qa_tolerance: str = "0.05"
    thresholds: dict = field(default_factory=lambda: dict(DEFAULT_THRESHOLDS))

    def __post_init__(self):
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a zone-less UTC wall-clock time")
        if self.min_celsius > self.max_celsius:
            raise ValueError("min_celsius must not exceed max_celsius")
        if self.late_threshold_seconds < 0:
            raise ValueError("late_threshold_seconds must be >= 0")
        if not self.supported_units:
            raise ValueError("supported_units must not be empty")
        re.compile(self.record_id_pattern)
        for rule, value in self.thresholds.items():
            if value is not None and not 0.0 <= value <= 1.0:
                raise ValueError(f"threshold of {rule} must lie in [0, 1]")

    @property
    def as_of_text(self) -> str:
        """The cutoff as text, e.g. 2026-02-09T00:00:00Z."""
        return self.as_of.strftime("%Y-%m-%dT%H:%M:%SZ")

    def with_id_digits(self, digits: int) -> "Contract":
        """The same contract with ids of ``R`` followed by ``digits`` digits."""
        return replace(self, record_id_pattern=f"R[0-9]{{{digits}}}")


# The telemetry contract: ids are R and ten digits.
TELEMETRY = Contract()


def contract_cutoff(contract: Contract):
    """The cutoff as a zone-less timestamp literal, independent of any time zone setting."""
    from pyspark.sql import functions as F

    return F.lit(contract.as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
