"""Column expressions for normalising and leniently typing raw text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction or a bare fraction,
# optional exponent. \A and \z anchor the whole text (Java's $ matches before a final newline).
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Words read as special values, case-insensitive, optional sign.
NAN_PATTERN = r"\A(?i)[+-]?nan\z"
INF_PATTERN = r"\A(?i)\+?inf(inity)?\z"
NEG_INF_PATTERN = r"\A(?i)-inf(inity)?\z"
# Year-month-dayThour:minute:secondZ; four-digit year, other fields one or two digits.
TIMESTAMP_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z\z"


def col_of(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and newlines stay."""
    return F.btrim(col_of(c), F.lit(" "))


_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def upper_text(c) -> Column:
    """Upper-case letters; ASCII text takes a plain character map, other text full Unicode rules.

    Both give the same result on ASCII; the map avoids Unicode case-mapping cost on the
    ids and units that make up nearly all values.
    """
    c = col_of(c)
    return F.when(F.length(c) == F.octet_length(c), F.translate(c, _LOWER, _UPPER)).otherwise(F.upper(c))


def normalize_key(c) -> Column:
    """Trim spaces and upper-case: the normal form of ids and units."""
    return upper_text(trim_spaces(c))


def is_blank(c) -> Column:
    """NULL, empty or only U+0020 spaces; never NULL itself."""
    c = col_of(c)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def parse_reading(c) -> Column:
    """Lenient double: decimal text or nan/inf words after trimming spaces, else NULL."""
    t = trim_spaces(c)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(INF_PATTERN), F.lit(float("inf")))
        .when(t.rlike(NEG_INF_PATTERN), F.lit(float("-inf")))
    )


def parse_utc_timestamp(c) -> Column:
    """``yyyy-M-dTH:m:sZ`` after trimming spaces, as a zone-less UTC timestamp, else NULL.

    Impossible dates and times (February 30, hour 24, second 60) give NULL. The pattern admits no
    other form that the cast would take; reading the fields one by one takes five times as long.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def is_finite(c) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double; never NULL."""
    c = col_of(c)
    return F.coalesce(
        c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False)
    )


def to_celsius(value, unit) -> Column:
    """Celsius in double: C unchanged, F as (v - 32) * 5 / 9, other units NULL."""
    v, u = col_of(value), col_of(unit)
    return F.when(u == "C", v).when(u == "F", (v - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0))


def release_celsius(celsius) -> Column:
    """Two-decimal release value: celsius * 100 rounded half away from zero, over 100.

    Only meaningful for finite in-range values; callers guard with the range check.
    """
    hundredths = F.round(col_of(celsius) * F.lit(100.0)).cast("decimal(18,0)")
    return (hundredths / F.lit(100)).cast("decimal(8,2)")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps of whole seconds)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def coalesce_false(c) -> Column:
    """A flag that is never NULL: NULL counts as false."""
    return F.coalesce(col_of(c), F.lit(False))
