"""Normalisation and lenient typing of envelopes.

Raw text is kept beside the typed values, so ledgers can show what arrived and rules can
tell a blank field from an unparseable one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.columns import normalize_key, parse_reading, parse_utc_timestamp

TYPED_COLUMNS = (
    "source_object",
    "source_row",
    "record_id_n",
    "sensor_id_n",
    "unit_n",
    "value_num",
    "event_ts",
    "ingest_ts",
    "parse_ok",
)


def typed_records(envelopes: DataFrame) -> DataFrame:
    """Envelopes plus normalised ids and unit, the reading as double and both UTC times.

    ``parse_ok`` is cast strictly to boolean; failures to parse give NULL values, never errors.
    """
    return envelopes.withColumns(
        {
            "parse_ok": F.col("parse_ok").cast("boolean"),
            "record_id_n": normalize_key("record_id"),
            "sensor_id_n": normalize_key("sensor_id"),
            "unit_n": normalize_key("unit"),
            "value_num": parse_reading("reading"),
            "event_ts": parse_utc_timestamp("event_time"),
            "ingest_ts": parse_utc_timestamp("ingest_time"),
        }
    )
