"""Defect rows, counts, samples and the top-defect report.

A defect row is one (record, defect code) pair found before curation. Codes overlap, so
one record may carry several and their counts are never summed. All codes come from one
``explode`` over the classified records, not one scan per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARSED_INTAKE = "Parsed intake"
KEY_ELIGIBLE = "Key-eligible records before deduplication"
WINNERS = "Deterministic winners W"
CHRONO_WINNERS = "Chronologically valid winners W"

# Defect code, population and the classified flag that raises it.
DEFECT_CODES = (
    ("PARSE_FAILURE", PARSED_INTAKE, "fails_parse"),
    ("INVALID_RECORD_ID", PARSED_INTAKE, "_invalid_id"),
    ("INGEST_TIME_PARSE", PARSED_INTAKE, "_ingest_parse"),
    ("DUPLICATE_VERSION", KEY_ELIGIBLE, "_duplicate"),
    ("REQUIRED_FIELD_MISSING", WINNERS, "fails_required"),
    ("NUMERIC_INVALID", WINNERS, "fails_numeric"),
    ("UNIT_UNSUPPORTED", WINNERS, "fails_unit"),
    ("VALUE_OUT_OF_RANGE", WINNERS, "fails_range"),
    ("EVENT_TIME_PARSE", WINNERS, "fails_time_parse"),
    ("TIME_ORDER", WINNERS, "fails_time_order"),
    ("UNKNOWN_SENSOR", WINNERS, "fails_reference"),
    ("LATE_RETAINED", CHRONO_WINNERS, "_late_winner"),
)

# One-line explanations of validity defect codes, for reports.
EXPLANATIONS = {
    "PARSE_FAILURE": "The line is not a single JSON object, so no field could be read.",
    "INVALID_RECORD_ID": "The business id is blank or does not match the contract's id pattern.",
    "INGEST_TIME_PARSE": "The ingest time is missing or not a valid UTC timestamp.",
    "REQUIRED_FIELD_MISSING": "A required field is empty or only spaces.",
    "NUMERIC_INVALID": "The reading is missing, not a decimal number, NaN or infinite.",
    "UNIT_UNSUPPORTED": "The unit is missing or not one of the supported units.",
    "VALUE_OUT_OF_RANGE": "The reading in Celsius lies outside the contract's range.",
    "EVENT_TIME_PARSE": "The event time is missing or not a valid UTC timestamp.",
    "TIME_ORDER": "Event, ingest and cutoff times are out of order.",
    "UNKNOWN_SENSOR": "The sensor is not in the sensor registry.",
    "DUPLICATE_VERSION": "A newer version of the same business id superseded this record.",
    "LATE_RETAINED": "The record arrived later than the lateness limit and was kept, flagged.",
}


def defect_rows(classified: DataFrame, with_event_ts: bool = False) -> DataFrame:
    """Every (record, defect code) pair; ids are normalised and no field value appears."""
    parsed = ~F.col("fails_parse")
    helpers = {
        "_invalid_id": parsed & F.col("fails_key"),
        "_ingest_parse": parsed & ~F.col("fails_key") & F.col("fails_ingest_parse"),
        "_duplicate": F.col("key_eligible") & ~F.col("is_winner"),
        "_late_winner": F.col("is_winner") & F.col("is_late"),
    }
    tagged = classified.withColumns(helpers)
    codes = F.array_compact(
        F.array(
            *[
                F.when(F.col(flag), F.struct(F.lit(code).alias("defect_code"), F.lit(pop).alias("population")))
                for code, pop, flag in DEFECT_CODES
            ]
        )
    )
    extra = ["event_ts"] if with_event_ts else []
    return tagged.select(
        F.explode(codes).alias("d"),
        "source_object",
        "source_row",
        F.col("record_id_n").alias("record_id"),
        F.col("sensor_id_n").alias("sensor_id"),
        *extra,
    ).select(
        F.col("d.defect_code").alias("defect_code"),
        F.col("d.population").alias("population"),
        "source_object",
        "source_row",
        "record_id",
        "sensor_id",
        *extra,
    )


def defect_counts(defects: DataFrame) -> DataFrame:
    """Rows per defect code that occurs; counts overlap and must not be summed."""
    return defects.groupBy("defect_code", "population").agg(F.count(F.lit(1)).cast("bigint").alias("defect_count"))


def defect_counts_by_day(defects_with_ts: DataFrame) -> DataFrame:
    """Rows per (UTC event date, defect code); unparseable event times form a NULL date."""
    return defects_with_ts.groupBy(F.to_date("event_ts").alias("event_date"), "defect_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("defect_count")
    )


def defect_samples(defects: DataFrame, counts: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of each code by physical position, with the code's total.

    The rank filter lets Spark cut each code to ``k`` rows per task before the shuffle
    (a window group limit), so a code holding most rows does not reach one task whole.
    """
    w = Window.partitionBy("defect_code").orderBy(F.col("source_object").asc(), F.col("source_row").asc())
    ranked = defects.withColumn("sample_number", F.row_number().over(w).cast("bigint")).filter(
        F.col("sample_number") <= k
    )
    return ranked.join(counts.select("defect_code", "defect_count"), "defect_code").select(
        "defect_code",
        "population",
        "defect_count",
        "sample_number",
        "source_object",
        "source_row",
        "record_id",
        "sensor_id",
    )


def top_defects(counts: DataFrame, samples: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest validity codes (not duplicates or late rows), with first sample."""
    explain = F.create_map(*[x for kv in EXPLANATIONS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    top = (
        counts.filter(~F.col("defect_code").isin("DUPLICATE_VERSION", "LATE_RETAINED"))
        .orderBy(F.col("defect_count").desc(), F.col("defect_code").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("defect_count").desc(), F.col("defect_code").asc())
    first = samples.filter(F.col("sample_number") == 1).select(
        "defect_code", F.concat(F.col("source_object"), F.lit("#"), F.col("source_row").cast("string")).alias("first_sample")
    )
    # ``top`` holds at most k rows, so the unpartitioned window below ranks k rows only.
    return top.join(first, "defect_code", "left").select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "defect_code",
        "defect_count",
        "first_sample",
        explain[F.col("defect_code")].alias("explanation"),
    )
