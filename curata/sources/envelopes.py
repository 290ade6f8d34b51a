"""Intake: one envelope per physical record from the CSV-origin and JSON-origin sources.

An envelope carries the seven canonical fields as text, the physical key
(``source_object``, 1-based ``source_row``), the trusted digest of its object, whether the
record parsed, and the raw payload. Nothing is dropped: malformed lines become envelopes
with ``parse_ok`` false so that every physical record reaches exactly one output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.json_lines import parse_line_fields

# The canonical fields, in order.
FIELDS = (
    "record_id",
    "sensor_id",
    "event_time",
    "ingest_time",
    "reading",
    "unit",
    "operator_email",
)
# JSON keys of the line source, in the order of FIELDS.
JSONL_KEYS = ("id", "sensor", "timestamp", "arrived_at", "temperature", "temperature_unit", "operator")

ENVELOPE_COLUMNS = (
    "source_object",
    "source_row",
    "source_sha256",
    *FIELDS,
    "parse_ok",
    "raw_payload",
)


def csv_fields(records: DataFrame) -> DataFrame:
    """CSV-origin rows, already split by header name, as parsed envelopes without digest.

    ``raw_payload`` is the record as a JSON object of its seven fields (NULL kept as null).
    """
    payload = F.to_json(F.struct(*[F.col(f) for f in FIELDS]), {"ignoreNullFields": "false"})
    return records.select(
        "source_object",
        F.col("source_row").cast("bigint").alias("source_row"),
        *[F.col(f).cast("string").alias(f) for f in FIELDS],
        F.lit(True).alias("parse_ok"),
        payload.alias("raw_payload"),
        *_identity(records),
    )


def _identity(df: DataFrame) -> list:
    return ["copy_id"] if "copy_id" in df.columns else []


def parse_jsonl_lines(lines: DataFrame, keys=JSONL_KEYS) -> DataFrame:
    """JSON lines as envelopes without digest: fields renamed, extra keys dropped.

    A line that is not exactly one JSON object keeps ``parse_ok`` false and NULL fields;
    ``raw_payload`` is always the line itself.
    """
    parsed = lines.select(
        "source_object",
        F.col("source_row").cast("bigint").alias("source_row"),
        F.col("line").alias("raw_payload"),
        parse_line_fields(F.col("line"), tuple(keys), FIELDS).alias("p"),
        *_identity(lines),
    )
    return parsed.select(
        "source_object",
        "source_row",
        *[F.col(f"p.{f}").alias(f) for f in FIELDS],
        F.col("p.parse_ok").alias("parse_ok"),
        "raw_payload",
        *_identity(lines),
    )


def harmonize_sources(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Both sources stacked under the seven canonical fields, tagged CSV or JSONL."""
    csv = csv_fields(records).select(F.lit("CSV").alias("source_format"), "source_object", "source_row", *FIELDS)
    jsonl = parse_jsonl_lines(lines).select(
        F.lit("JSONL").alias("source_format"), "source_object", "source_row", *FIELDS
    )
    return csv.unionByName(jsonl)


def with_object_digest(envelopes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach the trusted SHA-256 of each record's object; NULL for unlisted objects.

    The manifest has one row per object, so this left join never multiplies records.
    Catalyst broadcasts it when its statistics are under the broadcast threshold and
    shuffles otherwise.
    """
    digests = manifest.select(
        F.col("object_key").alias("source_object"), F.col("sha256").alias("source_sha256")
    )
    return envelopes.join(digests, "source_object", "left")


def with_file_digests(envelopes: DataFrame, digests: DataFrame, key=None) -> DataFrame:
    """Attach the SHA-256 of each record's whole object as computed from the stored bytes.

    ``digests`` is :func:`curata.sources.objects.object_digests`; ``key`` maps its ``path``
    to the records' ``source_object`` (default: the path itself). One row per object, so the
    join never multiplies records.
    """
    computed = digests.select(
        (key if key is not None else F.col("path")).alias("object_key"), F.col("sha256")
    )
    return with_object_digest(envelopes.drop("source_sha256") if "source_sha256" in envelopes.columns else envelopes, computed)


def stage_envelopes(records: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One envelope per row of both sources, with the object's trusted digest."""
    csv, jsonl = csv_fields(records), parse_jsonl_lines(lines)
    if _identity(csv) != _identity(jsonl):
        # Only one source carries a stored row identity; drop it so curation numbers all
        # rows the same way.
        csv, jsonl = csv.drop("copy_id"), jsonl.drop("copy_id")
    stacked = csv.unionByName(jsonl)
    return with_object_digest(stacked, manifest).select(*ENVELOPE_COLUMNS, *_identity(stacked))


def with_copy_id(envelopes: DataFrame) -> DataFrame:
    """Ensure ``copy_id``, which only breaks ties between identical copies of a record.

    Tables read with :func:`curata.session.read_with_row_identity` carry a stored-position
    identity already. Otherwise a per-row number is taken here; that is stable only when
    the input's partitions are (a direct scan or local rows), so read observation tables
    with their row identity when the input is reordered before curation.
    """
    if "copy_id" in envelopes.columns:
        return envelopes
    return envelopes.withColumn("copy_id", F.monotonically_increasing_id())


def intake_profile(envelopes: DataFrame) -> DataFrame:
    """Per (object, parse status): rows, distinct physical keys and rows repeating a key."""
    return (
        envelopes.groupBy("source_object", "parse_ok")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_object", "source_row").alias("distinct_keys"),
        )
        .withColumn("repeated_key_rows", F.col("rows") - F.col("distinct_keys"))
    )


def object_record_counts(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Physical rows per object over both sources, malformed lines included."""
    objs = records.select("source_object").unionByName(lines.select("source_object"))
    return objs.groupBy("source_object").agg(F.count(F.lit(1)).alias("actual_records"))


def verify_record_counts(records: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each object's physical count with the manifest.

    Status is OK, ROW_COUNT (counts differ), MISSING (listed, no rows) or UNLISTED (rows,
    not listed). One full outer join on the exact key text.
    """
    return compare_record_counts(object_record_counts(records, lines), manifest)


def compare_record_counts(counts: DataFrame, manifest: DataFrame) -> DataFrame:
    """:func:`verify_record_counts` from precomputed ``(source_object, actual_records)``."""
    expected = manifest.select(F.col("object_key"), F.col("records").alias("expected_records"))
    joined = expected.join(counts, expected.object_key == counts.source_object, "full_outer")
    listed = F.col("object_key").isNotNull()
    received = F.col("source_object").isNotNull()
    return joined.select(
        F.coalesce("object_key", "source_object").alias("object_key"),
        F.col("expected_records").cast("bigint").alias("expected_records"),
        F.coalesce(F.col("actual_records"), F.lit(0)).cast("bigint").alias("actual_records"),
        F.when(listed & ~received, "MISSING")
        .when(~listed, "UNLISTED")
        .when(F.col("expected_records") == F.col("actual_records"), "OK")
        .otherwise("ROW_COUNT")
        .alias("status"),
    )


def source_inventory(records: DataFrame, lines: DataFrame, manifest: DataFrame, store_id: str, retrieved_at) -> DataFrame:
    """The acquisition record: every received object with store, bucket, key and counts."""
    objs = (
        records.select("source_object", F.lit("CSV").alias("format"))
        .unionByName(lines.select("source_object", F.lit("JSONL").alias("format")))
        .groupBy("source_object", "format")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    listed = manifest.select(F.col("object_key").alias("source_object"), "bytes", "sha256")
    path = F.regexp_extract("source_object", r"^s3://([^/]*)/(.*)$", 0)
    return objs.join(listed, "source_object", "left").select(
        F.lit(store_id).alias("store_id"),
        F.regexp_extract("source_object", r"^s3://([^/]*)/(.*)$", 1).alias("bucket"),
        F.when(path != "", F.regexp_extract("source_object", r"^s3://([^/]*)/(.*)$", 2))
        .otherwise(F.col("source_object"))
        .alias("key"),
        "format",
        F.col("records").cast("bigint").alias("records"),
        F.col("bytes").cast("bigint").alias("bytes"),
        "sha256",
        F.lit(retrieved_at).cast("timestamp").alias("retrieved_at_utc"),
    )
