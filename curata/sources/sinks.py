r"""Writers and readers of the curation outputs.

The curated table is Parquet ordered by ``record_id``; the ledgers are CSV with a header,
ordered by physical key, quoted so every value -- commas, quotes, newlines, leading or
trailing spaces, empty text -- reads back unchanged. NULL is written as ``\N`` and empty
text as ``""``; a text that begins with a backslash gets another one, so the three stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
}


def write_curated(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet, globally ordered by record_id (a range-partitioned sort)."""
    df.orderBy("record_id").write.mode(mode).parquet(path)


def write_ledger(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with header, ordered by (source_object, source_row)."""
    escaped = {
        f.name: F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    df.withColumns(escaped).orderBy("source_object", "source_row").write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_ledger(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a ledger written by :func:`write_ledger` back with its schema."""
    rows = spark.read.options(**CSV_OPTIONS).option("emptyValue", "").option("multiLine", "true").schema(schema).csv(path)
    plain = {
        f.name: F.when(F.col(f.name).startswith("\\"), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return rows.withColumns(plain)


def write_results(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> None:
    """Metric, defect, comparison and probe tables as CSV (with header) or JSON lines."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported format {fmt}")


# The released columns of a curated candidate, in order.
CANDIDATE_SCHEMA = (
    "record_id string, sensor_id string, site string, event_time_utc timestamp_ntz, ingest_time_utc timestamp_ntz, "
    "temperature_c decimal(8,2), is_late boolean, source_object string, source_row bigint, source_sha256 string"
)


def read_candidate(spark: SparkSession, path: str | None) -> DataFrame:
    """A curated candidate from Parquet, or an empty table of the released columns."""
    if path is None:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    return spark.read.schema(CANDIDATE_SCHEMA).parquet(path)
