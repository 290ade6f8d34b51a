"""Reconciliation and audits a user runs on full output tables.

Each audit is one aggregate (or one join) over the tables, so it scales with them; none
collects keys to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.operators.curation import CURATED, DUPLICATE, QUARANTINED, RESTRICTED_COLUMNS

UNIT_SEPARATOR = "\u001f"
NULL_TEXT = "\\N"


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side as one row (an equi-join on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def reconcile_counts(raw: DataFrame, curated: DataFrame, quarantine: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Raw count against the three outputs: totals, delta and CONSERVED or MISMATCH.

    A mismatch is recorded, not raised.
    """
    tagged = (
        raw.select(F.lit("raw").alias("t"))
        .unionByName(curated.select(F.lit("curated").alias("t")))
        .unionByName(quarantine.select(F.lit("quarantined").alias("t")))
        .unionByName(duplicates.select(F.lit("duplicates").alias("t")))
    )
    agg = tagged.agg(*[F.count_if(F.col("t") == n).cast("bigint").alias(n) for n in ("raw", "curated", "quarantined", "duplicates")])
    total = F.col("curated") + F.col("quarantined") + F.col("duplicates")
    return agg.select(
        "raw",
        "curated",
        "quarantined",
        "duplicates",
        total.alias("output_total"),
        (F.col("raw") - total).alias("delta"),
        F.when(F.col("raw") == total, "CONSERVED").otherwise("MISMATCH").alias("status"),
    )


def dispositions_summary(classified: DataFrame) -> DataFrame:
    """Retained, rejected and duplicate shares of the raw records, and conservation."""
    d = F.col("disposition")
    agg = classified.agg(
        F.count(F.lit(1)).cast("bigint").alias("raw"),
        F.count_if(d == CURATED).cast("bigint").alias("curated"),
        F.count_if(d == QUARANTINED).cast("bigint").alias("quarantined"),
        F.count_if(d == DUPLICATE).cast("bigint").alias("duplicates"),
    )

    def share(c):
        return F.when(F.col("raw") > 0, F.col(c) / F.col("raw"))

    return agg.select(
        "raw",
        "curated",
        "quarantined",
        "duplicates",
        share("curated").alias("retained_fraction"),
        share("quarantined").alias("rejected_fraction"),
        share("duplicates").alias("duplicate_fraction"),
        ((F.col("curated") + F.col("quarantined") + F.col("duplicates")) == F.col("raw")).alias("conserved"),
    )


def audit_partition(raw: DataFrame, curated: DataFrame, quarantine: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Overlaps, lost keys and invented keys between the input and the three outputs.

    One shuffle: tagged physical keys grouped by key into presence flags, in place of
    pairwise intersections and differences.
    """
    key = ["source_object", "source_row"]
    tagged = (
        raw.select(*key, F.lit(1).alias("t"))
        .unionByName(curated.select(*key, F.lit(2).alias("t")))
        .unionByName(quarantine.select(*key, F.lit(4).alias("t")))
        .unionByName(duplicates.select(*key, F.lit(8).alias("t")))
    )
    present = tagged.groupBy(*key).agg(F.bit_or("t").alias("m"))

    def has(bit):
        return F.col("m").bitwiseAND(F.lit(bit)) != 0

    any_out = has(2) | has(4) | has(8)
    flags = present.agg(
        F.count_if(has(2) & has(4)).cast("bigint").alias("curated_quarantine"),
        F.count_if(has(2) & has(8)).cast("bigint").alias("curated_duplicates"),
        F.count_if(has(4) & has(8)).cast("bigint").alias("quarantine_duplicates"),
        F.count_if(has(1) & ~any_out).cast("bigint").alias("lost"),
        F.count_if(~has(1) & any_out).cast("bigint").alias("invented"),
    )
    repeated = (
        curated.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).cast("bigint").alias("curated_repeated_ids"))
    )
    return combine_single_rows(flags, repeated)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` occurring more than once, with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).filter(F.col("rows") > 1)


def audit_winners(classified: DataFrame) -> DataFrame:
    """Superseded versions that should have won, or whose winner has another id.

    Each duplicate joins its winner's record on the winner's physical key (an equi-join)
    and the version order is checked as a residual condition.
    """
    losers = classified.filter(F.col("disposition") == DUPLICATE).select(
        F.col("record_id_n"),
        F.col("source_object").alias("loser_source_object"),
        F.col("source_row").alias("loser_source_row"),
        F.col("ingest_ts").alias("l_ingest"),
        F.col("winner_source_object"),
        F.col("winner_source_row"),
    )
    winners = classified.filter(F.col("disposition").isin(CURATED, QUARANTINED) & F.col("key_eligible")).select(
        F.col("source_object").alias("winner_source_object"),
        F.col("source_row").alias("winner_source_row"),
        F.col("record_id_n").alias("w_id"),
        F.col("ingest_ts").alias("w_ingest"),
    )
    j = losers.join(winners, ["winner_source_object", "winner_source_row"], "left")
    wrong = (
        F.col("w_id").isNull()
        | (F.col("l_ingest") > F.col("w_ingest"))
        | ((F.col("l_ingest") == F.col("w_ingest")) & (F.col("loser_source_object") < F.col("winner_source_object")))
        | (
            (F.col("l_ingest") == F.col("w_ingest"))
            & (F.col("loser_source_object") == F.col("winner_source_object"))
            & (F.col("loser_source_row") < F.col("winner_source_row"))
        )
        | (F.col("w_id") != F.col("record_id_n"))
    )
    return j.filter(wrong).select(
        "record_id_n", "loser_source_object", "loser_source_row", "winner_source_object", "winner_source_row"
    )


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A column's canonical text for digests; NULL becomes ``\\N``."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.substring(c.cast("string"), 1, 19)
    elif isinstance(dtype, T.DecimalType):
        text = c.cast(T.DecimalType(38, 2)).cast("string")
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, "true").when(~c, "false")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def row_numbers(df: DataFrame) -> Column:
    """Per row: the first 15 hex digits of SHA-256 of its text, as an integer."""
    text = F.concat_ws(UNIT_SEPARATOR, *[value_text(F.col(f.name), f.dataType) for f in df.schema.fields])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("decimal(38,0)")


def content_digest(df: DataFrame, name: str) -> DataFrame:
    """An order-independent digest of a table's logical content and its row count.

    The digest is the sum of per-row numbers, so row order and partitioning do not change it
    and repeated rows add twice. It detects accidents, not tampering.
    """
    return df.select(row_numbers(df).alias("h")).agg(
        F.lit(name).alias("output"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("decimal(38,0)").alias("digest"),
    )


def audit_release_schema(outputs: dict, allowlist: tuple, released: str = "curated") -> DataFrame:
    """Per output: column allowlist match (released output only), restricted columns and '@'.

    ``outputs`` maps a name to a DataFrame. ``at_sign_values`` counts non-NULL string values
    containing '@' over every string column, in one aggregate per output.
    """
    parts = []
    for name, df in outputs.items():
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        restricted = sum(1 for c in df.columns if c in RESTRICTED_COLUMNS)
        at = sum((F.when(F.col(c).contains("@"), 1).otherwise(0) for c in strings), F.lit(0))
        match = (tuple(df.columns) == tuple(allowlist)) if name == released else None
        parts.append(
            df.agg(F.coalesce(F.sum(at), F.lit(0)).cast("bigint").alias("at_sign_values")).select(
                F.lit(name).alias("output"),
                F.lit(match).cast("boolean").alias("columns_match"),
                F.lit(restricted).cast("bigint").alias("restricted_columns"),
                "at_sign_values",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
