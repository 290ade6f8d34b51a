"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is reduced to one row per
digest, anti-joined with the index bucket by bucket (the index is never shuffled), and what is
new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.heavy_keys import join_per_key
from curata.session import materialize

BUCKETS = 64


class DigestIndex:
    """An index of texts already accepted: ``digest``, ``keep_id``, ``group_size``, ``batch``.

    ``table`` names a table of the session's catalog and is created when it is missing; without a
    permanent catalog, ``path`` lets a later session open the same files again.
    """

    def __init__(self, spark: SparkSession, table: str, path: str | None = None, buckets: int = BUCKETS):
        self.spark, self.table = spark, table
        if not spark.catalog.tableExists(table):
            place = f"LOCATION '{path}'" if path else ""
            spark.sql(
                f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT, group_size BIGINT, batch STRING) "
                f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS {place}"
            )
        described = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
        self.buckets = int(described["Num Buckets"])

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame, batch: str | None = None) -> None:
        """Append the digests that the index lacks; ``digests`` has ``doc_id`` and ``digest``.

        Of a new text's copies, the largest ``doc_id`` stays. A text already in the index keeps
        its first owner, so adding a batch again changes nothing.
        """
        texts = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        new = texts.join(self.rows().select("digest"), "digest", "left_anti")
        placed = new.withColumn("batch", F.lit(batch or uuid.uuid4().hex)).repartition(self.buckets, "digest")
        placed.write.bucketBy(self.buckets, "digest").sortBy("digest").mode("append").format("parquet").saveAsTable(self.table)


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each text; a null text counts as empty."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.unhex(F.sha2(whole, 256)).alias("digest"))


def deduplicate(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the documents to the index and say of each which row stays.

    Returns one row per input row: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` (rows with
    this text in the batch that brought it) and ``kept``. Texts are equal when identical; repeated
    ids with one text are all kept. ``kept`` is null where ``doc_id`` is. An empty table gives an
    empty result. Texts that hold many rows of these documents are spread over tasks, whichever
    batch brought them first.
    """
    digests = text_digests(docs, doc_id, text)
    index.add(digests)
    present = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("_rows"))
    owners = materialize(index.rows().select("digest", "keep_id", "group_size").join(present, "digest"), "text-owners")
    judged = join_per_key(digests, owners, "digest", "_rows", "doc_id").drop("_rows")
    return judged.withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def new_index(spark: SparkSession, buckets: int = BUCKETS) -> DigestIndex:
    """An empty index under a name of its own in the warehouse."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", buckets=buckets)
