"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables) and works on all documents that the one before it kept. All
but the last return the columns of ``documents``. ``run`` writes each stage's result and reads it
back, so a lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import line_dedup, packing, quality_rules, secret_scan, similar_texts
from curata.llm.queries import WORD_TOKENIZER, vocabulary
from curata.session import materialize, read_table

END_ID = 1


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that operators read, with all others in one, so that none of their own names clashes."""
    read = [name for name in ("doc_id", "text", "lang") if name in docs.columns]
    others = F.struct(F.lit(True), *(F.col(f"`{name}`") for name in docs.columns if name not in read))
    return docs.select(*read, others.alias("_others"))


def _together(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with ``n_chars`` counted anew."""
    own = {name: F.col("_others").getField(name) for name in docs.columns} | {name: F.col(name) for name in ("doc_id", "text", "lang")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*(own[name].alias(name) for name in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _together(quality_rules.with_verdict(_apart(docs)).filter("kept"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take lines that many documents share out of all but one; documents without a line left go."""
    return _together(line_dedup.drop_shared_lines(_apart(docs)).filter("n_dropped = 0 OR text != ''"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the last document of each group of near duplicates (five-word sequences, 80 %).

    A shared line stays in the last document that holds it, so that one must outlast its earlier copies.
    Documents without an id are compared with none and stay.
    """
    last = similar_texts.similar_groups(docs).groupBy("component_id").agg(F.max("doc_id").alias("doc_id"))
    return docs.join(last.select("doc_id"), "doc_id", "left_semi").select(*docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return _together(secret_scan.redact(_apart(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, vocabulary(WORD_TOKENIZER), END_ID)


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_shared_lines),
    ("similar", keep_one_of_similar),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name)
    return docs
