"""Jobs over the tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import digest_index, line_dedup, packing, quality_rules, repeated_text, secret_scan, sentence_pieces, similar_texts, token_files, url_reputation
from curata.session import read_table, scratch_path

WORD_TOKENIZER, PIECE_MODEL = "word_bpe_49k.json", "piece_bpe_32k.model"


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place, size and checksum in newly written token files, as read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write(read_table(spark, tables, "documents"), path, vocabulary(WORD_TOKENIZER), end_id=2)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Size and digests of every document's SentencePiece ids and of the text decoded from them."""
    model = vocabulary(PIECE_MODEL)
    encoded = sentence_pieces.with_pieces(read_table(spark, tables, "documents").select("doc_id", "text"), model)
    decoded = sentence_pieces.with_decoded(encoded.drop("text"), model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    packed = packing.pack(read_table(spark, tables, "documents"), vocabulary(WORD_TOKENIZER), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    judged = quality_rules.with_verdict(read_table(spark, tables, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"counts.{name}") for name in names), "base_failed", "kept")


def deduplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Which row of each group of identical texts stays, by way of a new digest index."""
    docs = read_table(spark, tables, "documents")
    judged = digest_index.deduplicate(docs, digest_index.new_index(spark))
    return judged.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document before and after shared lines are dropped, with a digest of what stays."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda span: span["kind"] != "entropy")
    return found.select(
        "doc_id",
        *(F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


BLOCKED_URLS, ALLOWED_URLS = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to keep by their URL.

    The last number in a page's path is the id of the document taken from it, so the labels of
    documents are the outcomes of their pages: bad when of low quality or toxic.
    """
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    host, path = url_reputation.url_parts(F.col("url"))
    number = F.expr("try_cast(regexp_extract(path, '([0-9]+)[^0-9]*$', 1) AS bigint)")
    numbered = pages.select(host.alias("host"), path.alias("path")).select("host", number.alias("doc_id"))
    labels = read_table(spark, tables, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    judged = url_reputation.judge_urls(pages, numbered.join(labels, "doc_id"), BLOCKED_URLS, ALLOWED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def link_similar_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by 90 % or more of their three-word sequences."""
    similarity = similar_texts.Similarity(words=3, percent=90)
    return similar_texts.similar_groups(read_table(spark, tables, "documents"), similarity)


def drop_repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses when text of 100 bytes or more that occurs earlier is removed, with a digest of the rest."""
    cleaned = repeated_text.drop_repeats(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
