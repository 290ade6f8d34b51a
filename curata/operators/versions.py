"""Deterministic version ranking of business ids.

Versions of an id are ordered by ingest time descending, then ``source_object`` ascending
(binary text) and ``source_row`` ascending (numeric). Physical keys are unique, so the
order is total and the result never depends on input order or partitioning. Identical
copies of one physical record are told apart by ``copy_id`` (see
:func:`curata.sources.envelopes.with_copy_id`); being identical, which copy wins does not
change any output.

The winner of each id is found with an aggregate, ``min`` over an order struct, which
Spark combines map-side: an id holding a third of all rows still collapses to one row per
task before the shuffle. Attaching the winner back to every version is an equi-join that
adaptive execution splits when one id is skewed. Most ids have one version only; their records
need no join and stay where they are (:func:`by_repetition`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.session import materialize


def order_struct() -> F.Column:
    """The version order as one comparable struct; the smallest struct wins."""
    # Seconds since a zone-less epoch; both sides are zone-less, so no time zone applies.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    newest_first = -F.timestamp_diff("SECOND", epoch, F.col("ingest_ts"))
    return F.struct(
        newest_first.alias("neg_ingest"),
        F.col("source_object").alias("source_object"),
        F.col("source_row").alias("source_row"),
        F.col("source_sha256").alias("source_sha256"),
        F.col("copy_id").alias("copy_id"),
    )


def winners_by_key(eligible: DataFrame, key: str = "record_id_n") -> DataFrame:
    """One row per id: the winner's physical position and digest, and the version count."""
    agg = eligible.groupBy(key).agg(
        F.min(order_struct()).alias("w"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return agg.select(
        key,
        F.col("n_versions"),
        F.col("w.source_object").alias("winner_source_object"),
        F.col("w.source_row").alias("winner_source_row"),
        F.col("w.source_sha256").alias("winner_source_sha256"),
        F.col("w.copy_id").alias("winner_copy_id"),
    )


def attach_winners(flagged: DataFrame, eligible_flag: str = "key_eligible", key: str = "record_id_n", carry: list[str] | None = None) -> DataFrame:
    """Every record with its id's winner pointer and version count.

    With ``carry``, only these columns of the records go through the join and come back; what can
    be derived from them need not be shuffled.

    Records that are not key-eligible join on a unique placeholder key instead of their id,
    so they never match and blank ids do not pile up in one task. The winners are stored before
    the join: adaptive execution splits a skewed id only when no aggregate feeds the join.
    """
    winners = materialize(winners_by_key(flagged.filter(F.col(eligible_flag)), key), "winners").withColumnRenamed(key, "_join_key")
    join_key = F.when(
        F.col(eligible_flag), F.col(key)
    ).otherwise(F.concat(F.lit("\u0000"), F.col("source_object"), F.lit("\u0000"), F.col("source_row").cast("string")))
    keyed = flagged.withColumn("_join_key", join_key).select(*(carry or flagged.columns), "_join_key")
    joined = keyed.join(winners, "_join_key", "left").drop("_join_key")
    # Records that are not eligible meet no winner, so the comparison with it is NULL.
    is_winner = (
        (F.col("source_object") == F.col("winner_source_object"))
        & (F.col("source_row") == F.col("winner_source_row"))
        & (F.col("copy_id") == F.col("winner_copy_id"))
    )
    return joined.withColumn("is_winner", F.coalesce(is_winner, F.lit(False))).drop("winner_copy_id")


# Words of 64 bits that mark a set of ids. They bound what is broadcast.
ID_WORDS = 2**19


def _id_marks(hashed: F.Column) -> tuple[F.Column, F.Column]:
    """The word of an id's hash, and the three bits of it that mark the id."""
    bits = [F.shiftrightunsigned(hashed, start).bitwiseAND(F.lit(63)).cast("int") for start in (46, 52, 58)]
    first, second, third = (F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) for bit in bits)
    return hashed.bitwiseAND(F.lit(ID_WORDS - 1)), first.bitwiseOR(second).bitwiseOR(third)


def possibly_among(records: DataFrame, hashes: DataFrame, key: str = "record_id_n") -> DataFrame:
    """Records with ``among``: false only where no hash in ``hashes`` (``hash``, by xxhash64) is that of their id.

    Each hash sets three bits of one of ``ID_WORDS`` words, which every task gets, so the records are not
    shuffled. Other ids may find their bits set too, a few in a hundred with seven ids a word; who needs an
    exact answer joins the few records that remain.
    """
    word, bits = _id_marks(F.col("hash"))
    words = hashes.select(word.alias("_word"), bits.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    own_word, own_bits = _id_marks(F.col("_own"))
    marked = records.withColumn("_own", F.xxhash64(key)).join(F.broadcast(materialize(words, "id-bits")), own_word == F.col("_word"), "left")
    among = F.coalesce(F.col("_bits").bitwiseAND(own_bits) == own_bits, F.lit(False))
    return marked.withColumn("among", among).drop("_own", "_word", "_bits")


def by_repetition(flagged: DataFrame, eligible_flag: str = "key_eligible", key: str = "record_id_n") -> tuple[DataFrame, DataFrame]:
    """Records that are surely no version of a repeated id, and all others.

    Only hashes of the eligible records' ids are shuffled, to count them. Versions of one id are always
    among the others; with them may be a few single records.
    """
    counts = flagged.filter(eligible_flag).groupBy(F.xxhash64(key).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    marked = possibly_among(flagged, counts.filter("n > 1"), key)
    repeated = F.col("among") & F.col(eligible_flag)
    return marked.filter(~repeated).drop("among"), marked.filter(repeated).drop("among")


def as_only_versions(records: DataFrame, eligible_flag: str = "key_eligible") -> DataFrame:
    """Records with the columns of :func:`attach_winners`, each eligible one being its id's only version."""
    own = {"n_versions": F.lit(1).cast("bigint")} | {f"winner_{name}": F.col(name) for name in ("source_object", "source_row", "source_sha256")}
    return records.withColumns({name: F.when(F.col(eligible_flag), value) for name, value in own.items()}).withColumn("is_winner", F.col(eligible_flag))


ORDER = ("ingest_ts", "source_object", "source_row", "copy_id")


def _order_cols():
    return [F.col("ingest_ts").desc(), F.col("source_object").asc(), F.col("source_row").asc(), F.col("copy_id").asc()]


def rank_versions(eligible: DataFrame, key: str = "record_id_n") -> DataFrame:
    """All classified versions with ``version_rank`` 1, 2, ... and the winner's position on each.

    The only version of an id is its first. Versions of every other id are ranked by a distributed
    sort (:func:`distributed_rank`), so no task sorts a hot id whole.
    """
    repeated = eligible.filter("n_versions > 1")
    winners = materialize(winners_by_key(repeated, key).drop("winner_copy_id"), "winners")
    ranked = distributed_rank(repeated.select(key, *ORDER).join(winners, key), key)
    alone = eligible.filter("n_versions = 1").withColumn("version_rank", F.lit(1).cast("bigint"))
    return ranked.unionByName(alone.select(*ranked.columns)).select(
        key,
        "source_object",
        "source_row",
        "ingest_ts",
        "version_rank",
        F.col("n_versions").cast("bigint").alias("n_versions"),
        "winner_source_object",
        "winner_source_row",
        "winner_source_sha256",
    )


def distributed_rank(df: DataFrame, key: str) -> DataFrame:
    """Rank rows within ``key`` by the version order without gathering a key in one task.

    Rows are range-partitioned and sorted by (key, order); each row's position within its
    partition comes from ``monotonically_increasing_id``, fixed by materialising once. A
    table with one row per (partition, key) gives each key's offset in earlier partitions,
    and rank = offset + position - first position in the partition + 1.
    """
    order = _order_cols()
    placed = df.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    placed = materialize(placed.withColumn("_pos", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright(F.col("_pos"), 33))
    blocks = placed.groupBy("_part", key).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = placed.join(blocks.select("_part", key, "_first", "_before"), ["_part", key])
    return ranked.withColumn(
        "version_rank", (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    ).drop("_pos", "_part", "_first", "_before")


def standing_periods(eligible: DataFrame, key: str = "record_id_n") -> DataFrame:
    """Every version that ever stood for its id, with ``valid_from`` and ``valid_to`` (NULL: it still stands).

    A version stands from its ingest time until the next later one of its id; of versions with the same
    ingest time only the first in the version order does. Neighbours meet in an equi-join on id and
    rank, so an id with very many versions is spread over tasks.
    """
    standing = eligible.groupBy(key, "ingest_ts").agg(F.min(order_struct()).alias("w")).select(key, "ingest_ts", "w.source_object", "w.source_row", "w.copy_id")
    ranked = materialize(distributed_rank(standing, key), "standing-versions")
    later = ranked.select(key, (F.col("version_rank") + 1).alias("version_rank"), F.col("ingest_ts").alias("valid_to"))
    return ranked.join(later, [key, "version_rank"], "left").select(
        key, "source_object", "source_row", "copy_id", F.col("ingest_ts").alias("valid_from"), "valid_to"
    )
