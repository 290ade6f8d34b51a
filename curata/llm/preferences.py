"""Preference pairs as training text: a shared prompt and two completions with loss masks.

A pair is two conversations that begin alike, one chosen and one rejected. Their longest common
prefix of turns is rendered once as the prompt; what follows in each is a completion. The result
has one row per rendered turn, so a conversation of any length is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.heavy_keys import join_per_key
from curata.session import materialize

TEMPLATE = "<|{role}|>\n{text}<|end|>\n"


def preference_segments(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render the pairs of ``turns``: ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role``, ``text``.

    Returns ``pair_id``, ``part`` (``prompt``, ``chosen`` or ``rejected``), ``turn``, ``role``, ``segment``
    (rendered text) and ``trained``: true for the assistant's turns of a completion, the only ones
    that the loss should count. A part's text is its segments in order of turn, role and segment.

    Turn numbers order a conversation, null ones last; rows of one side with one number are compared
    as a set, and repeated rows count once. A null role is ``user``, a
    null text is empty. Pairs that lack a side or whose sides are equal state no preference and are
    left out, as are rows with a null ``pair_id`` or another ``side``.
    """
    rows = (
        turns.filter(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected"))
        .select(
            "pair_id",
            "side",
            F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
            F.coalesce("role", F.lit("user")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .distinct()
    )
    rows = materialize(rows, "preference-turns")
    value = F.xxhash64("role", "text").cast("decimal(38,0)")
    chosen = F.col("side") == "chosen"
    compared = rows.groupBy("pair_id", "turn").agg(
        F.sum(F.when(chosen, value)).alias("chosen"),
        F.sum(F.when(~chosen, value)).alias("rejected"),
        F.count(F.when(chosen, 1)).alias("n_chosen"),
        F.count(F.when(~chosen, 1)).alias("n_rejected"),
    )
    same = F.col("chosen").eqNullSafe(F.col("rejected")) & (F.col("n_chosen") == F.col("n_rejected"))
    pairs = compared.groupBy("pair_id").agg(
        F.min(F.when(~same, F.col("turn"))).alias("parting"),
        F.sum(F.col("n_chosen") + F.col("n_rejected")).alias("rows"),
        F.sum("n_chosen").alias("of_chosen"),
        F.sum("n_rejected").alias("of_rejected"),
    )
    stated = pairs.filter(F.col("parting").isNotNull() & (F.col("of_chosen") > 0) & (F.col("of_rejected") > 0))
    parted = join_per_key(rows, materialize(stated.select("pair_id", "parting", "rows"), "preference-pairs"), "pair_id", "rows", "turn")
    shared = F.col("turn") < F.col("parting")
    part = F.when(shared, "prompt").otherwise(F.col("side"))
    before, between, after = (F.lit(piece) for piece in template.replace("{role}", "\0").replace("{text}", "\0").split("\0"))
    return parted.filter(F.col("parting").isNotNull() & (~shared | (F.col("side") == "chosen"))).select(
        "pair_id",
        part.alias("part"),
        F.when(F.col("turn") < (1 << 63) - 1, F.col("turn")).alias("turn"),
        "role",
        F.concat(before, "role", between, "text", after).alias("segment"),
        (~shared & (F.col("role") == "assistant")).alias("trained"),
    )
