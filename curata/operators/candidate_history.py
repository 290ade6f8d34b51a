"""How release candidates change: against their manifest, against each other and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.functions.columns import coalesce_false
from curata.operators.audit import row_numbers
from curata.operators.candidates import RELEASED_COLUMNS, candidate_batches


def candidate_integrity(candidates: DataFrame, manifest: DataFrame) -> DataFrame:
    """Whether each candidate still has the rows and content digest that its manifest states.

    ``reason`` is INTEGRITY when they differ or when the manifest has no curated artifact of the
    candidate. Manifest rows of one candidate and artifact are copies.
    """
    numbered = candidates.select("candidate_id", row_numbers(candidates.select(*RELEASED_COLUMNS)).alias("number"))
    found = numbered.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("number").cast("decimal(38,0)").alias("digest")
    )
    expected = (
        manifest.filter(F.col("artifact") == "curated")
        .select("candidate_id", F.col("records").alias("expected_rows"), F.col("digest").alias("expected_digest"))
        .dropDuplicates(["candidate_id"])
    )
    same = (F.col("rows") == F.col("expected_rows")) & (F.col("digest") == F.col("expected_digest"))
    return found.join(expected, "candidate_id", "left").select(
        "candidate_id", "rows", "digest", "expected_rows", "expected_digest", F.when(~coalesce_false(same), "INTEGRITY").alias("reason")
    )


def diff_candidates(candidates: DataFrame) -> DataFrame:
    """Rows that each candidate holds more or less often than the one before it in its batch.

    Every distinct row counts for its own candidate and against the next one, so one aggregate
    finds the differences of all candidates; rows are never joined with rows.
    """
    in_batch = Window.partitionBy("batch_id").orderBy("candidate_id")
    steps = candidate_batches(candidates).select(
        "batch_id", "candidate_id", F.lag("candidate_id").over(in_batch).alias("_previous"), F.lead("candidate_id").over(in_batch).alias("_next")
    )
    counted = candidates.groupBy("batch_id", "candidate_id", *RELEASED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))

    def counts_for(candidate: str, previous: str, n: Column) -> Column:
        return F.struct(F.col(candidate).alias("candidate_id"), F.col(previous).alias("previous_candidate_id"), n.alias("n"))

    sides = F.array(counts_for("candidate_id", "_previous", F.col("_n")), counts_for("_next", "candidate_id", -F.col("_n")))
    compared = (
        counted.join(steps, ["batch_id", "candidate_id"])
        .select("batch_id", *RELEASED_COLUMNS, F.explode(sides).alias("side"))
        .select("batch_id", "side.*", *RELEASED_COLUMNS)
        .filter("candidate_id IS NOT NULL AND previous_candidate_id IS NOT NULL")
    )
    more = compared.groupBy("batch_id", "candidate_id", "previous_candidate_id", *RELEASED_COLUMNS).agg(F.sum("n").alias("more"))
    return more.filter("more != 0").select(
        "batch_id",
        "candidate_id",
        "previous_candidate_id",
        F.when(F.col("more") > 0, "ADDED").otherwise("REMOVED").alias("change"),
        *RELEASED_COLUMNS,
        F.abs("more").alias("copies"),
    )


def release_history(decisions: DataFrame) -> DataFrame:
    """Each gate decision with the reasons that came and went since the candidate's previous one.

    ``failing_since`` is when the unbroken run of rejections began that the decision belongs to.
    Rows with one ``decision_id`` are copies and count once. One shuffle by candidate serves the
    removal of copies and the ordering in time.
    """
    none = F.array().cast("array<string>")
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("reasons", none))))
    once = decisions.repartition("candidate_id").dropDuplicates(["candidate_id", "decision_id"])
    in_time = Window.partitionBy("candidate_id").orderBy("evaluated_at", "decision_id")
    rejected = F.col("decision") == "REJECT"
    previous = once.withColumn("reasons", reasons).select(
        "*", F.coalesce(F.lag("reasons").over(in_time), none).alias("_before"), F.lag("decision").over(in_time).alias("_decision_before")
    )
    begins = F.when(rejected & ~coalesce_false(F.col("_decision_before") == "REJECT"), F.col("evaluated_at"))
    return previous.withColumn("_begins", begins).select(
        "candidate_id",
        "decision_id",
        "evaluated_at",
        "decision",
        "reasons",
        F.array_except("reasons", "_before").alias("new_reasons"),
        F.array_except("_before", "reasons").alias("cleared_reasons"),
        F.when(rejected, F.last("_begins", ignorenulls=True).over(in_time)).alias("failing_since"),
    )
