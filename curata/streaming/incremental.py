"""Batch-by-batch curation that resumes safely after a stop.

Objects arrive in batches (the path segment after ``landing/``). Each run takes the
objects not yet committed, their batches in ascending order, and merges them into the
standing classified state (:mod:`curata.streaming.merge`). One batch makes one commit; of a
backlog, a commit takes as many batches as were committed before it, so the standing state
is read a few times in all and not once per batch. A new winner replaces its
curated row or removes it; the replaced winner moves to the duplicate ledger; a
quarantined old winner leaves the quarantine. The ledgers therefore always equal a full
recomputation.

Storage, under a state folder on a shared file system:

* ``state/v=<n>/bucket=<b>/`` -- the classified rows of the ids that commit ``n`` touched, by
  hash bucket (Parquet). Nothing else is written, so the rows written follow the batch, not the
  standing state; a batch reads the buckets that hold its ids;
* ``touched/v=<n>/`` -- those of the ids that had rows before; these rows are out of date;
* ``commits/n=<n>/`` -- one JSON row per committed object, written **last**.

A commit exists only once its rows are written (Spark's job commit is atomic), so a stop at
any point leaves the last committed state, and a rerun skips committed objects. Readers leave
rows out of date aside; :meth:`IncrementalCuration.compact` writes the state anew without them,
which is worth doing once they are a large part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from curata.contract import TELEMETRY, Contract
from curata.operators import curation
from curata.operators.registry import assert_consistent, normalize_registry
from curata.operators.typed import typed_records
from curata.operators.versions import possibly_among
from curata.session import materialize
from curata.sources.envelopes import stage_envelopes
from curata.streaming.merge import STATE_COLUMNS, merge_batch

BATCH_PATTERN = r"landing/([^/]+)/"
DEFAULT_BUCKETS = 64
COMMIT_SCHEMA = "n int, batch_id string, source_object string, whole boolean"


def state_key() -> F.Column:
    """The key that keeps a business id's versions together: the id, or the physical key."""
    return F.when(F.col("key_eligible"), F.col("record_id_n")).otherwise(
        F.concat(F.lit("\u0000"), F.col("source_object"), F.lit("\u0000"), F.col("source_row").cast("string"))
    )


def bucket_of(buckets: int) -> F.Column:
    """The key bucket (0 .. buckets-1) of a classified or flagged row."""
    return F.pmod(F.xxhash64(state_key()), F.lit(buckets)).cast("int")


def batch_of(object_col) -> F.Column:
    """The batch id of an object key: the path segment after ``landing/``."""
    return F.regexp_extract(object_col, BATCH_PATTERN, 1)


class IncrementalCuration:
    """Curation state kept in ``state_dir``, advanced one batch of objects at a time."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        sensors: DataFrame,
        contract: Contract = TELEMETRY,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.sensors = sensors
        self.contract = contract
        self.buckets = buckets
        assert_consistent(normalize_registry(sensors))

    # ------------------------------------------------------------ storage

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def last_commit(self) -> int | None:
        """The number of the latest committed run, or None."""
        return self._commit_range()[1]

    def _commit_range(self) -> tuple[int | None, int | None]:
        """The latest commit that holds the whole state, and the latest of all."""
        commits = self._commits()
        if commits is None:
            return None, None
        return tuple(commits.agg(F.max(F.when(F.col("whole"), F.col("n"))), F.max("n")).first())

    def committed_objects(self) -> DataFrame | None:
        """Distinct source objects of all committed runs, or None."""
        commits = self._commits()
        return None if commits is None else commits.filter("source_object IS NOT NULL").select("source_object").distinct()

    def state(self, only: list | None = None, ids: DataFrame | None = None) -> DataFrame | None:
        """The committed classified state, or only the given buckets of it, or only the given ids (``record_id_n``)."""
        first, last = self._commit_range()
        if last is None:
            return None
        rows = self.spark.read.parquet(f"{self.root}/state").filter(F.col("v").between(first, last))
        if only is not None:
            rows = rows.filter(F.col("bucket").isin(only))
        later = self.spark.read.parquet(f"{self.root}/touched").filter((F.col("v") > first) & (F.col("v") <= last))
        later = later.groupBy(F.col("record_id_n").alias("_key")).agg(F.max("v").alias("_last"))
        keyed = rows.withColumn("_key", state_key())
        if ids is not None:
            keyed = possibly_among(keyed, ids.select(F.xxhash64("record_id_n").alias("hash")), "_key").filter("among").drop("among")
            keyed = keyed.join(ids.select(F.col("record_id_n").alias("_key")), "_key", "left_semi")
        outdated = (keyed["_key"] == later["_key"]) & (keyed["v"] < later["_last"])
        return keyed.join(later, outdated, "left_anti").drop("_key", "v", "bucket")

    def compact(self) -> None:
        """Write the state anew as one commit, without rows that are out of date. Earlier folders stay."""
        last = self.last_commit()
        if last is None:
            return
        self._write_state(self._state_or_fail(), last + 1)
        self.defect_counts().write.mode("overwrite").parquet(f"{self.root}/defect_counts/v={last + 1}")
        self._commit(self.spark.createDataFrame([(None,)], "source_object string"), last + 1, F.lit("compaction"), whole=True)

    def _write_state(self, rows: DataFrame, n: int, replaced: DataFrame | None = None) -> DataFrame:
        """Write the rows of commit ``n`` and the ids whose earlier rows they replace; returns the rows as stored."""
        bucketed = rows.withColumn("bucket", bucket_of(self.buckets))
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/state/v={n}")
        stored = self.spark.read.schema(rows.schema).parquet(f"{self.root}/state/v={n}")
        ids = stored.limit(0) if replaced is None else replaced
        ids.select("record_id_n").write.mode("overwrite").parquet(f"{self.root}/touched/v={n}")
        return stored.select(*rows.columns)

    def _commit(self, objects: DataFrame, n: int, tag: F.Column, whole: bool) -> None:
        line = objects.select(F.lit(n).alias("n"), tag.alias("batch_id"), "source_object", F.lit(whole).alias("whole"))
        line.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/n={n}")

    # ------------------------------------------------------------ outputs

    def curated(self) -> DataFrame:
        """The curated table of the committed state."""
        return curation.curated_rows(self._state_or_fail())

    def quarantine(self) -> DataFrame:
        """The quarantine ledger of the committed state."""
        return curation.quarantine_ledger(self._state_or_fail())

    def duplicates(self) -> DataFrame:
        """The duplicate ledger of the committed state."""
        return curation.duplicate_ledger(self._state_or_fail())

    def _state_or_fail(self) -> DataFrame:
        s = self.state()
        if s is None:
            raise RuntimeError("nothing committed yet")
        return s

    # ------------------------------------------------------------ runs

    def pending_batches(self, records: DataFrame, lines: DataFrame) -> list[str]:
        """Batch ids with uncommitted objects, ascending (a short list, one per batch)."""
        objects = records.select("source_object").unionByName(lines.select("source_object")).distinct()
        done = self.committed_objects()
        if done is not None:
            objects = objects.join(done, "source_object", "left_anti")
        rows = objects.select(batch_of(F.col("source_object")).alias("b")).distinct().orderBy("b").collect()
        return [r["b"] for r in rows]

    def run(self, records: DataFrame, lines: DataFrame, manifest: DataFrame, max_batches: int | None = None) -> int:
        """Commit pending batches in order; stop after ``max_batches``. Returns batches committed.

        Each commit takes as many batches as were committed before, at least one. So the standing state
        is read no more than the input is, however many batches wait.

        ``records`` and ``lines`` must carry ``copy_id`` (read them with
        :func:`curata.session.read_with_row_identity`).
        """
        pending = self.pending_batches(records, lines)[:max_batches]
        commits, done = self._commits(), 0
        before = 0 if commits is None else commits.select("batch_id").distinct().count()
        while done < len(pending):
            batches = pending[done : done + max(1, before + done)]
            self.commit_batches(batches, records, lines, manifest)
            done += len(batches)
        return done

    def commit_batches(self, batches: list[str], records: DataFrame, lines: DataFrame, manifest: DataFrame) -> None:
        """Merge the uncommitted objects of some batches, write the state, then one commit for all."""
        committed = self.committed_objects()

        def pending(df: DataFrame) -> DataFrame:
            df = df.filter(batch_of(F.col("source_object")).isin(batches))
            return df if committed is None else df.join(committed, "source_object", "left_anti")

        self.commit_envelopes(stage_envelopes(pending(records), pending(lines), manifest))

    def is_committed(self, tag: str) -> bool:
        """Whether a run with this tag (a batch id or stream epoch) was committed."""
        commits = self._commits()
        return commits is not None and not commits.filter(F.col("batch_id") == tag).isEmpty()

    def commit_envelopes(self, new: DataFrame, tag: str | None = None) -> None:
        """Merge envelopes (with ``copy_id``), write state, changes and counts, then commit.

        The commit log names each object's run by ``tag``, or by the object's own batch.

        ``changes`` lists, per touched id, an ``UPSERT`` with the new curated row or a
        ``DELETE`` when the id left the curated table; ``defect_counts`` is revised by the
        defect rows of the removed and added classified rows.
        """
        from curata.operators import defects

        new = materialize(new.select(*STATE_COLUMNS), "new-envelopes")  # read several times, and parsing is costly
        if new.isEmpty():
            return
        last = self.last_commit()
        n = (last or 0) + 1
        old = returning = None
        if last is not None:
            flagged = curation.prekey_flags(typed_records(new), self.contract).filter("key_eligible")
            returning = self._returning_ids(flagged.select("record_id_n").distinct())
            buckets = [row.bucket for row in returning.select("bucket").distinct().collect()]  # at most ``buckets`` values
            old = self.state(only=buckets, ids=returning)
        merged = merge_batch(old, new, self.sensors, self.contract, lambda rows: self._write_state(rows, n, returning))
        self._write_changes(merged, n)
        delta = defects.defect_counts(defects.defect_rows(merged.added)).unionByName(
            defects.defect_counts(defects.defect_rows(merged.removed)).withColumn(
                "defect_count", -F.col("defect_count")
            )
        )
        previous = self.defect_counts()
        if previous is not None:
            delta = delta.unionByName(previous)
        counts = (
            delta.groupBy("defect_code", "population")
            .agg(F.sum("defect_count").cast("bigint").alias("defect_count"))
            .filter(F.col("defect_count") != 0)
        )
        counts.write.mode("overwrite").parquet(f"{self.root}/defect_counts/v={n}")
        name = batch_of(F.col("source_object")) if tag is None else F.lit(tag)
        self._commit(new.select("source_object").distinct(), n, name, whole=last is None)

    def _returning_ids(self, ids: DataFrame) -> DataFrame:
        """Those of the ids that the state holds already, with their ``bucket``. Only ids are shuffled for it."""
        held = self.spark.read.parquet(f"{self.root}/state").filter("key_eligible").select("record_id_n", "bucket")
        return materialize(held.join(ids, "record_id_n", "left_semi").distinct(), "returning-ids")

    def _write_changes(self, merged, n: int) -> None:
        before = curation.curated_rows(merged.removed).select("record_id")
        after = curation.curated_rows(merged.added)
        left = before.join(after.select("record_id"), "record_id", "left_anti")
        changes = after.select(F.lit("UPSERT").alias("op"), "*").unionByName(left.select(F.lit("DELETE").alias("op"), "record_id"), allowMissingColumns=True)
        changes.write.mode("overwrite").parquet(f"{self.root}/changes/v={n}")

    def defect_counts(self) -> DataFrame | None:
        """Defect counts per code after the latest commit, or None."""
        n = self.last_commit()
        if n is None:
            return None
        return self.spark.read.parquet(f"{self.root}/defect_counts/v={n}")
