"""The merge step shared by incremental and streaming curation.

Curation is local to a business id: stage 1 rules look at one record, and the winner of an
id depends only on that id's versions. So a batch of new envelopes changes only the ids it
contains. The merge re-classifies those ids -- their earlier versions from the standing
state plus the new records -- and keeps every other classified row as it was. The result
equals a full recomputation over all input seen so far, whatever the batch order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.contract import TELEMETRY, Contract
from curata.operators import curation
from curata.operators.typed import typed_records
from curata.session import materialize
from curata.sources.envelopes import ENVELOPE_COLUMNS

STATE_COLUMNS = (*ENVELOPE_COLUMNS, "copy_id")


@dataclass(frozen=True)
class MergeResult:
    """The new classified state, and the classified rows it dropped and added."""

    state: DataFrame
    removed: DataFrame
    added: DataFrame


def _as_envelopes(classified: DataFrame) -> DataFrame:
    return classified.select(*STATE_COLUMNS)


def merge_batch(
    state: DataFrame | None,
    new_envelopes: DataFrame,
    sensors: DataFrame,
    contract: Contract = TELEMETRY,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> MergeResult:
    """Merge new envelopes (stored, with ``copy_id``) into a classified state (or start one).

    Returns the new state plus the removed and added classified rows, from which callers
    derive retractions and updates of the curated table and revise running counts. ``store``
    writes the added rows once and returns them as stored.
    """
    if state is None:
        added = store(curation.classify(new_envelopes, sensors, contract, stored=True))
        empty = added.limit(0)
        return MergeResult(state=added, removed=empty, added=added)
    # Ids the batch touches: normalised ids of its key-eligible records.
    incoming = curation.prekey_flags(typed_records(new_envelopes), contract)
    touched = (
        incoming.filter(F.col("key_eligible"))
        .select(F.col("record_id_n").alias("_key"))
        .distinct()
        .withColumn("_touched", F.lit(True))
    )
    # Rows that are not key-eligible join on a unique placeholder, so NULL and blank ids
    # never gather in one task.
    key = F.when(F.col("key_eligible"), F.col("record_id_n")).otherwise(
        F.concat(F.lit("\u0000"), F.col("source_object"), F.lit("\u0000"), F.col("source_row").cast("string"))
    )
    marked = (
        state.withColumn("_key", key)
        .join(touched, "_key", "left")
        .drop("_key")
        .withColumn("_touched", F.coalesce(F.col("_touched"), F.lit(False)))
    )
    # Stored, as the batch's rows, change list and revised counts all read it.
    removed = materialize(marked.filter(F.col("_touched")).drop("_touched"), "replaced-records")
    kept = marked.filter(~F.col("_touched")).drop("_touched")
    redo = _as_envelopes(removed).unionByName(new_envelopes.select(*STATE_COLUMNS))
    # Computed once: the new state, the change list and the revised counts all read it.
    added = store(curation.classify(redo, sensors, contract, check_registry=False, stored=True))
    return MergeResult(state=kept.unionByName(added.select(*kept.columns)), removed=removed, added=added)
