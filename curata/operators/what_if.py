"""Curation under other circumstances: at past moments, without some objects, or by another contract.

All start from records that are classified already and judge again only what can come out differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.contract import TELEMETRY, Contract
from curata.operators import curation
from curata.operators.registry import normalize_registry, site_lookup
from curata.operators.versions import standing_periods
from curata.session import materialize
from curata.sources.envelopes import ENVELOPE_COLUMNS

RECORD_COLUMNS = (*ENVELOPE_COLUMNS, "copy_id")


def curated_history(classified: DataFrame, sensors: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """Every released state of each business id with its period of validity.

    The rows valid at a moment are what curation would have released from the records ingested until
    then. A version that fails a rule releases nothing but still ends the one before it. An id's only
    version stands from its ingest time on.
    """
    eligible = classified.filter("key_eligible")
    repeated = eligible.filter("n_versions > 1")
    standing = repeated.join(standing_periods(repeated), ["record_id_n", "source_object", "source_row", "copy_id"])
    alone = eligible.filter("n_versions = 1").withColumns({"valid_from": F.col("ingest_ts"), "valid_to": F.lit(None).cast("timestamp_ntz")})
    standing = standing.unionByName(alone)
    judged = curation.judge_versions(standing.withColumn("is_winner", F.lit(True)), site_lookup(normalize_registry(sensors)), contract)
    return curation.curated_rows(judged, "valid_from", "valid_to")


def without_objects(classified: DataFrame, objects: DataFrame, sensors: DataFrame, contract: Contract = TELEMETRY) -> tuple[DataFrame, DataFrame]:
    """The classified records that remain without some source objects, and the released rows that this changes.

    Only ids with a record in a withdrawn object (``source_object``) are curated again; an id whose winner
    goes falls back to its best remaining version. A change is REMOVED, ADDED or REPLACED and holds
    the new row with the position of the old one.
    """
    withdrawn = materialize(objects.select("source_object").distinct(), "withdrawn-objects")
    # An id's only version changes nothing elsewhere: it stays, or goes with its object.
    alone = F.coalesce(F.col("n_versions"), F.lit(1)) == 1
    versions = classified.filter(~alone)
    touched = materialize(versions.join(withdrawn, "source_object", "left_semi").select("record_id_n").distinct(), "touched-ids")
    again = versions.join(touched, "record_id_n", "left_semi").join(withdrawn, "source_object", "left_anti").select(*RECORD_COLUMNS)
    again = curation.classify(again, sensors, contract, check_registry=False)
    kept = classified.filter(alone).join(withdrawn, "source_object", "left_anti").unionByName(versions.join(touched, "record_id_n", "left_anti"))
    gone = classified.filter(alone).join(withdrawn, "source_object", "left_semi")
    old = curation.curated_rows(gone.unionByName(versions.join(touched, "record_id_n", "left_semi")))
    return kept.unionByName(again), released_changes(old, curation.curated_rows(again))


def released_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the curated rows ``old`` into ``new``, one row per id that differs in any column."""
    before = old.select("record_id", F.struct(*curation.CURATED_COLUMNS).alias("old"))
    after = new.select("record_id", F.struct(*curation.CURATED_COLUMNS).alias("new"))
    change = F.when(F.col("new").isNull(), "REMOVED").when(F.col("old").isNull(), "ADDED").otherwise("REPLACED")
    return before.join(after, "record_id", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "record_id", change.alias("change"),
        F.col("old.source_object").alias("previous_source_object"), F.col("old.source_row").alias("previous_source_row"),
        *(F.col(f"new.{name}").alias(name) for name in curation.CURATED_COLUMNS[1:]),
    )


def contract_changes(classified: DataFrame, sensors: DataFrame, proposed: Contract, current: Contract = TELEMETRY) -> DataFrame:
    """Records that a proposed contract would release, reject or flag as late differently.

    ``classified`` holds the result under ``current``. With the same id pattern the winners stay the same,
    so they are judged again where they are; another pattern lets other versions win, and all
    records are classified anew.
    """
    outcome = {
        "disposition": F.col("disposition"),
        "reasons": F.when(F.col("disposition") != curation.CURATED, F.col("all_reasons")),
        "is_late": F.when(F.col("disposition") == curation.CURATED, F.col("is_late")),
    }
    old = classified.withColumns({f"old_{name}": value for name, value in outcome.items()})
    if proposed.record_id_pattern == current.record_id_pattern:
        new = curation.judge_versions(old.filter("is_winner"), site_lookup(normalize_registry(sensors)), proposed)
    else:
        new = curation.classify(old.select(*RECORD_COLUMNS, *(f"old_{name}" for name in outcome)), sensors, proposed)
    new = new.withColumns({f"new_{name}": value for name, value in outcome.items()})
    same = F.lit(True)
    for name in outcome:
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    return new.filter(~same).select(
        "source_object", "source_row", F.col("record_id_n").alias("record_id"), *(f"{when}_{name}" for name in outcome for when in ("old", "new"))
    )
