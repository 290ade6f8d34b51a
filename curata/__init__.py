"""Spark-native curation, quality measurement and release gating for telemetry tables.

The library turns raw observation records (CSV-origin rows and JSON lines) into three
disjoint outputs -- a curated table, a quarantine ledger and a duplicate ledger --
according to a declared :class:`~curata.contract.Contract`, then measures quality
before and after curation, reconciles outputs with inputs, gates release candidates
and maintains catalog, lineage and retention tables. Every operator takes and returns
Spark DataFrames, so the work is planned by Catalyst and spread over the cluster.
"""

from curata.contract import Contract, TELEMETRY

__all__ = ["Contract", "TELEMETRY"]
