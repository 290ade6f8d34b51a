"""Exact join of texts by the Jaccard similarity of their word n-grams.

Texts with equal sets of n-grams form a class, and only one text of each class goes on. Two similar
sets differ in few n-grams, so when the n-grams are dealt to somewhat more parts than may differ,
by hash, one part at least is the same in both: texts that share a part meet. Of those that
meet, a pair is a candidate when it shares prefix n-grams under each of several global orders: in
any order, two similar sets have one of their first few n-grams in common. Candidates are then
verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.components import components
from curata.llm.heavy_keys import join_per_key
from curata.llm.word_hashes import mix, shingle_sets
from curata.llm.worker_memory import giving_back
from curata.session import materialize

ORDERS = (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0)
"""Each number gives a global order of all n-grams: that of their hashes mixed with it."""
GROUP_SHINGLES = 2_000_000
"""N-grams compared in one task at most; a larger meeting is split in blocks, and every two blocks meet."""


@dataclass(frozen=True)
class Similarity:
    """Sets are similar when ``100 * common >= percent * union``; n-grams have ``words`` words."""

    words: int = 5
    percent: int = 80

    def most_differing(self, size: int) -> int:
        """N-grams in one set only, at most, for two similar sets of which the smaller has up to ``size``."""
        return (size + size * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)

    def parts(self, bound: int) -> tuple[int, int]:
        """Into how many parts sets of a size band are dealt, and how many of those are spare.

        There are more spare parts than a set of the band is likely to leave empty.
        """
        needed = self.most_differing(bound) + 1
        spare = 2 + int(2 * needed * exp(-bound / 1.5 / needed))
        return needed + spare, spare

    def possible(self, size: int) -> bool:
        """Whether a set of so many n-grams can be similar to a larger one. Smaller ones can to equal sets only."""
        return size > 0 and 100 * size >= self.percent * (size + 1)

    def prefix(self, size: int) -> int:
        """So many first n-grams of a set, in any order, have one in common with every similar set."""
        return size - -(-size * self.percent // 100) + 1


def _bands(size: int, similarity: Similarity) -> Iterator[int]:
    """Upper bounds of the size bands in which a set meets others: its own, and all lower ones that
    have sets of a similar size."""
    least = -(-size * similarity.percent // 100)
    bound = 8
    while bound < least:
        bound += bound // 2
    yield bound
    while bound < size:
        bound += bound // 2
        yield bound


def part_keys(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Keys of the parts of a set of sorted hashes; two similar sets have one in common.

    There are more parts than n-grams that may differ. Empty parts are equal in many sets, so a set
    with no more of them than there are spare parts leaves them out.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
    keys = []
    for bound in _bands(len(shingles), similarity):
        n, spare = similarity.parts(bound)
        edges = np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n)
        cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        parts = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(np.arange(n, dtype=np.uint64) + np.uint64(bound << 32)))
        full = cuts[1:] > cuts[:-1]
        keys.append(parts if n - full.sum() > spare else parts[full])
    return np.concatenate(keys)


def _signatures(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys = [], [], []
        for shingles in shingle_sets(batch.column(1), similarity.words):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            keys.append(part_keys(shingles, similarity).view(np.int64) if similarity.possible(len(shingles)) else np.empty(0, np.int64))
        ends = np.concatenate([[0], np.cumsum([len(k) for k in keys], dtype=np.int64)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*keys, np.empty(0, np.int64)])))
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "keys"])


class _Postings:
    """For sets of hashes, how many each has in common with one of them."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        owners = np.repeat(np.arange(self.n), [len(s) for s in sets])
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        self.owners, hashes = owners[order], hashes[order]
        self.ranges = [(np.searchsorted(hashes, s, "left"), np.searchsorted(hashes, s, "right")) for s in sets]

    def common(self, i: int) -> np.ndarray:
        low, high = self.ranges[i]
        sizes = high - low
        at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.owners[at], minlength=self.n)


def links_within(sets: list[np.ndarray], similarity: Similarity) -> Iterator[tuple[int, int]]:
    """Links that join similar sets, directly or by way of others; as many as needed, not all pairs."""
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    prefixes = []
    for order in ORDERS:
        ranked = [np.sort(mix(s ^ np.uint64(order))) for s in sets]
        prefixes.append(_Postings([r[: similarity.prefix(len(r))] for r in ranked]))
    whole = _Postings(sets)
    for i in range(len(sets) - 1):
        candidates = group != group[i]
        candidates[:i] = False
        for prefix in prefixes:
            if not candidates.any():
                break
            candidates &= prefix.common(i) > 0
        if candidates.any():
            common = whole.common(i)
            for j in np.flatnonzero(candidates & (100 * common >= similarity.percent * (sizes + sizes[i] - common))).tolist():
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    yield i, j


def _verified(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Links of each meeting; its rows (``meeting``, ``doc_id``, ``text``) come one after another."""
    held: list[tuple[int, np.ndarray]] = []
    current = None

    def links() -> pa.RecordBatch:
        found = [(held[i][0], held[j][0]) for i, j in links_within([s for _, s in held], similarity)] if len(held) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in range(2)], ["a", "b"])

    for batch in batches:
        sets = shingle_sets(batch.column(2), similarity.words)
        for meeting, doc_id, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), sets):
            if meeting != current:
                yield links()
                held, current = [], meeting
            held.append((doc_id, shingles))
    yield links()


def _meetings(classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``meeting`` for the classes that share a part with another.

    All that share a part meet at the one with the smallest id, so there are as many rows as members,
    not as pairs. A meeting with very many n-grams is split in blocks; every two blocks meet.
    """
    keyed = classes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    hosts = keyed.groupBy("key").agg(F.min("doc_id").alias("host"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = keyed.join(materialize(hosts.select("key", "host"), "meeting-hosts"), "key").select("host", "doc_id", "n_shingles").distinct()
    members = materialize(members, "meeting-members")
    large = members.groupBy("host").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks")).filter("blocks > 1")
    blocked = members.join(materialize(large, "large-meetings"), "host", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = blocked.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return own.select("doc_id", F.xxhash64("host", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"))


def similar_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Groups of texts linked by similarity: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``.

    ``docs`` has ``doc_id`` and ``text``. Words are runs of characters other than white space (ASCII),
    with A-Z in lower case; a text with fewer words than an n-gram has its whole word sequence as one.
    ``component_id`` is the smallest ``doc_id`` reachable by links. A null or blank text has no n-grams
    and is linked with nothing. Rows with a null ``doc_id`` are left out.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, digest binary, keys array<long>"
    signed = materialize(docs.mapInArrow(lambda batches: giving_back(_signatures(batches, similarity)), schema), "text-signatures")
    sized = signed.filter("n_shingles > 0").groupBy("digest")
    classes = materialize(sized.agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "text-classes")
    firsts = signed.select("doc_id", "n_shingles", "keys").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    meetings = _meetings(materialize(firsts, "first-texts"))
    placed = docs.join(meetings.groupBy("doc_id").agg(F.collect_set("meeting").alias("meetings")), "doc_id")
    rows = placed.select(F.explode("meetings").alias("meeting"), "doc_id", "text").repartition("meeting").sortWithinPartitions("meeting", "doc_id")
    links = rows.mapInArrow(lambda batches: giving_back(_verified(batches, similarity)), "a long, b long")
    reached = components(links)
    linked = classes.join(reached, F.col("first_id") == F.col("node"), "left")
    labelled = materialize(linked.select("digest", "copies", F.coalesce("component", "first_id").alias("component_id")), "text-components")
    every = join_per_key(signed.select("doc_id", "n_shingles", "digest"), labelled, "digest", "copies", "doc_id")
    return every.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
