"""The tree of conversation prefixes, built by peeling conversations from their ends.

Conversations that begin with the same turns share the nodes of those turns. Work starts at the
deepest nodes: conversations that end at a depth are merged with the nodes that survive there, the
last turn is stripped, and what is left is grouped anew one level up. Subtrees with few distinct
conversations are peeled in one task each; only nodes above them need a step of Spark per level.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.session import materialize

SUBTREE_PATHS = 1000
"""Distinct conversations in a subtree that one task peels, at most."""
TASK_TURNS = 20_000
"""Turns of the subtrees that are dealt to one group, on average."""
JOINED_IDS = 50_000
"""Ids joined to one piece of text at most, on the way to a digest of all."""
ROOT = bytes(16)
EMPTY_DIGEST = hashlib.sha256().hexdigest()
NODE = "node binary, conv_id long, depth long, parent binary, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _bytes(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _paths(turns: DataFrame) -> DataFrame:
    """Each turn with the node it leads to, that node's parent, its words and whether it is the last.

    A node's name joins the 128-bit hashes of its turns and their places, so a running aggregate gives
    the names of all prefixes without holding a conversation in memory. Texts themselves are not moved.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    hashed = turns.select("conv_id", "turn", words, *(F.xxhash64(F.lit(k), role, F.lit(k), text).alias(f"t{k}") for k in range(2)))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "t0", "t1")
    placed = hashed.select("*", F.row_number().over(ordered).cast("long").alias("depth"), F.lead("t0").over(ordered).isNull().alias("is_last"))
    placed = placed.select("*", *(F.xxhash64(F.lit(k), "depth", f"t{k}").alias(f"h{k}") for k in range(2)))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", *(F.bit_xor(f"h{k}").over(so_far).alias(f"p{k}") for k in range(2)))
    parent = _bytes(F.col("p0").bitwiseXOR(F.col("h0")), F.col("p1").bitwiseXOR(F.col("h1")))
    return summed.select("conv_id", "depth", _bytes(F.col("p0"), F.col("p1")).alias("node"), parent.alias("parent"), "words", "is_last")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids of one node as text; rows come sorted by node and id."""
    node, ids = None, []

    def row() -> pa.RecordBatch:
        columns = [[node], [ids[0]], [len(ids)], [",".join(map(str, ids))]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))], ["node", "conv_id", "n", "ids"])

    for batch in batches:
        for at, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if ids and (at != node or len(ids) == JOINED_IDS):
                yield row()
                ids = []
            node = at
            ids.append(conv_id)
    if ids:
        yield row()


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its pieces of text, which come in order; only one piece is held at a time."""
    found: list[tuple] = []
    node = digest = None
    first = total = 0
    for batch in batches:
        for at, conv_id, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if at == node:
                digest.update(b",")
            else:
                if digest:
                    found.append((node, first, total, digest.hexdigest()))
                node, digest, first, total = at, hashlib.sha256(), conv_id, 0
            digest.update(ids.encode())
            total += n
        if found:
            yield _batch(found)
            found = []
    if digest:
        yield _batch([(node, first, total, digest.hexdigest())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["node", "conv_id", "n_ended", "ends_sha256"])


def ends(members: DataFrame) -> DataFrame:
    """For each ``node`` where conversations end: the smallest id, their number and a digest of all ids.

    ``members`` has ``node`` and ``conv_id``. Ids are sorted across tasks and joined to pieces of text in
    parallel, so a node that many conversations share costs one task only the digest of its pieces.
    """
    placed = members.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = placed.mapInArrow(_joined, "node binary, conv_id long, n long, ids string")
    together = pieces.repartition("node").sortWithinPartitions("node", "conv_id")
    return together.mapInArrow(_digested, "node binary, conv_id long, n_ended long, ends_sha256 string")


def _peel(rows: pa.Table) -> pa.Table:
    """Peel whole subtrees from the deepest level up; rows repeat a node for each path through it."""
    levels: dict[int, dict[bytes, tuple]] = defaultdict(dict)
    ended: dict[bytes, tuple] = {}
    columns = (rows.column(name).to_pylist() for name in ("node", "parent", "depth", "words", "conv_id", "n_ended", "ends_sha256"))
    for node, parent, depth, words, conv_id, n_ended, digest in zip(*columns):
        levels[depth][node] = parent, words
        if n_ended:
            ended[node] = conv_id, n_ended, digest
    survivors: dict[bytes, list[int]] = {}  # least id, conversations, children, leaves, saved tokens
    found = []
    for depth in sorted(levels, reverse=True):
        above: dict[bytes, list[int]] = {}
        for node, (parent, words) in levels[depth].items():
            least, n_convs, children, leaves, saved = survivors.get(node, (None, 0, 0, 0, 0))
            conv_id, n_ended, digest = ended.get(node, (least, 0, EMPTY_DIGEST))
            least, n_convs, leaves = conv_id if least is None else min(least, conv_id), n_convs + n_ended, leaves or 1
            saved += (n_convs - 1) * words
            found.append((node, least, depth, parent, None, n_convs, children, leaves, saved, digest))
            up = above.setdefault(parent, [least, 0, 0, 0, 0])
            up[:] = min(up[0], least), up[1] + n_convs, up[2] + 1, up[3] + leaves, up[4] + saved
        survivors = above
    least_of = {row[0]: row[1] for row in found}
    columns = list(zip(*found))
    columns[4] = [least_of.get(parent) for parent in columns[3]]
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5, pa.string())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=[part.split()[0] for part in NODE.split(", ")])


def _peel_above(light: DataFrame, heavy: DataFrame) -> DataFrame:
    """The nodes of ``heavy``, one level after another from the deepest; ``light`` holds the peeled subtrees."""
    sums = [F.min("conv_id").alias("least"), *(F.sum(name).alias(name) for name in ("n_convs", "n_leaves", "saved_tokens")), F.count(F.lit(1)).alias("n_children")]
    tops = light.filter(F.col("parent_conv_id").isNull())
    survivors = materialize(tops.groupBy("depth", "parent").agg(*sums), "trie-tops")
    deepest = heavy.agg(F.max("depth")).first()[0] or 0
    done = None
    for depth in range(deepest, -1, -1):
        below = survivors.filter(F.col("depth") == depth + 1).drop("depth")
        if done is not None:
            below = below.unionByName(level.groupBy("parent").agg(*sums)).groupBy("parent").agg(
                F.min("least").alias("least"), *(F.sum(name).alias(name) for name in ("n_convs", "n_leaves", "saved_tokens", "n_children"))
            )
        joined = heavy.filter(F.col("depth") == depth).join(below.withColumnRenamed("parent", "child_of"), F.col("node") == F.col("child_of"), "left")
        n_convs = F.coalesce("n_convs", F.lit(0)) + F.coalesce("n_ended", F.lit(0))
        level = materialize(
            joined.select(
                "node",
                F.least("ended_id", "least").alias("conv_id"),
                "depth",
                "parent",
                n_convs.alias("n_convs"),
                F.coalesce("n_children", F.lit(0)).alias("n_children"),
                F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                (F.coalesce("saved_tokens", F.lit(0)) + (n_convs - 1) * F.col("words")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"),
            ),
            "trie-level",
        )
        done = level if done is None else done.unionByName(level)
    return done


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, subtree_paths: int = SUBTREE_PATHS) -> DataFrame:
    """One row per distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, null first, and
    equal numbers by role and text. A null role or text counts as empty. ``conversations`` may list ids, of
    which those without a turn end at the root. Rows with a null ``conv_id`` are left out; without any
    conversation there is no node.

    Returns ``node`` and ``parent`` (names), ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (words
    that members need not read again, over the subtree) and ``ends_sha256`` (digest of the ids that end here).
    Spark takes a step for each level at which a node has more than ``subtree_paths`` distinct conversations
    below it.
    """
    turns = turns.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), "turn", "role", "text")
    paths = materialize(_paths(turns), "conversation-paths")
    members = paths.filter("is_last").select("node", "conv_id")
    if conversations is not None:
        silent = conversations.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct().join(members, "conv_id", "left_anti")
        members = members.unionByName(silent.select(F.lit(ROOT).alias("node"), "conv_id"))
    ended = materialize(ends(members), "conversation-ends")
    marks = ended.select(F.col("conv_id").alias("ended_id"), "n_ended", "ends_sha256")
    distinct = paths.join(marks, F.col("conv_id") == F.col("ended_id"))
    at_end = [F.when(F.col("is_last"), F.col(name)).alias(name) for name in ("ended_id", "n_ended", "ends_sha256")]
    distinct = materialize(distinct.select("conv_id", "depth", "node", "parent", "words", *at_end), "distinct-paths")
    own = [F.max(name).alias(name) for name in ("depth", "parent", "words", "ended_id", "n_ended", "ends_sha256")]
    shared = distinct.groupBy("node").agg(F.count(F.lit(1)).alias("paths"), *own).filter(F.col("paths") > subtree_paths).drop("paths")
    shared = materialize(_root(ended).unionByName(shared), "shared-prefixes")
    top = F.first("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    below = distinct.join(shared.select("node"), "node", "left_anti").withColumn("top", top)
    groups = max(1, distinct.count() // TASK_TURNS)
    light = materialize(below.groupBy(F.pmod(F.xxhash64("top"), F.lit(groups))).applyInArrow(_peel, NODE), "peeled-subtrees")
    heavy = _peel_above(light, shared)
    parents = heavy.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    tops = light.filter(F.col("parent_conv_id").isNull()).drop("parent_conv_id").unionByName(heavy)
    placed = tops.join(parents, F.col("parent") == F.col("above"), "left").drop("above")
    return light.filter(F.col("parent_conv_id").isNotNull()).unionByName(placed)


def _root(ended: DataFrame) -> DataFrame:
    """The node without turns, if there is any conversation."""
    here = [F.max(F.when(F.col("node") == F.lit(ROOT), F.col(name))).alias(name) for name in ("conv_id", "n_ended", "ends_sha256")]
    found = ended.agg(F.count(F.lit(1)).alias("nodes"), *here).filter("nodes > 0")
    return found.select(
        F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("words"), F.col("conv_id").alias("ended_id"), "n_ended", "ends_sha256",
    )
