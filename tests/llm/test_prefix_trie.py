"""The tree of conversation prefixes against one built turn by turn in plain Python."""

import hashlib
import random
import re

import pytest

from curata.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute(conversations: dict) -> set:
    """Nodes of conversations given as id -> list of (role, text)."""
    members: dict = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for path, ids in members.items():
        below = [other for other in members if other[: len(path)] == path]
        leaves = [other for other in below if not any(o[:-1] == other for o in members if o)]
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        ended = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        found.add((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
            sum(len(o) == len(path) + 1 for o in below), len(leaves), saved, hashlib.sha256(ended.encode()).hexdigest(),
        ))
    return found


def nodes(frame) -> list:
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return [tuple(row) for row in frame.select(*names).collect()]


@pytest.mark.parametrize("subtree_paths", [2, 1000])
def test_nodes_equal_those_built_turn_by_turn(spark, subtree_paths):
    # These chat turns are made up for the test.
    pick = random.Random(5)
    said = [("user", "hello there"), ("assistant", "yes"), ("", ""), ("user", "a\tb c\n"), ("user", "hello there ")]
    conversations = {i: [pick.choice(said) for _ in range(pick.randint(0, 5))] for i in range(60)}
    conversations |= {100 + i: [said[0]] * 4 for i in range(30)} | {200: [said[1]] * 8, 201: [said[1]] * 7 + [said[0]]}
    rows = [(i, k, role or None, text or None, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = nodes(prefix_nodes(turns, ids, subtree_paths))
    assert len(found) == len(set(found)) and set(found) == brute(conversations)


def test_null_turns_come_first_and_empty_tables_have_no_nodes(spark):
    turns = spark.createDataFrame([(1, None, "user", "first", ""), (1, 0, "user", "second", ""), (2, 5, "user", "first", "")], SCHEMA)
    assert {(n[0], n[1], n[3]) for n in nodes(prefix_nodes(turns))} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert nodes(prefix_nodes(turns.limit(0))) == []
