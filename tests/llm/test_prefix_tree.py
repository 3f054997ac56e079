"""The prefix tree against one made of dictionaries. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from panelstar.llm.prefix_tree import prefix_nodes, turn_ids

SCHEMA = "conv_id bigint, turn int, role string, text string, note string"


def plain_nodes(rows):
    chats = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            chats[conv].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in chats.items():
        path = tuple(x[1:] for x in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv, len(path) == depth))
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        size = len(path[-1][1].encode()) if path else 0
        leaves = sum(totals[x][0] for x in children[path]) or 1
        totals[path] = leaves, size * (len(members[path]) - 1) + sum(totals[x][1] for x in children[path])
    found = []
    for path, both in members.items():
        ends = ",".join(str(c) for c, end in sorted(both) if end)
        parent = min(members[path[:-1]])[0] if path else None
        counts = (len(both), len(children[path]), *totals[path])
        found.append((min(both)[0], len(path), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def nodes(spark, rows, **options):
    found = prefix_nodes(turn_ids(spark.createDataFrame(rows, SCHEMA)), **options)
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("shard_turns", [500_000, 20])
def test_nodes_equal_those_of_a_plain_tree(spark, shard_turns):
    rng = random.Random(4)
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 20])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else None, rng.choice(["é", "yes", None]), "x"))
    # A third of all conversations are copies of one, and some continue it.
    for conv in range(200, 270):
        texts = ["hello", "hi", "thanks"] + ["more"] * (conv % 10 == 0)
        rows += [(conv, None if i == 0 else i, "user", x, "x") for i, x in enumerate(texts)]
    rows.append((None, 0, "user", "of no conversation", "x"))
    assert nodes(spark, rows, shard_turns=shard_turns) == plain_nodes(rows)


def test_small_tables(spark):
    assert nodes(spark, []) == []
    one = [(5, 0, "user", "a", "x")]
    assert nodes(spark, one) == plain_nodes(one)
    chats = turn_ids(spark.createDataFrame(one, SCHEMA)).selectExpr("conv_id", "slice(turns, 1, 0) AS turns")
    assert [r[:7] for r in map(tuple, prefix_nodes(chats).collect())] == [(5, 0, None, 1, 0, 1, 0)]
