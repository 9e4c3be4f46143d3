"""The prefix tree against one built from every prefix of every conversation."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import conversation_tries as tries


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    below: dict[tuple, tuple[int, int]] = {}
    for node in sorted(members, key=len, reverse=True):
        parts = [below[c] for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        below[node] = sum(x[0] for x in parts) or 1, saved + sum(x[1] for x in parts)
    return sorted((
        min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), *below[node],
        sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
    ) for node, ids in members.items())


def made_up_conversations(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chat turns with shared beginnings, many equal conversations, long and empty ones."""
    pick = random.Random(seed)
    says = ["", "hello", "Grüße 🙂", "no", "yes please", "x" * 50]
    turns = lambda n: [(pick.choice(["user", "assistant", ""]), pick.choice(says)) for _ in range(n)]
    beginnings = [turns(pick.randint(0, 6)) for _ in range(5)]
    found = {i * 7: pick.choice(beginnings) + turns(pick.choice([0, 0, 1, 2, 5])) for i in range(count)}
    return found | {3: turns(300), 5: [], 1: beginnings[0], 100_000_000_000: beginnings[0]}


@pytest.mark.parametrize("partitions", [1, 7])
def test_equal_to_plain_tree(spark, partitions):
    conversations = made_up_conversations(partitions, 400)
    rows = [(i, t, *turn, 9) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    rows = [(i, t if t else None, role or None, text or None, x) for i, t, role, text, x in rows] + [(None, 0, "user", "lost", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = tries.prefix_tree(turns, ids).fillna(-1, ["parent_conv_id"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == plain_tree(conversations)


def test_cells_are_used_once():
    pick = np.random.default_rng(3)
    turns = pick.integers(0, 30, (500, 4))
    turns = turns[np.lexsort(turns.T[::-1])]
    parents, labels = tries.edges_of(turns.ravel(), np.arange(0, 2001, 4))
    base, check, cells = tries.pack(parents, labels)
    assert len(set(cells.tolist())) == len(parents) + 1
    assert (base[cells[parents]] + labels == cells[1:]).all() and (check[cells[1:]] == cells[parents]).all()
    assert len(base) < 2 * len(cells)


def test_empty_table(spark):
    assert tries.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
