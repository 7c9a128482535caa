"""Prefix trie: equal to a trie grown from all prefixes in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewatch.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_nodes(conversations):
    """Result rows for {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(c) for c in sorted(c for c in own if len(conversations[c]) == len(path)))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        leaves = sum(not children[p] for p in below)
        rows.append((min(own), len(path), parent, len(own), len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(n, seed):
    """Conversations that share many first turns, some in large groups of copies."""
    rng = random.Random(seed)
    talks = {}
    for i in range(n):
        kind = rng.random()
        if kind < 0.3:
            talks[i * 3] = [("user", "hello there"), ("assistant", "hi")]
        elif kind < 0.35:
            talks[i * 3] = [("user", "hello there")] * rng.randrange(40)
        else:
            talks[i * 3] = [(rng.choice(["user", ""]), rng.choice(["", "a", "b c", "hello there", "é\nx y"])) for _ in range(rng.randrange(5))]
    return talks


def frames(spark, talks):
    rows = [(c, t, role or None, text or None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in talks], "conv_id long")


@pytest.mark.parametrize("skeleton_bytes", [1, 1 << 20])
@pytest.mark.parametrize("n", [1, 400])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, n, skeleton_bytes):
    monkeypatch.setattr(prefix_trie, "SKELETON_BYTES", skeleton_bytes)
    talks = made_up(n, seed=n)
    nodes = prefix_trie.prefix_nodes(*frames(spark, talks))
    assert sorted((tuple(r) for r in nodes.collect()), key=str) == plain_nodes(talks)


def test_null_and_repeated_turns_other_columns_and_empty_tables(spark):
    # Made-up turns: two without a number, a repeated row, and rows without a conversation.
    rows = [(1, None, "user", "a", 0), (1, None, "user", "a", 0), (1, 0, "user", "b", 0), (2, 5, "user", "a", 0), (None, 1, "user", "z", 0)]
    turns = spark.createDataFrame(rows, f"{SCHEMA}, Depth int")
    talks = {1: [("user", "a"), ("user", "a"), ("user", "b")], 2: [("user", "a")]}
    assert sorted((tuple(r) for r in prefix_trie.prefix_nodes(turns).collect()), key=str) == plain_nodes(talks)
    assert prefix_trie.prefix_nodes(turns.limit(0)).collect() == []
