"""The trie of conversations against one built in memory.  Turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

from cobble.llm import prefix_trie as trie


def plain(conversations):
    """Nodes of {id: [(role, text), ...]}, as sorted tuples."""
    members, children, nodes = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    smallest = lambda ids: min((i for i in ids if i is not None), default=None)
    for path in sorted(members, key=len, reverse=True):
        below = [nodes[c] for c in children[path]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        ends = sorted(c for c in members[path] if c is not None and len(conversations[c]) == len(path))
        nodes[path] = (smallest(members[path]), len(path), smallest(members[path[:-1]]) if path else None, len(members[path]), len(below),
                       sum(n[5] for n in below) or 1, (len(members[path]) - 1) * words + sum(n[6] for n in below),
                       hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(nodes.values(), key=str)


def nodes_of(spark, conversations, extra=()):
    rows = [(c, i if i else None, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string").repartition(3)
    members = spark.createDataFrame([(c,) for c in [*conversations, *extra]], "conv_id long")
    return sorted(map(tuple, trie.prefix_trie(turns, members).collect()), key=str)


def test_equals_a_trie_in_memory(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 8)
    rng = random.Random(7)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "b c", " d\n e\t", "ü\xa0x"]))
    conversations = {}
    for conv_id in rng.sample(range(-50, 500), 200):
        start = rng.choice([[], *conversations.values()])
        conversations[conv_id] = start[:rng.randint(0, 9)] + [turn() for _ in range(rng.choice([0, 0, 1, 2, 30]))]
    conversations[900] = [turn() for _ in range(400)]
    conversations[None] = [("user", "without an id")]
    assert nodes_of(spark, conversations) == plain(conversations)


def test_nothing_shared_and_no_turns(spark):
    alone = {3: [("user", "one"), ("assistant", "two")], 5: [("user", "three")]}
    assert nodes_of(spark, alone) == plain(alone)
    assert nodes_of(spark, {7: [], 8: []}) == plain({7: [], 8: []})
    assert nodes_of(spark, {}) == []


def test_nulls_are_empty_and_repeated_rows_are_turns(spark):
    rows = [(1, 2, None, "b"), (1, None, "user", None), (1, 2, None, "b")]
    found = trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain({1: [("user", ""), ("", "b"), ("", "b")]})
