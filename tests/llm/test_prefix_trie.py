"""The trie of shared beginnings against one built in plain Python from made-up conversations."""

from __future__ import annotations

import hashlib
import random

from riskcast.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, x long"  # the last two names clash


def _trie(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        found.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


def _made_up():
    draw, conversations = random.Random(2), {}
    for conv_id in draw.sample(range(-5000, 20000), 60):
        conversations[conv_id] = [(draw.choice(["user", ""]), draw.choice(["a", "bé", ""]))
                                  for _ in range(draw.randint(1, 5))]
    long = [("user", str(k)) for k in range(40)]
    conversations |= {20001: long, 20002: long, 20003: long[:16], 20004: long[:17], 20005: long[:8] + [("x", "y")] * 9}
    return conversations


def test_trie_equals_plain_python(spark, monkeypatch):
    conversations = _made_up()
    rows = [(c, None if not k else k * 3, role or None, text or None, "x", 1)
            for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x", 1)], SCHEMA).repartition(3)
    silent = spark.createDataFrame([(7_000_000,), (20001,), (None,), (7_000_000,)], "conv_id long")
    want = _trie(conversations | {7_000_000: []})
    assert sorted(map(tuple, prefix_trie.build_trie(turns, silent).collect()), key=lambda r: r[:2]) == want
    # Small spans and chunks take the way of very long conversations and very large groups.
    monkeypatch.setattr(prefix_trie, "SPAN_BITS", 1)
    monkeypatch.setattr(prefix_trie, "CHUNK_BITS", 5)
    assert sorted(map(tuple, prefix_trie.build_trie(turns, silent).collect()), key=lambda r: r[:2]) == want


def test_repeated_turns_and_no_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", "", 0)] * 3, SCHEMA)
    assert [(r.depth, r.n_convs) for r in prefix_trie.build_trie(turns).orderBy("depth").collect()] == [
        (0, 1), (1, 1), (2, 1), (3, 1)]
    assert prefix_trie.build_trie(turns.limit(0)).count() == 0
