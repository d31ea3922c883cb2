"""The prefix trie against one built node by node, over made-up conversations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from threadline.llm import prefix_trie
from threadline.llm.prefix_trie import find_close, gathered

TURNS = "conv_id long, turn int, role string, text string, node string, shard int"


def brute_force(conversations):
    members = {}
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((c, len(turns) == d))
    rows = []
    for path, found in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c, end in sorted(found) if end)
        rows.append((min(found)[0], len(path), min(members[path[:-1]])[0] if path else None, len(found),
                     len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(seed, n):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "bé", "ccc"]))
    opening = [turn() for _ in range(3)]
    rows = []
    for c in rng.sample(range(10 * n), n):
        kind = rng.random()
        turns = opening[:3] if kind < 0.4 else opening[:rng.randint(0, 3)] + [turn() for _ in range(rng.randint(1, 5))]
        rows.append((c, tuple(turns)))
    return rows + [(-1, tuple(turn() for _ in range(300)))]


@pytest.mark.parametrize("shard_turns", [60, 10**6])
def test_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    conversations = made_up(4, 150)
    rows = [(c, k, role, text, "x", 1) for c, turns in conversations for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    whole = gathered(spark.createDataFrame(rows, TURNS))
    got = sorted(map(tuple, prefix_trie.prefix_trie(whole).collect()), key=repr)
    assert got == brute_force(conversations)


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [(1, None, None, "first", "", 0), (1, 2, "a", None, "", 0), (1, 2, "a", "b", "", 0), (None, 1, "a", "b", "", 0),
            (2, 5, "", "first", "", 0), (2, 6, "a", "", "", 0)]
    whole = gathered(spark.createDataFrame(rows, TURNS))
    turns = {r.conv_id: tuple(map(tuple, r.turns)) for r in whole.collect()}
    assert turns == {1: (("", "first"), ("a", ""), ("a", "b")), 2: (("", "first"), ("a", ""))}
    bare = spark.createDataFrame([(3, []), (3, [])], whole.schema)
    got = prefix_trie.prefix_trie(whole.union(bare)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force([*turns.items(), (3, ()), (3, ())])
    assert prefix_trie.prefix_trie(whole.limit(0)).count() == 0


def test_find_close():
    rng = np.random.default_rng(5)
    for n in (1, 2, 9, 200):
        bits, depth, left = [], 0, n
        while left or depth:
            up = left and (not depth or rng.random() < 0.5)
            bits.append(1 if up else -1)
            depth += bits[-1]
            left -= bool(up)
        stack, want = [], {}
        for k, b in enumerate(bits):
            stack.append(k) if b > 0 else want.update({stack.pop(): k})
        opens = np.flatnonzero(np.array(bits) > 0)
        assert find_close(np.cumsum(bits), opens).tolist() == [want[k] for k in opens]
