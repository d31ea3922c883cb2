"""Influence against a dense solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from threadline.operators.influence import EXCLUDED, author_influence
from threadline.plans.activity import author_influence as stored_influence

from comparison import duck


def solved(rows, exclude=EXCLUDED, damping=0.85):
    """``rows``: id, parent_id, author."""
    writer = {i: a for i, _, a in rows}
    names = sorted({a for a in writer.values() if a is not None and a not in exclude})
    at, n = {a: k for k, a in enumerate(names)}, len(names)
    w = np.zeros((n, n))
    for _, parent, b in rows:
        parent = parent[:-1] if parent and parent.endswith('"') else parent
        a = writer.get(parent) if parent not in (None, "", "null") else None
        if a in at and b in at and a != b:
            w[at[a], at[b]] += 1
    given = w.sum(axis=0)
    flow = np.where(given > 0, w / np.maximum(given, 1), 1 / n)
    r = np.linalg.solve(np.eye(n) - damping * flow, np.full(n, (1 - damping) / n))
    return {a: (int(w[k].sum()), r[k]) for a, k in at.items()}


def check(got, want):
    assert {r.author: r.replies for r in got} == {a: n for a, (n, _) in want.items()}
    for r in got:
        assert r.influence == pytest.approx(want[r.author][1], rel=1e-3)
    assert sum(r.influence for r in got) == pytest.approx(1, abs=1e-9)


def test_stored_comments(spark, root):
    rows = duck(root).execute("SELECT id, parent_id, author FROM forum_comment").fetchall()
    check(stored_influence(spark, root).collect(), solved(rows))


@pytest.mark.parametrize("replies", [
    {"b": "a", "c": "b", "a": "c", "d": "a"},  # a ring that everybody writes into
    {"a": "b", "b": "a"}, {"a": "a", "b": "b"},
])
def test_rings_and_silence(spark, replies):
    rows = [(w, None, w) for w in "abcd"] + [(f"{s}2", t, s) for s, t in replies.items()] + [("z", "a", None), ("y", "a", "[deleted]")]
    df = spark.createDataFrame(rows, "id string, parent_id string, author string")
    check(author_influence(df, damping=0.4).collect(), solved(rows, damping=0.4))


def test_no_authors(spark):
    df = spark.createDataFrame([("a", None, None)], "id string, parent_id string, author string")
    assert author_influence(df).collect() == []
