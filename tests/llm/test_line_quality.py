"""Line states against an enumeration of all of them, and accuracy on made-up
texts that took no part in training."""

from __future__ import annotations

import itertools
import random

import numpy as np

from threadline.llm import line_quality as lq


def test_marginals_equal_enumeration():
    rng, stay = np.random.default_rng(3), 1.3
    doc = np.repeat([0, 1, 2], [1, 6, 4])
    good = rng.normal(0, 2, len(doc))
    p, alike = lq.marginals(good, doc, stay)
    for d in range(3):
        at = np.flatnonzero(doc == d)
        total, on, same = 0.0, np.zeros(len(at)), np.zeros(len(at))
        for states in itertools.product((0, 1), repeat=len(at)):
            s = np.array(states)
            weight = np.exp(good[at] @ s + stay * (s[1:] == s[:-1]).sum())
            total, on = total + weight, on + weight * s
            same[1:] += weight * (s[1:] == s[:-1])
        np.testing.assert_allclose(p[at], on / total, rtol=1e-9)
        np.testing.assert_allclose(alike[at[1:] - 1], same[1:] / total, rtol=1e-9)


def made_up(seed: int, good: bool) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeghiou", k=rng.randint(2, 8)))
    line = lambda: " ".join(word() for _ in range(rng.randint(4, 12))) + "."
    junk = lambda: " ".join(word() + rng.choice(["$$$", " |", "###"]) for _ in range(rng.randint(4, 12)))
    return "\n".join(line() if good or i == 2 else junk() for i in range(rng.randint(1, 9)))


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, made_up(i, i % 3 > 0), i % 3 > 0) for i in range(400)]
    kind = "doc_id long, text string, good int, lines string"
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t, _ in rows], kind)
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows if i < 250] + [(3, None), (999, 1)],
                                   "doc_id long, quality int")
    model = lq.fit(docs, labels)
    odd = [(1000, None), (1001, ""), (1002, " \n\t\n"), (1003, "\n".join(made_up(5, True) for _ in range(20_000))),
           (None, made_up(5, True)), (1, rows[1][1])]
    got = lq.score(docs.union(spark.createDataFrame([(*r, 7, "x") for r in odd], kind)), model).collect()
    scores = dict(map(tuple, got))
    assert len(got) == len(rows) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == g for i, _, g in rows if i >= 250) >= 145
    assert scores[1000] == scores[1001] == scores[1002] == model.blank
    assert scores[1003] > 0.9


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    none = lq.fit(docs, labels.limit(0))
    assert [r.score for r in lq.score(docs, none).collect()] == [0.5]
    assert lq.score(docs.limit(0), lq.fit(docs.limit(0), labels)).count() == 0
