"""Ranked search against a search that scores every pair in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from threadline.llm import lexical_search
from threadline.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, top=50):
    counts = {d: Counter(terms(t)) for d, t in docs if terms(t)}
    n_docs, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = Counter()
        for t in set(terms(text)):
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            for d, c in counts.items():
                if t in c:
                    m = 50 + 50 * sum(c.values()) * n_docs // n_terms
                    scores[d] += w * (10**9 * c[t] // (1000 * c[t] + 20 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:top]
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(best)]
    return sorted(out)


def found(spark, docs, items, **how):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    rows = search(docs, spark.createDataFrame(items, "item_id long, text string"), **how).collect()
    return sorted(map(tuple, rows))


@pytest.fixture(scope="module")
def corpus():
    words = ["red", "Blue", "été", "Été", "x1", "7", "gross-kaufen", "İx", "_a_", "the"]
    docs = [(i, " ".join(words[(i * k + k // 3) % 10] for k in range(i % 23)) + ("\n the" * (i % 4)))
            for i in range(400)]
    docs += [(500 + i, "blue the the, X1.") for i in range(80)]  # ties beyond the last place
    docs += [(600, None), (601, ""), (602, " .,-"), (603, "rare " * 5000 + "été")]
    items = [(1, "Blue été; the rare İX x1"), (2, None), (3, "..."), (4, "unseen"), (5, "the the the"),
             (6, "7 gross kaufen a red"), (7, "BLUE X1")]
    return docs, items


@pytest.mark.parametrize("top", [3, 50])
def test_equals_brute_force(spark, corpus, top, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 300)  # several blocks
    docs, items = corpus
    assert found(spark, docs, items, top=top) == brute_force(docs, items, top)


def test_documents_without_id_and_repeated_rows(spark, corpus):
    docs = [(1, "alpha beta"), (1, "alpha beta"), (None, "alpha"), (2, "beta gamma"), (3, "delta")]
    rows = found(spark, docs, [(1, "alpha"), (1, "gamma")])
    assert sorted(r[2] for r in rows) == [1, 2]
    assert {r[0] for r in rows} == {1}


def test_empty_tables_and_extra_columns(spark):
    docs, items = [(1, "alpha beta"), (2, "gamma"), (3, "delta")], [(1, "alpha")]
    assert found(spark, [], items) == [] and found(spark, docs, []) == []
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, term long, n string")
    asked = spark.createDataFrame([(1, "alpha", 5)], "item_id long, text string, stage int")
    assert [r.doc_id for r in search(frame, asked).collect()] == [1]
