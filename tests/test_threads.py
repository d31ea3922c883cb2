"""Reply trees against recursive SQL, plus cycles and long chains."""

import pytest

from threadline.operators.threads import reading_order, thread_depths
from threadline.plans import threads as T

from comparison import assert_same_rows, duck

CASES = [
    (T.comment_thread_depth, T.COMMENT_THREAD_DEPTH_SQL),
    (T.thread_summary, T.THREAD_SUMMARY_SQL),
    (T.largest_reply_trees, T.LARGEST_REPLY_TREES_SQL),
    (T.most_replied_comments, T.MOST_REPLIED_COMMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), sql, root)


def test_cycles_chains_and_damaged_parents(spark):
    rows = [
        ("a", None), ("b", "a"), ("c", 'b"'), ("d", "c"),    # chain with a damaged id
        ("x", "y"), ("y", "x"), ("z", "x"),                   # two-cycle and a tail into it
        ("s", "s"),                                           # self-parent
        ("n", "null"), ("e", ""), ("m", "missing"),           # no stored parent
    ]
    chain = [(f"k{i}", f"k{i - 1}" if i else None) for i in range(40)]
    df = spark.createDataFrame(rows + chain, "id string, parent_id string")
    got = {r.id: (r.root_id, r.depth) for r in thread_depths(df).collect()}
    assert got["d"] == ("a", 3) and got["a"] == ("a", 0)
    for cyc in "xyzs":
        assert got[cyc] == (None, None)
    for top in "nem":
        assert got[top] == (top, 0)
    assert got["k39"] == ("k0", 39)


def laid_out(rows):
    """Reading order by a walk through each discussion."""
    post = {i: sub for i, sub, _, _ in rows}
    ref = lambda p: None if p is None else p[:-1] if p.endswith('"') else p
    parent = {i: ref(p) for i, _, p, _ in rows}
    parent = {i: p if p in post and post[i] is not None and post[p] == post[i] and p != "null" else None
              for i, p in parent.items()}
    below = {}
    for i, sub, _, score in sorted(rows, key=lambda r: (r[3] is not None, -(r[3] or 0), r[0])):
        below.setdefault((sub, parent[i]), []).append(i)
    want = {i: (post[i], None, None) for i in post}
    for sub in set(post.values()):
        place, stack = 0, [(i, 0) for i in reversed(below.get((sub, None), []))]
        while stack:
            i, depth = stack.pop()
            place += 1
            want[i] = (sub, place, depth)
            stack += [(r, depth + 1) for r in reversed(below.get((sub, i), []))]
    return want


def test_reading_order(spark, root):
    rows = duck(root).execute("SELECT id, submission_id, parent_id, score FROM forum_comment").fetchall()
    got = {r.id: (r.submission_id, r.position, r.depth) for r in T.thread_reading_order(spark, root).collect()}
    assert got == laid_out(rows)


def test_reading_order_of_cycles_chains_and_ties(spark):
    rows = [("a", "p", None, 1), ("b", "p", "a", None), ("c", "p", 'a"', 5), ("d", "p", "a", 5), ("e", "q", "a", 2),
            ("f", None, "a", 3), ("g", None, "f", 4), ("x", "p", "y", 1), ("y", "p", "x", 1), ("z", "p", "x", 9),
            ("s", "p", "s", 9), ("n", "p", "null", None)]
    rows += [(f"k{i:03}", "chain", f"k{i - 1:03}" if i else "", i % 3) for i in range(70)]
    df = spark.createDataFrame(rows, "id string, submission_id string, parent_id string, score long")
    got = {r.id: (r.submission_id, r.position, r.depth) for r in reading_order(df).collect()}
    assert got == laid_out(rows)
    assert got["z"] == ("p", None, None) and got["k069"] == ("chain", 70, 69)
    assert reading_order(df.limit(0)).count() == 0
