"""Estimates against exact counts, and search against a brute-force scan."""

import math

import regex
from threadline.plans import search as Q
from threadline.plans import sketches as K

from comparison import duck


def test_distinct_estimates_within_bounds(spark, root):
    con = duck(root)
    exact = con.execute("SELECT count(DISTINCT author) FROM forum_comment").fetchone()[0]
    est = K.approx_distinct_authors(spark, root).collect()[0].n_est
    assert abs(est - exact) <= 0.02 * exact
    per = dict(con.execute("SELECT coalesce(subreddit, '<null>'), count(DISTINCT author) "
                           "FROM forum_comment GROUP BY 1").fetchall())
    for r in K.approx_distinct_authors_by_subreddit(spark, root).collect():
        want = per[r.subreddit if r.subreddit is not None else "<null>"]
        assert abs(r.n_est - want) <= 0.05 * want


def test_top_authors_bounds(spark, root):
    con = duck(root)
    n = con.execute("SELECT count(*) FROM forum_comment").fetchone()[0]
    exact = dict(con.execute("SELECT author, count(*) FROM forum_comment GROUP BY 1").fetchall())
    got = {r.author: r.n_est for r in K.approx_top_authors(spark, root).collect()}
    assert len(got) <= 100
    for author, cnt in exact.items():
        if cnt > n / 100:
            assert author in got
    for author, est in got.items():
        assert abs(est - exact[author]) <= 0.001 * n


def test_quantile_ranks_within_one_percent(spark, root):
    con = duck(root)
    scores = {}
    for sub, score in con.execute(
            "SELECT subreddit, score FROM forum_comment WHERE score IS NOT NULL").fetchall():
        scores.setdefault(sub, []).append(score)
    for r in K.approx_score_quantiles_by_subreddit(spark, root).collect():
        vals = sorted(scores[r.subreddit])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            lo = vals.index(v) + 1
            hi = len(vals) - vals[::-1].index(v)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_index_lookup_reads_one_folder(spark, root):
    plan = Q.search_stored_index(spark, root)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "folder" in line)
    assert "PartitionFilters: [isnotnull(folder" in scan and "(folder#" in scan and "EqualTo(lexeme,licens)" in scan


def test_monthly_estimates_within_bounds(spark, root):
    con = duck(root)
    exact = dict(con.execute(
        "SELECT CASE WHEN created_utc IS NULL OR created_utc = 0 THEN '<null>' "
        "ELSE strftime(make_timestamp(created_utc * 1000000), '%Y-%m') END, "
        "count(DISTINCT author) FROM forum_comment GROUP BY 1").fetchall())
    for r in K.approx_monthly_active_authors(spark, root).collect():
        want = exact[r.month if r.month is not None else "<null>"]
        assert abs(r.n_est - want) <= 0.02 * want


def test_all_null_authors_estimate_zero(spark):
    from threadline.plans.sketches import LG_K_PER_GROUP, distinct_estimate
    df = spark.createDataFrame([("s", None), ("s", None)], "subreddit string, author string")
    assert df.groupBy("subreddit").agg(distinct_estimate("author", LG_K_PER_GROUP).alias("e")) \
        .collect()[0].e == 0.0
