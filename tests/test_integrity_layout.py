"""Integrity audits, layouts and activity profiles against their SQL."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadline.plans import activity as V
from threadline.plans import layout as Y
from threadline.schemas import COMMENT_SCHEMA

from comparison import assert_same_rows, duck


def distribution(values, target):
    """Frequent values and bounds of a column, by counting and sorting."""
    known = sorted((v for v in values if v is not None), key=lambda v: v.encode() if isinstance(v, str) else v)
    n, counts = len(known), Counter(known)
    common = sorted((-c, str(v)) for v, c in counts.items() if c > 1 and c * target > n)
    bounds = [str(known[max(-(-i * n // target), 1) - 1]) for i in range(target + 1)] if n else []
    return len(values) - n, [(v, -c) for c, v in common], bounds


def test_value_distribution(spark, root):
    rows = duck(root).execute(f"SELECT {', '.join(COMMENT_SCHEMA.fieldNames())} FROM forum_comment").fetchall()
    want = {c: distribution([r[k] for r in rows], 500) for k, c in enumerate(COMMENT_SCHEMA.fieldNames())}
    got = {r.column_name: (r.nulls, [tuple(e) for e in r.common], r.bounds)
           for r in Y.comment_value_distribution(spark, root).collect()}
    assert got == want


def test_value_distribution_without_values(spark):
    df = spark.createDataFrame([(None, 3), (None, -20), (None, 3)], "a string, b long")
    got = {r.column_name: (r.nulls, [tuple(e) for e in r.common], r.bounds) for r in Y.value_distribution(df, 4).collect()}
    assert got == {"a": (3, [], []), "b": (0, [("3", 2)], ["-20", "-20", "3", "3", "3"])}


def test_partition_folder_reads_back_by_part(spark, root, scratch_dir):
    out = f"{scratch_dir}/parts"
    df = Y.partition_by_subreddit(spark, root, out_path=out)
    con = duck(root)
    listed = [r[0] for r in con.execute(
        "SELECT subreddit FROM forum_comment WHERE subreddit IS NOT NULL GROUP BY 1 "
        "ORDER BY count(*) DESC, subreddit LIMIT 10").fetchall()]
    assert df.count() == con.execute("SELECT count(*) FROM forum_comment").fetchone()[0]
    parts = {r.part for r in df.select("part").distinct().collect()}
    assert parts <= set(listed) | {Y.CATCH_ALL}
    for name in listed[:3]:
        got = df.where(F.col("part") == name).count()
        assert got == con.execute(
            "SELECT count(*) FROM forum_comment WHERE subreddit = ?", [name]).fetchone()[0]


def test_partition_of_an_empty_name(spark, scratch_dir):
    rows = [(str(i), "", "", "", name, "u", 1, 0) for i, name in enumerate(["", "", "a", "a", "b", None])]
    spark.createDataFrame(rows, COMMENT_SCHEMA).write.parquet(os.path.join(scratch_dir, "forum_comment.parquet"))
    got = Y.partition_by_subreddit(spark, scratch_dir, out_path=os.path.join(scratch_dir, "out"), listed=2)
    assert [r.part for r in got.orderBy("id").collect()] == ["", "", "a", "a", Y.CATCH_ALL, Y.CATCH_ALL]


def test_clustered_files_are_sorted_and_disjoint(spark, root, scratch_dir):
    out = f"{scratch_dir}/clustered"
    df = Y.cluster_comment_table(spark, root, out_path=out)
    con = duck(root)
    assert df.count() == con.execute("SELECT count(*) FROM forum_comment").fetchone()[0]
    files = con.execute(
        f"SELECT filename, list(struct_pack(s := subreddit, a := author, i := id)) "
        f"FROM read_parquet('{out}/*.parquet', filename = true) GROUP BY filename").fetchall()
    spans = []
    for _, rows in files:
        keys = [(r["s"] is not None, r["s"] or "", r["a"] is not None, r["a"] or "", r["i"])
                for r in rows]
        assert keys == sorted(keys)
        spans.append((keys[0], keys[-1]))
    spans.sort()
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi < lo


def test_create_truncate_drop(spark, root, scratch_dir):
    report = {r.table_name: r.rows for r in
              Y.create_forum_tables(spark, root, location=f"{scratch_dir}/db",
                                    database="forum_t").collect()}
    con = duck(root)
    assert report["forum_t.comment"] == con.execute(
        "SELECT count(*) FROM forum_comment").fetchone()[0]
    stats = {r.table_name: r.statistics for r in Y.analyze_forum_tables(spark, "forum_t").collect()}
    assert str(report["forum_t.comment"]) + " rows" in stats["forum_t.comment"]
    Y.manage_forum_tables(spark, f"{scratch_dir}/db", "truncate", "forum_t")
    assert spark.table("forum_t.comment").count() == 0
    Y.manage_forum_tables(spark, f"{scratch_dir}/db", "drop", "forum_t")
    assert not spark.catalog.tableExists("forum_t.comment")


@pytest.mark.parametrize("query,sql", [
    (V.author_retention_by_month, V.AUTHOR_RETENTION_BY_MONTH_SQL),
], ids=["retention"])
def test_added_activity_queries(spark, root, query, sql):
    assert_same_rows(query(spark, root), sql, root)


def test_depth_histogram(spark, root):
    from threadline.plans import threads as T
    assert_same_rows(V.thread_depth_histogram(spark, root), T.THREAD_DEPTH_HISTOGRAM_SQL, root)


def test_late_record_rate(spark, root):
    from threadline.plans import dumps as P
    assert_same_rows(P.late_record_rate_by_file(spark, root), P.LATE_RECORD_RATE_BY_FILE_SQL, root)
