"""Reply-tree reports over stored comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import tables
from threadline.operators.ranking import top_k
from threadline.operators.threads import reading_order, thread_depths


def comment_thread_depth(spark: SparkSession, root: str) -> DataFrame:
    """Every comment's depth in its reply tree and its top-level ancestor."""
    return thread_depths(tables.comments(spark, root))


def thread_reading_order(spark: SparkSession, root: str) -> DataFrame:
    """Every stored discussion laid out as a reader sees it."""
    return reading_order(tables.comments(spark, root))


def thread_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per post: comments, top-level comments, deepest level, distinct
    commenters.  Counts are first taken per (post, author), so a megathread
    is pre-aggregated before it shuffles."""
    c = tables.comments(spark, root)
    depths = thread_depths(c)
    rows = c.select("id", "submission_id", "author").join(depths, "id")
    per_author = rows.groupBy("submission_id", "author").agg(
        F.count("*").alias("n"), F.count_if(F.col("depth") == 0).alias("top"),
        F.max("depth").alias("d"))
    return per_author.groupBy("submission_id").agg(
        F.sum("n").cast("bigint").alias("comments"),
        F.sum("top").cast("bigint").alias("top_level"),
        F.max("d").cast("int").alias("max_depth"),
        F.count("author").cast("bigint").alias("authors"))


def largest_reply_trees(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The largest trees under one top-level comment."""
    c = tables.comments(spark, root)
    depths = thread_depths(c)
    sizes = depths.where(F.col("root_id").isNotNull()).groupBy("root_id").agg(
        F.count("*").alias("size"), F.max("depth").cast("int").alias("max_depth"))
    best = top_k(sizes, [F.col("size").desc(), F.col("root_id").asc()], k)
    roots = c.select(F.col("id").alias("root_id"), "submission_id")
    return best.join(roots, "root_id", "left").select(
        "rank", "root_id", "submission_id", F.col("size").cast("bigint"), "max_depth")


def most_replied_comments(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The comments with the most direct replies (self-replies excluded)."""
    c = tables.comments(spark, root)
    key = F.when(F.col("parent_id").endswith('"'),
                 F.col("parent_id").substr(F.lit(1), F.length("parent_id") - 1)) \
        .otherwise(F.col("parent_id"))
    replies = (c.select("id", key.alias("target"))
               .where(F.col("target").isNotNull() & (F.col("target") != F.col("id")))
               .groupBy("target").agg(F.count("*").alias("replies")))
    joined = c.select("id", "subreddit", "author").join(
        replies, F.col("id") == F.col("target"), "left").select(
        "id", "subreddit", "author",
        F.coalesce(F.col("replies"), F.lit(0)).cast("bigint").alias("replies"))
    return top_k(joined, [F.col("replies").desc(), F.col("id").asc()], k) \
        .select("rank", "id", "subreddit", "author", "replies")


# The same results as recursive SQL over a view named like the table
# (DuckDB dialect).  USING KEY keeps one row per comment, so cycles end.
_DEPTHS = """
WITH RECURSIVE links AS (
    SELECT c.id, p.id AS parent
    FROM forum_comment c
    LEFT JOIN (SELECT DISTINCT id FROM forum_comment) p
      ON p.id = CASE WHEN c.parent_id LIKE '%"' THEN left(c.parent_id, length(c.parent_id) - 1)
                     ELSE c.parent_id END
     AND p.id NOT IN ('', 'null')),
walk(id, cur, steps) AS (
    SELECT id, id, 0 FROM links
    UNION ALL
    SELECT w.id, l.parent, w.steps + 1 FROM walk w JOIN links l ON l.id = w.cur
    WHERE l.parent IS NOT NULL AND w.steps <= (SELECT count(*) FROM links)),
ends AS (
    SELECT w.id, w.cur, w.steps FROM walk w JOIN links l ON l.id = w.cur WHERE l.parent IS NULL)
SELECT l.id, e.cur AS root_id, CAST(e.steps AS INTEGER) AS depth
FROM links l LEFT JOIN ends e ON e.id = l.id
"""

COMMENT_THREAD_DEPTH_SQL = _DEPTHS

THREAD_SUMMARY_SQL = f"""
WITH d AS ({_DEPTHS})
SELECT c.submission_id, count(*) AS comments, count(*) FILTER (WHERE d.depth = 0) AS top_level,
       max(d.depth) AS max_depth, count(DISTINCT c.author) AS authors
FROM forum_comment c JOIN d ON d.id = c.id GROUP BY c.submission_id
"""

LARGEST_REPLY_TREES_SQL = f"""
WITH d AS ({_DEPTHS}),
sizes AS (SELECT root_id, count(*) AS size, max(depth) AS max_depth FROM d
          WHERE root_id IS NOT NULL GROUP BY root_id),
ranked AS (SELECT row_number() OVER (ORDER BY size DESC, root_id) AS rank, * FROM sizes)
SELECT r.rank, r.root_id, c.submission_id, r.size, r.max_depth
FROM ranked r LEFT JOIN forum_comment c ON c.id = r.root_id
WHERE r.rank <= 100
"""

MOST_REPLIED_COMMENTS_SQL = """
WITH keys AS (
    SELECT id, CASE WHEN parent_id LIKE '%"' THEN left(parent_id, length(parent_id) - 1)
                    ELSE parent_id END AS target FROM forum_comment),
counts AS (SELECT target, count(*) AS replies FROM keys
           WHERE target IS NOT NULL AND target <> id GROUP BY target),
ranked AS (
    SELECT row_number() OVER (ORDER BY coalesce(n.replies, 0) DESC, c.id) AS rank,
           c.id, c.subreddit, c.author, coalesce(n.replies, 0) AS replies
    FROM forum_comment c LEFT JOIN counts n ON n.target = c.id)
SELECT * FROM ranked WHERE rank <= 100
"""

THREAD_DEPTH_HISTOGRAM_SQL = f"""
WITH d AS ({_DEPTHS})
SELECT c.subreddit, d.depth, count(*) AS comments
FROM forum_comment c JOIN d ON d.id = c.id GROUP BY c.subreddit, d.depth
"""
