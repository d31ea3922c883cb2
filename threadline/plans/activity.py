"""Activity profiles per community, author and month.

Distinct-author counts are computed in two levels: first per (group,
author), partially aggregated on the map side, then per group.  A hot
community or author is therefore pre-aggregated before it shuffles and no
task ever holds a whole group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import tables
from threadline.functions.cleaning import utc_month
from threadline.operators import influence
from threadline.operators.ranking import top_k

EXCLUDED_AUTHORS = ("[deleted]", "AutoModerator")


def _comment_stats(comments: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: comments, distinct non-null authors, mean non-null score."""
    per_author = comments.groupBy(*keys, "author").agg(
        F.count("*").alias("n"), F.sum("score").alias("s"), F.count("score").alias("ns"))
    return per_author.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("comments"),
        F.count("author").cast("bigint").alias("authors"),
        F.try_divide(F.sum("s").cast("double"), F.sum("ns")).alias("mean_score"))


def subreddit_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Posts, comments, commenters, mean comment score and subscribers per
    community name found in any of the three tables."""
    c = tables.comments(spark, root).where(F.col("subreddit").isNotNull())
    s = tables.submissions(spark, root).where(F.col("subreddit").isNotNull())
    d = tables.subreddits(spark, root).where(F.col("name").isNotNull())
    posts = s.groupBy("subreddit").agg(F.count("*").alias("posts"))
    stats = _comment_stats(c, ["subreddit"]).withColumnRenamed("authors", "commenters")
    dim = d.groupBy(F.col("name").alias("subreddit")).agg(
        F.first("subscribers").alias("subscribers"))
    joined = posts.join(stats, "subreddit", "full").join(dim.withColumn("_in", F.lit(True)),
                                                         "subreddit", "full")
    return joined.select(
        "subreddit",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("commenters", F.lit(0)).cast("bigint").alias("commenters"),
        "mean_score",
        F.coalesce("_in", F.lit(False)).alias("in_dimension"),
        F.col("subscribers").cast("bigint"))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every commenter's influence by the replies they draw."""
    return influence.author_influence(tables.comments(spark, root), exclude=EXCLUDED_AUTHORS)


def author_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Comments, posts, communities, total score and first/last comment time
    per author found in comments or posts."""
    c = tables.comments(spark, root).where(F.col("author").isNotNull())
    s = tables.submissions(spark, root).where(F.col("author").isNotNull())
    known_time = F.when(F.col("created_utc") != 0, F.col("created_utc"))
    per_sub = c.groupBy("author", "subreddit").agg(
        F.count("*").alias("n"), F.sum("score").alias("s"),
        F.min(known_time).alias("lo"), F.max(known_time).alias("hi"))
    per_author = per_sub.groupBy("author").agg(
        F.sum("n").alias("comments"), F.count("subreddit").alias("comment_subreddits"),
        F.sum("s").alias("comment_score"), F.min("lo").alias("first_comment_utc"),
        F.max("hi").alias("last_comment_utc"))
    posts = s.groupBy("author").agg(F.count("*").alias("posts"))
    joined = per_author.join(posts, "author", "full")
    return joined.select(
        "author",
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("comment_subreddits", F.lit(0)).cast("bigint").alias("comment_subreddits"),
        F.coalesce("comment_score", F.lit(0)).cast("bigint").alias("comment_score"),
        F.col("first_comment_utc").cast("bigint"), F.col("last_comment_utc").cast("bigint"))


def monthly_comments_by_subreddit(spark: SparkSession, root: str) -> DataFrame:
    """Comments, distinct commenters and mean score per community and month."""
    c = tables.comments(spark, root).withColumn("month", utc_month(F.col("created_utc")))
    return _comment_stats(c, ["subreddit", "month"]).select(
        "subreddit", "month", "comments", "authors", "mean_score")


def new_authors_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Commenters whose first known comment falls in each month."""
    c = tables.comments(spark, root).where(
        F.col("author").isNotNull() & (F.col("created_utc") != 0))
    first = c.groupBy("author").agg(F.min("created_utc").alias("t"))
    return first.groupBy(utc_month(F.col("t")).alias("month")).agg(
        F.count("*").alias("new_authors"))


def subreddit_commenter_overlap(spark: SparkSession, root: str, k: int = 1000,
                                exclude: tuple[str, ...] = EXCLUDED_AUTHORS) -> DataFrame:
    """Community pairs sharing the most commenters, with Jaccard similarity.

    The distinct (community, author) incidence is joined with itself on the
    author; an author contributes at most one row per community, so a join
    group is bounded by the number of communities, and the pair counts are
    partially aggregated in the join's own stage before they shuffle.
    """
    c = tables.comments(spark, root)
    incidence = (c.where(F.col("subreddit").isNotNull() & F.col("author").isNotNull()
                         & ~F.col("author").isin(*exclude))
                 .select("subreddit", "author").distinct())
    left = incidence.select(F.col("subreddit").alias("a"), "author")
    right = incidence.select(F.col("subreddit").alias("b"), "author")
    shared = (left.join(right, "author").where(F.col("a") < F.col("b"))
              .groupBy("a", "b").agg(F.count("*").alias("shared")))
    best = top_k(shared, [F.col("shared").desc(), F.col("a").asc(), F.col("b").asc()], k)
    sizes = incidence.groupBy("subreddit").agg(F.count("*").alias("n"))
    sa = sizes.select(F.col("subreddit").alias("a"), F.col("n").alias("authors_a"))
    sb = sizes.select(F.col("subreddit").alias("b"), F.col("n").alias("authors_b"))
    out = best.join(sa, "a").join(sb, "b")
    return out.select(
        "rank", "a", "b", F.col("shared").cast("bigint"), F.col("authors_a").cast("bigint"),
        F.col("authors_b").cast("bigint"),
        (F.col("shared") / (F.col("authors_a") + F.col("authors_b") - F.col("shared")))
        .alias("jaccard"))


_MONTH_SQL = ("CASE WHEN created_utc IS NULL OR created_utc = 0 THEN NULL "
              "ELSE strftime(make_timestamp(created_utc * 1000000), '%Y-%m') END")

SUBREDDIT_ACTIVITY_SUMMARY_SQL = """
WITH names AS (
    SELECT subreddit AS name FROM forum_submission WHERE subreddit IS NOT NULL
    UNION SELECT subreddit FROM forum_comment WHERE subreddit IS NOT NULL
    UNION SELECT name FROM forum_subreddit WHERE name IS NOT NULL)
SELECT n.name AS subreddit,
    (SELECT count(*) FROM forum_submission s WHERE s.subreddit = n.name) AS posts,
    (SELECT count(*) FROM forum_comment c WHERE c.subreddit = n.name) AS comments,
    (SELECT count(DISTINCT author) FROM forum_comment c WHERE c.subreddit = n.name)
        AS commenters,
    (SELECT avg(score) FROM forum_comment c WHERE c.subreddit = n.name) AS mean_score,
    EXISTS (SELECT 1 FROM forum_subreddit d WHERE d.name = n.name) AS in_dimension,
    (SELECT max(subscribers) FROM forum_subreddit d WHERE d.name = n.name) AS subscribers
FROM names n
"""

AUTHOR_ACTIVITY_SUMMARY_SQL = """
WITH names AS (
    SELECT author FROM forum_comment WHERE author IS NOT NULL
    UNION SELECT author FROM forum_submission WHERE author IS NOT NULL),
cs AS (
    SELECT author, count(*) AS comments, count(DISTINCT subreddit) AS comment_subreddits,
           coalesce(sum(score), 0) AS comment_score,
           min(CASE WHEN created_utc <> 0 THEN created_utc END) AS first_comment_utc,
           max(CASE WHEN created_utc <> 0 THEN created_utc END) AS last_comment_utc
    FROM forum_comment GROUP BY author),
ps AS (SELECT author, count(*) AS posts FROM forum_submission GROUP BY author)
SELECT n.author, coalesce(cs.comments, 0) AS comments, coalesce(ps.posts, 0) AS posts,
       coalesce(cs.comment_subreddits, 0) AS comment_subreddits,
       coalesce(cs.comment_score, 0) AS comment_score,
       cs.first_comment_utc, cs.last_comment_utc
FROM names n LEFT JOIN cs ON cs.author = n.author LEFT JOIN ps ON ps.author = n.author
"""

MONTHLY_COMMENTS_BY_SUBREDDIT_SQL = f"""
SELECT subreddit, {_MONTH_SQL} AS month, count(*) AS comments,
       count(DISTINCT author) AS authors, avg(score) AS mean_score
FROM forum_comment GROUP BY ALL
"""

NEW_AUTHORS_BY_MONTH_SQL = f"""
SELECT month, count(*) AS new_authors FROM (
    SELECT author, strftime(make_timestamp(min(created_utc) * 1000000), '%Y-%m') AS month
    FROM forum_comment WHERE author IS NOT NULL AND created_utc <> 0 GROUP BY author)
GROUP BY month
"""

SUBREDDIT_COMMENTER_OVERLAP_SQL = """
WITH inc AS (
    SELECT DISTINCT subreddit, author FROM forum_comment
    WHERE subreddit IS NOT NULL AND author IS NOT NULL
      AND author NOT IN ('[deleted]', 'AutoModerator')),
sizes AS (SELECT subreddit, count(*) AS n FROM inc GROUP BY subreddit),
pairs AS (
    SELECT x.subreddit AS a, y.subreddit AS b, count(*) AS shared
    FROM inc x JOIN inc y ON x.author = y.author AND x.subreddit < y.subreddit
    GROUP BY 1, 2),
ranked AS (SELECT row_number() OVER (ORDER BY shared DESC, a, b) AS rank, * FROM pairs)
SELECT r.rank, r.a, r.b, r.shared, sa.n AS authors_a, sb.n AS authors_b,
       r.shared / (sa.n + sb.n - r.shared) AS jaccard
FROM ranked r JOIN sizes sa ON sa.subreddit = r.a JOIN sizes sb ON sb.subreddit = r.b
WHERE r.rank <= 1000
"""


def _month_index(epoch_col):
    """Months since 0000-01 of UTC epoch seconds (NULL for 0 or NULL)."""
    month = utc_month(epoch_col)
    return (F.substring(month, 1, 4).cast("int") * 12
            + F.substring(month, 6, 2).cast("int") - 1)


def author_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: commenters active in it, and how many of them
    comment again in the following month.

    Activity is the distinct (author, month) set; retention is an equi-join
    of that set with itself shifted by one month, so each author-month
    meets at most one partner and no pairs are formed inside a group.
    """
    c = tables.comments(spark, root).where(
        F.col("author").isNotNull() & (F.col("created_utc") != 0))
    active = c.select("author", _month_index(F.col("created_utc")).alias("m")).distinct()
    later = active.select("author", (F.col("m") - 1).alias("m"), F.lit(True).alias("_next"))
    flagged = active.join(later, ["author", "m"], "left")
    per_month = flagged.groupBy("m").agg(
        F.count("*").alias("active_authors"),
        F.count("_next").alias("retained_next_month"))
    label = F.concat(F.lpad(F.floor(F.col("m") / 12).cast("string"), 4, "0"), F.lit("-"),
                     F.lpad((F.col("m") % 12 + 1).cast("string"), 2, "0"))
    return per_month.select(
        label.alias("month"), F.col("active_authors").cast("bigint"),
        F.col("retained_next_month").cast("bigint"),
        (F.col("retained_next_month") / F.col("active_authors")).alias("retention"))


def thread_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Comments per reply depth in each community (NULL depth: on or into a
    reply cycle), showing how conversational each community is."""
    from threadline.operators.threads import thread_depths

    c = tables.comments(spark, root)
    depths = thread_depths(c)
    return c.select("id", "subreddit").join(depths, "id").groupBy("subreddit", "depth") \
        .agg(F.count("*").alias("comments"))


AUTHOR_RETENTION_BY_MONTH_SQL = """
WITH active AS (
    SELECT DISTINCT author, strftime(make_timestamp(created_utc * 1000000), '%Y-%m') AS month,
           date_trunc('month', make_timestamp(created_utc * 1000000)) AS m
    FROM forum_comment WHERE author IS NOT NULL AND created_utc <> 0)
SELECT a.month, count(*) AS active_authors, count(b.author) AS retained_next_month,
       count(b.author) / count(*) AS retention
FROM active a LEFT JOIN active b ON b.author = a.author AND b.m = a.m + INTERVAL 1 MONTH
GROUP BY a.month
"""
