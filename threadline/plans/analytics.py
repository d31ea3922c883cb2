"""Activity counts, rankings and lookups over the stored tables.

Each query function takes a session and the folder holding the tables and
returns a DataFrame; the ``*_SQL`` constants state the same result as SQL
over views named like the tables, and the test suite checks one against
the other.  Group counts use partial (map-side) aggregation, so a community
or author holding a large share of all rows never lands in one task
unaggregated; top-k reports use Spark's per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import tables
from threadline.operators.ranking import count_groups, rank_all, top_k
from threadline.schemas import COMMENT_COLUMNS, SUBMISSION_COLUMNS

HOT_SUBREDDIT = "askanyone"
HOT_AUTHOR = "AutoModerator"
MEGATHREAD = "1zzzzz"


def _by_count(key: str):
    return [F.col("n").desc(), F.col(key).asc_nulls_last()]


def _score_order():
    return [F.col("score").desc_nulls_first(), F.col("id").asc()]


# ---------------------------------------------------------------- counts

def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each stored table (duplicates and NULL rows included)."""
    parts = [tables.read_table(spark, root, name).agg(F.count("*").alias("n"))
             .select(F.lit(name).alias("table_name"), "n")
             for name in (tables.COMMENT, tables.SUBMISSION, tables.SUBREDDIT)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_COUNT_SQL = """
SELECT 'forum_comment' AS table_name, count(*) AS n FROM forum_comment
UNION ALL SELECT 'forum_submission', count(*) FROM forum_submission
UNION ALL SELECT 'forum_subreddit', count(*) FROM forum_subreddit
"""


def subreddit_comment_count(spark: SparkSession, root: str,
                            subreddit: str = HOT_SUBREDDIT) -> DataFrame:
    """Comments of one community; one row, 0 when there are none."""
    c = tables.comments(spark, root)
    return c.where(F.col("subreddit") == subreddit).agg(F.count("*").alias("n"))


SUBREDDIT_COMMENT_COUNT_SQL = """
SELECT count(*) AS n FROM forum_comment WHERE subreddit = 'askanyone'
"""


def author_comment_count(spark: SparkSession, root: str, author: str = HOT_AUTHOR) -> DataFrame:
    """Comments of one author; one row, 0 when there are none."""
    c = tables.comments(spark, root)
    return c.where(F.col("author") == author).agg(F.count("*").alias("n"))


AUTHOR_COMMENT_COUNT_SQL = """
SELECT count(*) AS n FROM forum_comment WHERE author = 'AutoModerator'
"""


def count_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-null commenters."""
    c = tables.comments(spark, root)
    # Two-phase distinct count: the inner group-by is partially aggregated.
    return c.select("author").where(F.col("author").isNotNull()).distinct() \
        .agg(F.count("*").alias("n"))


COUNT_DISTINCT_AUTHORS_SQL = """
SELECT count(DISTINCT author) AS n FROM forum_comment
"""


def comments_per_author(spark: SparkSession, root: str) -> DataFrame:
    """One comment count per author, without the author."""
    return count_groups(tables.comments(spark, root), "author").select("n")


COMMENTS_PER_AUTHOR_SQL = """
SELECT count(*) AS n FROM forum_comment GROUP BY author
"""

# ---------------------------------------------------------------- rankings


def top_subreddits_by_submissions(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Communities with the most stored posts."""
    counts = count_groups(tables.submissions(spark, root), "subreddit")
    return top_k(counts, _by_count("subreddit"), k).select("rank", "subreddit", "n")


TOP_SUBREDDITS_BY_SUBMISSIONS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, subreddit ASC NULLS LAST) AS rank, subreddit, n
FROM (SELECT subreddit, count(*) AS n FROM forum_submission GROUP BY subreddit)
ORDER BY rank LIMIT 100
"""


def top_subreddits_by_comments(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """Communities with the most stored comments."""
    counts = count_groups(tables.comments(spark, root), "subreddit")
    return top_k(counts, _by_count("subreddit"), k).select("rank", "subreddit", "n")


TOP_SUBREDDITS_BY_COMMENTS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, subreddit ASC NULLS LAST) AS rank, subreddit, n
FROM (SELECT subreddit, count(*) AS n FROM forum_comment GROUP BY subreddit)
ORDER BY rank LIMIT 1000
"""


def subreddit_comment_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every community ranked by its number of stored comments."""
    counts = count_groups(tables.comments(spark, root), "subreddit")
    return rank_all(counts, _by_count("subreddit")).select("rank", "subreddit", "n")


SUBREDDIT_COMMENT_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, subreddit ASC NULLS LAST) AS rank, subreddit, n
FROM (SELECT subreddit, count(*) AS n FROM forum_comment GROUP BY subreddit)
"""


def top_authors(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The most active commenters; placeholders count as authors."""
    counts = count_groups(tables.comments(spark, root), "author")
    return top_k(counts, _by_count("author"), k).select("rank", "author", "n")


TOP_AUTHORS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, author ASC NULLS LAST) AS rank, author, n
FROM (SELECT author, count(*) AS n FROM forum_comment GROUP BY author)
ORDER BY rank LIMIT 100
"""


def distinct_authors(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Up to ``n`` distinct commenter names (the first in byte order)."""
    c = tables.comments(spark, root)
    return c.select("author").distinct().orderBy(F.col("author").asc_nulls_last()).limit(n)


DISTINCT_AUTHORS_SQL = """
SELECT author FROM (SELECT DISTINCT author FROM forum_comment)
ORDER BY author ASC NULLS LAST LIMIT 100
"""


def author_comments_by_subreddit(spark: SparkSession, root: str,
                                 author: str = HOT_AUTHOR) -> DataFrame:
    """Where one author comments, most frequent community first."""
    c = tables.comments(spark, root).where(F.col("author") == author)
    return rank_all(count_groups(c, "subreddit"), _by_count("subreddit")) \
        .select("rank", "subreddit", "n")


AUTHOR_COMMENTS_BY_SUBREDDIT_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, subreddit ASC NULLS LAST) AS rank, subreddit, n
FROM (SELECT subreddit, count(*) AS n FROM forum_comment
      WHERE author = 'AutoModerator' GROUP BY subreddit)
"""


def author_submissions_by_subreddit(spark: SparkSession, root: str,
                                    author: str = HOT_AUTHOR) -> DataFrame:
    """Where one author posts: post counts per community, unordered."""
    s = tables.submissions(spark, root).where(F.col("author") == author)
    return count_groups(s, "subreddit").select("subreddit", "n")


AUTHOR_SUBMISSIONS_BY_SUBREDDIT_SQL = """
SELECT subreddit, count(*) AS n FROM forum_submission
WHERE author = 'AutoModerator' GROUP BY subreddit
"""

# ---------------------------------------------------------------- lookups


def high_score_comments(spark: SparkSession, root: str, subreddit: str = HOT_SUBREDDIT,
                        above: int = 100) -> DataFrame:
    """One community's comments with a score strictly above ``above``."""
    c = tables.comments(spark, root)
    return c.where((F.col("subreddit") == subreddit) & (F.col("score") > above)) \
        .select(*COMMENT_COLUMNS)


HIGH_SCORE_COMMENTS_SQL = """
SELECT * FROM forum_comment WHERE subreddit = 'askanyone' AND score > 100
"""


def high_score_comment_texts(spark: SparkSession, root: str, subreddit: str = HOT_SUBREDDIT,
                             above: int = 100) -> DataFrame:
    """Text and score of the comments that ``high_score_comments`` finds."""
    return high_score_comments(spark, root, subreddit, above).select("text", "score")


HIGH_SCORE_COMMENT_TEXTS_SQL = """
SELECT text, score FROM forum_comment WHERE subreddit = 'askanyone' AND score > 100
"""


def score_distribution_by_subreddit(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """Comments per community and score bin; bin ``b`` starts at ``b * width``."""
    score = F.col("score")
    # Whole-number arithmetic, exact for any 64-bit score.
    low = F.expr(f"score div {width}") - F.when((score < 0) & (score % width != 0), 1).otherwise(0)
    return (tables.comments(spark, root).where(score.isNotNull())
            .groupBy("subreddit", low.cast("long").alias("bin")).agg(F.count("*").alias("n")))


SCORE_DISTRIBUTION_BY_SUBREDDIT_SQL = """
SELECT subreddit, CAST(floor(score / 10.0) AS BIGINT) AS bin, count(*) AS n
FROM forum_comment WHERE score IS NOT NULL GROUP BY 1, 2
"""


def dated_comments(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` comments with a known creation time."""
    return tables.comments(spark, root).where(F.col("created_utc") != 0).select(*COMMENT_COLUMNS).limit(n)


def preview_table(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Any ``n`` stored posts for a quick look."""
    return tables.submissions(spark, root).select(*SUBMISSION_COLUMNS).limit(n)


def preview_comments(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Any ``n`` stored comments for a quick look."""
    return tables.comments(spark, root).select(*COMMENT_COLUMNS).limit(n)


def last_comment_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The comment with the greatest id in byte order (``z`` after ``10``)."""
    return tables.comments(spark, root).orderBy(F.col("id").desc()).limit(1) \
        .select(*COMMENT_COLUMNS)


LAST_COMMENT_BY_ID_SQL = """
SELECT * FROM forum_comment ORDER BY id DESC LIMIT 1
"""


def top_comments(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-scoring comments (NULL scores first, ties by id)."""
    return top_k(tables.comments(spark, root), _score_order(), k) \
        .select(*COMMENT_COLUMNS, "rank")


TOP_COMMENTS_SQL = """
SELECT *, row_number() OVER (ORDER BY score DESC NULLS FIRST, id ASC) AS rank
FROM forum_comment ORDER BY rank LIMIT 100
"""


def top_comments_all(spark: SparkSession, root: str) -> DataFrame:
    """Every comment ranked by score."""
    return rank_all(tables.comments(spark, root), _score_order()) \
        .select(*COMMENT_COLUMNS, "rank")


TOP_COMMENTS_ALL_SQL = """
SELECT *, row_number() OVER (ORDER BY score DESC NULLS FIRST, id ASC) AS rank
FROM forum_comment
"""


def top_comments_subreddit(spark: SparkSession, root: str,
                           subreddit: str = HOT_SUBREDDIT) -> DataFrame:
    """All comments of one community ranked by score."""
    c = tables.comments(spark, root).where(F.col("subreddit") == subreddit)
    return rank_all(c, _score_order()).select(*COMMENT_COLUMNS, "rank")


TOP_COMMENTS_SUBREDDIT_SQL = """
SELECT *, row_number() OVER (ORDER BY score DESC NULLS FIRST, id ASC) AS rank
FROM forum_comment WHERE subreddit = 'askanyone'
"""


def comments_of_submission(spark: SparkSession, root: str,
                           submission_id: str = MEGATHREAD) -> DataFrame:
    """All comments on one post, replies at any depth included."""
    c = tables.comments(spark, root)
    return c.where(F.col("submission_id") == submission_id).select(*COMMENT_COLUMNS)


COMMENTS_OF_SUBMISSION_SQL = """
SELECT * FROM forum_comment WHERE submission_id = '1zzzzz'
"""


def comments_of_author_in_subreddit(spark: SparkSession, root: str,
                                    subreddit: str = HOT_SUBREDDIT,
                                    author: str = HOT_AUTHOR) -> DataFrame:
    """All comments of one author in one community."""
    c = tables.comments(spark, root)
    return c.where((F.col("subreddit") == subreddit) & (F.col("author") == author)) \
        .select(*COMMENT_COLUMNS)


COMMENTS_OF_AUTHOR_IN_SUBREDDIT_SQL = """
SELECT * FROM forum_comment WHERE subreddit = 'askanyone' AND author = 'AutoModerator'
"""


def submissions_of_author(spark: SparkSession, root: str, author: str = HOT_AUTHOR) -> DataFrame:
    """All posts of one author."""
    s = tables.submissions(spark, root)
    return s.where(F.col("author") == author).select(*SUBMISSION_COLUMNS)


SUBMISSIONS_OF_AUTHOR_SQL = """
SELECT * FROM forum_submission WHERE author = 'AutoModerator'
"""


def top_commented_submissions(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Posts with the most stored comments.

    Comments are counted per ``submission_id`` first (partially aggregated,
    so a megathread is a single row before the join), then joined to the
    posts.
    """
    c = tables.comments(spark, root)
    s = tables.submissions(spark, root)
    counts = c.where(F.col("submission_id").isNotNull()).groupBy("submission_id") \
        .agg(F.count("*").alias("n"))
    joined = s.select("id", "subreddit", "title", "num_comments").join(
        counts, s["id"] == counts["submission_id"], "left") \
        .select("id", "subreddit", "title", "num_comments",
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    return top_k(joined, [F.col("n").desc(), F.col("id").asc()], k) \
        .select("rank", "id", "subreddit", "title", "num_comments", "n")


TOP_COMMENTED_SUBMISSIONS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, id ASC) AS rank, id, subreddit, title,
       num_comments, n
FROM (SELECT s.id, s.subreddit, s.title, s.num_comments, count(c.id) AS n
      FROM forum_submission s LEFT JOIN forum_comment c ON c.submission_id = s.id
      GROUP BY s.id, s.subreddit, s.title, s.num_comments)
ORDER BY rank LIMIT 100
"""
