"""Counts, rankings and lookups against their SQL statements."""

import pytest

from threadline import tables
from threadline.plans import analytics as A

from comparison import assert_same_rows

CASES = [
    (A.row_count, A.ROW_COUNT_SQL),
    (A.high_score_comment_texts, A.HIGH_SCORE_COMMENT_TEXTS_SQL),
    (A.score_distribution_by_subreddit, A.SCORE_DISTRIBUTION_BY_SUBREDDIT_SQL),
    (A.subreddit_comment_count, A.SUBREDDIT_COMMENT_COUNT_SQL),
    (A.author_comment_count, A.AUTHOR_COMMENT_COUNT_SQL),
    (A.count_distinct_authors, A.COUNT_DISTINCT_AUTHORS_SQL),
    (A.comments_per_author, A.COMMENTS_PER_AUTHOR_SQL),
    (A.top_subreddits_by_submissions, A.TOP_SUBREDDITS_BY_SUBMISSIONS_SQL),
    (A.top_subreddits_by_comments, A.TOP_SUBREDDITS_BY_COMMENTS_SQL),
    (A.subreddit_comment_ranking, A.SUBREDDIT_COMMENT_RANKING_SQL),
    (A.top_authors, A.TOP_AUTHORS_SQL),
    (A.distinct_authors, A.DISTINCT_AUTHORS_SQL),
    (A.author_comments_by_subreddit, A.AUTHOR_COMMENTS_BY_SUBREDDIT_SQL),
    (A.author_submissions_by_subreddit, A.AUTHOR_SUBMISSIONS_BY_SUBREDDIT_SQL),
    (A.high_score_comments, A.HIGH_SCORE_COMMENTS_SQL),
    (A.last_comment_by_id, A.LAST_COMMENT_BY_ID_SQL),
    (A.top_comments, A.TOP_COMMENTS_SQL),
    (A.top_comments_all, A.TOP_COMMENTS_ALL_SQL),
    (A.top_comments_subreddit, A.TOP_COMMENTS_SUBREDDIT_SQL),
    (A.comments_of_submission, A.COMMENTS_OF_SUBMISSION_SQL),
    (A.comments_of_author_in_subreddit, A.COMMENTS_OF_AUTHOR_IN_SUBREDDIT_SQL),
    (A.submissions_of_author, A.SUBMISSIONS_OF_AUTHOR_SQL),
    (A.top_commented_submissions, A.TOP_COMMENTED_SUBMISSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), sql, root)


def test_previews_are_stored_rows(spark, root):
    for query, table, n in ((A.dated_comments, tables.comments, 10), (A.preview_comments, tables.comments, 100),
                            (A.preview_table, tables.submissions, 100)):
        rows = query(spark, root).collect()
        assert len({r.id for r in rows}) == n
        assert set(rows) <= set(table(spark, root).select(*rows[0].__fields__).collect())
        assert query is not A.dated_comments or all(r.created_utc for r in rows)


def test_empty_match_still_one_row(spark, root):
    df = A.subreddit_comment_count(spark, root, subreddit="no such community")
    assert [r.n for r in df.collect()] == [0]


def test_rank_independent_of_partitions(spark, root):
    from threadline.operators.ranking import rank_all
    from pyspark.sql import functions as F
    c = tables.comments(spark, root)
    order = [F.col("score").desc_nulls_first(), F.col("id").asc()]
    a = {r.id: r.rank for r in rank_all(c.repartition(3), order).collect()}
    b = {r.id: r.rank for r in rank_all(c.repartition(11), order).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))
