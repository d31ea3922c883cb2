"""Dump routing, validation, cleaning and load previews against their SQL."""

import pytest

from threadline.plans import dumps as P

from comparison import assert_same_rows

CASES = [
    (P.route_dump_lines, P.ROUTE_DUMP_LINES_SQL),
    (P.clean_comment_records, P.CLEAN_COMMENT_RECORDS_SQL),
    (P.clean_submission_records, P.CLEAN_SUBMISSION_RECORDS_SQL),
    (P.quarantine_rejects, P.QUARANTINE_REJECTS_SQL),
    (P.reject_budget, P.REJECT_BUDGET_SQL),
    (P.ingest_comment_dumps, P.INGEST_COMMENT_DUMPS_SQL),
    (P.ingest_submission_dumps, P.INGEST_SUBMISSION_DUMPS_SQL),
    (P.load_subreddits, P.LOAD_SUBREDDITS_SQL),
    (P.unseen_subreddits, P.UNSEEN_SUBREDDITS_SQL),
    (P.ingest_dumps_report, P.INGEST_DUMPS_SQL),
    (P.dump_duplicate_report, P.DUMP_DUPLICATE_REPORT_SQL),
    (P.late_records_report, P.LATE_RECORDS_REPORT_SQL),
    (P.unknown_key_report, P.UNKNOWN_KEY_REPORT_SQL),
    (P.score_drift_report, P.SCORE_DRIFT_REPORT_SQL),
    (P.subreddit_subscriber_history, P.SUBREDDIT_SUBSCRIBER_HISTORY_SQL),
    (P.subreddit_growth_by_month, P.SUBREDDIT_GROWTH_BY_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), sql, root)


def test_ranking_after_load(spark, root):
    assert_same_rows(P.subreddit_ranking_after_load(spark, root),
                     P.SUBREDDIT_RANKING_AFTER_LOAD_SQL, root)
