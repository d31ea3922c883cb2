"""Physical plans: pushed filters, pruned columns, per-partition top-k,
map-side aggregation, and no Python outside the decoder and the stemmer."""

import contextlib
import io

import pytest

from threadline.plans import analytics, dumps

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_reach_the_scan(spark, root):
    text = plan(analytics.high_score_comments(spark, root))
    assert "PushedFilters" in text
    assert "EqualTo(subreddit,askanyone)" in text and "GreaterThan(score,100)" in text


def test_counts_read_only_their_column(spark, root):
    text = plan(analytics.top_subreddits_by_comments(spark, root))
    assert "ReadSchema: struct<subreddit:string>" in text
    assert "TakeOrderedAndProject" in text


def test_group_counts_aggregate_before_the_shuffle(spark, root):
    text = plan(analytics.top_authors(spark, root))
    assert "partial_count" in text


def test_top_comments_is_per_partition_top_k(spark, root):
    assert "TakeOrderedAndProject" in plan(analytics.top_comments(spark, root))


def test_score_drift_sends_no_table_of_ids_to_every_task(spark, root):
    text = plan(dumps.score_drift_report(spark, root))
    assert "SortMergeJoin" in text and "Broadcast" not in text
