"""Loading: first copy wins under heavy repetition, stored ids are kept,
communities come from each name's first post, budget edges, reruns."""

import json
import os
import uuid

import pytest
from comparison import assert_same_rows

from threadline import tables
from threadline.plans import dumps
from threadline.schemas import COMMENT_SCHEMA


def _lines(spark):
    # Made-up dump records: one hot id shipped 3000 times with changing scores.
    rows = []
    for i in range(3000):
        f = "dumps/RC_2024-02" if i % 2 else "dumps/RC_2024-01"
        rows.append((f, i + 1, json.dumps({"id": "hot", "score": i, "subreddit": "busy"})))
    rows += [("dumps/RC_2024-01", 5000, json.dumps({"id": "stored1", "score": 9})),
             ("dumps/RC_2024-01", 5001, json.dumps({"id": "new1", "score": 3})),
             ("dumps/RC_2024-01", 5002, '{"id": "broken"'),
             ("dumps/RS_2024-01", 1, json.dumps({"id": "p1", "subreddit": "fresh",
                                                 "subreddit_subscribers": 10})),
             ("dumps/RS_2024-01", 2, json.dumps({"id": "p2", "subreddit": "fresh",
                                                 "subreddit_subscribers": 99})),
             ("dumps/RS_2024-01", 3, json.dumps({"id": "p3", "subreddit": "known"}))]
    return spark.createDataFrame(rows, "file string, line long, value string")


def comment_table(spark, comments):
    name = f"comments_{uuid.uuid4().hex[:8]}"
    comments.write.saveAsTable(name)
    return name


def test_missing_comment_ranges(spark, root):
    assert_same_rows(dumps.missing_comment_ranges(spark, root), dumps.MISSING_COMMENT_RANGES_SQL, root)


def test_ranges_between_few_ids(spark, scratch_dir):
    """Made-up ids: leading zeros, repeats, the greatest number, and some that are no numbers."""
    ids = ["000a", "a", "c", "10", "zzzzzzzzzzzz", "zzzzzzzzzzzw", "B", "b ", "b\n", "", None, "1234567890123"]
    spark.createDataFrame([(i, "", "", "", "s", "u", 1, 0) for i in ids], COMMENT_SCHEMA) \
        .write.parquet(tables.table_path(scratch_dir, tables.COMMENT))
    spark.createDataFrame([("dumps/RC_2024-01", 1, json.dumps({"id": "d"}))], "file string, line long, value string") \
        .write.parquet(tables.table_path(scratch_dir, tables.DUMP_LINES))
    got = sorted(map(tuple, dumps.missing_comment_ranges(spark, scratch_dir).collect()))
    assert got == [("11", "zzzzzzzzzzzv", 36 ** 12 - 5 - 36), ("b", "b", 1), ("e", "z", 22), ("zzzzzzzzzzzx", "zzzzzzzzzzzy", 2)]
