"""Randomised dump lines: the Spark decoder and the SQL statement must agree
on every reason and every cleaned value."""

import json
import random

import duckdb

from threadline.plans import dumps as P
from threadline.sources import dumps as D

from comparison import rows_of_spark

FIELDS = ["id", "body", "link_id", "parent_id", "subreddit", "author", "score", "created_utc",
          "title", "over_18", "upvote_ratio", "num_comments", "author_created_utc"]


def _value(rng):
    kind = rng.randrange(12)
    return [None, "", "t3_ab", "x\u0000y", 7, -3, 1.5, 1.6725e9, True, {"a": [1]}, [1, 2],
            "1672531200.75"][kind]


def _line(rng):
    # Made-up records, many deliberately broken or mistyped.
    rec = {}
    for f in FIELDS:
        if rng.random() < 0.7:
            rec[f] = _value(rng)
    if rng.random() < 0.8:
        rec["id"] = rng.choice(["a1", "b2", "c3", "", None, 5])
    text = json.dumps(rec, ensure_ascii=rng.random() < 0.5)
    r = rng.random()
    if r < 0.05:
        text = text[: rng.randrange(1, len(text))]
    elif r < 0.08:
        text = text + text
    elif r < 0.10:
        text = text + ' "tail}"'
    elif r < 0.12:
        text = "[" + text + "]"
    elif r < 0.14:
        text = "  " + text + "  "
    return text


def test_random_lines_agree_with_sql(spark, tmp_path):
    rng = random.Random(20240131)
    rows = []
    for i in range(600):
        name = rng.choice(["dumps/RC_2024-01", "dumps/RS_2024-02.zst", "dumps/RS_x/RC_2024-03"])
        rows.append((name, i + 1, _line(rng)))
    df = spark.createDataFrame(rows, "file string, line long, value string")
    path = str(tmp_path / "dump_lines.parquet")
    df.coalesce(1).write.parquet(path)
    lines = spark.read.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW dump_lines AS SELECT * FROM read_parquet('{path}/*.parquet')")
    parsed = D.parse_dump_lines(lines)
    for got_df, sql in [(D.quarantine_rejects(parsed), P.QUARANTINE_REJECTS_SQL),
                        (D.clean_comment_records(parsed), P.CLEAN_COMMENT_RECORDS_SQL),
                        (D.clean_submission_records(parsed), P.CLEAN_SUBMISSION_RECORDS_SQL)]:
        got = sorted(rows_of_spark(got_df))
        from comparison import _norm
        want = sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
        assert got == want


def test_every_line_is_accounted_for(spark, root):
    report = P.ingest_dumps_report(spark, root).collect()
    for r in report:
        assert r.lines == r.rejected + r.already_stored + r.duplicates + r.inserted
    con = duckdb.connect()
    total = con.execute(
        f"SELECT count(*) FROM read_parquet('{root}/dump_lines.parquet') "
        "WHERE NOT regexp_matches(value, '^\\s*$')").fetchone()[0]
    assert sum(r.lines for r in report) == total
