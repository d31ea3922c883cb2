"""Comparison of DataFrames with SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("forum_comment", "forum_submission", "forum_subreddit", "dump_lines")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if v is None:
        return ("null",)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def rows_of_spark(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else x)
                         for x in r))
    return out


def assert_same_rows(df, sql: str, root: str, float_tol: float = 1e-9):
    """The DataFrame and the SQL over the same tables give the same multiset
    of rows, with the same column names."""
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = sorted(tuple(_norm(x) for x in r) for r in res.fetchall())
    got = sorted(rows_of_spark(df))
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
