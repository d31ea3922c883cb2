"""The command line lists the queries and runs one into a new folder."""

import contextlib
import io

from threadline.__main__ import main


def test_list_names_the_queries():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["list"]) == 0
    names = out.getvalue().split()
    assert "top_authors" in names and "search_text" in names
    assert not [n for n in names if n.startswith("_")]


def test_query_writes_its_result(spark, root, scratch_dir):
    target = f"{scratch_dir}/top_authors"
    assert main(["query", "top_authors", "--root", root, "--out", target]) == 0
    assert spark.read.parquet(target).count() == 100
    assert main(["query", "no_such_query", "--root", root, "--out", target + "2"]) == 2
