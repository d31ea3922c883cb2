"""Command line: ``python -m threadline <command> ...``

  load    load dump lines (a Parquet table or a folder of raw dump files)
          into the stored tables; prints the per-file report
  query   run one named query over a table root and write its result
  stream  load the dump files that arrived in a folder since the last run
"""

from __future__ import annotations

import argparse
import inspect
import sys

from threadline.session import build_session


def _queries() -> dict:
    from threadline.plans import activity, analytics, dumps, integrity, layout, search, sketches, threads

    out = {}
    for module in (analytics, dumps, integrity, layout, search, sketches, threads, activity):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "root"]):
                out[name] = fn
    return out


def _table_paths(folder: str):
    from threadline.operators.load import ForumTablePaths

    base = folder.rstrip("/")
    return ForumTablePaths(comment=f"{base}/comment", submission=f"{base}/submission",
                           subreddit=f"{base}/subreddit", rejects=f"{base}/rejects")


def _print_rows(df) -> None:
    """All rows as tab-separated lines under a header, a partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="threadline")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="load dump lines into the stored tables")
    src = load.add_mutually_exclusive_group(required=True)
    src.add_argument("--lines", help="Parquet table of (file, line, value)")
    src.add_argument("--dumps", help="folder of raw dump files (plain or .zst)")
    load.add_argument("--tables", required=True,
                      help="folder holding comment/, submission/, subreddit/ and rejects/")
    load.add_argument("--max-rejects", type=int, default=10_000)

    query = sub.add_parser("query", help="run one named query")
    query.add_argument("name")
    query.add_argument("--root", required=True, help="folder holding <table>.parquet")
    query.add_argument("--out", required=True, help="where to write the result (Parquet)")

    stream = sub.add_parser("stream", help="load newly arrived dump files")
    stream.add_argument("--dumps", required=True)
    stream.add_argument("--state", required=True, help="stream checkpoint and result tables")
    stream.add_argument("--tables", required=True)
    stream.add_argument("--files-per-batch", type=int, default=2)

    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_queries())))
        return 0
    spark = build_session(args.master)
    if args.command == "load":
        from threadline.operators.load import load_dumps
        from threadline.sources.files import scan_dump_files

        lines = (spark.read.parquet(args.lines) if args.lines
                 else scan_dump_files(spark, args.dumps))
        result = load_dumps(spark, lines, _table_paths(args.tables),
                            max_rejects=args.max_rejects)
        _print_rows(result.report.orderBy("file"))
    elif args.command == "query":
        registry = _queries()
        if args.name not in registry:
            print(f"unknown query {args.name!r}; try 'list'", file=sys.stderr)
            return 2
        registry[args.name](spark, args.root).write.mode("errorifexists").parquet(args.out)
    elif args.command == "stream":
        from threadline.streaming.ingest import DumpStream, StreamOutputs

        stream_job = DumpStream(spark, args.dumps, args.state,
                                StreamOutputs(load_tables=_table_paths(args.tables)),
                                max_files_per_trigger=args.files_per_batch)
        stream_job.run_available()
        _print_rows(stream_job.report().orderBy("file"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
