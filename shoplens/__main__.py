"""Run one query from the command line.

    python -m shoplens QUERY BASE_DIR [--master local[*]] [--output PATH] [--show N]

BASE_DIR holds the five tables as ``<name>.parquet``. With ``--output`` the
result is stored as Parquet at a new path; otherwise the first rows are shown.
``python -m shoplens --list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.plans import queries
from shoplens.session import build_session
from shoplens.sources.star import write_table


def query_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description="Run a sales analytics query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return
    if args.query not in query_names():
        parser.error(f"unknown query {args.query}")
    if not args.base_dir:
        parser.error("BASE_DIR is required")
    spark = build_session(args.master, args.shuffle_partitions)
    result = getattr(queries, args.query)(spark, args.base_dir)
    if args.output:
        stored = write_table(result, args.output)
        print(f"{stored.count()} rows written to {args.output}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
