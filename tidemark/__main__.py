"""Command line for the table-bound jobs.

    python -m tidemark list
    python -m tidemark run JOB ROOT [--rows N] [--write PATH] [--local CORES]

``ROOT`` holds one ``<table>.parquet`` per input table. Without ``--local`` the
job uses the active or default session (as under ``spark-submit``). ``--write``
saves the result as Parquet at a new path; otherwise ``--rows`` rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidemark.jobs import bars, explore, inference, loads, orders, sinks, threads, warehouse
from tidemark.session import local_session

MODULES = [bars, warehouse, orders, loads, threads, explore, inference, sinks]


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, root)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--write")
    run.add_argument("--local", type=int, metavar="CORES")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(args.rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
