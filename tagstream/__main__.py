"""Run one report from the command line.

    python -m tagstream list
    python -m tagstream <report> <tables_dir> [--output PATH] [--show N]

or, on a cluster, ``spark-submit --py-files tagstream.zip run_report.py``
with the same arguments (``run_report.py`` sits beside the package).  The report's result is written as Parquet to
``--output`` (a new folder) or its first rows are printed.  Writes of the
report itself (replays, streams) go under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagstream.plans import feed_jobs, feed_watch_jobs, search_jobs, status_jobs, stream_jobs, topic_jobs

JOB_MODULES = (status_jobs, search_jobs, topic_jobs, feed_jobs, stream_jobs, feed_watch_jobs)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report: public functions of the job modules taking (spark, tables_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagstream", description="Run a tagstream report.")
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding statuses, topic_records and feed_lines")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    available = reports()
    if args.report == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; try 'list'")
    if not args.tables_dir:
        parser.error("tables_dir is required")

    spark = SparkSession.builder.appName(f"tagstream-{args.report}").getOrCreate()
    result = available[args.report](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
