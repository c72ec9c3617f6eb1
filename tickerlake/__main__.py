"""Run one job from the command line.

    spark-submit --py-files tickerlake.zip tickerlake/__main__.py mart_technical_indicators /data/landing --output /data/out/mart
    python -m tickerlake --list

The job reads the tables in the given folder; its result is written as Parquet
to ``--output`` (a new folder) or, without it, its row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickerlake import jobs
from tickerlake.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
        and name not in {"staged", "indicator_rows", "intermediate_rows"}
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickerlake", description="Run one tickerlake job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. mart_technical_indicators")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}".rstrip())
        return 0
    if args.job not in known or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(args.master) if args.master else build_session_from_submit()
    result = known[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(result.count())
    return 0


def build_session_from_submit():
    """The session spark-submit configured, with the library's recommended settings added."""
    from pyspark.sql import SparkSession

    from tickerlake.session import RECOMMENDED_CONF

    spark = SparkSession.builder.appName("tickerlake").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


if __name__ == "__main__":
    sys.exit(main())
