"""Command line: ``python -m ledgerline list`` or ``python -m ledgerline run JOB PATH [--conf k=v]
[--show N] [--out DIR]``."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a bank snapshot")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("path", help="folder of the bank snapshot")
    run.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--save", help="write the result as Parquet to this new directory")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    builder = SparkSession.builder.appName(f"ledgerline-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    df = JOBS[args.job](spark, args.path)
    if args.save:
        df.write.mode("errorifexists").parquet(args.save)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
