"""Run one job from the command line and write its result as Parquet.

    python -m pricelens <job> <tables_root> <output_path> [--master local[8]] [--overwrite]
    python -m pricelens --list
"""

from __future__ import annotations

import argparse
import sys

from pricelens.jobs import all_jobs
from pricelens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricelens", description="Run a pricelens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_root or not args.output:
        parser.error(f"unknown job or missing paths; jobs: {', '.join(sorted(jobs))}")
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"pricelens-{args.job}").getOrCreate()
    mode = "overwrite" if args.overwrite else "errorifexists"
    jobs[args.job](spark, args.tables_root).write.mode(mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
