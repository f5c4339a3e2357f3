"""Run one job from the command line.

    python -m starmart <job> <source_dir> [--out PATH] [--format parquet] [--show N]
    spark-submit --py-files starmart.zip starmart/__main__.py <job> <source_dir> --out PATH

Without ``--out`` or ``--show`` the job runs to completion and its row count
is printed.  Session settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starmart import jobs


def job_names() -> list[str]:
    skip = {"now_utc", "marts_for", "clean_sales"}
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in skip)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description="Run one warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--run-ts", help="run time (UTC, ISO-8601) for jobs that take one")
    parser.add_argument("--warehouse-dir", help="warehouse folder for jobs that write")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.run_ts and "run_ts" in params:
        kwargs["run_ts"] = args.run_ts
    if args.warehouse_dir and "warehouse_dir" in params:
        kwargs["warehouse_dir"] = args.warehouse_dir
    df = fn(spark, args.source_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
