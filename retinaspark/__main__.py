"""Command line: list the jobs, or run one over a data folder and store its result.

    python -m retinaspark list
    python -m retinaspark run JOB DATA_DIR --out PATH [--format parquet|csv|json] [--show N] [--set NAME=VALUE]

Run it with spark-submit (or any launcher) so that the cluster's settings,
spark.checkpoint.dir among them, reach the session.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="retinaspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="where to write the result (omit to only show it)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="text argument of the job, such as network=/models/eyes.onnx")
    args = parser.parse_args(argv)

    from .jobs import JOBS

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"retinaspark-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir, **dict(a.split("=", 1) for a in args.set))
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show:
        df.show(args.show, truncate=80)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
