"""Command line: refresh the warehouse or run one job.

    python -m brickyard refresh FEEDS [--warehouse DIR] [--format parquet|csv]
    python -m brickyard run JOB FEEDS [--warehouse DIR] [--rows N] [--out DIR]
    python -m brickyard list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from brickyard.plans import jobs, refresh


def job_names() -> list[str]:
    """Public functions of :mod:`brickyard.plans.jobs` taking (spark, feeds folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brickyard", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="refresh and publish raw, cleaned and gold layers")
    r.add_argument("feeds")
    r.add_argument("--warehouse")
    r.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    j = sub.add_parser("run", help="run one job and show or write its result")
    j.add_argument("job", choices=job_names())
    j.add_argument("feeds")
    j.add_argument("--warehouse")
    j.add_argument("--rows", type=int, default=20)
    j.add_argument("--out", help="write the result here as Parquet instead of showing it")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"brickyard-{args.command}").getOrCreate()
    if args.command == "refresh":
        run = refresh.warehouse_refresh(spark, args.feeds, args.warehouse, fmt=args.format)
        print(f"published run {run.run_id} under {run.store.root}")
        return
    fn = getattr(jobs, args.job)
    kwargs = {"warehouse": args.warehouse} if "warehouse" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.feeds, **kwargs)
    if args.out:
        result.write.parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
