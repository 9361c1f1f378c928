"""Run a stowage job from the command line.

    python -m stowage full_migration --source /data/exports [--target /data/migration] [--show 20]
    python -m stowage --list

The job's result is printed (``--show``) or written as Parquet (``--output``).
Jobs that publish tables write them under ``--target`` (see ``stowage.plans.targets``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stowage.plans import jobs


def registry() -> dict:
    names = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names[name.removesuffix("_job")] = fn
    return names


def main(argv: list[str] | None = None) -> int:
    available = registry()
    p = argparse.ArgumentParser(prog="python -m stowage", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", nargs="?", help="job name")
    p.add_argument("--source", help="folder holding the landed export tables")
    p.add_argument("--target", help="root folder for published tables")
    p.add_argument("--output", help="write the job's result here as Parquet")
    p.add_argument("--show", type=int, default=20, help="rows of the result to print")
    p.add_argument("--list", action="store_true", help="list the jobs")
    args = p.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.source:
        p.error("give a known job and --source")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stowage-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {"target_dir": args.target} if "target_dir" in inspect.signature(fn).parameters and args.target else {}
    result = fn(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
