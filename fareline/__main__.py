"""Run one job from the command line.

    python -m fareline JOB DATA_DIR [--out PATH] [--show N] [--format parquet|csv|json]
    python -m fareline --list

JOB is any job of ``fareline.plans`` (``jobs``, ``producer``, ``live``) that
takes ``(spark, data_dir)``.  The result is written to the new folder ``--out``
or its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fareline.plans import jobs, live, producer


def available_jobs() -> dict:
    found = {}
    for module in (jobs, producer, live):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            required = [p.name for p in sig.parameters.values()
                        if p.default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"] and "DataFrame" in str(sig.return_annotation):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fareline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:42s} {summary}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")
    spark = SparkSession.builder.appName(f"fareline {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
