"""Run one job or report from the command line.

    python -m starlayer JOB DATA_DIR [--out PATH] [--format parquet|csv|json] [--show N]
    spark-submit --py-files starlayer.zip starlayer/__main__.py JOB DATA_DIR --out PATH

JOB is the name of any function in ``starlayer.plans`` or ``starlayer.streaming`` that takes
``(spark, data_dir)``; ``--list`` prints them. The result is written to ``--out`` (replacing it)
or, without it, ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import starlayer.plans
import starlayer.streaming


def available_jobs() -> dict:
    jobs = {}
    for package in (starlayer.plans, starlayer.streaming):
        for mod in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{mod.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if fn.__module__ != module.__name__ or name.startswith("_"):
                    continue
                params = list(inspect.signature(fn).parameters.values())
                rest = params[2:]
                if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in rest
                ):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starlayer", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            summary = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}: {summary}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; use --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"starlayer-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
