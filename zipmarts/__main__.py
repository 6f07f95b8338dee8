"""Run one job from the command line.

    python -m zipmarts --list
    python -m zipmarts mart_complaint_by_land_value /data/civic --show 20
    python -m zipmarts transform_run /data/civic --output /data/out/transform_report

The folder holds the raw tables as ``<name>.parquet``. ``--output`` writes
the result as Parquet to a new path instead of showing it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from zipmarts.plans import analytics, drivers, history, ingest, models, quality, scans, transform
from zipmarts.session import build_session

_MODULES = [models, analytics, drivers, history, quality, scans, ingest, transform]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m zipmarts", description="Run one zipmarts job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
