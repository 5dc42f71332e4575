"""Run one job from the command line and store its result.

    python -m tradelens <job> <tables_folder> <output_folder> [--start D] [--end D] [--marts FOLDER]
                        [--format parquet|csv] [--master local[8]]

The result is written to ``<output_folder>/<job>`` (replaced if present).
``python -m tradelens --list`` prints the available jobs. Under
``spark-submit`` leave ``--master`` out; the cluster's settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradelens import jobs
from tradelens.session import build_session

_NOT_JOBS = {"Marts", "validate_range"}


def available_jobs() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in _NOT_JOBS or not inspect.isfunction(fn):
            continue
        if fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    found = available_jobs()
    p = argparse.ArgumentParser(prog="python -m tradelens", description=__doc__.split("\n\n")[0])
    p.add_argument("job", nargs="?", choices=sorted(found))
    p.add_argument("tables", nargs="?", help="folder holding <table>.parquet or <table>.csv files")
    p.add_argument("output", nargs="?", help="folder to write <job>/ into")
    p.add_argument("--start", help="first purchase date, inclusive (YYYY-MM-DD)")
    p.add_argument("--end", help="last purchase date, inclusive (YYYY-MM-DD)")
    p.add_argument("--marts", help="folder with stored marts, for dashboard_refresh")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    p.add_argument("--list", action="store_true", help="print the available jobs and exit")
    args = p.parse_args(argv)
    if args.list:
        for name in sorted(found):
            print(f"{name:32s} {(found[name].__doc__ or '').strip().splitlines()[0] if found[name].__doc__ else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        p.error("job, tables and output are required")
    fn = found[args.job]
    kwargs = {k: v for k, v in (("start", args.start), ("end", args.end), ("marts", args.marts))
              if v is not None and k in inspect.signature(fn).parameters}
    spark = build_session(args.master)
    df = fn(spark, args.tables, **kwargs)
    target = f"{args.output.rstrip('/')}/{args.job}"
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(target)
    else:
        writer.parquet(target)
    print(target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
