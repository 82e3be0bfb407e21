"""Command line: run one entry point over a tables folder.

    python -m wagerwatch lifetime_totals /data/tables --out /data/out/lifetime
    python -m wagerwatch monthly_totals /data/tables --as-of 2026-08-20 --show 20
    python -m wagerwatch --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wagerwatch.jobs import alerts, ingest, lookups, pipelines, reports, totals, withdrawals
from wagerwatch.session import build_session
from wagerwatch.streaming import jobs as streams

MODULES = (totals, withdrawals, alerts, reports, lookups, ingest, pipelines, streams)


def entry_points() -> dict:
    """Public functions of the entry-point modules whose first parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wagerwatch", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--as-of", help="as-of local date (YYYY-MM-DD) for period reports")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the entry points")
    args = parser.parse_args(argv)
    points = entry_points()
    if args.list or not args.query:
        for name in sorted(points):
            doc = (inspect.getdoc(points[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.query not in points or not args.tables_dir:
        parser.error("unknown query or missing tables_dir (see --list)")
    spark = build_session(args.master)
    fn = points[args.query]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
