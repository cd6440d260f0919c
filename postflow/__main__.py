"""Run a job or report from the command line.

    python -m postflow list
    python -m postflow run job_deep_batch /data/exports --out /data/results/deep
    python -m postflow run hashtag_counts /data/exports --show 20
    python -m postflow live

``run`` reads the exported tables of the given folder, and either writes the
result as Parquet to ``--out`` (a new folder) or prints its first rows.
``live`` forwards landing files to the topic and loads the topic into a
database table until it is stopped; the session's settings name all of them
(see ``postflow.plans.live``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from postflow.config import session
from postflow.plans import estimates, graphs, live, loads, reports, streams, texts, upkeep

MODULES = [loads, reports, upkeep, estimates, graphs, texts, streams, live]


def jobs() -> dict:
    """Every public ``name(spark, tables_dir)`` function of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and len(params) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m postflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and reports")
    run = sub.add_parser("run", help="run one job or report")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="folder to write the result to as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    now = sub.add_parser("live", help="ingest and load the live feed")
    now.add_argument("--once", action="store_true", help="stop when the files there are now have been loaded")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.command == "live":
        live.live_feed(session(), available_now=args.once)
        return 0
    if args.name not in available:
        print(f"unknown job {args.name}; see `python -m postflow list`", file=sys.stderr)
        return 2
    spark = session()
    result = available[args.name](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
