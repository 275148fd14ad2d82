"""Run a named job from the command line.

    python -m eventlens list
    python -m eventlens run funnel_report --tables /data/tables --show 20
    python -m eventlens run funnel_report --tables /data/tables --out /data/reports/funnel
    python -m eventlens run scheduled_trailing_week_funnel --tables /data/tables
    python -m eventlens run trailing_week_funnel --tables /data/tables --param as_of=2026-02-07

``--tables`` is the folder holding ``app_events.parquet``, ``installs.parquet``,
``countries.parquet`` and ``date_ranges.parquet``.  ``--out`` writes the
result as Parquet to a path that must not exist yet.  ``--master`` defaults to the submitting environment's.
"""

from __future__ import annotations

import argparse

from eventlens.plans.catalog import QUERIES as REGISTERED
from eventlens.plans.funnel_jobs import scheduled_trailing_week_funnel

QUERIES = {**REGISTERED, "scheduled_trailing_week_funnel": scheduled_trailing_week_funnel}


def _literal(text: str):
    """A parameter value: an int or float when it reads as one, else text."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--master")
    run.add_argument("--param", action="append", default=[],
                     help="keyword argument of the job as key=value")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(QUERIES.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"eventlens-{args.name}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()
    params = {k: _literal(v) for k, v in (p.split("=", 1) for p in args.param)}
    result = QUERIES[args.name](spark, args.tables, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
