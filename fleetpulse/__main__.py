"""Command line: run one query over a tables folder and write or show its result.

    python -m fleetpulse list
    python -m fleetpulse run most_delayed /data/tables --show
    python -m fleetpulse run line_delay_hourly /data/tables --out /data/results/line_delay_hourly

Jobs that write (landing, live replays) keep their files under the session's
``spark.checkpoint.dir``.  A new session gets the recommended settings; an active
session is used as it is.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fleetpulse import jobs
from fleetpulse.session import recommended_conf


def available() -> dict:
    """Query name -> job function, for every public job in ``fleetpulse.jobs``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            out["active_reports" if name == "active_reports_table" else
                "capture_scan" if name == "capture_scan_lines" else name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", action="store_true", help="print the first rows")
    run.add_argument("--shuffle-partitions", type=int, default=2000)
    args = parser.parse_args(argv)
    queries = available()
    if args.cmd == "list":
        print("\n".join(sorted(queries)))
        return
    spark = SparkSession.getActiveSession()
    if spark is None:
        builder = SparkSession.builder.appName(f"fleetpulse-{args.query}")
        for k, v in recommended_conf(args.shuffle_partitions).items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
