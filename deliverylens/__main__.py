"""Command line: run a refresh or a single job.

    python -m deliverylens refresh /data/raw [--warehouse PATH] [--no-gate]
    python -m deliverylens resume /data/raw [--warehouse PATH]
    python -m deliverylens job report_delivery_zone_heatmap /data/raw

``job`` runs any job of :mod:`deliverylens.plans.jobs` by name and prints the
first rows of its result.  The session's settings come from
``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import jobs, refresh
from .sources import warehouse_for_sources


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="deliverylens")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("refresh", "resume"):
        p = sub.add_parser(command)
        p.add_argument("source_dir")
        p.add_argument("--warehouse")
        p.add_argument("--no-gate", action="store_true")
    p = sub.add_parser("job")
    p.add_argument("name", choices=_job_names())
    p.add_argument("source_dir")
    p.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"deliverylens-{args.command}").getOrCreate()
    if args.command == "job":
        getattr(jobs, args.name)(spark, args.source_dir).show(args.rows, truncate=False)
        return
    warehouse = args.warehouse or warehouse_for_sources(spark, args.source_dir)
    if args.command == "refresh":
        status = refresh.warehouse_refresh(spark, args.source_dir, warehouse, gate=not args.no_gate)
    else:
        status = refresh.resume_warehouse_refresh(spark, args.source_dir, warehouse, gate=not args.no_gate)
    status.show(30, truncate=False)


if __name__ == "__main__":
    main()
