"""Run one shoplens job from the command line.

    python -m shoplens JOB FOLDER OUTPUT [--format parquet|json|csv] [--state FOLDER]
    python -m shoplens --list

JOB is a job name such as ``member_tags`` or ``hot_terms``; FOLDER holds the shop's
tables as ``<table>.parquet``, or is ``catalog:<database>`` for tables of the catalog, or
``text:<folder>`` for a search log in text files; the result is written to OUTPUT (replacing it).
A ``stream_*`` job with ``--state`` keeps its progress there and goes on from it next time.  The
Spark session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (
    approx,
    audience,
    campaigns,
    datejobs,
    forecasts,
    identity,
    journeys,
    models,
    orders,
    quality,
    reports,
    search,
    suggestions,
    tags,
    trends,
)
from shoplens.sources import catalog
from shoplens.streaming import jobs as streaming_jobs

MODULES = (
    reports, trends, tags, search, suggestions, campaigns, forecasts, datejobs, orders, approx, audience, identity, journeys,
    models, quality, catalog, streaming_jobs,
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<job>(spark, folder)`` function of the library, by job name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                found[attr.removeprefix("run_")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description="Run one shoplens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--state", help="folder in which a stream_* job keeps its output and progress")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("JOB, FOLDER and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    if args.state and not args.job.startswith("stream_"):
        parser.error("--state is for stream_* jobs")
    spark = SparkSession.builder.appName(f"shoplens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder, **({"state": args.state} if args.state else {}))
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
