"""Run one named job, or the live job, from the command line.

    python -m authwatch JOB TABLES_DIR [--output PATH] [--show N] [--start TS] [--end TS] [--last-hours N]
    python -m authwatch live SERVERS TOPIC TABLES_DIR OUTPUT_DIR [--upsert] [--reports] [--sensor NAME] [--rate N]

JOB is a job of ``authwatch.plans`` (for example ``burst_alerts`` or
``top_ips``); TABLES_DIR holds the tables as ``<name>.parquet``. The result is
written as Parquet to ``--output`` or its first rows are printed. ``--last-hours``
gives the range that ends at ``--end``. ``live`` reads the blocklist from
TABLES_DIR and runs until a query ends or fails.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from authwatch.functions.columns import trailing_range
from authwatch.plans import archive_jobs, attack_jobs, dashboard_jobs, serving_jobs, stream_jobs, topic_jobs
from authwatch.session import build_session
from authwatch.sources.tables import read_table
from authwatch.streaming import pipeline

MODULES = [topic_jobs, archive_jobs, attack_jobs, serving_jobs, dashboard_jobs, stream_jobs]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def live(argv: list[str]) -> None:
    """Run the live job on a Kafka topic."""
    parser = argparse.ArgumentParser(prog="authwatch live", description="Detect and archive the events of a topic.")
    parser.add_argument("servers", help="Kafka bootstrap servers")
    parser.add_argument("topic")
    parser.add_argument("tables_dir", help="folder with blocked_ips.parquet")
    parser.add_argument("output_dir", help="folder for the archive, the serving tables and the checkpoints")
    parser.add_argument("--starting", default="latest", choices=["latest", "earliest"])
    parser.add_argument("--upsert", action="store_true", help="store alerts by key")
    parser.add_argument("--reports", action="store_true", help="write a report of each micro-batch")
    parser.add_argument("--sensor", default="authwatch", help="name written to the serving tables")
    parser.add_argument("--rate", type=int, help="most records in a micro-batch")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    pipeline.run_live(
        spark,
        args.servers,
        args.topic,
        read_table(spark, args.tables_dir, "blocked_ips"),
        pipeline.Layout(args.output_dir),
        starting=args.starting,
        max_offsets_per_trigger=args.rate,
        upsert=args.upsert,
        reports=args.reports,
        sensor=args.sensor,
    )


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return live(argv[1:])
    registry = jobs()
    parser = argparse.ArgumentParser(prog="authwatch", description="Run one authwatch job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--start", help="range start (UTC), for jobs that take one")
    parser.add_argument("--end", help="range end (UTC), for jobs that take one")
    parser.add_argument("--last-hours", type=float, help="take this many hours before --end as the range")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.last_hours is not None:
        if args.end is None or args.start is not None:
            parser.error("--last-hours needs --end and no --start")
        args.start, args.end = trailing_range(args.end, args.last_hours)

    spark = build_session(args.master)
    fn = registry[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    for key in ("start", "end"):
        if getattr(args, key) is not None:
            if key not in params:
                parser.error(f"{args.job} takes no --{key}")
            kwargs[key] = getattr(args, key)
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
