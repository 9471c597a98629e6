"""Command line: run the ETL, the analysis report or any query, writing Parquet.

    python -m deskmetrics etl RAW_PATH OUTPUT_ROOT
    python -m deskmetrics analysis PROCESSED_PATH OUTPUT_PATH
    python -m deskmetrics query NAME TABLES_DIR OUTPUT_PATH [--priority High ...] [--no-priority]
    python -m deskmetrics stream JOB LANDING SINK CHECKPOINT [--every "1 minute" | --once]
    python -m deskmetrics compact JOB SINK
    python -m deskmetrics list

On a cluster, submit the same file: ``spark-submit --py-files deskmetrics.zip
deskmetrics/__main__.py etl RAW_PATH OUTPUT_ROOT``. The session comes from the
environment (submit options or Spark's defaults); every result is written with
overwrite, nothing is collected.
"""

from __future__ import annotations

import argparse
import inspect

from deskmetrics.plans import etl, queries


def query_names() -> list[str]:
    """Every table-level query function in :mod:`deskmetrics.plans.queries`."""
    return sorted(
        name for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
    )


# Streaming jobs by name: the roll-ups, and the other sinks.
STREAM_JOBS = ("daily_metrics", "breach_by_priority", "hourly_counts", "headline_kpis",
               "customer_metrics", "breach_alerts", "windowed_breaches", "latest_versions",
               "enrichment")


def start_stream(spark, job: str, landing: str, sink: str, checkpoint: str, trigger: dict):
    """Start streaming job ``job``; returns its query."""
    from deskmetrics.streaming import jobs

    if job in jobs.ROLLUPS:
        return jobs.start_rollup(spark, job, landing, sink, checkpoint, trigger)
    start = {"enrichment": jobs.start_enrichment,
             "breach_alerts": jobs.start_breach_alerts,
             "windowed_breaches": jobs.start_windowed_breaches,
             "latest_versions": jobs.start_latest_versions}[job]
    return start(spark, landing, sink, checkpoint, trigger=trigger)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="deskmetrics", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("etl", help="process raw tickets and write the three outputs")
    p.add_argument("raw_path")
    p.add_argument("output_root")
    p = sub.add_parser("analysis", help="write the stacked analysis report")
    p.add_argument("processed_path")
    p.add_argument("output_path")
    p = sub.add_parser("query", help="write one query's result over a tables folder")
    p.add_argument("name", choices=query_names())
    p.add_argument("tables_dir")
    p.add_argument("output_path")
    p.add_argument("--priority", action="append", default=[], metavar="NAME",
                   help="priority to select, may be repeated; for reports over chosen priorities")
    p.add_argument("--no-priority", action="store_true", help="select tickets without a priority too")
    p.add_argument("--all-priorities", action="store_true", help="select every ticket")
    p = sub.add_parser("stream", help="run a streaming job over a landing folder")
    p.add_argument("job", choices=STREAM_JOBS)
    p.add_argument("landing")
    p.add_argument("sink")
    p.add_argument("checkpoint")
    when = p.add_mutually_exclusive_group()
    when.add_argument("--every", default="1 minute", help="processing-time trigger interval")
    when.add_argument("--once", action="store_true", help="process what has landed, then stop")
    p = sub.add_parser("compact", help="compact a roll-up or current-versions sink")
    p.add_argument("job", choices=("daily_metrics", "breach_by_priority", "hourly_counts",
                                   "headline_kpis", "customer_metrics", "latest_versions"))
    p.add_argument("sink")
    sub.add_parser("list", help="print the query names")
    args = parser.parse_args(argv)
    if args.command == "query" and (args.priority or args.no_priority or args.all_priorities) \
            and "priorities" not in inspect.signature(getattr(queries, args.name)).parameters:
        parser.error(f"{args.name} doesn't select priorities")

    if args.command == "list":
        print("\n".join(query_names()))
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"deskmetrics-{args.command}").getOrCreate()
    if args.command == "etl":
        etl.run_etl(spark, args.raw_path, args.output_root)
    elif args.command == "analysis":
        etl.run_analysis(spark, args.processed_path).write.mode("overwrite").parquet(args.output_path)
    elif args.command == "query":
        chosen = [*args.priority, *[None] * args.no_priority]
        options = {"priorities": chosen} if chosen or args.all_priorities else {}
        result = getattr(queries, args.name)(spark, args.tables_dir, **options)
        result.write.mode("overwrite").parquet(args.output_path)
    elif args.command == "stream":
        from deskmetrics.streaming import jobs

        trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
        jobs.await_all(start_stream(spark, args.job, args.landing, args.sink, args.checkpoint,
                                    trigger))
    else:
        from deskmetrics.streaming import jobs

        if args.job == "latest_versions":
            jobs.compact_latest_versions(spark, args.sink)
        else:
            jobs.compact_rollup(spark, args.job, args.sink)


if __name__ == "__main__":
    main()
