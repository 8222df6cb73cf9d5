"""Command line: run a report or job, or the continuous ingest.

    python -m pulseboard.cli run action_mix --tables /data/tables --as-of "2024-03-10 21:00:00" --out /tmp/mix
    python -m pulseboard.cli run ingest_events --tables /data/tables --work /warehouse/ingest
    python -m pulseboard.cli ingest --kafka broker:9092 --topic user_events --work /warehouse/ingest
    python -m pulseboard.cli load --kafka broker:9092 --work /warehouse/live --once-each
    python -m pulseboard.cli ingest --log-folder /landing/log --work /warehouse/ingest --trigger "1 minute"

``run`` looks the name up among the report, table and streaming jobs. Results
are shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pulseboard.plans import loading, maintenance, reports, streams
from pulseboard.session import build_session
from pulseboard.sources.log import file_log_stream, kafka_log_stream
from pulseboard.sources.warehouse import Warehouse
from pulseboard.streaming.ingest import start_ingest

JOB_MODULES = (reports, maintenance, streams, loading)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def run_job(args) -> None:
    spark = build_session(f"pulseboard-{args.name}")
    job = find_job(args.name)
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.as_of is not None and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.work is not None and "out_dir" in params:
        kwargs["out_dir"] = args.work
    result = job(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def run_ingest(args) -> None:
    spark = build_session("pulseboard-ingest")
    if args.kafka:
        log = kafka_log_stream(spark, args.kafka, args.topic, args.starting_offsets)
    else:
        log = file_log_stream(spark, args.log_folder, args.glob)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    if args.command == "load":
        query = loading.start_log_load(log, Warehouse(spark, args.work), trigger, args.once_each)
    else:
        query = start_ingest(log, Warehouse(spark, args.work), trigger)
    query.awaitTermination()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pulseboard")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one report or job over the stored tables")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder with the stored tables")
    run.add_argument("--as-of", help="report clock, UTC (default: now)")
    run.add_argument("--work", help="output folder of jobs that write tables")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=50)
    run.set_defaults(func=run_job)
    add_log_command(sub, "ingest", "continuous ingest of the event log")
    load = add_log_command(sub, "load", "continuous load into fact table, hourly rollup and minute KPIs")
    load.add_argument("--once-each", action="store_true", help="store events that senders repeat once")
    args = parser.parse_args(argv)
    args.func(args)


def add_log_command(sub, name: str, purpose: str) -> argparse.ArgumentParser:
    """A command that reads the log as a stream, from Kafka or from a folder."""
    ing = sub.add_parser(name, help=purpose)
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--log-folder", help="folder of Parquet log segments")
    ing.add_argument("--topic", default="user_events")
    ing.add_argument("--starting-offsets", default="earliest", help="where a first start begins: earliest or latest")
    ing.add_argument("--glob", default="*.parquet")
    ing.add_argument("--work", required=True, help="folder for the tables and the checkpoint")
    ing.add_argument("--trigger", default="1 minute")
    ing.add_argument("--once", action="store_true", help="ingest what is available, then stop")
    ing.set_defaults(func=run_ingest)
    return ing


if __name__ == "__main__":
    main()
