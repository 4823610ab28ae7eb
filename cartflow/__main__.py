"""Command line: ``python -m cartflow <command> ...`` (or through ``spark-submit``).

Commands:

* ``land-stream``  run the landing queries until stopped (or until drained with ``--available-now``);
* ``land-batch``   backfill a topic folder into the events table once;
* ``publish``      publish a request log folder to a topic folder;
* ``count-by-type`` print the rows of each event type in a landed table, a JSON object a line.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _session(app: str) -> SparkSession:
    spark = SparkSession.builder.appName(app).getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="cartflow")
    sub = p.add_subparsers(dest="cmd", required=True)

    s = sub.add_parser("land-stream", help="land the topic as a stream")
    s.add_argument("--source", required=True, help="topic folder, or bootstrap servers with --kafka")
    s.add_argument("--warehouse", help="warehouse root (default: spark.cartflow.warehouse)")
    s.add_argument("--kafka", action="store_true")
    s.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '30 seconds'")
    s.add_argument("--available-now", action="store_true", help="drain what is there, then stop")
    s.add_argument("--max-files-per-trigger", type=int)
    s.add_argument("--console-invalid", action="store_true")

    b = sub.add_parser("land-batch", help="backfill a topic folder into the events table")
    b.add_argument("--source", required=True)
    b.add_argument("--warehouse", required=True)

    pub = sub.add_parser("publish", help="publish a request log folder to a topic folder")
    pub.add_argument("--requests", required=True)
    pub.add_argument("--warehouse", required=True)
    pub.add_argument("--partitions", type=int, default=8)

    c = sub.add_parser("count-by-type", help="rows per event type of a landed table")
    c.add_argument("--table", required=True, help="folder of the events table")

    args = p.parse_args(argv)
    spark = _session(f"cartflow-{args.cmd}")

    if args.cmd == "land-stream":
        from cartflow.streaming.pipeline import LandingConfig, start_pipeline

        config = LandingConfig(
            source=args.source, warehouse=args.warehouse, source_format="kafka" if args.kafka else "parquet",
            available_now=args.available_now, processing_time=args.trigger,
            max_files_per_trigger=args.max_files_per_trigger, console_invalid=args.console_invalid,
        )
        pipe = start_pipeline(spark, config)
        pipe.drain() if args.available_now else pipe.await_termination()
    elif args.cmd == "land-batch":
        from cartflow.catalog import Warehouse
        from cartflow.plans.landing import land_messages
        from cartflow.sources.topic import read_topic_batch

        run = land_messages(read_topic_batch(spark, args.source), Warehouse(args.warehouse.rstrip("/")))
        print(json.dumps({"table": run.table_path, "quarantine": run.quarantine_path, "outcomes": run.outcomes}))
    elif args.cmd == "publish":
        from cartflow.catalog import Warehouse
        from cartflow.plans.publishing import TOPIC_NAME, publish

        wh = Warehouse(args.warehouse.rstrip("/"))
        requests = spark.read.parquet(args.requests)
        publish(requests, wh.topic_path(TOPIC_NAME), wh.quarantine_path("requests"), partitions=args.partitions)
        print(json.dumps({"topic": wh.topic_path(TOPIC_NAME)}))
    elif args.cmd == "count-by-type":
        from cartflow.operators.analytics import count_by_type
        from cartflow.sources.events_table import read_events

        for row in count_by_type(read_events(spark, args.table).select("event_type")).toLocalIterator():
            print(json.dumps(row.asDict(), ensure_ascii=False))


if __name__ == "__main__":
    main()
