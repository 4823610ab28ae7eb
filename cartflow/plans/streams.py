"""Streaming landing jobs over a dataset folder, run to completion with ``availableNow``.

The topic tables are read as a file stream from their first offset. The
restart jobs run twice on one checkpoint: first over ``event_messages``, then
over the same source with ``message_tail`` added, as a restarted consumer
sees the topic after its stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartflow.catalog import Warehouse, ensure_namespace, ensure_table, run_warehouse
from cartflow.plans.landing import read_quarantine
from cartflow.schemas import BASE_SCHEMA, PARTITION_COLUMNS, TABLE_SCHEMA
from cartflow.sources.events_table import read_events
from cartflow.streaming.batches import (
    BATCHES_QUERY, INVALID_BATCHES_QUERY, start_batch_landing, start_invalid_records,
)
from cartflow.streaming.counts import start_counts
from cartflow.streaming.pipeline import LandingConfig, invalid_schema, shuffle_partitions


def _source(data_dir: str, *names: str) -> str:
    """A glob naming the topic tables of the folder; a file stream needs a folder or a glob."""
    return f"{data_dir.rstrip('/')}/{{{','.join(names)}}}.parquet"


def _fresh(spark: SparkSession, config: LandingConfig) -> LandingConfig:
    """Run-scoped landings start new checkpoints; size their state to the cluster's cores."""
    if config.state_partitions is None:
        config.state_partitions = spark.sparkContext.defaultParallelism
    return config


def finish(*queries: StreamingQuery) -> None:
    """Wait until all queries have read what was there; if one fails, the others are stopped."""
    try:
        while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
            next(q for q in queries if q.isActive).awaitTermination(1)
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def land_topic(spark: SparkSession, wh: Warehouse, data_dir: str, *runs: Sequence[str], name: str | None = None,
               new_fields: Sequence[T.StructField] = ()) -> None:
    """Land topic tables of a dataset folder as a stream, stopping and resuming between ``runs``.

    The table is created if it is absent, under ``name`` or one of the run's own. ``new_fields`` are
    read from the payloads, too, and land in columns of their own.
    """
    name = name or f"shop.events_{wh.root.rstrip('/').rsplit('-', 1)[-1]}"
    parse_schema, table_schema = (T.StructType([*s.fields, *new_fields]) for s in (BASE_SCHEMA, TABLE_SCHEMA))
    ensure_namespace(spark, "shop")
    ensure_table(spark, name, table_schema, wh.table_path("events"), PARTITION_COLUMNS)
    for names in runs:
        with shuffle_partitions(spark, spark.sparkContext.defaultParallelism):
            query = start_batch_landing(spark, _source(data_dir, *names), wh.table_path("events"), wh.quarantine_path("events"),
                                        wh.checkpoint_path(BATCHES_QUERY), parse_schema=parse_schema, table_schema=table_schema)
        finish(query)


RESTARTED = (("event_messages",), ("event_messages", "message_tail"))


def land_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as a stream into a fresh events table; returns the table once drained."""
    wh = run_warehouse(spark, "land_events_stream")
    land_topic(spark, wh, data_dir, ("event_messages",))
    return read_events(spark, wh.table_path("events"))


def quarantine_invalid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid records of the topic, written by a stream of their own and read back from its folder."""
    wh = run_warehouse(spark, "quarantine_invalid_stream")
    out = wh.table_path("events_invalid")
    finish(start_invalid_records(spark, _source(data_dir, "event_messages"), out, wh.checkpoint_path(INVALID_BATCHES_QUERY)))
    return spark.read.schema(invalid_schema()).parquet(out)


def land_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, stop, restart on the same checkpoint with the tail; each message lands once."""
    wh = run_warehouse(spark, "land_after_restart")
    land_topic(spark, wh, data_dir, *RESTARTED)
    return read_events(spark, wh.table_path("events"))


def quarantine_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of a stop-and-restart landing: each refused message once."""
    wh = run_warehouse(spark, "quarantine_after_restart")
    land_topic(spark, wh, data_dir, *RESTARTED)
    return read_quarantine(spark, wh.quarantine_path("events"))


def stream_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-type counts over a stop-and-restart landing stream; the final snapshot."""
    wh = run_warehouse(spark, "stream_count_by_type")
    out = None
    for names in RESTARTED:
        config = _fresh(spark, LandingConfig(source=_source(data_dir, *names), warehouse=wh.root))
        query, out = start_counts(spark, config, wh)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return spark.read.parquet(out)
