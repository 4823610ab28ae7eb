"""The landing job as Structured Streaming queries.

Three queries read the topic side by side, each with its own sibling
checkpoint folder under the warehouse root:

* ``events_table_writer`` parses, gates and appends landed rows to the events
  table, partitioned by ``(event_type, event_date)``, one commit per
  micro-batch (the file sink's commit log makes a replayed batch a no-op);
* ``quarantine_writer`` appends every refused message with its raw payload
  and first reason, and reports the outcome counts of each batch as observed
  metrics;
* ``invalid_records`` is the side stream of parsed rows lacking an id or a
  type, written in full to its own folder (and optionally to the console).

No watermark is set: an event of any age lands in the partition of its own
date. For a topic kept as files, each ``(topic, partition, offset)`` is
passed once for the life of the checkpoint (:mod:`cartflow.streaming.offsets`),
which is what a broker source guarantees by itself.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartflow.catalog import (
    Warehouse, ensure_namespace, ensure_table, has_commits, has_data, path_exists, warehouse_from_conf,
)
from cartflow.operators.parse import conform, parse_messages
from cartflow.operators.quality import invalid_records, lands
from cartflow.plans.landing import rejected_rows
from cartflow.schemas import BASE_SCHEMA, PARTITION_COLUMNS, TABLE_SCHEMA
from cartflow.sinks.events_table import salt_by_partition
from cartflow.sources.topic import read_topic
from cartflow.streaming.offsets import drop_consumed

FILE_FORMATS = ("parquet", "orc", "json", "csv")
TABLE_QUERY, QUARANTINE_QUERY, INVALID_QUERY = "events_table_writer", "quarantine_writer", "invalid_records"


class CheckpointMismatch(RuntimeError):
    """A table with commits was paired with a new, empty checkpoint."""


@dataclass
class LandingConfig:
    """Where to read, where to land, and how to run."""

    source: str
    warehouse: str | None = None
    source_format: str = "parquet"
    table: str = "events"
    namespace: str = "shop"
    table_format: str = "parquet"
    available_now: bool = True
    processing_time: str | None = None
    max_files_per_trigger: int | None = None
    files_per_partition: int = 4
    once_per_offset: bool = True
    with_invalid_stream: bool = True
    console_invalid: bool = False
    parse_schema: T.StructType = BASE_SCHEMA
    table_schema: T.StructType = TABLE_SCHEMA
    source_options: dict = field(default_factory=dict)
    catalog_name: str | None = None  # defaults to `namespace`.`table`
    state_partitions: int | None = None  # shuffle partitions of a new checkpoint's stateful steps


def _trigger(writer, config: LandingConfig):
    if config.processing_time:
        return writer.trigger(processingTime=config.processing_time)
    if config.available_now:
        return writer.trigger(availableNow=True)
    return writer


@dataclass
class LandingPipeline:
    """The running queries of one landing deployment."""

    spark: SparkSession
    warehouse: Warehouse
    config: LandingConfig
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    @property
    def table_path(self) -> str:
        return self.warehouse.table_path(self.config.table)

    @property
    def quarantine_path(self) -> str:
        return self.warehouse.quarantine_path(self.config.table)

    @property
    def invalid_path(self) -> str:
        return f"{self.warehouse.table_path(self.config.table)}_invalid"

    def drain(self) -> None:
        """Wait until every query has consumed what was available (``availableNow`` runs).

        A query that fails stops the others.
        """
        try:
            while (active := [q for q in self.queries.values() if q.isActive]) and not self._failed():
                active[0].awaitTermination(1)
        finally:
            self.stop()

    def await_termination(self, timeout: int | None = None) -> None:
        """Block until any query of this pipeline ends (or fails), then stop them all."""
        end = None if timeout is None else time.monotonic() + timeout
        try:
            while all(q.isActive for q in self.queries.values()) and (end is None or time.monotonic() < end):
                next(iter(self.queries.values())).awaitTermination(1)
        finally:
            self.stop()

    def _failed(self) -> bool:
        return any(not q.isActive and q.exception() is not None for q in self.queries.values())

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()
        for q in self.queries.values():
            if q.exception() is not None:
                raise q.exception()

    def outcome_metrics(self) -> dict:
        """Outcome counts of the last quarantine batch, as observed metrics."""
        q = self.queries.get(QUARANTINE_QUERY)
        progress = q.lastProgress if q else None
        if not progress:
            return {}
        return progress.get("observedMetrics", {}).get("landing_outcomes", {})


def topic_stream(spark: SparkSession, config: LandingConfig,
                 prepare: Callable[[DataFrame], DataFrame] = lambda messages: messages) -> DataFrame:
    """The topic as a stream, once per offset when it is file-backed.

    ``prepare`` is applied first. It must keep ``topic``, ``partition`` and ``offset``, and spares the
    once-per-offset step, which runs in Python, rows and columns that the query does not need.
    """
    src = read_topic(spark, config.source, fmt=config.source_format,
                     max_files_per_trigger=config.max_files_per_trigger, **config.source_options)
    src = prepare(src)
    if config.once_per_offset and config.source_format != "kafka":
        src = drop_consumed(src)
    return src


def _check_pairing(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    if has_commits(spark, sink_path) and not path_exists(spark, f"{checkpoint}/commits"):
        raise CheckpointMismatch(
            f"{sink_path} already has commits but checkpoint {checkpoint} is new; "
            "a new checkpoint would skip or repeat data. Resume on the original checkpoint."
        )
    if not has_commits(spark, sink_path) and has_data(spark, sink_path):
        raise CheckpointMismatch(f"{sink_path} holds rows written in batch, which a stream's commit log would hide")


def start_pipeline(spark: SparkSession, config: LandingConfig) -> LandingPipeline:
    """Start the landing queries. Fails before starting when no warehouse root is set.

    ``state_partitions`` sets how many partitions the once-per-offset state
    and the write shuffle use; a new checkpoint records it, and a resumed one
    keeps the number it was started with.
    """
    with shuffle_partitions(spark, config.state_partitions):
        return _start(spark, config)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Queries started inside use ``n`` shuffle (and state) partitions; ``None`` keeps the session's."""
    if n is None:
        yield
        return
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _start(spark: SparkSession, config: LandingConfig) -> LandingPipeline:
    wh = warehouse_from_conf(spark, config.warehouse, config.namespace)
    pipe = LandingPipeline(spark, wh, config)
    table_cp = wh.checkpoint_path(TABLE_QUERY)
    quarantine_cp = wh.checkpoint_path(QUARANTINE_QUERY)
    invalid_cp = wh.checkpoint_path(INVALID_QUERY)
    _check_pairing(spark, pipe.table_path, table_cp)
    _check_pairing(spark, pipe.quarantine_path, quarantine_cp)

    ensure_namespace(spark, config.namespace)
    name = config.catalog_name or f"`{config.namespace}`.`{config.table}`"
    ensure_table(spark, name, config.table_schema, pipe.table_path, PARTITION_COLUMNS, config.table_format)
    try:
        _start_queries(spark, config, pipe, name, (table_cp, quarantine_cp, invalid_cp))
    except Exception:
        # Never leave half a deployment running.
        for q in pipe.queries.values():
            if q.isActive:
                q.stop()
        raise
    return pipe


def _start_queries(spark: SparkSession, config: LandingConfig, pipe: LandingPipeline, name: str,
                   checkpoints: tuple[str, str, str]) -> None:
    table_cp, quarantine_cp, invalid_cp = checkpoints
    landed = conform(parse_messages(topic_stream(spark, config), config.parse_schema, keep=()).filter(lands()),
                     config.table_schema)
    landed = salt_by_partition(landed, PARTITION_COLUMNS, config.files_per_partition)
    w = (landed.writeStream.queryName(TABLE_QUERY).outputMode("append").format(config.table_format)
         .option("checkpointLocation", table_cp))
    if config.table_format in FILE_FORMATS:
        # A file sink: partition folders and the commit log live under the table path.
        w = w.partitionBy(*PARTITION_COLUMNS).option("path", pipe.table_path)
        pipe.queries[TABLE_QUERY] = _trigger(w, config).start()
    else:
        # A table format (Iceberg, Delta) commits through its catalog table, which
        # carries the partitioning; needs that format's package (untested here).
        pipe.queries[TABLE_QUERY] = _trigger(w, config).toTable(name)

    rejects = rejected_rows(topic_stream(spark, config), "landing_outcomes")
    side_format = config.table_format if config.table_format in FILE_FORMATS else "parquet"
    w = (rejects.writeStream.queryName(QUARANTINE_QUERY).outputMode("append").format(side_format)
         .option("path", pipe.quarantine_path).option("checkpointLocation", quarantine_cp))
    pipe.queries[QUARANTINE_QUERY] = _trigger(w, config).start()

    if config.with_invalid_stream:
        parsed = parse_messages(topic_stream(spark, config), config.parse_schema, keep=())
        invalid = invalid_records(parsed).select(*config.parse_schema.fieldNames(), "event_date")
        if config.console_invalid:
            w = invalid.writeStream.format("console").option("truncate", "false")
        else:
            w = invalid.writeStream.format(side_format).option("path", pipe.invalid_path)
        w = w.queryName(INVALID_QUERY).outputMode("append").option("checkpointLocation", invalid_cp)
        pipe.queries[INVALID_QUERY] = _trigger(w, config).start()


def invalid_schema(parse_schema: T.StructType = BASE_SCHEMA) -> T.StructType:
    """Columns of the invalid-record output: parsed fields (time converted), then event_date."""
    fields = [T.StructField(f.name, T.TimestampType() if f.name == "timestamp" else f.dataType)
              for f in parse_schema.fields]
    return T.StructType(fields + [T.StructField("event_date", T.StringType())])
