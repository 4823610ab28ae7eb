"""Landing the topic again after its checkpoint was lost, without landing anything twice.

A new checkpoint starts at the first offset, so nearly all messages have landed before. Each micro-batch is
compared with the table partitions that it touches, and only rows that they lack are appended. That makes
the append idempotent: a batch that is repeated after a stop, or a second replay, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.catalog import Warehouse
from cartflow.operators.joins import scratch_table
from cartflow.operators.partitions import in_partitions, partitions_of
from cartflow.plans.landing import landed_rows, read_quarantine, rejected_rows
from cartflow.sinks.events_table import refuse_streamed, write_events, write_quarantine
from cartflow.sources.events_table import read_events
from cartflow.sources.topic import read_topic

REPLAY_QUERY = "events_table_replay"


def append_missing(rows: DataFrame, path: str, spark: SparkSession | None = None) -> None:
    """Append those of ``rows`` that have no equal row in the events table at ``path``; of equal ones, one.

    Rows are equal when all columns are, null with null and NaN with NaN. Rows of the table are moved for the
    comparison only if they share an event id with a new one.
    """
    spark = spark or rows.sparkSession
    with scratch_table(rows.distinct(), spark) as new:
        held = in_partitions(read_events(spark, path), partitions_of(new))
        held = held.join(new.select("event_id").distinct(), "event_id", "left_semi").select(*new.columns)
        write_events(new.subtract(held), path)


def append_missing_rejects(rejects: DataFrame, path: str, spark: SparkSession | None = None) -> None:
    """Append refused messages that the quarantine at ``path`` lacks."""
    spark = spark or rejects.sparkSession
    with scratch_table(rejects.distinct(), spark) as new:
        first = new.agg(F.min("offset")).first()[0]
        if first is not None:
            held = read_quarantine(spark, path).filter(F.col("offset") >= first)
            write_quarantine(new.subtract(held), path)


def start_replay(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    table: str = "events",
    source_format: str = "parquet",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    **source_options: str,
) -> StreamingQuery:
    """Start reading the topic at ``source`` from its first offset into a table that holds most of it.

    Ends when everything that was there at the start is read. ``checkpoint`` must be a new one. The table must
    be one that is written in batches: a stream's file sink keeps a log of its own that hides other rows.
    """
    path, quarantine = warehouse.table_path(table), warehouse.quarantine_path(table)
    refuse_streamed(spark, path)
    messages = read_topic(spark, source, fmt=source_format, max_files_per_trigger=max_files_per_trigger, **source_options)

    def land(batch: DataFrame, batch_id: int) -> None:
        # The session of the job, unlike the batch's own, plans joins and writes by what it finds.
        append_missing(landed_rows(batch), path, spark)
        append_missing_rejects(rejected_rows(batch), quarantine, spark)

    started = messages.writeStream.queryName(REPLAY_QUERY).trigger(availableNow=True)
    return started.option("checkpointLocation", checkpoint or warehouse.checkpoint_path(REPLAY_QUERY)).foreachBatch(land).start()
