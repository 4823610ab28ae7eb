"""Landing a topic as a stream into plain tables, which may also hold rows written in batch.

Spark's own file sink keeps a log that hides all other files of a folder, so it can't continue a table that was
copied or backfilled. Here each micro-batch is first written beside the table. Spark marks it complete, which
fixes its content; then its files move into the table's partitions one by one. A batch that is repeated
after a stop is written anew if it was incomplete, else only the files not yet moved are. So each batch lands once.

A topic kept as files may hold messages again that were read before a stop; :mod:`cartflow.streaming.consumed`
leaves them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartflow.catalog import move_tree, path_exists
from cartflow.operators.parse import parse_messages
from cartflow.operators.quality import invalid_records
from cartflow.plans.landing import landed_rows, rejected_rows
from cartflow.schemas import BASE_SCHEMA, PARTITION_COLUMNS, TABLE_SCHEMA
from cartflow.sinks.events_table import cluster_by_partition, refuse_streamed
from cartflow.sources.topic import read_topic
from cartflow.streaming.consumed import unread_messages
from cartflow.streaming.pipeline import CheckpointMismatch

BATCHES_QUERY, INVALID_BATCHES_QUERY = "events_table_batches", "invalid_record_batches"


@dataclass(frozen=True)
class Output:
    """A folder and the rows that it gets of each micro-batch of messages."""

    path: str
    rows: Callable[[DataFrame], DataFrame]
    fmt: str = "parquet"
    partition_by: Sequence[str] = ()

    def write(self, messages: DataFrame, staged: str) -> None:
        rows = self.rows(messages)
        rows = cluster_by_partition(rows, self.partition_by)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).format(self.fmt).save(staged)


def start_outputs(
    spark: SparkSession,
    source: str,
    outputs: Sequence[Output],
    checkpoint: str,
    name: str,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch of the topic at ``source`` to ``outputs``; ends when it is read.

    Refused if another checkpoint has fed the first output: a new one would repeat what has landed.
    """
    for output in outputs:
        refuse_streamed(spark, output.path)
    batches = f"{outputs[0].path}_batches"
    if path_exists(spark, batches) and not path_exists(spark, f"{checkpoint}/offsets"):
        raise CheckpointMismatch(f"{outputs[0].path} was fed through another checkpoint than {checkpoint}; resume on that one")
    # Batches are numbered anew for each checkpoint, so they are kept apart.
    run = f"{batches}/{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}"

    def land(batch: DataFrame, batch_id: int) -> None:
        staged = {f"{run}/{batch_id}/{i}": output for i, output in enumerate(outputs)}
        if not all(path_exists(spark, f"{folder}/_SUCCESS") for folder in staged):
            messages = batch if source_format == "kafka" else unread_messages(batch, f"{run}/consumed", batch_id)
            inherited = inheritable_thread_target(batch.sparkSession)
            # The outputs are independent: while one is slow to finish, the next uses the free cores.
            with ThreadPoolExecutor(len(staged)) as pool:
                writes = [pool.submit(inherited(output.write), messages, folder) for folder, output in staged.items()]
                for write in writes:
                    write.result()
        for folder, output in staged.items():
            move_tree(spark, folder, output.path)

    messages = read_topic(spark, source, fmt=source_format, max_files_per_trigger=max_files_per_trigger)
    started = messages.writeStream.queryName(name).trigger(availableNow=True)
    return started.option("checkpointLocation", checkpoint).foreachBatch(land).start()


def start_batch_landing(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    parse_schema: T.StructType = BASE_SCHEMA,
    table_schema: T.StructType = TABLE_SCHEMA,
) -> StreamingQuery:
    """Start landing the topic at ``source``, from its first offset, in a table stored as ``fmt``; ends when it is read.

    Messages that do not land go to the quarantine, a folder of Parquet files.
    """
    table = Output(table_path, lambda messages: landed_rows(messages, parse_schema, table_schema), fmt, PARTITION_COLUMNS)
    return start_outputs(spark, source, [table, Output(quarantine_path, rejected_rows)], checkpoint, BATCHES_QUERY,
                         source_format, max_files_per_trigger)


def start_invalid_records(spark: SparkSession, source: str, path: str, checkpoint: str, source_format: str = "parquet",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start writing every parsed record that lacks an event id or a type, in full, to the folder ``path``."""
    def invalid(messages: DataFrame) -> DataFrame:
        return invalid_records(parse_messages(messages, keep=()))

    return start_outputs(spark, source, [Output(path, invalid)], checkpoint, INVALID_BATCHES_QUERY, source_format, max_files_per_trigger)
