"""Landing the event topic into the events table, as a batch backfill.

The plan is the landing job's: decode each message, parse it tolerantly into
the 14 base fields, convert its event time, date it, then split it by the
landing gate into table rows and quarantined rows. Landed rows are appended to
the table partitioned by ``(event_type, event_date)``; every other message is
appended to the quarantine with its raw payload and the first reason it
fails, so that landed plus quarantined always counts each message once.

The table and the quarantine are two appends from two scans of the topic;
the quarantine scan parses only the four gate fields, which keeps the second
pass cheap and avoids caching the whole parsed topic.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.catalog import Warehouse, path_exists, run_warehouse
from cartflow.functions.json import tolerant_map
from cartflow.operators.analytics import count_by_type
from cartflow.operators.ingest import coerce_user_id
from cartflow.operators.parse import conform, decode_payload, parse_events, parse_messages
from cartflow.operators.quality import (
    LOST, OUTCOMES, REJECT_REASONS, count_outcomes, lands, lost_fault, outcome, reject_reason,
)
from cartflow.schemas import BASE_SCHEMA, REQUIRED_FIELDS, TABLE_SCHEMA
from cartflow.sinks.events_table import write_events, write_quarantine
from cartflow.sources.dataset import read_table
from cartflow.sources.events_table import read_events

GATE_SCHEMA = T.StructType([BASE_SCHEMA[name] for name in REQUIRED_FIELDS])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
])


def landed_rows(messages: DataFrame, schema: T.StructType = BASE_SCHEMA,
                table_schema: T.StructType = TABLE_SCHEMA, carry: Sequence[str] = ()) -> DataFrame:
    """Rows the landing gate lets through, in the table's columns and order, then the messages' ``carry`` columns."""
    parsed = parse_messages(messages, schema, keep=carry)
    return conform(parsed.filter(lands()), table_schema, extra=carry)


def rejected_rows(messages: DataFrame, observation: Observation | str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Every message the gate refuses: partition, offset, raw payload and first reason.

    With an ``observation`` (an ``Observation`` in batch, a metric name on a
    stream), the outcome of every message, not only of the refused ones, is
    counted as the rows are produced.
    """
    parsed = parse_messages(messages, GATE_SCHEMA, keep=("partition", "offset", *carry), keep_payload=True)
    if observation is not None:
        parsed = parsed.observe(observation, *outcome_counters())
    return (
        parsed.withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("payload").alias("value"), "reason", *carry)
    )


def outcome_counters() -> list:
    """Aggregates counting each outcome, for ``observe`` on a parsed stream or batch."""
    o = outcome()
    return [F.count(F.when(o == name, 1)).alias(name) for name in OUTCOMES]


@dataclass
class LandingRun:
    """Where a landing run wrote, and what it counted."""

    table_path: str
    quarantine_path: str
    outcomes: dict = field(default_factory=dict)


def land_messages(messages: DataFrame, warehouse: Warehouse, table: str = "events",
                  fmt: str = "parquet", carry: Sequence[str] = ()) -> LandingRun:
    """Append landed rows to the table and rejects to its quarantine; count outcomes.

    ``carry`` names columns of the messages that both keep beside their own.

    The two appends are independent jobs and are submitted together, so the
    quarantine pass uses the cores the table write leaves idle. The outcome
    counts are gathered with ``observe`` during the quarantine pass, which
    sees every message, so no extra job is run for them.
    """
    run = LandingRun(warehouse.table_path(table), warehouse.quarantine_path(table))
    with ThreadPoolExecutor(max_workers=1) as pool:
        table_write = pool.submit(write_events, landed_rows(messages, carry=carry), run.table_path, fmt=fmt)
        _write_rejects(messages, run, fmt, carry)
        table_write.result()
    return run


def _write_rejects(messages: DataFrame, run: LandingRun, fmt: str, carry: Sequence[str]) -> None:
    counted = Observation("landing_outcomes")
    write_quarantine(rejected_rows(messages, counted, carry), run.quarantine_path, fmt=fmt)
    run.outcomes = dict(counted.get)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine folder's rows; empty when nothing was refused yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


# -- jobs over a dataset folder ------------------------------------------------


def stage_parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message tolerantly parsed into the 14 base fields, bad rows kept."""
    messages = decode_payload(read_table(spark, data_dir, "event_messages"))
    return parse_events(messages, BASE_SCHEMA, keep=("partition", "offset"))


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's event-time text with its UTC instant and partition date, or nulls."""
    messages = read_table(spark, data_dir, "event_messages")
    schema = T.StructType([BASE_SCHEMA["timestamp"]])
    parsed = parse_messages(messages, schema, keep=("partition", "offset"), time_text_alias="timestamp_text")
    return parsed.select("partition", "offset", "timestamp_text", "timestamp", "event_date")


def land_events_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole topic into a fresh events table; returns the table as landed."""
    run = land_messages(read_table(spark, data_dir, "event_messages"), run_warehouse(spark, "land_events_batch"))
    return read_events(spark, run.table_path)


def landed_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship count over a fresh batch landing of the topic: landed rows per type."""
    run = land_messages(read_table(spark, data_dir, "event_messages"), run_warehouse(spark, "landed_count_by_type"))
    return count_by_type(read_events(spark, run.table_path).select("event_type"))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic and return its quarantine: every message that did not land."""
    run = land_messages(read_table(spark, data_dir, "event_messages"), run_warehouse(spark, "quarantine_rejects"))
    return read_quarantine(spark, run.quarantine_path)


def lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with an id and a type but a bad user id or time: in neither the table
    nor the invalid-record stream, and recoverable from their payload."""
    parsed = parse_messages(read_table(spark, data_dir, "event_messages"), GATE_SCHEMA,
                            keep=("partition", "offset"), keep_payload=True)
    return (
        parsed.filter(outcome() == LOST)
        .select("partition", "offset", "event_id", "event_type", F.col("payload").alias("value"),
                lost_fault().alias("fault"))
    )


def recover_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost records a replay can land: the time is valid and the user id is a whole number
    the ingest endpoint would have coerced (``"1001"``, ``1001.0``, ``" 1001"``) within 32 bits.

    Returns them as table rows with the coerced user id, ready to append; the
    rest of the lost records stay in the quarantine.
    """
    parsed = parse_messages(read_table(spark, data_dir, "event_messages"), BASE_SCHEMA, keep=(), keep_payload=True)
    raw_user = F.try_element_at(tolerant_map(F.col("payload"), "variant"), F.lit("user_id"))
    coerced = coerce_user_id(raw_user)
    fixable = (
        (outcome() == LOST) & F.col("timestamp").isNotNull() & (F.col("event_type") != "")
        & coerced.between(-(2 ** 31), 2 ** 31 - 1)
    )
    return conform(parsed.filter(fixable).withColumn("user_id", coerced.cast("int")), TABLE_SCHEMA)


def stream_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per fate: landed, invalid, lost or held back for an empty type."""
    parsed = parse_messages(read_table(spark, data_dir, "event_messages"), GATE_SCHEMA, keep=())
    return count_outcomes(parsed.select(outcome().alias("outcome")), "outcome", OUTCOMES, "messages")


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per reason, all six reasons listed."""
    rejects = rejected_rows(read_table(spark, data_dir, "event_messages"))
    return count_outcomes(rejects.select("reason"), "reason", REJECT_REASONS, "messages")

