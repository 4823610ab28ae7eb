"""Keeping the events table right over time: replays, summaries, erasure and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.catalog import Warehouse, run_warehouse
from cartflow.operators.partitions import in_partitions, partitions_of
from cartflow.operators.summary import refresh_summary
from cartflow.plans.evolution import _history_table
from cartflow.plans.landing import land_messages
from cartflow.plans.streams import _source
from cartflow.sinks.rewrite import finish_rewrite, replace_partitions
from cartflow.sources.dataset import read_table
from cartflow.sources.events_table import read_events
from cartflow.streaming.replay import start_replay

MONITORING_USER = 424242


def erase_from_table(spark: SparkSession, path: str, user_ids: Sequence[int]) -> None:
    """Remove every event of ``user_ids`` from the table at ``path``, rewriting only partitions that hold one.

    If a run stops midway, call it again: no other row is lost, and no file with an erased row stays.
    """
    finish_rewrite(spark, path)
    events, theirs = read_events(spark, path), F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    partitions = partitions_of(events.filter(theirs))
    replace_partitions(in_partitions(events, partitions).filter(~theirs), path, partitions)


def deduplicate_table(spark: SparkSession, path: str) -> None:
    """Leave one of each set of rows that are equal in all columns, rewriting only partitions that hold copies."""
    finish_rewrite(spark, path)
    events = read_events(spark, path)
    partitions = partitions_of(events.groupBy(*events.columns).count().filter("count > 1"))
    replace_partitions(in_partitions(events, partitions).distinct(), path, partitions)


def _landed_history(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """A table that starts as ``event_history`` and has had ``event_messages`` landed in it."""
    wh = run_warehouse(spark, job)
    _history_table(spark, data_dir, wh.table_path("events"))
    land_messages(read_table(spark, data_dir, "event_messages"), wh)
    return wh


def replay_after_lost_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic from its first offset into a table that already holds most of it; returns the whole table."""
    wh = _landed_history(spark, data_dir, "replay_after_lost_checkpoint")
    query = start_replay(spark, _source(data_dir, "event_messages", "message_tail"), wh)
    query.awaitTermination()
    return read_events(spark, wh.table_path("events"))


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the history by type and day, land the topic, and refresh only what received rows."""
    wh = run_warehouse(spark, "refresh_daily_summary")
    table, summary = wh.table_path("events"), wh.table_path("events_by_day")
    _history_table(spark, data_dir, table)
    refresh_summary(spark, table, summary)
    land_messages(read_table(spark, data_dir, "event_messages"), wh)
    return refresh_summary(spark, table, summary)


def erase_users(spark: SparkSession, data_dir: str, user_ids: Sequence[int] = (MONITORING_USER,)) -> DataFrame:
    """Erase all events of ``user_ids`` from the history's table; returns what is left."""
    path = run_warehouse(spark, "erase_users").table_path("events")
    _history_table(spark, data_dir, path)
    erase_from_table(spark, path, user_ids)
    return read_events(spark, path)


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the copies that redelivered messages and retried requests left in the table; returns what is left."""
    path = _landed_history(spark, data_dir, "deduplicate_events").table_path("events")
    deduplicate_table(spark, path)
    return read_events(spark, path)
