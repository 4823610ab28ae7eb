"""A summary of the events table by type and day that is kept as a table of its own.

Refreshing it costs in proportion to what is new. The rows of each partition are counted first, which reads no
column. Only partitions whose count differs from the summary's are summarised again, and only their rows are
appended, numbered by refresh. A reader takes the latest row of each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.catalog import path_exists
from cartflow.operators.partitions import in_partitions, partitions_of
from cartflow.schemas import PARTITION_COLUMNS
from cartflow.sources.events_table import read_events

SUMMARY_SCHEMA = "event_type string, event_date string, events bigint, users bigint, sessions bigint, refresh int"
SUMMARY_COLUMNS = (*PARTITION_COLUMNS, "events", "users", "sessions", "refreshed")


def summarise_days(events: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct sessions per event type and day."""
    return events.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"), F.count_distinct("session_id").alias("sessions"))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The latest row of each partition with the ``refresh`` that wrote it, emptied partitions with no events."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    rows = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    last = F.max_by(F.struct("events", "users", "sessions", "refresh"), "refresh").alias("last")
    return rows.groupBy(*PARTITION_COLUMNS).agg(last).select(*PARTITION_COLUMNS, "last.*")


def refresh_summary(spark: SparkSession, table_path: str, summary_path: str) -> DataFrame:
    """Bring the summary at ``summary_path`` up to date with the events table, and return it.

    ``refreshed`` marks the rows that this refresh wrote anew; when it builds the first summary, none are.
    The table is only ever appended to or rewritten by partition, so equal counts mean equal rows, unless a
    rewrite put as many others in their place; delete the summary after such a change.
    """
    events, before = read_events(spark, table_path), read_summary(spark, summary_path)
    latest = before.agg(F.max("refresh")).first()[0]
    number = 0 if latest is None else latest + 1
    now = events.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("now"))
    compared = now.join(before.select(*PARTITION_COLUMNS, "events"), list(PARTITION_COLUMNS), "full")
    changed = partitions_of(compared.filter(F.coalesce("now", F.lit(0)) != F.coalesce("events", F.lit(0))))
    if changed:
        listed = spark.createDataFrame(changed, "event_type string, event_date string")
        fresh = listed.join(summarise_days(in_partitions(events, changed)), list(PARTITION_COLUMNS), "left").na.fill(0)
        fresh.withColumn("refresh", F.lit(number)).coalesce(1).write.mode("append").parquet(summary_path)
    summary = read_summary(spark, summary_path).filter("events > 0")
    return summary.withColumn("refreshed", (F.col("refresh") == number) & F.lit(number > 0)).select(*SUMMARY_COLUMNS)
