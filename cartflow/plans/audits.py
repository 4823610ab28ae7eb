"""Audit and reporting jobs over a dataset folder.

Each job reads its tables by name from the folder and returns a DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.catalog import run_warehouse
from cartflow.functions.eventtime import utc_date_text
from cartflow.operators import analytics, audit
from cartflow.operators.parse import conform, parse_messages
from cartflow.operators.quality import lands
from cartflow.schemas import TABLE_SCHEMA
from cartflow.sinks.events_table import write_events
from cartflow.sources.dataset import read_table
from cartflow.sources.events_table import read_events

READ_TYPES = ("add_to_cart", "checkout")
READ_DATES = ("2024-02-10", "2024-02-16")


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets, size and create-time span of each topic partition."""
    return audit.topic_partition_summary(read_table(spark, data_dir, "event_messages", spread_out=False))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once: same key and payload bytes at other offsets."""
    return audit.redelivered_messages(read_table(spark, data_dir, "event_messages"))


def key_mismatch_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key is not their payload's session id."""
    return audit.key_mismatch_messages(read_table(spark, data_dir, "event_messages"))


def restart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the topic read after a restart re-read, changed and added, per partition."""
    return audit.restart_overlap(
        read_table(spark, data_dir, "event_messages", spread_out=False),
        read_table(spark, data_dir, "message_tail", spread_out=False),
    )


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids occurring more than once in the events table."""
    return audit.duplicate_event_ids(read_table(spark, data_dir, "event_history", spread_out=False))


def retried_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request bodies received more than once."""
    return audit.retried_requests(read_table(spark, data_dir, "api_requests"))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship query: rows per event type in the events table."""
    return analytics.count_by_type(read_table(spark, data_dir, "event_history", spread_out=False))


def count_by_type_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event type and day, reading only the two partition columns."""
    return analytics.count_by_type_and_date(read_table(spark, data_dir, "event_history", spread_out=False))


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of the events table with their size and time span."""
    return analytics.partition_inventory(read_table(spark, data_dir, "event_history", spread_out=False))


def read_events_pruned(
    spark: SparkSession,
    data_dir: str,
    types: tuple[str, ...] | None = READ_TYPES,
    dates: tuple[str, str] | None = READ_DATES,
) -> DataFrame:
    """Events of chosen types and days.

    Both filters go to the scan of the given table: a table laid out by type and day reads only the
    matching folders, a plain one skips the row groups that cannot match.
    """
    events = conform(read_table(spark, data_dir, "event_history", spread_out=False), TABLE_SCHEMA)
    if types is not None:
        events = events.filter(F.col("event_type").isin(list(types)))
    if dates is not None:
        events = events.filter(F.col("event_date").between(*dates))
    return events


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start day, how many visits of the landed topic reach each shopping step."""
    from cartflow.plans.landing import landed_rows

    landed = landed_rows(read_table(spark, data_dir, "event_messages"))
    return analytics.session_funnel(landed.select("session_id", "event_type", "event_date"))


def event_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the landed topic's events arrive, per create day and type, in day buckets."""
    messages = read_table(spark, data_dir, "event_messages").withColumn("_created", F.col("timestamp"))
    parsed = parse_messages(messages, keep=("_created",))
    landed = parsed.filter(lands()).withColumn("created_date", utc_date_text(F.col("_created")))
    return analytics.lateness_by_day(landed.select("created_date", "event_type", "event_date"))


def partition_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, then its tail, as two appends; report which partitions need compacting.

    The tail's late events add small files to old date partitions; each
    partition's files, bytes and rows are measured from the table's scan, and
    partitions with more files than their size needs are flagged.
    """
    from cartflow.plans.landing import land_messages

    wh = run_warehouse(spark, "partition_compaction_plan")
    run = land_messages(read_table(spark, data_dir, "event_messages"), wh)
    land_messages(read_table(spark, data_dir, "message_tail"), wh)
    files = analytics.partition_files(spark, run.table_path)
    return analytics.compaction_plan(files)


def late_event_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older date partitions the topic tail writes into, with their late row counts."""
    tail = read_table(spark, data_dir, "message_tail").withColumn("_created", F.col("timestamp"))
    parsed = parse_messages(tail, keep=("_created",))
    landed = parsed.filter(lands()).withColumn("created_date", utc_date_text(F.col("_created")))
    return analytics.late_partitions(landed)


# -- reference SQL (DuckDB dialect) over the same tables, used by the tests ----

COUNT_BY_TYPE_SQL = """
SELECT event_type, count(*) AS "count" FROM event_history GROUP BY event_type
"""

COUNT_BY_TYPE_AND_DATE_SQL = """
SELECT event_type, event_date, count(*) AS "count" FROM event_history GROUP BY event_type, event_date
"""

PARTITION_INVENTORY_SQL = """
SELECT event_type, event_date, count(*) AS "rows",
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM event_history GROUP BY event_type, event_date
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS copies,
       count(DISTINCT (event_id, event_type, user_id, product_id, session_id, location, device,
                       "timestamp", event_date, ip_address, category, quantity, price, order_id,
                       amount)) AS distinct_rows
FROM event_history GROUP BY event_id HAVING count(*) > 1
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("timestamp") AS first_created, max("timestamp") AS last_created
FROM event_messages GROUP BY "partition"
"""

REDELIVERED_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM event_messages GROUP BY key, value HAVING count(*) > 1
"""

RESTART_OVERLAP_SQL = """
SELECT t."partition",
       min(t."offset") FILTER (WHERE m."offset" IS NOT NULL) AS reread_from,
       max(t."offset") FILTER (WHERE m."offset" IS NOT NULL) AS reread_to,
       count(m."offset") AS reread,
       count(*) FILTER (WHERE m."offset" IS NOT NULL AND (t.key IS DISTINCT FROM m.key
             OR t.value IS DISTINCT FROM m.value OR t."timestamp" IS DISTINCT FROM m."timestamp")) AS changed,
       count(*) FILTER (WHERE m."offset" IS NULL) AS new_messages
FROM message_tail t LEFT JOIN event_messages m
  ON t.topic = m.topic AND t."partition" = m."partition" AND t."offset" = m."offset"
GROUP BY t."partition"
"""

RETRIED_REQUESTS_SQL = """
SELECT body, count(*) AS requests, min(request_id) AS first_request_id, max(received_at) AS last_received_at
FROM api_requests GROUP BY body HAVING count(*) > 1
"""

READ_EVENTS_PRUNED_SQL = """
SELECT * FROM event_history
WHERE event_type IN ('add_to_cart', 'checkout') AND event_date BETWEEN '2024-02-10' AND '2024-02-16'
"""
