"""Aggregations over the events table.

All are hash aggregates with a partial aggregate in every task before the
shuffle, so the exchanged data is one row per group and task, whatever the
skew of the input. They read only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.schemas import TABLE_SCHEMA


def count_by_type(df: DataFrame) -> DataFrame:
    """Rows per exact ``event_type``; copies and repeated ids count."""
    return df.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def count_by_type_and_date(df: DataFrame) -> DataFrame:
    """Rows per ``(event_type, event_date)``: the shape of the table's partitions."""
    return df.select("event_type", "event_date").groupBy("event_type", "event_date").agg(
        F.count(F.lit(1)).alias("count")
    )


def partition_inventory(df: DataFrame) -> DataFrame:
    """Per partition: row count and the first and last event time."""
    return df.groupBy("event_type", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def late_partitions(landed_with_created: DataFrame) -> DataFrame:
    """Partitions receiving late rows: rows dated before their message's create date.

    Expects landed rows with ``created_date`` (the UTC date of the message's
    create time as ``yyyy-MM-dd``); text comparison of ISO dates is date order.
    """
    late = landed_with_created.filter(F.col("event_date") < F.col("created_date"))
    return late.groupBy("event_type", "event_date").agg(F.count(F.lit(1)).alias("late_rows"))


# Steps of a shopping visit, in order.
FUNNEL_STEPS = ("product_view", "add_to_cart", "checkout", "payment_success")


def session_funnel(landed: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Visits reaching each funnel step, per day the visit started, with step conversion.

    A visit is a ``session_id``; it reaches step *k* when it holds an event of
    step *k* or a later one. The per-visit furthest step is a partial
    aggregate (max, min), so one very busy session costs one row per task,
    and the per-day counts are another small aggregate.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("event_type")).cast("int")
    visits = (
        landed.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.max(rank).alias("_furthest"), F.min("event_date").alias("event_date"))
        .filter(F.col("_furthest") > 0)
    )
    reached = visits.select("event_date", F.explode(F.sequence(F.lit(1), F.col("_furthest"))).alias("step_no"))
    counts = reached.groupBy("event_date", "step_no").agg(F.count(F.lit(1)).alias("sessions"))
    day = Window.partitionBy("event_date")
    first = F.max(F.when(F.col("step_no") == 1, F.col("sessions"))).over(day)
    return counts.select(
        "event_date",
        F.element_at(F.array(*[F.lit(s) for s in steps]), F.col("step_no")).alias("step"),
        "step_no", "sessions",
        F.round(F.col("sessions") / first, 6).alias("conversion"),
    )


# Lateness buckets in whole days between the event's date and its message's create date.
LATENESS_BUCKETS = (("future", None, -1), ("on_time", 0, 0), ("1_day", 1, 1), ("2_to_7_days", 2, 7),
                    ("8_to_30_days", 8, 30), ("31_to_365_days", 31, 365), ("over_a_year", 366, None))


def lateness_by_day(landed_with_created: DataFrame) -> DataFrame:
    """Landed rows per create day, event type and lateness bucket.

    Expects landed rows with ``created_date`` (UTC create date of the message,
    ``yyyy-MM-dd``). Lateness is the whole days from ``event_date`` to
    ``created_date``; negative means the event claims a time after its message.
    """
    days = F.datediff(F.to_date("created_date"), F.to_date("event_date"))
    bucket = None
    for name, lo, hi in LATENESS_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return landed_with_created.groupBy(
        "created_date", "event_type", bucket.alias("lateness")
    ).agg(F.count(F.lit(1)).alias("rows"), F.max(days).alias("max_days_late"))


def partition_files(spark, table_path: str, schema=None) -> DataFrame:
    """Files, bytes and rows per (event_type, event_date) partition of a landed table.

    Read from the table's own scan: every row carries its file's path and size
    in the file source's ``_metadata`` column, so no separate listing or
    driver-side walk is needed.
    """
    scan = spark.read.schema(schema or TABLE_SCHEMA).parquet(table_path)
    per_file = scan.select(
        F.coalesce(F.col("event_type"), F.lit("")).alias("event_type"), "event_date",
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"),
    ).groupBy("event_type", "event_date", "_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_bytes").alias("_bytes")
    )
    return per_file.groupBy("event_type", "event_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
        F.sum("_rows").cast("bigint").alias("rows"),
    )


def compaction_plan(files: DataFrame, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Partitions worth compacting: more than one file and files smaller than the target on average.

    ``target_files`` is how many files of the target size the partition needs.
    """
    avg = F.col("bytes") / F.col("files")
    return files.withColumn("avg_file_bytes", avg.cast("bigint")).withColumn(
        "target_files", F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("bigint")
    ).withColumn("compact", (F.col("files") > F.col("target_files")) & (avg < F.lit(target_bytes)))
