"""Moving the events table to another storage format, and landing into it from then on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.catalog import ensure_table, run_warehouse
from cartflow.operators.parse import conform
from cartflow.plans.evolution import _history_table, _table_name
from cartflow.plans.streams import _fresh, _source
from cartflow.schemas import PARTITION_COLUMNS, TABLE_SCHEMA
from cartflow.sinks.events_table import write_events
from cartflow.sources.events_table import read_events
from cartflow.streaming.batches import BATCHES_QUERY, start_batch_landing
from cartflow.streaming.pipeline import LandingConfig, shuffle_partitions


class IncompleteCopy(RuntimeError):
    """Partitions of a copied table that differ from the original."""


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """The events table ``name``, whatever its format, with the empty event type as it was written."""
    # Folders that were written by path are made known to the catalog.
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    events = spark.table(name)
    return conform(events.withColumn("event_type", F.coalesce("event_type", F.lit(""))), TABLE_SCHEMA)


def partition_checksums(events: DataFrame) -> DataFrame:
    """Rows of each partition and the sum of their hashes, which does not depend on their order."""
    columns = [F.col(c) for c in TABLE_SCHEMA.names]
    code = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
    return events.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"), F.sum(code).alias("checksum"))


def copy_table(spark: SparkSession, source: str, name: str, location: str, fmt: str) -> None:
    """Copy the events table at ``source`` into a new table ``name`` stored as ``fmt``; fails unless every partition arrived whole."""
    events = read_events(spark, source)
    ensure_table(spark, name, TABLE_SCHEMA, location, fmt=fmt)
    write_events(events, location, fmt=fmt)
    check_copy(events, read_named(spark, name))


def different_partitions(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Partitions of which ``copy`` lacks, adds or changes a row.

    What both hold cancels out, so each table is listed and read once.
    """
    more, less = partition_checksums(original), partition_checksums(copy)
    less = less.withColumns({"rows": -F.col("rows"), "checksum": -F.col("checksum")})
    left = more.union(less).groupBy(*PARTITION_COLUMNS).agg(F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum"))
    return left.filter("rows != 0 or checksum != 0").select(*PARTITION_COLUMNS)


def check_copy(original: DataFrame, copy: DataFrame) -> None:
    """Fail if any partition of ``copy`` lacks, adds or changes a row."""
    wrong = different_partitions(original, copy).limit(20).collect()
    if wrong:
        raise IncompleteCopy("these partitions differ: " + ", ".join(f"{r.event_type}/{r.event_date}" for r in wrong))


def migrate_events_table(spark: SparkSession, data_dir: str, fmt: str = "orc") -> DataFrame:
    """Move the history's table to ``fmt``, land the topic in it as a stream, and return it, read by name."""
    wh = run_warehouse(spark, "migrate_events_table")
    old, new, name = wh.table_path("events"), wh.table_path(f"events_{fmt}"), _table_name(spark, f"events_{fmt}")
    _history_table(spark, data_dir, old)
    copy_table(spark, old, name, new, fmt)
    source = _source(data_dir, "event_messages")
    with shuffle_partitions(spark, _fresh(spark, LandingConfig(source=source)).state_partitions):
        query = start_batch_landing(spark, source, new, wh.quarantine_path("events"), wh.checkpoint_path(BATCHES_QUERY), fmt)
        query.awaitTermination()
    return read_named(spark, name)
