"""Replacing whole partitions of the events table, safely against a stop at any moment.

Parquet folders have no transactions: a job that is stopped while it overwrites a partition leaves part of it.
So the new rows are first written beside the table, followed by the list of partitions that they replace.
Once that list is complete the replacement is decided, and it can be carried out as often as needed:

1. ``<table>_rewrite/rows`` gets the new rows. A stop here changes nothing.
2. ``<table>_rewrite/partitions`` gets the list. From here on :func:`finish_rewrite` completes the work.
3. The table's partitions are overwritten from the rows; those left without rows are emptied.
4. The folder is set aside, and removed if this run made it.

While a decided replacement is unfinished, appends to the table are refused, since finishing it would undo them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartflow.catalog import ensure_table, path_exists, remove_own, rename_folder
from cartflow.operators.partitions import Partition, partitions_of
from cartflow.schemas import PARTITION_COLUMNS, TABLE_SCHEMA
from cartflow.sinks.events_table import cluster_by_partition, pending_rewrite, refuse_streamed
from cartflow.sources.events_table import read_events


def replace_partitions(rows: DataFrame, path: str, partitions: Sequence[Partition]) -> None:
    """Make ``rows`` the whole content of ``partitions`` in the events table at ``path``.

    ``rows`` may be read from the table itself. Partitions for which there are none disappear.
    """
    spark = rows.sparkSession
    refuse_streamed(spark, path)
    finish_rewrite(spark, path)
    if not partitions:
        return
    folder = pending_rewrite(path)
    if path_exists(spark, folder):
        # Left by a run that stopped before it had decided anything.
        _set_aside(spark, path)
    cluster_by_partition(rows.select(*TABLE_SCHEMA.names)).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{folder}/rows")
    listed = spark.createDataFrame(list(partitions), "event_type string, event_date string")
    listed.coalesce(1).write.parquet(f"{folder}/partitions")
    remove_own(spark, finish_rewrite(spark, path))


def finish_rewrite(spark: SparkSession, path: str) -> str | None:
    """Complete a replacement that was decided but not finished; returns the folder it is set aside in."""
    folder = pending_rewrite(path)
    if not path_exists(spark, f"{folder}/partitions/_SUCCESS"):
        return None
    rows = read_events(spark, f"{folder}/rows")
    listed = {tuple(r) for r in spark.read.parquet(f"{folder}/partitions").collect()}
    overwrite(rows, path)
    empty_partitions(spark, path, sorted(listed - set(partitions_of(rows))))
    return _set_aside(spark, path)


def overwrite(rows: DataFrame, path: str) -> None:
    """Overwrite the partitions that ``rows`` belong to, and no others."""
    out = cluster_by_partition(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy(*PARTITION_COLUMNS).parquet(path)


def empty_partitions(spark: SparkSession, path: str, partitions: Sequence[Partition]) -> None:
    """Overwrite each of ``partitions`` with no rows, which removes its folder."""
    if not partitions:
        return
    name = f"rewrite_{uuid.uuid4().hex}"
    ensure_table(spark, name, TABLE_SCHEMA, path)
    try:
        others = [f for f in TABLE_SCHEMA.fields if f.name not in PARTITION_COLUMNS]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in others)
        for kind, day in partitions:
            # The empty type is kept in the folder for null.
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (event_type = {_literal(kind or None)}, event_date = {_literal(day)}) "
                      f"SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE {name}")


def _literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _set_aside(spark: SparkSession, path: str) -> str:
    done = f"{path}_rewritten/{uuid.uuid4().hex}"
    rename_folder(spark, pending_rewrite(path), done)
    return done
