"""Partitions of the events table: which ones rows belong to, and reading only those.

A partition is an ``(event_type, event_date)`` pair. Lists of them hold one short entry for each folder of
the table, as Spark's own file index does on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Partition = tuple[str, str]


def partitions_of(events: DataFrame) -> list[Partition]:
    """The distinct partitions that ``events`` belong to."""
    return [(r["event_type"], r["event_date"]) for r in events.select("event_type", "event_date").distinct().collect()]


def _name() -> Column:
    return F.concat("event_date", F.lit("/"), "event_type")


def in_partitions(events: DataFrame, partitions: Sequence[Partition]) -> DataFrame:
    """Rows of the table in ``partitions``. The filter is on partition columns alone, so no other folder is opened."""
    return events.filter(_name().isin([f"{day}/{kind}" for kind, day in partitions]))
