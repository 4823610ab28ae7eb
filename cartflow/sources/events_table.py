"""Reading the partitioned events table.

The table is a folder of Parquet files partitioned by ``event_type`` and then
``event_date``. It is always read with its declared schema, so partition
values come back exactly as written (``' login'`` keeps its space, the empty
type stays empty and ``event_date`` stays ``yyyy-MM-dd`` text, never an
inferred date), and through
the folder path, so a folder written by a streaming query is read through its
commit log and never shows files of an unfinished batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.catalog import path_exists
from cartflow.operators.parse import conform
from cartflow.schemas import TABLE_SCHEMA


def read_events(
    spark: SparkSession,
    path: str,
    types: Sequence[str] | None = None,
    dates: tuple[str, str] | Sequence[str] | None = None,
    schema: T.StructType = TABLE_SCHEMA,
) -> DataFrame:
    """Events of the chosen types and days, scanning only matching partitions.

    ``types`` is compared exactly (case and white space matter); ``dates`` is
    an inclusive ``(first, last)`` range of ``yyyy-MM-dd`` text. Either may be
    ``None`` to drop that filter. Both are filters on partition columns, so
    the scan lists and opens only the matching folders.
    """
    if not path_exists(spark, path):
        # Nothing landed yet: the table is empty, not missing.
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    # A partition value that is the empty string is stored as Hive's default
    # partition and reads back null. The table never holds a null type (the
    # landing gate requires one), so that partition can only be the empty type.
    df = df.withColumn("event_type", F.coalesce(F.col("event_type"), F.lit("")))
    if types is not None:
        df = df.filter(F.col("event_type").isin(list(types)))
    if dates is not None:
        first, last = dates
        df = df.filter(F.col("event_date").between(F.lit(first), F.lit(last)))
    return conform(df, schema)


def register_events_view(spark: SparkSession, name: str, path: str, schema: T.StructType = TABLE_SCHEMA) -> None:
    """Expose the table to SQL as a temporary view, e.g. for
    ``SELECT event_type, count(*) FROM events GROUP BY event_type``."""
    read_events(spark, path, schema=schema).createOrReplaceTempView(name)
