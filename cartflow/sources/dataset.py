"""A dataset folder: one Parquet table per name, ``<folder>/<name>.parquet``.

The landing inputs (``event_messages``, ``message_tail``, ``event_history``,
``api_requests``) and any other table a job reads are looked up this way, so
a job takes one folder argument and finds its inputs by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Make sure a scan offers at least ``min_partitions`` tasks (default: the cluster's cores).

    A large table scans as thousands of file splits and is left alone. A table
    stored as a few big row groups would otherwise parse its JSON on a few
    cores while the rest idle, so it is redistributed round-robin first; this
    is the same knob as a topic source's ``minPartitions``.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) plan as they are
        return df
    return df.repartition(want) if have < want else df


def read_table(spark: SparkSession, folder: str, name: str, spread_out: bool = True,
               min_partitions: int | None = None) -> DataFrame:
    """Batch read of table ``name`` in the dataset ``folder``.

    With ``spread_out`` (for jobs that parse JSON per row) a narrow scan is
    spread over the cluster's cores; plain scans and aggregations leave it off.
    """
    df = spark.read.parquet(table_location(folder, name))
    return spread(df, min_partitions) if spread_out else df
