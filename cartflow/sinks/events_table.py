"""Writing the partitioned events table and its quarantine.

Appends only: a batch write adds new files next to the existing ones and never
rewrites or deletes a file, so earlier rows and partitions are untouched.

Rows are grouped by partition before writing (``rebalance`` on the partition
columns), so a partition receives few files per batch. With adaptive query
execution on, a partition that is much larger than the others (the hot
session's days) is split across several tasks instead of landing on one,
and small partitions are coalesced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.catalog import has_commits, path_exists
from cartflow.schemas import PARTITION_COLUMNS

# Rows are dealt into this many parts or more, before small parts are joined and large ones split. A large part with
# many table partitions would leave a file of every one of them in each piece.
LEAST_PARTS = 200


def cluster_by_partition(df: DataFrame, partition_by: Sequence[str] = PARTITION_COLUMNS,
                         salt_buckets: int = 4) -> DataFrame:
    """Group rows of a partition together before a partitioned write.

    With adaptive execution this is ``rebalance``, which sizes the output by
    volume and splits a hot partition. Without it, a small salt spreads each
    partition over at most ``salt_buckets`` tasks (and files).
    """
    if not partition_by:
        return df
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        parts = max(LEAST_PARTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return df.hint("rebalance", parts, *[F.col(c) for c in partition_by])
    return salt_by_partition(df, partition_by, salt_buckets)


def salt_by_partition(df: DataFrame, partition_by: Sequence[str] = PARTITION_COLUMNS, buckets: int = 4) -> DataFrame:
    """Hash rows by partition plus a small salt: at most ``buckets`` tasks and files per partition.

    For plans without adaptive execution (a stream's file sink), where a
    plain hash on the partition columns would put a hot partition on one task.
    """
    hashed = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in hashed]), F.lit(buckets))
    return df.repartition(*[F.col(c) for c in partition_by], salt)


class StreamedTable(RuntimeError):
    """A batch write to a folder whose rows only a stream's commit log makes visible."""


def refuse_streamed(spark: SparkSession, path: str) -> None:
    if has_commits(spark, path):
        raise StreamedTable(f"{path} is written by a stream; land these rows through it")


class UnfinishedRewrite(RuntimeError):
    """An append to a table of which some partitions are about to be replaced."""


def pending_rewrite(path: str) -> str:
    """Where the replacement of partitions of the table at ``path`` is prepared."""
    return f"{path.rstrip('/')}_rewrite"


def write_events(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    cluster: bool = True,
    mode: str = "append",
    fmt: str = "parquet",
) -> None:
    """Append ``df`` to the table folder at ``path``, partitioned by ``partition_by``.

    Refused for a folder that a stream writes: readers follow the stream's commit log, so the rows
    would never show. Backfill such a table through its stream.
    Refused, too, while a replacement of partitions is unfinished.
    """
    refuse_streamed(df.sparkSession, path)
    if path_exists(df.sparkSession, f"{pending_rewrite(path)}/partitions/_SUCCESS"):
        raise UnfinishedRewrite(f"partitions of {path} are being replaced; call finish_rewrite first")
    out = cluster_by_partition(df, partition_by) if cluster else df
    out.write.mode(mode).format(fmt).partitionBy(*partition_by).save(path)


def write_quarantine(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rejected rows, raw payload included, to a quarantine folder that no stream writes."""
    refuse_streamed(df.sparkSession, path)
    df.write.mode("append").format(fmt).save(path)
