"""Contiguous shards of equal size from a global prefix sum of bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators.joins import materialize


def contiguous_shards(df: DataFrame, size_column: str, order_by: Sequence[str], shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its place in the shard from 0.

    Rows are taken in the order of ``order_by`` and cut where the running total of ``size_column``
    passes each equal share, so a shard is one stretch of that order and shards differ by about one row's
    size. Rows are range-partitioned once; each partition then needs only the totals of those before
    it, one row for each partition. A key that most rows share is split as long as ``order_by`` goes on
    to a column that tells its rows apart.

    A null or negative size counts as 0. Rows equal in ``order_by`` stand in any order. If all sizes
    are 0, all rows are in shard 0. An empty table gives an empty result. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    weight = F.greatest(F.coalesce(F.col(size_column).cast("long"), F.lit(0)), F.lit(0))
    parts = (
        df.select(F.struct(*columns).alias("row"), weight.alias("size"), F.struct(*order_by).alias("place"))
        .repartitionByRange("place").sortWithinPartitions("place")
        .select("row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line"))
    )
    parts = materialize(parts)
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"), F.sum("bytes").over(everything).alias("total"))

    within = Window.partitionBy("part").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumns({"through": F.sum("size").over(within), "number": F.count("*").over(within)}).join(totals, "part")
    # A row belongs to the share that its middle byte falls in.
    middle = 2 * (F.col("bytes_before") + F.col("through")) - F.col("size")
    shard = F.least(F.floor(middle.cast("decimal(38,0)") * shards / F.greatest(2 * F.col("total"), F.lit(1))), F.lit(shards - 1))
    placed = materialize(placed.select("row", shard.cast("int").alias("shard"), (F.col("rows_before") + F.col("number")).alias("number")))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(firsts, "shard").select("row.*", "shard", (F.col("number") - F.col("first")).alias("slot"))
