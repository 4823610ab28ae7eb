"""Scratch tables in the cluster's shared folder, and joins whose small side is one.

A written table cuts the lineage (a lost executor does not recompute the inputs) and gives Spark
the table's true size in bytes, from which it chooses between a broadcast and a shuffle join by
``spark.sql.autoBroadcastJoinThreshold``. A small side that grows with the data therefore never
overwhelms the driver or the executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from cartflow.catalog import delete_at_exit, remove_own, shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the cluster's shared folder and continue from it.

    ``df`` is computed once. The table is removed when the application ends, since lazy results
    may read it until then.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_table(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """``df`` written out and read back by ``spark``, for the length of a block; the table is removed after it."""
    spark = spark or df.sparkSession
    path = f"{shared_folder(spark)}/scratch/{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own(spark, path)


def sized_join(big: DataFrame, small: DataFrame, on: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small`` written out first, so that Spark plans by its size in bytes."""
    return big.join(materialize(small), on, how)
