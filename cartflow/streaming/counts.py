"""A running count of landed rows per event type, kept across restarts.

The counts live in the streaming state store of the query's checkpoint.
After each micro-batch the full updated counts (complete output mode) replace
the previous snapshot in the output folder, so the folder always holds one
consistent snapshot and a replayed batch rewrites the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.catalog import Warehouse
from cartflow.operators.parse import parse_messages
from cartflow.operators.quality import lands
from cartflow.plans.landing import GATE_SCHEMA
from cartflow.streaming.pipeline import LandingConfig, shuffle_partitions, topic_stream

COUNTS_QUERY = "event_type_counts"


def landed_types(messages: DataFrame) -> DataFrame:
    """The place in the topic and the event type of each message that lands."""
    place = ("topic", "partition", "offset")
    return parse_messages(messages, GATE_SCHEMA, keep=place).filter(lands()).select(*place, "event_type")


def start_counts(spark: SparkSession, config: LandingConfig, warehouse: Warehouse) -> tuple[StreamingQuery, str]:
    """Start the counting query; returns it and the folder holding the latest snapshot."""
    out = f"{warehouse.table_path(config.table)}_type_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out)

    with shuffle_partitions(spark, config.state_partitions):
        return _start(spark, config, warehouse, out, publish)


def _start(spark: SparkSession, config: LandingConfig, warehouse: Warehouse, out: str, publish):
    counts = topic_stream(spark, config, landed_types).groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
    w = (counts.writeStream.queryName(COUNTS_QUERY).outputMode("complete")
         .option("checkpointLocation", warehouse.checkpoint_path(COUNTS_QUERY)).foreachBatch(publish))
    if config.processing_time:
        w = w.trigger(processingTime=config.processing_time)
    elif config.available_now:
        w = w.trigger(availableNow=True)
    return w.start(), out
