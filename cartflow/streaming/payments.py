"""Payment attempts and failures per hour and method, watched while the topic is read.

The counts live in the state store of the query's checkpoint. After each micro-batch only the hours that
changed are written, into a folder of the batch's own, so a repeated batch writes the same rows again. A reader
takes the latest row of each hour and method. There is no watermark: a late payment corrects its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartflow.catalog import Warehouse, path_exists
from cartflow.operators.parse import parse_messages
from cartflow.operators.quality import lands
from cartflow.operators.visits import hour_of
from cartflow.schemas import FULL_SCHEMA, REQUIRED_FIELDS
from cartflow.streaming.pipeline import LandingConfig, shuffle_partitions, topic_stream

PAYMENTS_QUERY = "payment_failures"
PAYMENT_FIELDS = T.StructType([FULL_SCHEMA[name] for name in (*REQUIRED_FIELDS, "payment_method")])
COUNTS_SCHEMA = "hour_start timestamp, payment_method string, attempts bigint, failures bigint, batch bigint"


def payments(messages: DataFrame) -> DataFrame:
    """The place in the topic, hour of the event's own time, method and type of each payment that lands."""
    place = ("topic", "partition", "offset")
    landed = parse_messages(messages, PAYMENT_FIELDS, keep=place).filter(lands())
    found = landed.filter(F.col("event_type").isin("payment_success", "payment_failure"))
    return found.select(*place, hour_of(F.col("timestamp")).alias("hour"), "payment_method", "event_type")


def payment_counts(found: DataFrame) -> DataFrame:
    """Attempts and failures per hour and payment method."""
    failed = F.when(F.col("event_type") == "payment_failure", 1)
    return found.groupBy(F.timestamp_micros("hour").alias("hour_start"), "payment_method").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(failed).alias("failures"))


def start_payment_watch(spark: SparkSession, config: LandingConfig, warehouse: Warehouse) -> tuple[StreamingQuery, str]:
    """Start the query; returns it and the folder of changed hours for :func:`read_payment_counts`."""
    out = warehouse.table_path("payments_by_hour")

    def emit(changed: DataFrame, batch_id: int) -> None:
        changed.coalesce(1).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    with shuffle_partitions(spark, config.state_partitions):
        writer = payment_counts(topic_stream(spark, config, payments)).writeStream.queryName(PAYMENTS_QUERY).outputMode("update")
        writer = writer.option("checkpointLocation", warehouse.checkpoint_path(PAYMENTS_QUERY)).foreachBatch(emit)
        if config.processing_time:
            writer = writer.trigger(processingTime=config.processing_time)
        elif config.available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start(), out


def read_payment_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts as they stand: the latest row of each hour and payment method."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], COUNTS_SCHEMA).drop("batch")
    rows = spark.read.schema(COUNTS_SCHEMA).parquet(path)
    last = F.max_by(F.struct("attempts", "failures"), "batch").alias("last")
    return rows.groupBy("hour_start", "payment_method").agg(last).select("hour_start", "payment_method", "last.*")
