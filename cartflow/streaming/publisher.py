"""Publishing the request log as a stream.

Each micro-batch of requests is judged by the envelope contract; accepted
events are appended to the topic and rejected requests, with their errors,
beside it, exactly as the batch publisher does. For a topic folder the
offsets of a batch continue after those already written, so a stream and a
batch over the same requests publish the same messages.

A batch is first written beside the topic. Its marker, which holds its accepted
and rejected counts (the endpoint's per-request outcome, counted per batch),
then fixes it, and its files move into the topic one by one. A batch replayed
after a stop is written anew if it has no marker; if it has one, only the files
not yet moved are. So every batch is published once, wherever a run stops.
(A Kafka topic needs no marker: its sink is the broker.)
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartflow.catalog import move_files, path_exists
from cartflow.operators.ingest import report_rows
from cartflow.schemas import REQUEST_SCHEMA
from cartflow.sinks.topic import ends_path

PUBLISH_QUERY = "request_publisher"


def start_publisher(
    spark: SparkSession,
    requests_source: str,
    topic_path: str,
    rejects_path: str,
    checkpoint: str,
    partitions: int = 8,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start publishing requests read as a file stream of the request-log shape."""
    from cartflow.plans.publishing import publish

    reader = spark.readStream.schema(REQUEST_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    requests = reader.load(requests_source)
    # Batches are numbered anew for each checkpoint, so their markers are kept apart.
    run = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    markers = f"{topic_path.rstrip('/')}_published/checkpoint={run}"
    staged = f"{topic_path.rstrip('/')}_staged/{run}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        marker, staging = f"{markers}/batch={batch_id}", f"{staged}/{batch_id}"
        if not path_exists(spark, marker):
            seen = Observation(f"ingest_outcomes_{batch_id}")
            publish(batch, topic_path, rejects_path, partitions=partitions, observation=seen, staging=staging)
            rows = [(batch_id, o, r, n) for o, r, n in report_rows(seen.get)]
            report = spark.createDataFrame(rows or [(batch_id, "accepted", None, 0)],
                                           "batch_id long, outcome string, reason string, requests bigint")
            report.coalesce(1).write.mode("overwrite").parquet(f"{staging}/report")
        # The marker's folder is the point from which the batch is fixed.
        move_files(spark, f"{staging}/report", marker)
        move_files(spark, f"{staging}/topic_ends", ends_path(topic_path))
        move_files(spark, f"{staging}/topic", topic_path)
        move_files(spark, f"{staging}/rejects", rejects_path)

    w = requests.writeStream.queryName(PUBLISH_QUERY).option("checkpointLocation", checkpoint).foreachBatch(publish_batch)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
