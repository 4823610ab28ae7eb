"""Audits of the topic, the request log and the events table.

Payloads can be tens of kilobytes, so grouping messages by their bytes would
shuffle the whole topic. The copy-finding audits group by a fingerprint
instead (SHA-256 of the value and of the key, plus their lengths), keep only
fingerprints seen more than once, and fetch the bytes of one representative
per group by its unique ``(topic, partition, offset)`` or request id. Only the
fingerprints and the few repeated groups cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.json import payload_text
from cartflow.operators.joins import materialize, sized_join
from cartflow.operators.parse import parse_events
from cartflow.schemas import BASE_SCHEMA


def _fingerprint(*cols: str) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.sha2(F.col(c), 256).alias(f"_{c}_sha"))
        out.append(F.length(F.col(c)).alias(f"_{c}_len"))
    return out


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, message and tombstone counts, create-time span."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.min("timestamp").alias("first_created"),
        F.max("timestamp").alias("last_created"),
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Groups of messages with identical key and value bytes (null equal to null).

    ``copies`` is the group size; ``first_partition`` and ``first_offset``
    locate its earliest message by create time, then partition, then offset.
    """
    fp = ["_key_sha", "_key_len", "_value_sha", "_value_len"]
    order = F.struct("timestamp", "partition", "offset", "topic")
    groups = (
        messages.select("topic", "partition", "offset", "timestamp", *_fingerprint("key", "value"))
        .groupBy(*fp)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(order).alias("_first"))
        .filter(F.col("copies") > 1)
        .select(
            "copies",
            F.col("_first.topic").alias("topic"),
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
        )
    )
    bytes_ = messages.select("topic", "partition", "offset", "key", "value")
    joined = sized_join(bytes_, groups, ["topic", "partition", "offset"])
    return joined.select(
        "key", "value", "copies",
        F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"),
    )


def key_mismatch_messages(messages: DataFrame) -> DataFrame:
    """Messages whose key (as UTF-8 text) is not their payload's session id.

    Two nulls match; a null against a value does not. A row-wise filter with
    no shuffle.
    """
    schema = T.StructType([BASE_SCHEMA["session_id"]])
    decoded = messages.select("partition", "offset", payload_text("key").alias("key"), payload_text("value").alias("payload"))
    parsed = parse_events(decoded, schema, keep=("partition", "offset", "key"))
    return parsed.filter(~F.col("key").eqNullSafe(F.col("session_id")))


def restart_overlap(messages: DataFrame, tail: DataFrame) -> DataFrame:
    """Per tail partition: offsets re-read after a restart, how many changed, how many are new.

    Only messages at or after each partition's first tail offset can have
    been re-read. The least of those bounds is a scan filter, so the earlier
    topic's files and row groups below it are skipped instead of read; the
    exact bound of each partition is applied in the join.
    """
    keys = ["topic", "partition", "offset"]
    starts = materialize(tail.groupBy("topic", "partition").agg(F.min("offset").alias("_from")))
    least = starts.agg(F.min("_from")).first()[0]
    recent = messages.filter(F.col("offset") >= F.lit(least)).join(starts, ["topic", "partition"])
    recent = recent.filter(F.col("offset") >= F.col("_from"))
    original = recent.select(
        *keys, F.lit(True).alias("_seen"),
        F.col("key").alias("_okey"), F.col("value").alias("_ovalue"), F.col("timestamp").alias("_ots"),
    )
    t = tail.join(original, keys, "left")
    seen = F.col("_seen").isNotNull()
    changed = seen & ~(
        F.col("key").eqNullSafe(F.col("_okey"))
        & F.col("value").eqNullSafe(F.col("_ovalue"))
        & F.col("timestamp").eqNullSafe(F.col("_ots"))
    )
    return t.groupBy("partition").agg(
        F.min(F.when(seen, F.col("offset"))).alias("reread_from"),
        F.max(F.when(seen, F.col("offset"))).alias("reread_to"),
        F.count(F.when(seen, 1)).alias("reread"),
        F.count(F.when(changed, 1)).alias("changed"),
        F.count(F.when(~seen, 1)).alias("new_messages"),
    )


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids found in more than one row, with their copies and distinct full rows.

    First the ids alone are counted (a narrow shuffle of ids), then only the
    rows of repeated ids are grouped by their whole content, which folds exact
    copies map-side. Nulls equal nulls and NaN equals NaN, as in any Spark
    grouping.
    """
    repeated = (
        events.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    )
    rows = sized_join(events, repeated, "event_id")
    row = F.struct(*[F.col(c) for c in events.columns])
    per_row = rows.groupBy("event_id", "copies", row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("event_id", "copies").agg(F.count(F.lit(1)).alias("distinct_rows"))


def retried_requests(requests: DataFrame) -> DataFrame:
    """Request bodies received more than once (exact text), with count, first id and last arrival."""
    groups = (
        requests.select("request_id", "received_at", *_fingerprint("body"))
        .groupBy("_body_sha", "_body_len")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("request_id").alias("first_request_id"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("requests") > 1)
        .drop("_body_sha", "_body_len")
    )
    bodies = requests.select(F.col("request_id").alias("first_request_id"), "body")
    return sized_join(bodies, groups, "first_request_id").select(
        "body", "requests", "first_request_id", "last_received_at"
    )
