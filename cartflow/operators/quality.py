"""Data-quality gates of the landing job and the accounting of their outcomes.

Two predicates decide a message's fate and are kept exactly as separate as
they are in the landing job:

* the *required-field gate* keeps rows whose ``event_id``, ``event_type``,
  ``user_id`` and parsed ``timestamp`` are all present and whose
  ``event_type`` is not the empty string (an empty type cannot name a
  directory partition; it would read back as null);
* the *invalid-record filter* keeps rows lacking an ``event_id`` or an
  ``event_type``.

Rows with an id and a type but a bad user id or time pass neither; they are
the "lost" records. The quarantine takes every row the gate refuses, so that
landed plus quarantined is always the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.json import is_json_object
from cartflow.schemas import REQUIRED_FIELDS

LANDED, INVALID, LOST, EMPTY_TYPE = "landed", "invalid", "lost", "empty_type"
OUTCOMES = (LANDED, INVALID, LOST, EMPTY_TYPE)

UNPARSEABLE = "unparseable"
REJECT_REASONS = (
    UNPARSEABLE, "missing_event_id", "missing_event_type", "bad_user_id", "bad_timestamp", "empty_event_type",
)


def lands(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """The landing gate as a predicate."""
    cond = F.col("event_type") != ""
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows whose required fields are all present (the plain null gate)."""
    return df.dropna(subset=list(required))


def invalid_records(df: DataFrame, keys: Sequence[str] = ("event_id", "event_type")) -> DataFrame:
    """Keep rows lacking any of ``keys``."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.filter(cond)


def outcome() -> Column:
    """Fate of a parsed message: invalid, lost, empty_type or landed."""
    return (
        F.when(F.col("event_id").isNull() | F.col("event_type").isNull(), F.lit(INVALID))
        .when(F.col("user_id").isNull() | F.col("timestamp").isNull(), F.lit(LOST))
        .when(F.col("event_type") == "", F.lit(EMPTY_TYPE))
        .otherwise(F.lit(LANDED))
    )


def reject_reason(payload: str = "payload") -> Column:
    """First reason the gate refuses a row, null when it lands.

    The second JSON reading (is the payload an object at all?) is only
    evaluated for rows without an event id, a small share of the input.
    """
    return (
        F.when(F.col("event_id").isNull() & ~F.coalesce(is_json_object(F.col(payload)), F.lit(False)),
               F.lit(UNPARSEABLE))
        .when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("event_type").isNull(), F.lit("missing_event_type"))
        .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("event_type") == "", F.lit("empty_event_type"))
    )


def lost_fault() -> Column:
    """Which of user id and time is missing on a lost record: user_id, timestamp or both."""
    u, t = F.col("user_id").isNull(), F.col("timestamp").isNull()
    return F.when(u & t, "both").when(u, "user_id").when(t, "timestamp")


def count_outcomes(df: DataFrame, key: str, values: Sequence[str], alias: str) -> DataFrame:
    """Rows per value of ``key``, one row for every listed value, 0 when absent.

    A partial aggregate per task and a tiny final merge; the list of values
    is a fixed constant, joined by broadcast.
    """
    spark = df.sparkSession
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    names = spark.createDataFrame([(v, i) for i, v in enumerate(values)], f"{key} string, _pos int")
    return (
        names.join(F.broadcast(counts), key, "left")
        .select(key, F.coalesce(F.col(alias), F.lit(0)).cast("bigint").alias(alias))
    )
