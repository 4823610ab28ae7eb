"""Projections of the landing job: decode, parse, flatten, time and conform.

Every function takes and returns a DataFrame and works the same on batch and
streaming input. Nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.eventtime import event_time_from_parts, event_time_parts, utc_date_text
from cartflow.functions.json import parse_struct, payload_text
from cartflow.schemas import BASE_SCHEMA, TABLE_SCHEMA


def decode_payload(df: DataFrame, col: str = "value", alias: str = "payload") -> DataFrame:
    """Add the message bytes as UTF-8 text (a cast: bad bytes never fail the job)."""
    return df.withColumn(alias, payload_text(col))


def parse_events(
    df: DataFrame,
    schema: T.StructType = BASE_SCHEMA,
    text_col: str = "payload",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tolerantly parse ``text_col`` into one column per field of ``schema``.

    Unknown keys are ignored, a wrongly typed field is null and an unparseable
    payload yields a row of nulls, never an error or a dropped row. The parse
    is wrapped in a one-element ``inline`` so that it is evaluated exactly once
    per row: filters on the parsed fields are not pushed below the generator
    and so cannot copy the JSON parse into the filter.
    """
    parsed = parse_struct(F.col(text_col), schema)
    return df.select(*[F.col(c) for c in keep], F.inline_outer(F.array(parsed)))


def flatten(df: DataFrame, col: str) -> DataFrame:
    """Replace the struct column ``col`` by one column per field."""
    others = [F.col(c) for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


def with_event_time(df: DataFrame, col: str = "timestamp", text_alias: str | None = None) -> DataFrame:
    """Replace the event-time text in ``col`` by its UTC instant, null when not accepted.

    With ``text_alias`` the original text is kept under that name. The
    conversion is computed once per row inside a one-element generator, so
    filters on the result (the landing gate) cannot copy it into the filter
    and the generated code of the stage stays small.
    """
    if text_alias:
        df = df.withColumn(text_alias, F.col(col))
    order = df.columns
    others = [F.col(c) for c in order if c != col]
    parts = F.struct(event_time_parts(F.col(col)).alias("_time_parts"))
    split = df.select(*others, F.inline_outer(F.array(parts)))
    converted = F.struct(event_time_from_parts(F.col("_time_parts")).alias(col))
    return split.select(*others, F.inline_outer(F.array(converted))).select(*order)


def with_event_date(df: DataFrame, ts_col: str = "timestamp", alias: str = "event_date") -> DataFrame:
    """Add the partition date: the UTC calendar day of the event time as ``yyyy-MM-dd``."""
    return df.withColumn(alias, utc_date_text(F.col(ts_col)))


def conform(df: DataFrame, schema: T.StructType = TABLE_SCHEMA, extra: Iterable[str] = ()) -> DataFrame:
    """Select the table's columns in its order; absent columns become typed nulls."""
    have = set(df.columns)
    cols: list[Column] = [
        F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols, *[F.col(c) for c in extra])


def parse_messages(
    messages: DataFrame,
    schema: T.StructType = BASE_SCHEMA,
    keep: Sequence[str] = ("partition", "offset"),
    keep_payload: bool = False,
    time_text_alias: str | None = None,
) -> DataFrame:
    """Topic messages to parsed events with the event time converted and dated.

    Output: ``keep`` columns, optionally ``payload`` (the message text), then
    the fields of ``schema`` with ``timestamp`` as a UTC instant, then
    ``event_date``.
    """
    kept = list(keep) + (["payload"] if keep_payload else [])
    decoded = decode_payload(messages)
    parsed = parse_events(decoded, schema, keep=kept)
    timed = with_event_time(parsed, text_alias=time_text_alias)
    return with_event_date(timed)
