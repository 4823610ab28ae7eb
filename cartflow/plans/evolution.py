"""Jobs that widen what reaches the events table: full schema, extras, discovery, evolution.

Evolution only ever adds nullable columns: earlier files are never rewritten,
and reading them with the wider schema gives null in the new columns.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.catalog import add_columns, ensure_namespace, ensure_table, run_warehouse
from cartflow.functions.json import last_key_wins, parse_struct, payload_text, tolerant_map
from cartflow.operators.analytics import count_by_type_and_date
from cartflow.operators.evolution import discover_fields, evolved_schema, schema_report
from cartflow.operators.parse import conform, decode_payload, parse_events, parse_messages
from cartflow.operators.quality import lands
from cartflow.plans.landing import land_messages
from cartflow.plans.streams import land_topic
from cartflow.schemas import (
    BASE_SCHEMA, FULL_SCHEMA, FULL_TABLE_SCHEMA, PARTITION_COLUMNS, TABLE_COLUMNS, TABLE_SCHEMA,
    WIDENED_COLUMNS,
)
from cartflow.sinks.events_table import write_events
from cartflow.sources.dataset import read_table
from cartflow.sources.events_table import read_events

EXTRAS_SCHEMA = T.StructType(
    list(TABLE_SCHEMA.fields) + [T.StructField("extras", T.MapType(T.StringType(), T.StringType()), True)]
)


def _table_name(spark: SparkSession, base: str) -> str:
    ensure_namespace(spark, "shop")
    return f"shop.{base}_{uuid.uuid4().hex[:8]}"


def extras_of(payload: Column, known: tuple[str, ...]) -> Column:
    """Every top-level payload field not in ``known`` (exact names) as JSON text; empty map if none."""
    names = F.array(*[F.lit(n) for n in known])
    fields = F.map_filter(tolerant_map(payload, "variant"), lambda k, _: ~F.array_contains(names, k))
    return F.transform_values(fields, lambda _, v: F.coalesce(F.to_json(v), F.lit("null")))


def stage_full_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message tolerantly parsed into all 29 wire fields, bad rows kept."""
    messages = decode_payload(read_table(spark, data_dir, "event_messages"))
    return parse_events(messages, FULL_SCHEMA, keep=("partition", "offset"))


def field_coverage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type, how many payloads carry each top-level field with a non-null value.

    Both readings of a payload (its type, its field map) are made once per
    row inside a generator, so the object filter cannot copy them.
    """
    messages = read_table(spark, data_dir, "event_messages").select(payload_text("value").alias("payload"))
    both = F.struct(
        parse_struct(F.col("payload"), T.StructType([BASE_SCHEMA["event_type"]]))["event_type"].alias("event_type"),
        tolerant_map(F.col("payload")).alias("_fields"),
    )
    typed = messages.select(F.inline(F.array(both))).filter(F.col("_fields").isNotNull())
    present = typed.select("event_type", F.explode("_fields").alias("field_name", "_v")).filter(F.col("_v").isNotNull())
    return present.groupBy("event_type", "field_name").agg(F.count(F.lit(1)).alias("messages")).withColumn(
        "in_table", F.col("field_name").isin(list(TABLE_COLUMNS))
    )


def discover_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload fields the events table lacks, with inferred type and frequency."""
    return discover_fields(read_table(spark, data_dir, "event_messages"), TABLE_SCHEMA)


def evolve_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, widen its table by the fields found in it, restart the stream, and report the table's columns in order.

    Fields that differ only by case share a column, since the catalog ignores case.
    """
    wh = run_warehouse(spark, "evolve_table_schema")
    name = _table_name(spark, "events")
    land_topic(spark, wh, data_dir, ("event_messages",), name=name)
    found = discover_fields(read_table(spark, data_dir, "event_messages"), TABLE_SCHEMA, fold_case=True).collect()
    wider = evolved_schema(TABLE_SCHEMA, [(r.field_name, r.data_type) for r in found])
    new = wider.fields[len(TABLE_SCHEMA.fields):]
    add_columns(spark, name, T.StructType(new))
    land_topic(spark, wh, data_dir, ("event_messages",), name=name, new_fields=new)
    return spark.createDataFrame(schema_report(wider), "position int, column_name string, data_type string, is_partition boolean")


def land_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic into the 15 columns plus an ``extras`` map of every other payload field."""
    wh = run_warehouse(spark, "land_with_extras")
    messages = read_table(spark, data_dir, "event_messages")
    parsed = parse_messages(messages, BASE_SCHEMA, keep=(), keep_payload=True)
    landed = parsed.filter(lands()).withColumn("extras", extras_of(F.col("payload"), tuple(BASE_SCHEMA.fieldNames())))
    path = wh.table_path("events")
    with last_key_wins(spark):
        write_events(conform(landed, EXTRAS_SCHEMA), path)
    return read_events(spark, path, schema=EXTRAS_SCHEMA)


def _history_table(spark: SparkSession, data_dir: str, path: str) -> None:
    """Lay ``event_history`` down as the partitioned events table at ``path``."""
    write_events(conform(read_table(spark, data_dir, "event_history", spread_out=False), TABLE_SCHEMA), path)


def append_to_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly landed topic rows to a table that starts as ``event_history``."""
    wh = run_warehouse(spark, "append_to_event_history")
    _history_table(spark, data_dir, wh.table_path("events"))
    run = land_messages(read_table(spark, data_dir, "event_messages"), wh)
    return read_events(spark, run.table_path)


def land_full_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the ``event_history`` table by the 15 dropped wire fields, then land the topic in full."""
    wh = run_warehouse(spark, "land_full_schema")
    path = wh.table_path("events")
    _history_table(spark, data_dir, path)
    name = _table_name(spark, "events_full")
    ensure_table(spark, name, TABLE_SCHEMA, path)
    add_columns(spark, name, T.StructType([T.StructField(n, t, True) for n, t in WIDENED_COLUMNS]))
    messages = read_table(spark, data_dir, "event_messages")
    landed = parse_messages(messages, FULL_SCHEMA, keep=()).filter(lands())
    write_events(conform(landed, FULL_TABLE_SCHEMA), path)
    return read_events(spark, path, schema=FULL_TABLE_SCHEMA)


def fanout_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in one batch across many partitions; rows per partition as read back."""
    run = land_messages(read_table(spark, data_dir, "event_messages"), run_warehouse(spark, "fanout_partitioned_write"))
    return count_by_type_and_date(read_events(spark, run.table_path)).withColumnRenamed("count", "rows")


def land_with_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column for every new payload field before the messages that hold it land.

    The table starts with the columns of ``event_history``. Before each run of the stream, the fields of
    the messages it will read are discovered and those the table lacks are added as nullable columns. The
    first run lands ``event_messages``; the second resumes its checkpoint, with the wider schema, and
    lands the tail read after the stop. Returns the table: the rows of ``event_history``, null in the new
    columns, with the landed ones.
    """
    wh = run_warehouse(spark, "land_with_schema_evolution")
    history = conform(read_table(spark, data_dir, "event_history", spread_out=False), TABLE_SCHEMA)
    schema, name, path = history.schema, _table_name(spark, "events"), wh.table_path("events")
    ensure_table(spark, name, schema, path, PARTITION_COLUMNS)
    # Writing the history mostly waits for the file system, so the first fields are discovered meanwhile.
    with ThreadPoolExecutor(max_workers=1) as pool:
        history_write = pool.submit(write_events, history, path)
        for new, read in (("event_messages", ("event_messages",)), ("message_tail", ("event_messages", "message_tail"))):
            found = [(r.field_name, r.data_type) for r in discover_fields(read_table(spark, data_dir, new), schema, fold_case=True).collect()]
            history_write.result()
            wider = evolved_schema(schema, found)
            add_columns(spark, name, T.StructType(wider.fields[len(schema.fields):]))
            schema = wider
            land_topic(spark, wh, data_dir, read, name=name, new_fields=schema.fields[len(TABLE_SCHEMA.fields):])
    return read_events(spark, path, schema=schema)
