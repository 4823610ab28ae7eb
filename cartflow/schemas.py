"""Schemas of a shop event on its way from the wire to the events table.

Every schema is a plain ``StructType`` so that it can be handed to
``from_json``, to a streaming reader or to DDL without conversion.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The seven envelope fields the ingest endpoint requires, in the order in
# which their errors are reported.
ENVELOPE_FIELDS = ("event_id", "event_type", "user_id", "session_id", "location", "device", "timestamp")
ENVELOPE_TEXT_FIELDS = tuple(f for f in ENVELOPE_FIELDS if f != "user_id")

# The 14 fields the landing job parses out of a payload, in parse order.
BASE_SCHEMA = _struct([
    ("event_id", S), ("event_type", S), ("user_id", I), ("product_id", S),
    ("session_id", S), ("location", S), ("device", S), ("timestamp", S),
    ("ip_address", S), ("category", S), ("quantity", I), ("price", D),
    ("order_id", S), ("amount", D),
])

SHIPPING_ADDRESS = _struct([("street", S), ("city", S), ("state", S), ("zip", S)])

# All 29 fields a producer sends, in wire order.
FULL_SCHEMA = _struct([
    ("event_id", S), ("event_type", S), ("user_id", I), ("timestamp", S),
    ("session_id", S), ("location", S), ("device", S), ("ip_address", S),
    ("login_method", S), ("user_agent", S), ("success", B), ("product_id", S),
    ("category", S), ("search_query", S), ("referrer", S), ("duration_seconds", I),
    ("quantity", I), ("price", D), ("cart_id", S), ("was_wishlist_item", B),
    ("total_items", I), ("total_value", D), ("shipping_address", SHIPPING_ADDRESS),
    ("payment_method_selected", S), ("order_id", S), ("amount", D),
    ("payment_method", S), ("transaction_id", S), ("failure_reason", S),
])

# The events table: parsed fields with the event time converted and the
# partition date added, in the table's column order.
TABLE_SCHEMA = _struct([
    ("event_id", S), ("event_type", S), ("user_id", I), ("product_id", S),
    ("session_id", S), ("location", S), ("device", S), ("timestamp", T.TimestampType()),
    ("event_date", S), ("ip_address", S), ("category", S), ("quantity", I),
    ("price", D), ("order_id", S), ("amount", D),
])
TABLE_COLUMNS = tuple(TABLE_SCHEMA.fieldNames())

PARTITION_COLUMNS = ("event_type", "event_date")

# Fields the landing gate requires to be present.
REQUIRED_FIELDS = ("event_id", "event_type", "user_id", "timestamp")

# The wire fields the base schema drops, in the order they are added to the
# table when it is widened to the full event.
WIDENED_COLUMNS = tuple(
    (name, FULL_SCHEMA[name].dataType)
    for name in (
        "login_method", "user_agent", "success", "search_query", "referrer",
        "duration_seconds", "cart_id", "was_wishlist_item", "total_items",
        "total_value", "shipping_address", "payment_method_selected",
        "payment_method", "transaction_id", "failure_reason",
    )
)

FULL_TABLE_SCHEMA = T.StructType(
    list(TABLE_SCHEMA.fields) + [T.StructField(n, t, True) for n, t in WIDENED_COLUMNS]
)

# A topic as a streaming source presents it.
TOPIC_SCHEMA = _struct([
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", I), ("offset", T.LongType()), ("timestamp", T.TimestampType()),
    ("timestampType", I),
])

# What a message carries beside its payload, as a broker's source gives it.
HEADERS = T.StructField("headers", T.ArrayType(_struct([("key", S), ("value", T.BinaryType())])))

# The request log of the ingest endpoint.
REQUEST_SCHEMA = _struct([
    ("request_id", T.LongType()), ("received_at", T.TimestampType()),
    ("client_ip", S), ("body", S),
])


def quote(name: str) -> str:
    """A SQL identifier in backticks, any backtick in it doubled."""
    return "`" + name.replace("`", "``") + "`"


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as SQL DDL, for CREATE TABLE and ALTER TABLE."""

    def name(kind: T.DataType) -> str:
        if isinstance(kind, T.StructType):
            return "struct<" + ",".join(f"{quote(f.name)}:{name(f.dataType)}" for f in kind.fields) + ">"
        return kind.simpleString()

    return ", ".join(f"{quote(f.name)} {name(f.dataType)}" for f in schema.fields)
