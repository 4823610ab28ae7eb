"""Column expressions for reading event payloads as JSON.

Two readings are used on purpose:

* the *tolerant* reading of the landing job, Spark's ``from_json`` in
  PERMISSIVE mode: single quotes and bare ``NaN`` are accepted, a repeated key
  keeps its last value, a wrongly typed field becomes null and anything that is
  not a JSON object yields all-null fields;
* the *strict* reading of the ingest endpoint, standard JSON parsed to a
  ``VARIANT`` (a repeated key keeps its last value, as it does for the
  endpoint's own JSON decoder).

All of them are built-in JVM expressions, so they stay inside whole-stage
code generation and run on every executor without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERMISSIVE = {"mode": "PERMISSIVE"}


def payload_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; a plain cast never fails on bad bytes."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def parse_struct(text: Column, schema: T.StructType) -> Column:
    """Tolerant parse of ``text`` into ``schema``; bad fields become null.

    A string is no number, also where it reads ``"NaN"`` or ``"Infinity"``; the bare words are. Only payloads
    with such a value are read a second time, to tell which it was.
    """
    parsed = F.from_json(text, schema, PERMISSIVE)
    numbers = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not numbers:
        return parsed

    def without_quoted(row: Column) -> Column:
        checked, any_special = row, F.lit(False)
        for name in numbers:
            value = row[name]
            special = F.isnan(value) | (F.abs(value) == float("inf"))
            quoted = F.coalesce(variant_kind(F.try_element_at(tolerant_map(text, "variant"), F.lit(name))) == "string", F.lit(False))
            checked = checked.withField(name, F.when(~(special & quoted), value))
            any_special = any_special | special
        # Most rows have no such value and are passed on as they are.
        return F.when(any_special, checked).otherwise(row)

    return F.get(F.transform(F.array(parsed), without_quoted), F.lit(0))


def tolerant_map(text: Column, value_type: str = "string") -> Column:
    """Top-level fields of a JSON object as a map, by the tolerant reading.

    Null when the text is not a JSON object (plain text, truncated JSON, an
    array, a scalar, ``null`` or empty). With ``value_type="string"`` nested
    values come back as their JSON text and strings unquoted; with
    ``"variant"`` every value keeps its JSON kind. A repeated key is one entry
    with its last value.
    """
    def last_values(fields: Column) -> Column:
        keys, backwards = F.array_distinct(F.map_keys(fields)), F.reverse(F.map_keys(fields))
        last = F.transform(keys, lambda k: F.element_at(F.reverse(F.map_values(fields)), F.array_position(backwards, k).cast("int")))
        return F.when(F.size(keys) == F.size(F.map_keys(fields)), fields).otherwise(F.map_from_arrays(keys, last))

    parsed = F.from_json(text, f"map<string,{value_type}>", PERMISSIVE)
    return F.get(F.transform(F.array(parsed), last_values), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when the tolerant reading sees a JSON object."""
    return tolerant_map(text).isNotNull()


def strict_variant(text: Column) -> Column:
    """Standard-JSON parse to VARIANT; null when the text is not one valid JSON value.

    The parser stops after the first value, so the text is parsed as an array's first element, followed
    by its own checksum: anything after the value breaks the array or takes the checksum's place.

    Build the DataFrame inside :func:`last_key_wins` so that a repeated key
    keeps its last value instead of failing the parse.
    """
    seal = F.md5(text.cast("binary"))
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    whole = F.transform(F.array(sealed), lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == seal, F.variant_get(v, "$[0]", "variant")))
    return F.get(whole, F.lit(0))


class last_key_wins:
    """Context manager: variant parses inside it keep a repeated key's last value.

    ``try_parse_json`` reads the setting when it is analysed, so the DataFrame must be built inside the
    block; ``from_json`` to variants reads it when it runs, so its action must be inside too. The
    previous value is restored after.
    """

    KEY = "spark.sql.variant.allowDuplicateKeys"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.before = None

    def __enter__(self):
        self.before = self.spark.conf.get(self.KEY, "false")
        self.spark.conf.set(self.KEY, "true")
        return self

    def __exit__(self, *exc):
        self.spark.conf.set(self.KEY, self.before)
        return False


def variant_field(v: Column, name: str) -> Column:
    """Top-level field ``name`` of a variant object, still as VARIANT."""
    return F.variant_get(v, f"$['{name}']", "variant")


def schema_kind(schema: Column) -> Column:
    """JSON kind of a variant value with this schema: string, number, boolean, null, object or array."""
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.isNotNull(), "number")
    )


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant value: string, number, boolean, null, object or array."""
    # Bound to a name, the schema is made once and not for every comparison.
    return F.get(F.transform(F.array(F.schema_of_variant(v)), schema_kind), F.lit(0))
