"""Schema discovery and additive evolution of the events table.

Discovery looks at every payload that is a JSON object under the landing
job's tolerant reading and reports top-level fields the table lacks, with
how often each occurs (present and not null) and a type inferred from the
most common JSON kind of its values:

* string -> STRING, boolean -> BOOLEAN, array -> STRING;
* number -> DOUBLE when any of its numbers has a decimal point or an
  exponent, else BIGINT;
* object -> ``STRUCT<name: TYPE, ...>``, subfields in alphabetical order and
  typed by the same rules, at any depth;
* a tie between kinds -> STRING.

Field names equal to a table column when compared case-insensitively are not
new; new names are compared case-sensitively among themselves.

Each nesting level is a distributed pass over the previous level's different
object values, which are few and are written to the checkpoint folder. Type names are
then put together from the deepest level up, so objects keyed by ids, with a
path of their own for every id, stay on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.json import last_key_wins, payload_text, schema_kind, tolerant_map
from cartflow.operators.joins import materialize
from cartflow.schemas import PARTITION_COLUMNS, TABLE_SCHEMA, quote


def _entries(objects: DataFrame, known: Sequence[str] = ()) -> DataFrame:
    """JSON objects in ``text`` -> one row per member: name, schema, text; other columns are kept.

    Members called like one of ``known``, in any case, are left out. ``text`` is given for objects and for numbers
    whose schema does not tell whether they are written with a point or an exponent, else null. It takes a second
    reading, made only for objects with such members. All reading is done inside generators, so that the filters and
    columns that use it do not repeat it.
    """
    kept = [c for c in objects.columns if c != "text"]
    fields = tolerant_map(F.col("text"), "variant")
    if known:
        fields = F.map_filter(fields, lambda name, _: ~F.lower(name).isin([k.lower() for k in known]))
    typed = F.transform(F.map_entries(fields), lambda m: F.struct(m["key"].alias("name"), F.schema_of_variant(m["value"]).alias("schema")))
    read = objects.select("text", *kept, F.inline(F.array(F.struct(typed.alias("_typed")))))

    def by_text(member: Column) -> Column:
        return member["schema"].rlike("^(OBJECT|DOUBLE|DECIMAL.*,0)")

    texts = F.when(F.exists("_typed", by_text), tolerant_map(F.col("text"), "string"))
    read = read.select(*kept, "_typed", F.inline(F.array(F.struct(texts.alias("_texts")))))
    return read.select(*kept, F.inline(F.transform("_typed", lambda m: F.struct(
        m["name"].alias("name"),
        m["schema"].alias("schema"),
        F.when(F.col("_texts").isNotNull() & by_text(m), F.try_element_at(F.col("_texts"), m["name"])).alias("text"),
    ))))


def field_kind_counts(payloads: DataFrame, text_col: str = "payload", known: Sequence[str] = ()) -> list[DataFrame]:
    """Values of each JSON kind per field path: one written table per nesting level, top level first.

    Columns: ``path`` (array of names), ``kind``, ``fractional``, ``text`` (of objects and some numbers, else null)
    and ``values``, how many there are of these. Top-level fields called like one of ``known`` are left out.
    """
    level = payloads.select(F.array().cast("array<string>").alias("path"), F.col(text_col).alias("text"), F.lit(1).cast("long").alias("values"))
    counts = []
    while True:
        # Objects are counted by their text, so one reading gives both the counts and the next level's input.
        alike = _entries(level, () if counts else known).groupBy("path", "name", "schema", "text").agg(F.sum("values").alias("values"))
        kind = schema_kind(F.col("schema"))
        written = F.coalesce(F.col("text").rlike("[.eE]"), F.col("schema").startswith("DECIMAL"))
        counts.append(materialize(alike.filter(kind != "null").select(
            F.concat("path", F.array("name")).alias("path"), kind.alias("kind"), ((kind == "number") & written).alias("fractional"), "text", "values",
        )))
        level = counts[-1].filter("kind = 'object'").select("path", "text", "values")
        if level.isEmpty():
            return counts


def _typed_fields(counts: DataFrame, members: DataFrame | None, fold_case: bool) -> DataFrame:
    """One row per field of a level: ``place`` (its path, for comparing), ``name``, ``type`` and ``values``.

    ``members`` has the text of the subfields for each ``place`` that holds any.
    """
    place = F.transform("path", F.lower) if fold_case else F.col("path")
    spelled = counts.withColumns({"place": place, "name": F.element_at("path", -1)})
    by_kind = spelled.groupBy("place", "kind").agg(
        F.min("name").alias("name"), F.sum("values").alias("values"), F.max("fractional").alias("fractional"))
    kinds = F.sort_array(F.collect_list(F.struct("values", "kind", "fractional")), asc=False)
    fields = by_kind.groupBy("place").agg(F.min("name").alias("name"), F.sum("values").alias("values"), kinds.alias("kinds"))
    fields = fields.join(members, "place", "left") if members is not None else fields.withColumn("members", F.lit(""))
    most, next_most = F.get("kinds", F.lit(0)), F.get("kinds", F.lit(1))
    name = (
        F.when(most["values"] == next_most["values"], "STRING")
        .when(most["kind"] == "number", F.when(most["fractional"], "DOUBLE").otherwise("BIGINT"))
        .when(most["kind"] == "object", F.concat(F.lit("STRUCT<"), F.coalesce("members", F.lit("")), F.lit(">")))
        .when(most["kind"] == "boolean", "BOOLEAN")
        .otherwise("STRING")
    )
    return fields.select("place", "name", name.alias("type"), "values")


def _members(fields: DataFrame) -> DataFrame:
    """The fields of a level as text for the object that holds them: ``place`` and ``members``."""
    holder = F.slice("place", F.lit(1), F.size("place") - 1).alias("place")
    inside = F.sort_array(F.collect_list(F.struct("name", "type")))
    text = F.array_join(F.transform(inside, lambda m: F.concat(m["name"], F.lit(": "), m["type"])), ", ")
    return fields.select(holder, "name", "type").groupBy("place").agg(text.alias("members"))


def discover_fields(messages: DataFrame, known: T.StructType = TABLE_SCHEMA, fold_case: bool = False) -> DataFrame:
    """Top-level payload fields absent from ``known``: ``field_name``, ``data_type``, ``messages``.

    With ``fold_case``, fields and subfields that differ only by case are one, under the first spelling in
    code point order, as they are to a catalog.
    """
    payloads = messages.select(payload_text("value").alias("payload"))
    # The setting counts when the parse runs, and all parsing runs here.
    with last_key_wins(messages.sparkSession):
        levels = field_kind_counts(payloads, known=known.names)
    members = None
    for counts in reversed(levels[1:]):
        members = _members(_typed_fields(counts, members, fold_case))
    fields = _typed_fields(levels[0], members, fold_case)
    return fields.select(F.col("name").alias("field_name"), F.col("type").alias("data_type"), F.col("values").alias("messages")).orderBy("field_name")


def sql_type(dt: T.DataType) -> str:
    """SQL name of a type as the schema reports use it (``STRUCT<a: STRING>``)."""
    if isinstance(dt, T.StructType):
        return "STRUCT<" + ", ".join(f"{f.name}: {sql_type(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{sql_type(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{sql_type(dt.keyType)}, {sql_type(dt.valueType)}>"
    return dt.simpleString().upper()


def evolved_schema(current: T.StructType, discovered: list[tuple[str, str]]) -> T.StructType:
    """``current`` followed by each discovered ``(name, type)`` it lacks, alphabetically.

    Names are compared case-insensitively, as the catalog does: a name equal
    to a column or to an earlier new name but for case is not added again.
    """
    have = {f.name.lower() for f in current.fields}
    extra = []
    for n, t in sorted(discovered):
        if n.lower() not in have:
            have.add(n.lower())
            extra.append(T.StructField(n, _ddl_type(t), True))
    return T.StructType(list(current.fields) + extra)


def _ddl_type(type_name: str) -> T.DataType:
    """The type a report names; member names may hold any character but ``<``, ``>``, ``,`` and ``:``."""
    quoted = re.sub(r"(?<=[<,])(\s*)([^<>,:]+):", lambda m: f"{m[1]}{quote(m[2])}:", type_name)
    return T.StructType.fromDDL(f"x {quoted}").fields[0].dataType


def schema_report(schema: T.StructType, partition_by=PARTITION_COLUMNS) -> list[tuple[int, str, str, bool]]:
    """``(position, column_name, data_type, is_partition)`` per column of ``schema``."""
    return [(i, f.name, sql_type(f.dataType), f.name in partition_by) for i, f in enumerate(schema.fields, 1)]
