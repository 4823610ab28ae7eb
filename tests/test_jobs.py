"""Whole jobs over the small tables: what they land, refuse and count must agree with each other and with the input."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartflow.operators.analytics import count_by_type
from cartflow.operators.quality import INVALID, outcome
from cartflow.plans import audits, evolution, landing, streams
from cartflow.schemas import TABLE_SCHEMA
from cartflow.sources.dataset import table_location


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(df):
    return Counter(str(tuple(r[c] for c in sorted(df.columns))) for r in df.collect())


def once(spark, scratch, folder, *tables):
    """A folder whose topic holds each message of ``tables`` once."""
    messages = spark.read.parquet(*(table_location(folder, t) for t in tables))
    messages.dropDuplicates(["topic", "partition", "offset"]).write.parquet(table_location(scratch, "event_messages"))
    return scratch


def test_every_message_lands_or_is_refused(spark, folder):
    landed = landing.land_events_batch(spark, folder)
    messages = spark.read.parquet(table_location(folder, "event_messages")).count()
    assert landed.count() + landing.quarantine_rejects(spark, folder).count() == messages
    assert rows(landing.landed_count_by_type(spark, folder)) == rows(count_by_type(landed))


def test_stream_lands_what_a_batch_lands(spark, folder, scratch):
    plain = once(spark, scratch, folder, "event_messages")
    assert rows(streams.land_events_stream(spark, folder)) == rows(landing.land_events_batch(spark, plain))


def test_restart_lands_each_message_once(spark, folder, scratch):
    plain = once(spark, scratch, folder, "event_messages", "message_tail")
    landed = landing.land_events_batch(spark, plain)
    assert rows(streams.land_after_restart(spark, folder)) == rows(landed)
    assert streams.quarantine_after_restart(spark, folder).count() == landing.quarantine_rejects(spark, plain).count()
    counted = {r["event_type"]: r[1] for r in streams.stream_count_by_type(spark, folder).collect()}
    assert counted == Counter(r.event_type for r in landed.select("event_type").collect())


def test_new_fields_are_found_and_added(spark, folder):
    def read(value):
        """The payload's object; single quotes and text after the object are tolerated, as in landing."""
        text = bytes(value or b"").decode(errors="replace").strip()
        try:
            found = json.JSONDecoder(strict=False).raw_decode(text.replace("'", '"') if text.startswith("{'") else text)[0]
        except ValueError:
            return {}
        return found if isinstance(found, dict) else {}

    known = {c.lower() for c in TABLE_SCHEMA.names}
    values = [r.value for r in spark.read.parquet(table_location(folder, "event_messages")).select("value").collect()]
    want = Counter(k for v in values for k, x in read(v).items() if x is not None and k.lower() not in known)
    found = {r.field_name: r.messages for r in evolution.discover_new_fields(spark, folder).collect()}
    assert found == want
    columns = {r.column_name.lower() for r in evolution.evolve_table_schema(spark, folder).collect()}
    assert {c.lower() for c in [*TABLE_SCHEMA.names, *want]} <= columns


def test_compaction_plan_counts_every_landed_row(spark, folder, scratch):
    both = spark.read.parquet(*(table_location(folder, t) for t in ("event_messages", "message_tail")))
    both.write.parquet(table_location(scratch, "event_messages"))
    plan = audits.partition_compaction_plan(spark, folder)
    assert plan.agg(F.sum("rows")).first()[0] == landing.land_events_batch(spark, scratch).count()


def test_invalid_stream_holds_each_invalid_message_once(spark, folder, scratch):
    plain = spark.read.parquet(table_location(once(spark, scratch, folder, "event_messages"), "event_messages"))
    invalid = landing.parse_messages(plain, landing.GATE_SCHEMA, keep=()).filter(outcome() == INVALID).count()
    assert streams.quarantine_invalid_stream(spark, folder).count() == invalid > 0
