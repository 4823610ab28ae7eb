"""Micro-batches of a topic whose files repeat messages."""

import random

import pytest

from cartflow.plans.streams import finish
from cartflow.schemas import TOPIC_SCHEMA
from cartflow.sources.events_table import read_events
from cartflow.streaming import consumed
from cartflow.streaming.batches import start_batch_landing
from cartflow.streaming.pipeline import CheckpointMismatch
from helpers import CREATED, topic, variant


def test_each_offset_passes_once(spark, scratch, monkeypatch):
    """Compared with a plain set of places; batches overlap, repeat rows, and some run twice."""
    monkeypatch.setattr(consumed, "FOLD", 2)
    rng, known = random.Random(5), set()
    for batch_id in range(5):
        places = [(rng.randrange(2), rng.choice([0, 32_760, 32_768 * 3, 2**40]) + rng.randrange(40)) for _ in range(60)]
        rows = [(None, None if o % 7 == 0 else b"x", "t", p, o, CREATED, 0) for p, o in places]
        batch = spark.createDataFrame(rows, TOPIC_SCHEMA)
        for _ in range(1 + batch_id % 2):
            passed = consumed.unread_messages(batch, f"{scratch}/notes", batch_id)
            assert passed.schema == TOPIC_SCHEMA
            assert sorted((r.partition, r.offset) for r in passed.collect()) == sorted(set(places) - known)
        known |= set(places)


def test_no_payload_is_handed_to_python(spark, scratch):
    batch = topic(spark, ["a", "b"])
    consumed.unread_messages(batch, scratch, 0)
    plan = consumed.unread_messages(batch, scratch, 1)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_another_checkpoint_is_refused(spark, scratch):
    topic(spark, [variant(event_id=f"e{i}") for i in range(3)]).write.parquet(f"{scratch}/topic")
    places = (f"{scratch}/topic", f"{scratch}/events", f"{scratch}/quarantine")
    finish(start_batch_landing(spark, *places, f"{scratch}/first"))
    with pytest.raises(CheckpointMismatch):
        start_batch_landing(spark, *places, f"{scratch}/second")
    finish(start_batch_landing(spark, *places, f"{scratch}/first"))
    assert read_events(spark, places[1]).count() == 3
