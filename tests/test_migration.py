"""The table after its move to another format, and landings that stop between their steps."""

import math
from collections import Counter

import pytest

from cartflow.plans import landing, migration
from cartflow.schemas import TABLE_SCHEMA
from cartflow.sources.dataset import table_location
from cartflow.sources.events_table import read_events
from cartflow.streaming import batches
from helpers import topic, variant


def rows(df):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_moved_table_holds_history_and_landed_rows(spark, request, name):
    folder = request.getfixturevalue(name)
    messages = spark.read.parquet(table_location(folder, "event_messages")).dropDuplicates(["topic", "partition", "offset"])
    want = rows(spark.read.parquet(table_location(folder, "event_history")).select(*TABLE_SCHEMA.names)) + rows(landing.landed_rows(messages))
    moved = migration.migrate_events_table(spark, folder)
    assert rows(moved) == want and all(f.endswith(".orc") for f in moved.inputFiles())


def test_an_incomplete_copy_is_refused(spark, small_dir):
    events = spark.read.parquet(table_location(small_dir, "event_history")).select(*TABLE_SCHEMA.names)
    migration.check_copy(events, events.repartition(5))
    one = events.limit(1)
    for copy in (events.exceptAll(one), events.union(one), events.withColumn("device", events.location)):
        with pytest.raises(migration.IncompleteCopy):
            migration.check_copy(events, copy)


def test_a_copy_is_compared_in_one_reading_of_each_table(spark, small_dir):
    events = spark.read.parquet(table_location(small_dir, "event_history")).select(*TABLE_SCHEMA.names)
    plan = migration.different_partitions(events, events.filter("user_id > 0"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 2


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_a_batch_that_stopped_lands_once(spark, scratch, monkeypatch, moves):
    # Made-up messages, one of them bad.
    topic(spark, [*[variant(event_id=f"e{i}") for i in range(20)], "junk"]).write.parquet(f"{scratch}/topic")
    places = (f"{scratch}/topic", f"{scratch}/events", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    original, done = batches.move_tree, []

    def stops(*args):
        if len(done) == moves:
            raise RuntimeError("stopped")
        done.append(original(*args))

    with monkeypatch.context() as patched:
        patched.setattr(batches, "move_tree", stops)
        try:
            batches.start_batch_landing(spark, *places).awaitTermination()
        except Exception as stopped:
            assert "stopped" in str(stopped)
    batches.start_batch_landing(spark, *places).awaitTermination()
    assert sorted(r.event_id for r in read_events(spark, places[1]).collect()) == sorted(f"e{i}" for i in range(20))
    assert landing.read_quarantine(spark, places[2]).count() == 1


def test_a_batch_leaves_one_file_in_a_small_partition(spark, scratch):
    # Made-up messages of two types. Small parts are kept apart, as large ones are.
    events = [variant(event_id=f"e{i}", event_type=f"type{i % 2}") for i in range(60)]
    topic(spark, events).write.parquet(f"{scratch}/topic")
    places = (f"{scratch}/topic", f"{scratch}/events", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")
    try:
        batches.start_batch_landing(spark, *places).awaitTermination()
    finally:
        spark.conf.unset(joined)
    landed = read_events(spark, places[1])
    assert landed.count() == 60 and len(landed.inputFiles()) == 2
