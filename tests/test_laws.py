"""The accounting laws each job promises, checked on the copy with odd rows."""

import datetime as dt
import os

import pytest

from cartflow.plans import audits, evolution, landing


@pytest.fixture(scope="module")
def counts(spark, odd_dir):
    m = spark.read.parquet(os.path.join(odd_dir, "event_messages.parquet"))
    landed = landing.landed_rows(m).count()
    return {"messages": m.count(), "landed": landed}


def test_outcomes_partition_the_input(spark, odd_dir, counts):
    rows = {r.outcome: r.messages for r in landing.stream_outcome_counts(spark, odd_dir).collect()}
    assert set(rows) == {"landed", "invalid", "lost", "empty_type"}
    assert sum(rows.values()) == counts["messages"] and rows["landed"] == counts["landed"]


def test_reasons_count_every_refused_message(spark, odd_dir, counts):
    rows = {r.reason: r.messages for r in landing.quarantine_reason_counts(spark, odd_dir).collect()}
    assert len(rows) == 6
    assert sum(rows.values()) == counts["messages"] - counts["landed"]


def test_lost_records_are_the_lost_outcome(spark, odd_dir):
    lost = landing.lost_records(spark, odd_dir).collect()
    outcomes = {r.outcome: r.messages for r in landing.stream_outcome_counts(spark, odd_dir).collect()}
    assert len(lost) == outcomes["lost"]
    assert {r.fault for r in lost} <= {"user_id", "timestamp", "both"}


def test_topic_summary_offsets_are_consecutive(spark, odd_dir):
    for r in audits.topic_partition_summary(spark, odd_dir).collect():
        assert r.messages == r.last_offset - r.first_offset + 1


def test_restart_overlap_accounts_for_the_tail(spark, odd_dir):
    tail = spark.read.parquet(os.path.join(odd_dir, "message_tail.parquet"))
    per = {r.partition: r["count"] for r in tail.groupBy("partition").count().collect()}
    for r in audits.restart_overlap(spark, odd_dir).collect():
        assert r.reread + r.new_messages == per[r.partition]
        assert r.changed == 0


def test_partition_times_fall_on_their_date(spark, odd_dir):
    for r in audits.partition_inventory(spark, odd_dir).collect():
        day = dt.date.fromisoformat(r.event_date)
        assert r.first_event.astimezone(dt.timezone.utc).date() == day
        assert r.last_event.astimezone(dt.timezone.utc).date() == day


def test_counts_by_type_sum_to_the_table(spark, odd_dir):
    n = spark.read.parquet(os.path.join(odd_dir, "event_history.parquet")).count()
    assert sum(r["count"] for r in audits.count_by_type(spark, odd_dir).collect()) == n
    assert sum(r["count"] for r in audits.count_by_type_and_date(spark, odd_dir).collect()) == n


def test_fanout_write_keeps_every_landed_row(spark, odd_dir, counts):
    rows = evolution.fanout_partitioned_write(spark, odd_dir).collect()
    assert sum(r.rows for r in rows) == counts["landed"]
    assert all(isinstance(r.event_date, str) and len(r.event_date) == 10 for r in rows)


def test_append_keeps_history_unchanged(spark, odd_dir, counts):
    history = spark.read.parquet(os.path.join(odd_dir, "event_history.parquet"))
    table = evolution.append_to_event_history(spark, odd_dir)
    assert table.count() == history.count() + counts["landed"]
    assert history.exceptAll(table).count() == 0
