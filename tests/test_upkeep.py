"""Replays, summaries, erasure and removal of copies against plain restatements, and stops between their steps."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from cartflow.catalog import Warehouse
from cartflow.operators.summary import refresh_summary
from cartflow.plans import evolution, landing, upkeep
from cartflow.schemas import TABLE_SCHEMA
from cartflow.sinks import rewrite
from cartflow.sinks.events_table import UnfinishedRewrite, write_events
from cartflow.sources.dataset import table_location
from cartflow.sources.events_table import read_events
from cartflow.streaming.replay import start_replay
from helpers import topic, variant


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def rows(df):
    return Counter(plain(r) for r in df.collect())


def event(i, kind="login", day=1, user=1, **more):
    """A made-up table row."""
    row = dict.fromkeys(TABLE_SCHEMA.names) | {
        "event_id": f"e{i}", "event_type": kind, "user_id": user, "timestamp": dt.datetime(2024, 3, day, 12), "event_date": f"2024-03-{day:02}"}
    return tuple((row | more).values())


def test_replay_adds_what_the_table_lacks(spark, folder):
    before = rows(evolution.append_to_event_history(spark, folder))
    both = [landing.landed_rows(spark.read.parquet(table_location(folder, t))) for t in ("event_messages", "message_tail")]
    want = before + Counter(set(rows(both[0]) + rows(both[1])) - set(before))
    assert rows(upkeep.replay_after_lost_checkpoint(spark, folder)) == want


def test_a_second_replay_in_other_batches_adds_nothing(spark, scratch):
    # Made-up messages: copies, a bad one, and rows that differ in one field only.
    events = [variant(event_id=f"e{i % 7}", price=float(i % 3), timestamp=f"2024-03-0{1 + i % 4}T10:00:00") for i in range(40)]
    for k in range(4):
        topic(spark, [*events[k * 10 : k * 10 + 10], "junk"], start=k * 11).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    wh = Warehouse(f"{scratch}/wh")
    counts = []
    for run, files in enumerate((None, 1, 3)):
        start_replay(spark, f"{scratch}/topic", wh, checkpoint=f"{scratch}/cp{run}", max_files_per_trigger=files).awaitTermination()
        counts.append((rows(read_events(spark, wh.table_path("events"))), landing.read_quarantine(spark, wh.quarantine_path("events")).count()))
    assert counts[0] == counts[1] == counts[2] and set(counts[0][0].values()) == {1} and counts[0][1] == 4
    assert len(counts[0][0]) == len({(e["event_id"], e["price"], e["timestamp"]) for e in events})


def expected_summary(before, after):
    held = defaultdict(list)
    for r in after:
        held[r.event_type, r.event_date].append(r)
    old = Counter((r.event_type, r.event_date) for r in before)
    return {(*k, len(v), len({r.user_id for r in v}), len({r.session_id for r in v if r.session_id is not None}), old[k] != len(v)) for k, v in held.items()}


def test_refreshed_summary_equals_one_built_anew(spark, folder):
    history = spark.read.parquet(table_location(folder, "event_history")).collect()
    after = evolution.append_to_event_history(spark, folder).collect()
    got = upkeep.refresh_daily_summary(spark, folder).collect()
    assert {tuple(r) for r in got} == expected_summary(history, after) and len(got) == len({(r.event_type, r.event_date) for r in after})


def test_summary_follows_appends_and_erasure(spark, scratch):
    table, summary = f"{scratch}/events", f"{scratch}/summary"
    write_events(spark.createDataFrame([event(1), event(2, user=2), event(3, day=2), event(4, kind="")], TABLE_SCHEMA), table)
    assert {tuple(r) for r in refresh_summary(spark, table, summary).collect()} == {
        ("login", "2024-03-01", 2, 2, 0, False), ("login", "2024-03-02", 1, 1, 0, False), ("", "2024-03-01", 1, 1, 0, False)}
    write_events(spark.createDataFrame([event(5, session_id="s")], TABLE_SCHEMA), table)
    upkeep.erase_from_table(spark, table, [2])
    write_events(spark.createDataFrame([event(6, session_id="s")], TABLE_SCHEMA), table)
    upkeep.deduplicate_table(spark, table)
    assert {tuple(r) for r in refresh_summary(spark, table, summary).collect()} == {
        ("login", "2024-03-01", 3, 1, 1, True), ("login", "2024-03-02", 1, 1, 0, False), ("", "2024-03-01", 1, 1, 0, False)}
    upkeep.erase_from_table(spark, table, [1])
    assert refresh_summary(spark, table, summary).collect() == []


def test_erased_users_leave_no_row(spark, folder):
    history = rows(spark.read.parquet(table_location(folder, "event_history")).select(*TABLE_SCHEMA.names))
    user = TABLE_SCHEMA.names.index("user_id")
    for ids in ((upkeep.MONITORING_USER,), (), (-5,)):
        assert rows(upkeep.erase_users(spark, folder, ids)) == Counter({r: n for r, n in history.items() if r[user] not in ids})


def test_only_partitions_of_the_erased_are_rewritten(spark, scratch):
    table = f"{scratch}/events"
    write_events(spark.createDataFrame([event(1), event(2, user=2), event(3, day=2), event(4, kind="", user=2), event(5, kind="a'b\\c", user=2)], TABLE_SCHEMA), table)
    before = set(spark.read.parquet(table).inputFiles())
    upkeep.erase_from_table(spark, table, [2])
    after = set(spark.read.parquet(table).inputFiles())
    assert {f for f in before & after if "03-02" in f} and len(after) == 2
    assert sorted(r.event_id for r in read_events(spark, table).collect()) == ["e1", "e3"]


@pytest.mark.parametrize("step", ["cluster_by_partition", "overwrite", "empty_partitions", "_set_aside"])
@pytest.mark.parametrize("done", [False, True])
def test_a_stop_at_any_step_loses_no_row(spark, scratch, monkeypatch, step, done):
    table = f"{scratch}/events"
    write_events(spark.createDataFrame([event(i, user=i % 3, day=1 + i % 5) for i in range(30)] + [event(99, user=2, day=9)], TABLE_SCHEMA), table)
    original = getattr(rewrite, step)

    def stops(*args):
        if done:
            original(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(rewrite, step, stops)
        with pytest.raises(KeyboardInterrupt):
            upkeep.erase_from_table(spark, table, [2])
    new = spark.createDataFrame([event(100, user=1)], TABLE_SCHEMA)
    try:
        write_events(new, table)
    except UnfinishedRewrite:
        rewrite.finish_rewrite(spark, table)
        write_events(new, table)
    upkeep.erase_from_table(spark, table, [2])
    assert sorted(r.event_id for r in read_events(spark, table).collect()) == sorted([f"e{i}" for i in range(30) if i % 3 != 2] + ["e100"])


def test_copies_are_removed_once(spark, folder):
    before = rows(evolution.append_to_event_history(spark, folder))
    assert rows(upkeep.deduplicate_events(spark, folder)) == Counter(set(before))
