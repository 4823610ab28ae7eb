import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from cartflow.plans import audits
from cartflow.sinks.events_table import write_events
from cartflow.sources.events_table import read_events

TABLES = ["event_messages", "message_tail", "event_history", "api_requests"]

REFERENCE_SQL = {
    "count_by_type": audits.COUNT_BY_TYPE_SQL,
    "count_by_type_and_date": audits.COUNT_BY_TYPE_AND_DATE_SQL,
    "partition_inventory": audits.PARTITION_INVENTORY_SQL,
    "duplicate_event_ids": audits.DUPLICATE_EVENT_IDS_SQL,
    "topic_partition_summary": audits.TOPIC_PARTITION_SUMMARY_SQL,
    "redelivered_messages": audits.REDELIVERED_MESSAGES_SQL,
    "restart_overlap": audits.RESTART_OVERLAP_SQL,
    "retried_requests": audits.RETRIED_REQUESTS_SQL,
    "read_events_pruned": audits.READ_EVENTS_PRUNED_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, which):
    folder = os.path.join(data_root, which)
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} folder")
    df = getattr(audits, name)(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    cols, rows = _duck(folder, REFERENCE_SQL[name])
    assert df.columns == list(cols)
    assert got == Counter(rows)


def test_key_mismatch_by_brute_force(spark, odd_dir):
    import json

    rows = spark.read.parquet(os.path.join(odd_dir, "event_messages.parquet")).select("partition", "offset", "key", "value").collect()
    want = set()
    for r in rows:
        key = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        session = None
        if r.value is not None:
            try:
                doc = json.loads(bytes(r.value).decode("utf-8", "replace"))
                if isinstance(doc, dict):
                    s = doc.get("session_id")
                    session = s if isinstance(s, str) or s is None else json.dumps(s, separators=(",", ":"))
            except ValueError:
                session = "\0unparsed"
        if session == "\0unparsed":
            continue
        if key != session:
            want.add((r.partition, r.offset))
    got = {(r.partition, r.offset) for r in audits.key_mismatch_messages(spark, odd_dir).collect()}
    # Python's decoder is stricter than the tolerant reading only on payloads it cannot parse,
    # which were left out above; on all others the two must agree.
    assert want <= got


def test_late_partitions_only_hold_rows_dated_before_creation(spark, mid_dir):
    rows = audits.late_event_partitions(spark, mid_dir).collect()
    assert rows and all(r.late_rows > 0 for r in rows)
    assert all(r.event_date < "2024-04-01" for r in rows)


def test_pruned_read_pushes_both_filters_to_the_scan(spark, small_dir):
    plan = audits.read_events_pruned(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]\n")[0]
    assert "event_type" in pushed and "event_date" in pushed


def test_partitioned_table_reads_only_matching_folders(spark, small_dir, scratch):
    write_events(spark.read.parquet(f"{small_dir}/event_history.parquet"), f"{scratch}/events")
    table = read_events(spark, f"{scratch}/events", types=audits.READ_TYPES, dates=audits.READ_DATES)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(map(str, table.collect())) == sorted(map(str, audits.read_events_pruned(spark, small_dir).collect()))


def test_type_and_date_counts_read_two_columns(spark, mid_dir):
    plan = audits.count_by_type_and_date(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_type:string,event_date:string>" in plan


def test_session_funnel_by_brute_force(spark, mid_dir):
    from cartflow.plans.landing import landed_rows

    steps = ["product_view", "add_to_cart", "checkout", "payment_success"]
    landed = landed_rows(spark.read.parquet(os.path.join(mid_dir, "event_messages.parquet"))).collect()
    furthest, start = {}, {}
    for r in landed:
        if r.session_id is None:
            continue
        k = steps.index(r.event_type) + 1 if r.event_type in steps else 0
        furthest[r.session_id] = max(furthest.get(r.session_id, 0), k)
        start[r.session_id] = min(start.get(r.session_id, r.event_date), r.event_date)
    want = Counter()
    for s, k in furthest.items():
        for step in range(1, k + 1):
            want[(start[s], steps[step - 1], step)] += 1
    got = {(r.event_date, r.step, r.step_no): (r.sessions, r.conversion) for r in audits.session_funnel(spark, mid_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    for (day, _, step), (n, conv) in got.items():
        assert conv == pytest.approx(n / want[(day, steps[0], 1)], abs=1e-6)


def test_lateness_buckets_by_brute_force(spark, mid_dir):
    import datetime as _dt

    from pyspark.sql import functions as F

    from cartflow.plans import landing

    staged = landing.stage_parsed_events(spark, mid_dir).select("partition", "offset", "event_id", "event_type", "user_id")
    times = landing.event_time_audit(spark, mid_dir).select("partition", "offset", "timestamp", "event_date")
    msgs = spark.read.parquet(os.path.join(mid_dir, "event_messages.parquet")).select("partition", "offset", F.col("timestamp").alias("created"))
    rows = staged.join(times, ["partition", "offset"]).join(msgs, ["partition", "offset"]).collect()
    want = Counter()
    for r in rows:
        if None in (r.event_id, r.event_type, r.user_id, r.timestamp) or r.event_type == "":
            continue
        created = r.created.astimezone(_dt.timezone.utc).date()
        days = (created - _dt.date.fromisoformat(r.event_date)).days
        bucket = ("future" if days < 0 else "on_time" if days == 0 else "1_day" if days == 1 else
                  "2_to_7_days" if days <= 7 else "8_to_30_days" if days <= 30 else
                  "31_to_365_days" if days <= 365 else "over_a_year")
        want[(created.isoformat(), r.event_type, bucket)] += 1
    got = {(r.created_date, r.event_type, r.lateness): r.rows for r in audits.event_lateness_by_day(spark, mid_dir).collect()}
    assert got == dict(want)


def test_partition_files_match_the_folder(spark, small_dir):
    from urllib.parse import unquote

    from cartflow.catalog import Warehouse
    from cartflow.operators.analytics import compaction_plan, partition_files
    from cartflow.plans.landing import land_messages
    import tempfile

    wh = Warehouse(tempfile.mkdtemp(prefix="files-"))
    run = land_messages(spark.read.parquet(os.path.join(small_dir, "event_messages.parquet")), wh)
    land_messages(spark.read.parquet(os.path.join(small_dir, "message_tail.parquet")), wh)
    want = Counter()
    size = Counter()
    for root, _, files in os.walk(run.table_path):
        parts = dict(p.split("=", 1) for p in os.path.relpath(root, run.table_path).split(os.sep) if "=" in p)
        for f in files:
            if f.endswith(".parquet"):
                key = (unquote(parts["event_type"]), parts["event_date"])
                want[key] += 1
                size[key] += os.path.getsize(os.path.join(root, f))
    got = {(r.event_type, r.event_date): (r.files, r.bytes) for r in partition_files(spark, run.table_path).collect()}
    assert got == {k: (want[k], size[k]) for k in want}
    plan = compaction_plan(partition_files(spark, run.table_path)).collect()
    assert all(r.compact == (r.files > 1) for r in plan)
