import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartflow.catalog import Warehouse
from cartflow.operators.parse import parse_messages
from cartflow.operators.quality import outcome
from cartflow.plans import landing
from cartflow.plans.landing import land_messages, landed_rows, read_quarantine, rejected_rows
from cartflow.schemas import TABLE_COLUMNS
from cartflow.sources.events_table import read_events
from helpers import SAMPLE_EVENTS, python_event_time, topic, variant

# Edge cases, made up for the tests (including the deliberately broken payloads):
# change to the add-to-cart sample -> fate when put straight on the topic.
# "lost" rows reach neither the table nor the invalid stream; the quarantine takes them.
EDGE_CASES = [
    (variant(drop="event_id"), "invalid", "missing_event_id"),
    (variant(event_type=None), "invalid", "missing_event_type"),
    (variant(drop="user_id"), "lost", "bad_user_id"),
    (variant(drop="timestamp"), "lost", "bad_timestamp"),
    (variant(drop="session_id"), "landed", None),
    (variant(timestamp="not-a-time"), "lost", "bad_timestamp"),
    (variant(timestamp="2024-02-30T00:00:00"), "lost", "bad_timestamp"),
    (variant(timestamp=1709633472), "lost", "bad_timestamp"),
    (variant(timestamp="2024-03-05T23:30:00-05:00"), "landed", None),
    (variant(timestamp="1975-01-01T00:00:00"), "landed", None),
    (variant(timestamp="10:11:12"), "lost", "bad_timestamp"),
    (variant(user_id=3000000000), "lost", "bad_user_id"),
    (variant(user_id="1001"), "lost", "bad_user_id"),
    (variant(user_id=1001.0), "lost", "bad_user_id"),
    (variant(user_id=1001.5), "lost", "bad_user_id"),
    (variant(event_id=5), "landed", None),
    (variant(quantity="two"), "landed", None),
    (variant(event_type="refund"), "landed", None),
    (variant(event_type=""), "empty_type", "empty_event_type"),
    (variant(coupon={"code": "X"}), "landed", None),
    ({}, "invalid", "missing_event_id"),
    ("not json", "invalid", "unparseable"),
    ('{"event_id":"e3","user_id":1001', "invalid", "unparseable"),
    ('[{"event_id":"e3"}]', "invalid", "unparseable"),
    ("null", "invalid", "unparseable"),
    (None, "invalid", "unparseable"),
    ('{"Event_Type":"login","event_id":"x","user_id":1,"timestamp":"2024-01-01"}', "invalid", "missing_event_type"),
    ("{'event_id':'q','event_type':'login','user_id':7,'timestamp':'2024-01-02'}", "landed", None),
    ('{"event_id":"a","event_id":"b","event_type":"login","user_id":7,"timestamp":"2024-01-02"}', "landed", None),
]


def _norm(rows):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def test_sample_events_land_in_six_partitions(spark, scratch):
    run = land_messages(topic(spark, SAMPLE_EVENTS), Warehouse(scratch))
    table = read_events(spark, run.table_path)
    assert table.columns == list(TABLE_COLUMNS)
    rows = table.collect()
    assert len(rows) == 6
    assert {(r.event_type, r.event_date) for r in rows} == {
        ("login", "2024-03-05"), ("product_view", "2024-03-05"), ("add_to_cart", "2024-03-05"),
        ("checkout", "2024-03-05"), ("payment_failure", "2024-03-06"), ("payment_success", "2024-03-06"),
    }
    dirs = [d for d in os.listdir(run.table_path) if d.startswith("event_type=")]
    assert len(dirs) == 6
    assert read_quarantine(spark, run.quarantine_path).count() == 0


def test_edge_case_fates_and_reasons(spark):
    msgs = topic(spark, [p for p, _, _ in EDGE_CASES])
    parsed = parse_messages(msgs, landing.GATE_SCHEMA, keep=("offset",))
    fates = {r.offset: r.o for r in parsed.select("offset", outcome().alias("o")).collect()}
    reasons = {r.offset: r.reason for r in rejected_rows(msgs).collect()}
    landed_n = landed_rows(msgs).count()
    for i, (_, fate, reason) in enumerate(EDGE_CASES):
        assert fates[i] == fate, (i, EDGE_CASES[i])
        assert reasons.get(i) == reason, (i, EDGE_CASES[i])
    assert landed_n == sum(1 for _, f, _ in EDGE_CASES if f == "landed")


def test_landed_values_follow_the_parse_rules(spark):
    msgs = topic(spark, [variant(event_id=5, quantity="two"), variant(timestamp="2024-03-05T23:30:00-05:00")])
    rows = landed_rows(msgs).orderBy("event_date").collect()
    assert rows[0].event_id == "5" and rows[0].quantity is None and rows[0].price == 30.25
    assert rows[1].event_date == "2024-03-06"


def test_same_payload_twice_lands_twice(spark):
    same = variant()
    assert landed_rows(topic(spark, [same, same])).count() == 2


def test_landed_plus_quarantined_is_every_message(spark, odd_dir, scratch):
    messages = spark.read.parquet(os.path.join(odd_dir, "event_messages.parquet"))
    run = land_messages(messages, Warehouse(scratch))
    landed = read_events(spark, run.table_path).count()
    q = read_quarantine(spark, run.quarantine_path)
    assert landed + q.count() == messages.count()
    assert sum(run.outcomes.values()) == messages.count()
    assert run.outcomes["landed"] == landed
    keys = q.select("partition", "offset").distinct().count()
    assert keys == q.count()


def test_table_round_trip_keeps_exact_partition_values(spark, scratch):
    odd = [variant(event_type=" login"), variant(event_type="LOGIN"), variant(event_type="a/b=c"),
           variant(event_type="Zürich")]
    run = land_messages(topic(spark, odd), Warehouse(scratch))
    got = sorted(r.event_type for r in read_events(spark, run.table_path).collect())
    assert got == sorted([" login", "LOGIN", "a/b=c", "Zürich"])
    types = dict(read_events(spark, run.table_path).dtypes)
    assert types["event_date"] == "string"


def test_batch_landing_matches_brute_force(spark, mid_dir):
    """Landing equals a row-by-row restatement of the gate over the staged parse."""
    staged = landing.stage_parsed_events(spark, mid_dir)
    times = landing.event_time_audit(spark, mid_dir)
    joined = staged.join(times, ["partition", "offset"])
    expect = joined.filter(
        F.col("event_id").isNotNull() & F.col("event_type").isNotNull() & (F.col("event_type") != "")
        & F.col("user_id").isNotNull() & times["timestamp"].isNotNull()
    ).select(*[times["timestamp"] if c == "timestamp" else F.col(c) for c in TABLE_COLUMNS])
    got = landed_rows(spark.read.parquet(os.path.join(mid_dir, "event_messages.parquet")))
    assert _norm(got.collect()) == _norm(expect.collect())


def test_building_blocks_compose_the_gate(spark):
    """The null gate and the invalid filter, composed by hand from the public steps."""
    from cartflow.operators.parse import decode_payload, flatten, with_event_date, with_event_time
    from cartflow.operators.quality import drop_incomplete, invalid_records
    from cartflow.functions.json import parse_struct
    from cartflow.schemas import BASE_SCHEMA
    from pyspark.sql import functions as F

    msgs = decode_payload(topic(spark, [p for p, _, _ in EDGE_CASES]))
    nested = msgs.select("offset", parse_struct(F.col("payload"), BASE_SCHEMA).alias("e"))
    flat = with_event_date(with_event_time(flatten(nested, "e")))
    assert flat.columns[:2] == ["offset", "event_id"] and "event_date" in flat.columns
    kept = {r.offset for r in drop_incomplete(flat).collect()}
    invalid = {r.offset for r in invalid_records(flat).collect()}
    for i, (_, fate, _) in enumerate(EDGE_CASES):
        assert (i in kept) == (fate in ("landed", "empty_type")), i
        assert (i in invalid) == (fate == "invalid"), i


def test_recoverable_lost_records(spark, scratch):
    folder = os.path.join(scratch, "ds")
    os.makedirs(folder)
    payloads = [variant(user_id="1001"), variant(user_id=1001.0), variant(user_id=" 7 "), variant(user_id=3000000000),
                variant(user_id="abc"), variant(user_id="1001", timestamp="junk"), variant(), variant(drop="user_id")]
    topic(spark, payloads).write.parquet(os.path.join(folder, "event_messages.parquet"))
    rows = landing.recover_lost_records(spark, folder).collect()
    assert sorted(r.user_id for r in rows) == [7, 1001, 1001]
    assert all(r.event_date == "2024-03-05" for r in rows)


def test_staged_fields_match_a_plain_restatement(spark, odd_dir):
    """Base-field typing: text kept, integers as text for text fields, 32-bit integers, numbers for doubles."""
    import json

    msgs = spark.read.parquet(os.path.join(odd_dir, "event_messages.parquet"))
    staged = {(r.partition, r.offset): r for r in landing.stage_parsed_events(spark, odd_dir).collect()}
    text_fields = ("event_id", "event_type", "product_id", "session_id", "location", "device", "timestamp",
                   "ip_address", "category", "order_id")
    checked = 0
    for m in msgs.select("partition", "offset", "value").collect():
        row = staged[(m.partition, m.offset)]
        if m.value is None:
            assert all(row[f] is None for f in text_fields)
            continue
        try:
            doc = json.loads(bytes(m.value).decode("utf-8"), parse_constant=lambda _: float("nan"))
        except ValueError:
            continue  # the tolerant reading accepts more (single quotes, bad bytes); compared elsewhere
        if not isinstance(doc, dict):
            assert all(row[f] is None for f in text_fields)
            continue
        for name in text_fields:
            v = doc.get(name)
            if isinstance(v, str) or v is None:
                assert row[name] == v, (name, v)
            elif isinstance(v, bool):
                assert row[name] == ("true" if v else "false")
            elif isinstance(v, int):
                assert row[name] == str(v)
        for name in ("user_id", "quantity"):
            v = doc.get(name)
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** 31) <= v < 2 ** 31
            assert row[name] == (v if ok else None), (name, v)
        for name in ("price", "amount"):
            v = doc.get(name)
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                assert row[name] is None, (name, v)
            elif v == v:
                assert row[name] == pytest.approx(float(v))
        checked += 1
    assert checked > 1000


def test_reject_reasons_match_a_plain_restatement(spark, odd_dir):
    import json

    msgs = spark.read.parquet(os.path.join(odd_dir, "event_messages.parquet"))
    got = {(r.partition, r.offset): r.reason for r in rejected_rows(msgs).collect()}
    compared = 0
    for m in msgs.select("partition", "offset", "value").collect():
        if m.value is None:
            want = "unparseable"
        else:
            try:
                doc = json.loads(bytes(m.value).decode("utf-8"), parse_constant=lambda _: float("nan"))
            except ValueError:
                continue  # the tolerant reading accepts more; compared by the fixed cases
            if not isinstance(doc, dict):
                want = "unparseable"
            else:
                def text(v):
                    return None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))

                uid = doc.get("user_id")
                uid_ok = isinstance(uid, int) and not isinstance(uid, bool) and -(2 ** 31) <= uid < 2 ** 31
                ts = doc.get("timestamp")
                ts_ok = python_event_time(text(ts)) is not None if ts is not None else False
                if doc.get("event_id") is None:
                    want = "missing_event_id"
                elif doc.get("event_type") is None:
                    want = "missing_event_type"
                elif not uid_ok:
                    want = "bad_user_id"
                elif not ts_ok:
                    want = "bad_timestamp"
                elif text(doc.get("event_type")) == "":
                    want = "empty_event_type"
                else:
                    want = None
        assert got.get((m.partition, m.offset)) == want, bytes(m.value or b"")[:200]
        compared += 1
    assert compared > 1000
