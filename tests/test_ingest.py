import json
import os
from collections import Counter

import pytest
from hypothesis import strategies as st

from cartflow.catalog import Warehouse
from cartflow.schemas import ENVELOPE_FIELDS
from helpers import variant

# Request bodies made up for the tests, broken ones included on purpose.
ENVELOPE_CASES = [
    (variant(drop="event_id"), ["event_id"]),
    (variant(event_type=None), ["event_type"]),
    (variant(drop="user_id"), ["user_id"]),
    (variant(drop="timestamp"), ["timestamp"]),
    (variant(drop="session_id"), ["session_id"]),
    (variant(timestamp="not-a-time"), []),
    (variant(timestamp=1709633472), ["timestamp"]),
    (variant(user_id=3000000000), []),
    (variant(user_id="1001"), []),
    (variant(user_id=1001.0), []),
    (variant(user_id=1001.5), ["user_id"]),
    (variant(user_id=" -42 "), []),
    (variant(user_id="1001.00"), []),
    (variant(user_id="1e3"), ["user_id"]),
    (variant(user_id="abc"), ["user_id"]),
    (variant(user_id=True), []),
    (variant(user_id=None), ["user_id"]),
    (variant(user_id=2 ** 63 - 1), []),
    (variant(user_id=2 ** 64), ["user_id"]),
    (variant(event_id=5), ["event_id"]),
    (variant(event_type="refund"), []),
    (variant(event_type=""), []),
    (variant(location=None, device=7), ["location", "device"]),
    ("not json", ["body"]),
    ('{"event_id":"e3","user_id":1001', ["body"]),
    ('[{"event_id":"e3"}]', ["body"]),
    ("{}", list(ENVELOPE_FIELDS)),
    ("", ["body"]),
    ("null", ["body"]),
    ("{'event_id':'e3'}", ["body"]),
]
COERCED = {7: 3000000000, 8: 1001, 9: 1001, 11: -42, 12: 1001, 15: 1, 17: 2 ** 63 - 1}


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(i, json.dumps(b) if isinstance(b, dict) else b) for i, (b, _) in enumerate(ENVELOPE_CASES)]
    return spark.createDataFrame(rows, "request_id long, body string")


def _python_envelope(body):
    """A plain restatement of the envelope contract, for comparison on real request logs."""
    import re

    def no_constants(_):
        raise ValueError("not standard JSON")

    try:
        doc = json.loads(body, parse_constant=no_constants)
    except (ValueError, TypeError):
        return ["body"], None
    if not isinstance(doc, dict):
        return ["body"], None
    errors, uid = [], None
    for name in ENVELOPE_FIELDS:
        v = doc.get(name)
        if name == "user_id":
            if isinstance(v, bool):
                uid = int(v)
            elif isinstance(v, int):
                uid = v
            elif isinstance(v, float) and v.is_integer():
                uid = int(v)
            elif isinstance(v, str) and re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)(?:\.0*)?[ \t\n\r\f\v]*", v):
                uid = int(re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)(?:\.0*)?[ \t\n\r\f\v]*", v).group(1))
            if uid is None or not (-(2 ** 63) <= uid < 2 ** 63):
                errors.append(name)
                uid = None
        elif not isinstance(v, str):
            errors.append(name)
    return errors, uid


def dt_now():
    import datetime

    return datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def test_stream_publisher_records_outcomes_per_batch(spark, scratch):
    from cartflow.streaming.publisher import start_publisher

    bodies = [json.dumps(variant(event_id=f"r{i}")) for i in range(5)] + ["bad", "[]"]
    df = spark.createDataFrame([(i, dt_now(), "10.0.0.1", b) for i, b in enumerate(bodies)],
                               "request_id long, received_at timestamp, client_ip string, body string")
    src = os.path.join(scratch, "requests")
    df.write.parquet(src)
    wh = Warehouse(os.path.join(scratch, "wh"))
    q = start_publisher(spark, src, wh.topic_path("t"), wh.quarantine_path("r"), wh.checkpoint_path("p"))
    q.awaitTermination()
    marks = spark.read.parquet(wh.topic_path("t") + "_published").collect()
    got = Counter()
    for m in marks:
        got[(m.outcome, m.reason)] += m.requests
    assert got == Counter({("accepted", None): 5, ("rejected", "body"): 2})



@st.composite
def _user_id(draw):
    n = draw(st.one_of(st.integers(-(2 ** 63), 2 ** 63 - 1), st.integers(2 ** 63, 2 ** 70), st.integers(-(2 ** 70), -(2 ** 63) - 1)))
    form = draw(st.sampled_from(["int", "float", "text", "padded", "decimal_text", "sign_text", "bool", "fraction"]))
    fits = -(2 ** 63) <= n < 2 ** 63
    if form == "int":
        return n, n if fits else None
    if form == "float":
        v = float(n % 10 ** 6)
        return v, int(v)
    if form == "text":
        return str(n), n if fits else None
    if form == "padded":
        return f"  {n}\t", n if fits else None
    if form == "decimal_text":
        return f"{n}.{'0' * draw(st.integers(1, 4))}", n if fits else None
    if form == "sign_text":
        return f"+{abs(n)}", abs(n) if abs(n) < 2 ** 63 else None
    if form == "bool":
        b = draw(st.booleans())
        return b, int(b)
    return n % 1000 + 0.5, None


_json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10 ** 12), 10 ** 12) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text("abcxyz_", min_size=1, max_size=5), inner, max_size=3),
    max_leaves=8,
)
