"""Builders for small test inputs."""

import datetime as dt
import json

from cartflow.schemas import TOPIC_SCHEMA

CREATED = dt.datetime(2024, 3, 6, 12, 0, 0, tzinfo=dt.timezone.utc)


def topic(spark, payloads, partition=0, start=0, keys=None, topic_name="shop_events"):
    """Topic-shaped rows, one per payload (str, dict or None), at consecutive offsets."""
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p) if isinstance(p, dict) else p
        key = None if keys is None else keys[i]
        rows.append((
            None if key is None else key.encode(), None if text is None else text.encode(),
            topic_name, partition, start + i, CREATED, 0,
        ))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


# One valid event per type; together they use all 29 wire fields. Made up for the tests.
SAMPLE_EVENTS = [
    {"event_id": "e1", "event_type": "login", "user_id": 1001, "timestamp": "2024-03-05T23:50:00", "session_id": "s1",
     "location": "Dayton", "device": "mobile", "ip_address": "192.0.2.1", "login_method": "google",
     "user_agent": "agent/1", "success": True},
    {"event_id": "e2", "event_type": "product_view", "user_id": 1001, "timestamp": "2024-03-05T23:52:00",
     "session_id": "s1", "location": "Dayton", "device": "mobile", "product_id": "P1234", "category": "books",
     "search_query": "atlas", "referrer": "search", "duration_seconds": 45},
    {"event_id": "e3", "event_type": "add_to_cart", "user_id": 1001, "timestamp": "2024-03-05T23:55:00",
     "session_id": "s1", "location": "Dayton", "device": "mobile", "product_id": "P1234", "quantity": 2,
     "price": 30.25, "cart_id": "c1", "was_wishlist_item": False},
    {"event_id": "e4", "event_type": "checkout", "user_id": 1001, "timestamp": "2024-03-05T23:59:59.999999",
     "session_id": "s1", "location": "Dayton", "device": "mobile", "cart_id": "c1", "total_items": 2,
     "total_value": 60.5, "shipping_address": {"street": "1 Main St", "city": "Salem", "state": "MA", "zip": "01970"},
     "payment_method_selected": "paypal"},
    {"event_id": "e5", "event_type": "payment_failure", "user_id": 1001, "timestamp": "2024-03-06T00:00:00",
     "session_id": "s1", "location": "Dayton", "device": "mobile", "order_id": "o1", "cart_id": "c1",
     "amount": 60.5, "payment_method": "paypal", "transaction_id": "t1", "failure_reason": "network_error"},
    {"event_id": "e6", "event_type": "payment_success", "user_id": 1001, "timestamp": "2024-03-06T00:01:00",
     "session_id": "s1", "location": "Dayton", "device": "mobile", "order_id": "o1", "cart_id": "c1",
     "amount": 60.5, "payment_method": "paypal", "transaction_id": "t2"},
]

BASE = SAMPLE_EVENTS[2]


def variant(drop=None, **changes):
    """The add-to-cart sample with fields changed or one dropped."""
    e = dict(BASE)
    if drop:
        e.pop(drop)
    e.update(changes)
    return e


def python_event_time(text):
    """A plain restatement of the time rules for texts as they occur in the topic."""
    import re
    from zoneinfo import ZoneInfo

    if text is None:
        return None
    m = re.fullmatch(
        r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?)?"
        r"(Z|UTC|[+-]\d{2}:\d{2}|[+-]\d{4}|[+-]\d{2}|[A-Za-z][A-Za-z0-9~/._+-]*)?",
        text.strip(" \t\n\r\f\v"),
    )
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone in (None, "Z", "UTC"):
        return local.replace(tzinfo=dt.timezone.utc)
    if zone[0] in "+-":
        digits = zone[1:].replace(":", "")
        off = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        return (local - off if zone[0] == "+" else local + off).replace(tzinfo=dt.timezone.utc)
    try:
        return local.replace(tzinfo=ZoneInfo(zone)).astimezone(dt.timezone.utc)
    except Exception:
        return None
