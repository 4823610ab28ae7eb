"""Visits, related products, orders, carts and payments against plain restatements."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from cartflow.operators import visits
from cartflow.plans import shoppers
from cartflow.plans.landing import landed_rows
from cartflow.schemas import FULL_SCHEMA, FULL_TABLE_SCHEMA
from cartflow.sources.dataset import table_location

START = dt.datetime(2024, 3, 5, 22, 50)


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def history(spark, folder):
    return spark.read.parquet(table_location(folder, "event_history")).collect()


def full_rows(spark, folder, *tables):
    messages = spark.read.parquet(*(table_location(folder, t) for t in tables)).dropDuplicates(["topic", "partition", "offset"])
    return landed_rows(messages, FULL_SCHEMA, FULL_TABLE_SCHEMA).collect()


def plain_visits(rows, gap=dt.timedelta(minutes=30)):
    """Rows have user_id, timestamp, product_id and session_id."""
    users, out = defaultdict(list), Counter()
    for r in rows:
        users[r.user_id].append(r)
    for user, own in users.items():
        own.sort(key=lambda r: r.timestamp)
        cuts = [0] + [i for i in range(1, len(own)) if own[i].timestamp - own[i - 1].timestamp > gap] + [len(own)]
        for a, b in zip(cuts, cuts[1:]):
            some = own[a:b]
            out[user, some[0].timestamp, some[-1].timestamp, b - a, len({r.product_id for r in some} - {None}), len({r.session_id for r in some} - {None})] += 1
    return out


def test_visits(spark, folder):
    assert Counter(map(tuple, shoppers.rebuild_visits(spark, folder).collect())) == plain_visits(history(spark, folder))


def test_visits_at_the_edges_of_hours_and_gaps(spark):
    # Made-up times: pauses of exactly the gap and a microsecond more, over midnight, and a visit of days.
    steps = [0, 30 * 60, 30 * 60 + 1e-6, 1, 29 * 60, 0, 59 * 60, 31 * 60] * 40
    times, now = [], START
    for s in steps:
        now += dt.timedelta(seconds=s)
        times.append(now)
    rows = [(1, t, f"P{i % 3}" if i % 4 else None, f"s{i % 5}") for i, t in enumerate(times)]
    rows += [(2, START + dt.timedelta(minutes=20 * i), None, None) for i in range(400)] + [(None, START, "P1", "s")]
    df = spark.createDataFrame(rows, "user_id int, timestamp timestamp, product_id string, session_id string").repartition(3)
    got = Counter(map(tuple, visits.rebuild_visits(df).collect()))
    assert got == plain_visits(df.collect()) and max(k[3] for k in got) == 400


def plain_related(rows, top=10):
    held, counts = defaultdict(set), defaultdict(Counter)
    for r in rows:
        if r.event_type == "product_view" and r.product_id is not None and r.session_id is not None:
            held[r.session_id].add(r.product_id)
    for products in held.values():
        for a in products:
            counts[a].update(products - {a})
    return Counter((a, b, n, k) for a, c in counts.items() for k, (b, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:top], 1))


def test_related_products(spark, folder):
    assert Counter(map(tuple, shoppers.related_products(spark, folder).collect())) == plain_related(history(spark, folder))


def plain_orders(rows):
    paid, views = {}, defaultdict(list)
    for r in rows:
        if r.event_type == "payment_success" and r.order_id is not None:
            key = (r.timestamp, r.event_id)
            if r.order_id not in paid or key < paid[r.order_id][0]:
                paid[r.order_id] = (key, r)
        if r.event_type == "product_view" and r.referrer is not None and r.session_id is not None:
            views[r.session_id].append((r.timestamp, r.referrer))
    out = Counter()
    for order, (_, r) in paid.items():
        before = [v for v in views[r.session_id] if v[0] <= r.timestamp] if r.session_id is not None else []
        last = max((t for t, _ in before), default=None)
        out[order, r.session_id, r.timestamp, r.amount, min((x for t, x in before if t == last), default=None)] += 1
    return out


def test_orders(spark, folder):
    assert Counter(map(tuple, shoppers.attribute_orders(spark, folder).collect())) == plain_orders(full_rows(spark, folder, "event_messages"))


def test_orders_of_a_busy_session(spark):
    rng = random.Random(5)
    # Made-up events: one session with most rows, equal times, and views hours before a payment.
    rows = []
    for i in range(900):
        session, time = rng.choice(["busy", "busy", "busy", "s1", "s2", None]), START + dt.timedelta(minutes=rng.randrange(0, 3000, 7))
        kind = rng.choice(["product_view", "payment_success", "payment_failure"])
        rows.append((f"e{i}", kind, session, time, rng.choice(["ads", "email", "search", None]) if kind == "product_view" else None,
                     rng.choice([f"o{i % 200}", None]) if kind != "product_view" else None, float(i)))
    df = spark.createDataFrame(rows, "event_id string, event_type string, session_id string, timestamp timestamp, referrer string, order_id string, amount double")
    assert Counter(map(tuple, visits.attribute_orders(df.repartition(3)).collect())) == plain_orders(df.collect())


def plain_carts(rows):
    def known(v):
        return v is not None and not math.isnan(v)

    carts, out = defaultdict(dict), {}
    for r in rows:
        if r.cart_id is not None:
            carts[r.cart_id][str(r)] = r
    for cart, own in carts.items():
        own, kinds = own.values(), {r.event_type for r in own.values()}
        items = [r.quantity * r.price for r in own if r.event_type == "add_to_cart" and r.quantity is not None and known(r.price)]
        checkout = [r.total_value for r in own if r.event_type == "checkout" and known(r.total_value)]
        paid = [r.amount for r in own if r.event_type == "payment_success" and known(r.amount)]
        values = [math.fsum(items) if items else None, max(checkout, default=None), math.fsum(paid) if paid else None]
        held = [v for v in values if v is not None]
        status = next((s for k, s in (("payment_success", "paid"), ("payment_failure", "failed"), ("checkout", "checked_out")) if k in kinds), "open")
        out[cart] = (*(None if v is None else round(v, 6) for v in values), sum(r.event_type == "payment_failure" for r in own), status,
                     not held or max(held) - min(held) < 0.005)
    return out


def test_carts(spark, folder):
    got = shoppers.reconcile_carts(spark, folder).collect()
    assert {r.cart_id: (*(None if v is None else round(v, 6) for v in r[1:4]), *r[4:]) for r in got} == plain_carts(full_rows(spark, folder, "event_messages"))
    assert len({r.cart_id for r in got}) == len(got)


def test_payments_by_hour(spark, folder):
    want = defaultdict(lambda: [0, 0])
    for r in full_rows(spark, folder, "event_messages", "message_tail"):
        if r.event_type in ("payment_success", "payment_failure"):
            count = want[r.timestamp.replace(minute=0, second=0, microsecond=0), r.payment_method]
            count[0] += 1
            count[1] += r.event_type == "payment_failure"
    got = shoppers.watch_payment_failures(spark, folder).collect()
    assert {(r.hour_start, r.payment_method): [r.attempts, r.failures] for r in got} == want and len(got) == len(want)
