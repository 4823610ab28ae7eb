"""Reports on users, sales and searches against plain restatements."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from cartflow.operators import audience
from cartflow.plans import shoppers
from cartflow.plans.evolution import append_to_event_history


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def full_rows(spark, folder):
    """Landed rows, equal ones once."""
    return list({repr(r): r for r in shoppers._full_events(spark, folder).collect()}.values())


def plain_active(rows):
    days = defaultdict(set)
    for user, day in rows:
        days[dt.date.fromisoformat(day)].add(user)

    def users(day, span):
        return len(set().union(*(days.get(day - dt.timedelta(k), ()) for k in range(span))) - {None})

    return {(day.isoformat(), users(day, 1), users(day, 7), users(day, 30)) for day in days}


def plain_retention(rows):
    weeks, cohorts, counts = defaultdict(set), Counter(), Counter()
    for user, day in rows:
        if user is not None:
            date = dt.date.fromisoformat(day)
            weeks[user].add(date - dt.timedelta(date.weekday()))
    for seen in weeks.values():
        cohorts[min(seen)] += 1
        counts.update((min(seen), (week - min(seen)).days // 7) for week in seen)
    return {(first.isoformat(), later, n, cohorts[first]) for (first, later), n in counts.items()}


def test_active_and_returning_users(spark, folder):
    rows = [(r.user_id, r.event_date) for r in append_to_event_history(spark, folder).select("user_id", "event_date").collect()]
    got = shoppers.active_users(spark, folder).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_active(rows)
    got = shoppers.user_retention(spark, folder).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_retention(rows)


def test_users_at_the_edges_of_weeks_and_months(spark):
    # Made-up days: exactly 6, 7, 29 and 30 days apart, before 1970, and a row without a user.
    days = {1: (0, 6, 13, 42), 2: (0, 7, 36), 3: (0, 30, 60), 4: (-20_000, -19_993), None: (3, 90)}
    rows = [(user, (dt.date(2024, 3, 4) + dt.timedelta(d)).isoformat()) for user, own in days.items() for d in own] * 2
    df = spark.createDataFrame(rows, "user_id int, event_date string")
    assert set(map(tuple, audience.active_users(df).collect())) == plain_active(rows)
    assert set(map(tuple, audience.user_retention(df).collect())) == plain_retention(rows)
    assert audience.active_users(df.limit(0)).count() == audience.user_retention(df.limit(0)).count() == 0


def test_sales(spark, folder, full_rows):
    paid, want = {}, defaultdict(lambda: [set(), 0, []])
    for r in full_rows:
        if r.event_type == "payment_success" and r.cart_id is not None:
            paid[r.cart_id] = min(paid.get(r.cart_id, (r.timestamp, r.event_date)), (r.timestamp, r.event_date))
    for r in full_rows:
        if r.event_type == "add_to_cart" and r.cart_id in paid and None not in (r.product_id, r.quantity, r.price) and not math.isnan(r.price):
            line = want[paid[r.cart_id][1], r.product_id]
            line[0].add(r.cart_id)
            line[1] += r.quantity
            line[2].append(r.quantity * r.price)
    got = {(r.sold_date, r.product_id): r for r in shoppers.product_sales(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for key, (carts, units, values) in want.items():
        assert (got[key].carts, got[key].units) == (len(carts), units) and math.isclose(got[key].revenue, math.fsum(values), abs_tol=1e-6)


def test_searches(spark, folder, full_rows):
    last, want = {}, defaultdict(lambda: [0, 0])
    for r in full_rows:
        if r.event_type == "add_to_cart":
            key = r.session_id, r.product_id
            last[key] = max(last.get(key, r.timestamp), r.timestamp)
    for r in full_rows:
        term = re.sub(r"\s+", " ", (r.search_query or "").lower()).strip()
        if r.event_type == "product_view" and term:
            key = r.session_id, r.product_id
            want[term][0] += 1
            want[term][1] += None not in key and key in last and last[key] >= r.timestamp
    got = shoppers.search_terms(spark, folder).collect()
    assert len(got) == len(want) > 0 and {r.term: [r.searches, r.carted] for r in got} == want
