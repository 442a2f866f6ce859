"""Purchase sequences, active users and demand periods against direct versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from larder import jobs
from larder.plans.active_users import active_users_between, daily_user_sketches, rolling_active_users
from larder.plans.demand_periods import steady_periods, store_demand_periods
from larder.plans.deliveries import courier_overlaps
from larder.plans.habits import purchase_sequences
from tests import brute

START = dt.datetime(2026, 1, 1)


def mined(purchases, min_support):
    """Frequent sequences, tried out on every user's whole history."""
    history = defaultdict(list)
    for user, category, time in purchases:
        history[user].append((time, category))

    def supports(rows, sequence):
        at = dt.datetime.min
        for category in sequence:
            at = min((t for t, c in rows if c == category and t > at), default=None)
            if at is None:
                return False
        return True

    found, grown = {}, [()]
    categories = {c for _, c, _ in purchases}
    while grown:
        tried = {s + (c,): sum(supports(rows, s + (c,)) for rows in history.values()) for s in grown for c in categories}
        grown = [s for s, users in tried.items() if users >= Fraction(str(min_support)) * len(history)]
        found |= {s: tried[s] for s in grown}
    return {(s, len(s), users, users / len(history)) for s, users in found.items()}


def test_purchase_sequences_match_direct_search(spark):
    rng = random.Random(6)
    rows = [(u, rng.choice("aabbcde"), START + dt.timedelta(hours=rng.randrange(40))) for u in range(50) for _ in range(rng.randrange(1, 12))]
    rows += [(0, rng.choice("abc"), START + dt.timedelta(hours=k)) for k in range(300)]
    table = spark.createDataFrame(list(set(rows)), "user_id long, category string, time timestamp_ntz")
    found = {(tuple(r.categories), r.length, r.users, r.support) for r in purchase_sequences(table, 0.15).collect()}
    assert found == mined(set(rows), 0.15)
    assert max(r[1] for r in found) >= 3


def test_archived_purchase_sequences(spark, sf001):
    category = {r["item_id"]: r["item_category"] for r in brute.read_rows(f"{sf001}/catalog.parquet")}
    orders = {r["past_order_id"]: r for r in brute.read_rows(f"{sf001}/past_orders.parquet")}
    bought = set()
    for line in brute.read_rows(f"{sf001}/past_lines.parquet"):
        order = orders.get(line["past_order_id"])
        if order and category.get(line["item_id"]) is not None:
            bought.add((order["user_id"], category[line["item_id"]], order["created_at"]))
    found = {(tuple(r.categories), r.length, r.users, r.support) for r in jobs.purchase_sequences(spark, sf001, 0.4).collect()}
    assert found == mined(bought, 0.4)


def test_no_purchases(spark):
    assert purchase_sequences(spark.createDataFrame([], "user_id long, category string, time timestamp_ntz")).count() == 0


def close(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 35 else 0.06 * exact)


def test_active_users_of_any_range(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(3), rng.randrange(rng.choice([20, 9000])), START + dt.timedelta(hours=rng.randrange(24 * 40))) for _ in range(40_000)]
    rows += [(7, 1, START), (7, 1, START + dt.timedelta(days=30)), (7, None, None)]
    table = spark.createDataFrame(rows, "store_id long, user_id long, created_at timestamp_ntz")
    sketches = daily_user_sketches(table).checkpoint()
    seen = defaultdict(set)
    for store, user, at in rows:
        if at:
            seen[store, at.date()].add(user)
    exact = lambda store, first, last: len(set().union(*(u for (s, d), u in seen.items() if s == store and first <= d <= last)))
    found = rolling_active_users(sketches).collect()
    assert {(r.store_id, r.day) for r in found} == set(seen)
    for row in found:
        for days, estimate in ((1, row.users_1d), (7, row.users_7d), (28, row.users_28d)):
            assert close(estimate, exact(row.store_id, row.day - dt.timedelta(days=days - 1), row.day))
    for first, last in ((0, 39), (3, 17), (20, 20), (31, 45)):
        first, last = (START.date() + dt.timedelta(days=d) for d in (first, last))
        for row in active_users_between(sketches, first, last).collect():
            assert close(row.users, exact(row.store_id, first, last))


def split_plainly(counts):
    """The same splits, with fractions and without running sums."""
    n, total, best = len(counts), sum(counts), None
    for k in range(7, n - 6):
        if total:
            score = Fraction((n * sum(counts[:k]) - k * total) ** 2, k * (n - k) * total)
            if best is None or score > best[0]:
                best = (score, k)
    if best is None or best[0] < 20:
        return [n]
    return split_plainly(counts[: best[1]]) + split_plainly(counts[best[1] :])


def test_planted_breaks_are_found_and_steady_demand_has_none():
    rng = random.Random(2)
    noisy = lambda level, days: [sum(rng.random() < level / 100 for _ in range(100)) for _ in range(days)]
    assert steady_periods([5] * 100) == [(0, 100)]
    assert steady_periods([0] * 30) == [(0, 30)]
    assert steady_periods([9] * 40 + [3] * 40) == [(0, 40), (40, 80)]
    assert len(steady_periods(noisy(20, 200))) == 1
    found = steady_periods(noisy(20, 60) + noisy(50, 60) + noisy(10, 60))
    assert [abs(a - b) <= 2 for (a, _), b in zip(found, (0, 60, 120), strict=True)] == [True] * 3
    for _ in range(100):
        counts = [rng.choice([0, 1, 1, 5, 40]) * rng.choice([1, 1, 10**9]) for _ in range(rng.randrange(1, 60))]
        assert [b - a for a, b in steady_periods(counts)] == split_plainly(counts)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_store_periods_cover_all_days_and_orders(spark, which, request):
    rows = brute.read_rows(f"{request.getfixturevalue(which)}/past_orders.parquet")
    first, last = (side(r["created_at"].date() for r in rows) for side in (min, max))
    daily = defaultdict(lambda: [0] * ((last - first).days + 1))
    for r in rows:
        daily[r["store_id"]][(r["created_at"].date() - first).days] += 1
    expected = set()
    for store, counts in daily.items():
        at = 0
        for period, days in enumerate(split_plainly(counts), 1):
            span = [first + dt.timedelta(days=d) for d in (at, at + days - 1)]
            orders = sum(counts[at : at + days])
            expected.add((store, period, *span, orders, orders / days))
            at += days
    assert {tuple(r) for r in jobs.store_demand_periods(spark, request.getfixturevalue(which)).collect()} == expected


def test_no_orders(spark):
    assert store_demand_periods(spark.createDataFrame([], "store_id long, created_at timestamp_ntz")).count() == 0


def test_courier_overlaps_match_all_pairs(spark):
    rng = random.Random(4)
    minute = lambda m: START + dt.timedelta(minutes=m)
    heads, given = [], []
    for order in range(500):
        start = rng.randrange(0, 6000, 5)
        heads.append((order, rng.randrange(4) or None, minute(start) if order % 20 else None))
        for courier in {rng.randrange(9), rng.randrange(9)}:
            end = start + rng.choice([0, 5, 20, 60, 3000, -10])
            given.append((order, courier, minute(end) if rng.random() < 0.95 else None))
    at = {order: (store, start) for order, store, start in heads if start}
    runs = [(o, c, at[o][0], at[o][1], end) for o, c, end in given if o in at and end and end > at[o][1]]
    expected = set()
    for order, courier, store, start, end in runs:
        others = [r for r in runs if r[1] == courier and r[0] != order and r[3] < end and start < r[4]]
        if others:
            expected.add((order, courier, len(others), sum(r[2] != store for r in others)))
    orders = spark.createDataFrame(heads, "order_id long, store_id long, delivery_started_at timestamp_ntz")
    found = courier_overlaps(orders, spark.createDataFrame(given, "order_id long, driver_id long, delivered_at timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == expected


def test_next_purchases_are_kept_where_sequences_meet_them(spark, monkeypatch):
    rows = spark.createDataFrame([(u, c, t) for u in range(3) for t, c in enumerate("ABA")], "user_id long, category string, time long")
    kept, persist = [], type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda self, *level: kept.append(self) or persist(self, *level))
    found = {tuple(r.categories): r.users for r in purchase_sequences(rows, 0.5).collect()}
    assert found == {s: 3 for s in [("A",), ("B",), ("A", "A"), ("A", "B"), ("B", "A"), ("A", "B", "A")]}
    assert len(kept) == 1 and "RepartitionByExpression [user_id" in kept[0]._jdf.queryExecution().logical().toString().replace("'", "")
