"""Basket analyses and estimates against exact plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from larder import jobs
from tests import brute


def _baskets(folder):
    out = defaultdict(set)
    for r in brute.read_rows(f"{folder}/order_lines.parquet"):
        out[r["order_id"]].add(r["item_id"])
    return [frozenset(b - {None}) for b in out.values()]


def _apriori(baskets, threshold):
    counts = Counter(i for b in baskets for i in b)
    level = {frozenset([i]): c for i, c in counts.items() if c >= threshold}
    found = dict(level)
    k = 1
    while level:
        k += 1
        items = sorted({i for s in level for i in s})
        cands = {
            frozenset(c)
            for s in level
            for i in items
            if i not in s
            for c in [s | {i}]
            if all(frozenset(x) in level for x in combinations(c, k - 1))
        }
        level = {}
        for c in cands:
            n = sum(1 for b in baskets if c <= b)
            if n >= threshold:
                level[c] = n
        found.update(level)
    return found


def test_frequent_itemsets_and_rules_match_apriori(spark, sf001):
    baskets = [b for b in _baskets(sf001) if b]
    total = len(baskets)
    threshold = max(2, math.ceil(0.002 * total - 1e-12))
    want = _apriori(baskets, threshold)
    got = {tuple(r["items"]): (r["size"], r["orders"], r["support"]) for r in jobs.frequent_itemsets(spark, sf001).collect()}
    assert set(got) == {tuple(sorted(s)) for s in want}
    for s, n in want.items():
        size, orders, support = got[tuple(sorted(s))]
        assert (size, orders) == (len(s), n)
        assert support == pytest.approx(n / total)
    rules = {}
    for s, n in want.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = s - {y}
            conf = n / want[ante]
            if conf >= 0.1:
                rules[(tuple(sorted(ante)), y)] = (n, conf, conf / (want[frozenset([y])] / total))
    got_rules = {
        (tuple(r["antecedent"]), r["consequent"]): (r["orders"], r["confidence"], r["lift"])
        for r in jobs.association_rules(spark, sf001).collect()
    }
    assert set(got_rules) == set(rules)
    for key, (n, conf, lift) in rules.items():
        assert got_rules[key][0] == n
        assert got_rules[key][1] == pytest.approx(conf)
        assert got_rules[key][2] == pytest.approx(lift)


def _nearest_rank(values, q):
    values = sorted(values)
    return values[max(1, math.ceil(q * len(values) - 1e-12)) - 1]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_delivery_quantiles_are_within_five_percent(spark, which, request):
    folder = request.getfixturevalue(which)
    heads = {}
    for r in brute.read_rows(f"{folder}/order_headers.parquet"):
        heads[r["order_id"]] = r
    first = {}
    for r in brute.read_rows(f"{folder}/courier_assignments.parquet"):
        if r["delivered_at"] is not None:
            o = r["order_id"]
            first[o] = min(first.get(o, r["delivered_at"]), r["delivered_at"])
    by_city = defaultdict(list)
    for o, done in first.items():
        h = heads.get(o)
        if h is None or h["delivery_started_at"] is None:
            continue
        minutes = (done - h["delivery_started_at"]).total_seconds() / 60.0
        if minutes >= 0:
            by_city[h["delivery_city"]].append(minutes)
    got = {r["city"]: r for r in jobs.approx_delivery_quantiles(spark, folder).collect()}
    assert set(got) == set(by_city)
    for city, values in by_city.items():
        row = got[city]
        assert row["deliveries"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = _nearest_rank(values, q)
            assert abs(row[col] - exact) <= 0.05 * abs(exact) + 1e-9, (city, col, row[col], exact)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = brute.read_rows(f"{folder}/order_lines.parquet")
    n = len(rows)
    exact = Counter(r["item_id"] for r in rows)
    got = {r["item_id"]: r["lines_estimate"] for r in jobs.approx_top_items(spark, folder).collect()}
    assert {i for i, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[i] >= 0.009 * n for i in got)
    assert all(abs(est - exact[i]) <= 0.001 * n for i, est in got.items())


def test_pairs_of_very_large_orders_match_plain_counts(spark, monkeypatch):
    from collections import Counter
    from itertools import combinations

    from larder.plans.baskets import co_purchase_counts

    monkeypatch.setattr("larder.plans.baskets.PART_ITEMS", 40)
    orders = {1: range(400), 2: range(100, 350), 3: range(0, 300, 2), 4: [5, 7], 5: [7], 6: range(250, 420)}
    rows = [(order, item) for order, items in orders.items() for item in items]
    want = Counter(pair for items in orders.values() for pair in combinations(sorted(items), 2))
    for least in (1, 2):
        got = co_purchase_counts(spark.createDataFrame(rows, "order_id long, item_id long"), least).collect()
        assert {(r.item_a, r.item_b): r.orders for r in got} == {p: n for p, n in want.items() if n >= least}
        assert len(got) == len({(r.item_a, r.item_b) for r in got})



@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_user_estimates_meet_their_bound(spark, which, request):
    folder = request.getfixturevalue(which)
    exact = defaultdict(set)
    for r in brute.read_rows(f"{folder}/order_headers.parquet"):
        if r["created_at"] is not None:
            exact[(r["created_at"].date(), r["delivery_city"])].add(r["user_id"])
    got = [(r["order_date"], r["city"], r["users_estimate"]) for r in jobs.approx_distinct_users_by_city_day(spark, folder).collect()]
    assert len(got) == len({(d, c) for d, c, _ in got}) == len(exact)
    for day, city, est in got:
        n = len(exact[(day, city)] - {None})
        assert abs(est - n) <= (2 if n < 35 else 0.06 * n), (day, city, est, n)


def test_stratified_sample_is_reproducible_and_within_bounds(spark, sf01):
    p = 0.05
    first = jobs.stratified_order_sample(spark, sf01, fraction=p, seed=11)
    again = jobs.stratified_order_sample(spark, sf01, fraction=p, seed=11)
    rows = [tuple(r) for r in first.select("order_id", "city").collect()]
    assert sorted(rows) == sorted(tuple(r) for r in again.select("order_id", "city").collect())
    assert len(rows) == len({o for o, _ in rows})
    heads = {r["order_id"]: r["delivery_city"] for r in brute.read_rows(f"{sf01}/order_headers.parquet")}
    assert all(heads.get(o, object()) == c for o, c in rows)
    per_city = Counter(heads.values())
    kept = Counter(c for _, c in rows)
    for city, n in per_city.items():
        assert abs(kept[city] - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1, city
