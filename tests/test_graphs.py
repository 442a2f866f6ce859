"""Graph analyses against plain-Python versions on the small tables."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from larder import jobs
from larder.plans.graphs import item_copurchase_pagerank
from larder.plans.graphs import courier_store_components
from tests import brute


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        stores = [i for t, i in members if t == "store"]
        label = min(stores) if stores else min(i for _, i in members)
        for m in members:
            out[m] = label
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_courier_store_components_match_union_find(spark, which, request):
    folder = request.getfixturevalue(which)
    heads = {r["order_id"]: r["store_id"] for r in brute.read_rows(f"{folder}/order_headers.parquet")}
    stores = {("store", r["store_id"]) for r in brute.read_rows(f"{folder}/shops.parquet")}
    edges, couriers = [], set()
    for r in brute.read_rows(f"{folder}/courier_assignments.parquet"):
        if r["order_id"] in heads and r["driver_id"] is not None:
            couriers.add(("courier", r["driver_id"]))
            if heads[r["order_id"]] is not None:
                edges.append((("courier", r["driver_id"]), ("store", heads[r["order_id"]])))
    nodes = stores | couriers | {n for e in edges for n in e}
    want = _components(edges, nodes)
    got = {(r.node_type, r.node_id): r.component_id for r in jobs.courier_store_components(spark, folder).collect()}
    assert got == want


def test_a_long_chain_of_stores_and_couriers_is_one_group(spark):
    """Made-up couriers who each link a store with the next one, one who serves unknown stores, and a lone store."""
    n = 5000
    orders = [(2 * k, k) for k in range(n)] + [(2 * k + 1, k + 1) for k in range(n)] + [(-1, 10**6), (-2, None)]
    given = [(order, order // 2) for order, _ in orders[: 2 * n]] + [(-1, 77_777), (-2, 77_777), (-3, 5), (-1, None)]
    found = courier_store_components(
        spark.createDataFrame(given, "order_id long, driver_id long"),
        spark.createDataFrame(orders, "order_id long, store_id long"),
        spark.createDataFrame([(k,) for k in [*range(n + 1), 9999]], "store_id long"),
    )
    groups = defaultdict(int)
    for row in found.collect():
        groups[row.node_type, row.component_id] += 1
    assert groups == {("store", 0): n + 1, ("courier", 0): n, ("store", 9999): 1, ("courier", 77_777): 1}


def test_item_copurchase_pagerank_matches_power_iteration(spark, sf001):
    baskets = defaultdict(set)
    items = set()
    for r in brute.read_rows(f"{sf001}/order_lines.parquet"):
        if r["item_id"] is not None:
            items.add(r["item_id"])
            baskets[r["order_id"]].add(r["item_id"])
    ids = sorted(items)
    pos = {i: k for k, i in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for basket in baskets.values():
        for a, b in combinations(sorted(basket), 2):
            w[pos[a], pos[b]] += 1
            w[pos[b], pos[a]] += 1
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(500):
        flow = np.where(out > 0, 0.0, pr).sum() / n
        nxt = 0.15 / n + 0.85 * (w.T @ np.divide(pr, out, out=np.zeros(n), where=out > 0) + flow)
        if np.abs(nxt - pr).sum() < 1e-14:
            pr = nxt
            break
        pr = nxt
    got = {r.item_id: r.pagerank for r in jobs.item_copurchase_pagerank(spark, sf001).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[i] - pr[pos[i]]) for i in ids) < 1e-8


def test_pagerank_of_separate_groups_settles_in_few_steps(spark):
    lines = [(10 * g + o, 100 * g + i) for g in range(3) for o, basket in enumerate([(1, 2, 3), (2, 3), (1, 3, 4), (4, 1)]) for i in basket]
    rows = spark.createDataFrame([*lines, (99, 999)], "order_id long, item_id long")
    got = {r.item_id: r.pagerank for r in item_copurchase_pagerank(rows, max_steps=60).collect()}
    assert len(got) == 13 and abs(sum(got.values()) - 1.0) < 1e-9
    for i in range(1, 5):
        assert abs(got[i] - got[100 + i]) < 1e-9 and abs(got[i] - got[200 + i]) < 1e-9
