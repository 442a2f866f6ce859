from __future__ import annotations

import random

from larder.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1300)]
    hub = [(5000 + i, 4999) for i in range(200)]
    loose = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    edges = chain + hub + loose + [(7, 7), (8, None), (None, None), (1000, 1001)]
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    rows = [(r.node, r.component) for r in found.collect()]
    assert len(rows) == len({n for n, _ in rows})
    assert dict(rows) == union_find(edges)


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
