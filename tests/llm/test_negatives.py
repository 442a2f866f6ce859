"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score int, anchor_id int"


def searched(rows, anchor, positives=5, negatives=10, low=30, high=90):
    """All results by the definition, in plain Python integers."""
    good = []
    for vec_id, values, label, *_ in rows:
        if label is not None and values and None not in values and all(map(math.isfinite, values)):
            good.append((vec_id, label, [math.floor(256 * x) for x in values]))
    found = set()
    for a, own, left in good:
        if not anchor(a):
            continue
        scores = [(-sum(x * y for x, y in zip(left, v)), i, l) for i, l, v in good if len(v) == len(left)]
        scores.sort()
        for p_score, p, _ in [s for s in scores if s[2] == own and s[1] != a][:positives]:
            fit = [s for s in scores if s[2] != own and low * -p_score <= 100 * -s[0] <= high * -p_score]
            for rank, (n_score, n, _) in enumerate(fit[:negatives], 1):
                found.add((a, p, rank, n, -p_score, -n_score))
    return found


def made_up_rows(width, labels):
    """Made-up vectors: clusters, many copies, whole-number ties and rows that can't be scored."""
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    rows = [(k, (centres[k % 4] + rng.normal(size=width) / 2).tolist(), int(rng.integers(labels))) for k in range(500)]
    rows += [(k, rng.integers(-1, 2, width).astype(float).tolist(), k % labels) for k in range(500, 700)]
    rows += [(k, rows[0][1], k % labels) for k in range(700, 900)]
    width_of = [[1.0] * (width - 1) + [x] for x in (math.nan, math.inf, None)]
    rows += [(k, v, 1) for k, v in enumerate([None, [], [0.0] * width, [5e5] * width, [1.0], *width_of], 900)]
    rows += [(1000, [1.0] * width, None), (1010, [-0.5] * width, 77)]
    return [(*row, 0, 0) for row in rows]


@pytest.mark.parametrize(("width", "labels", "block"), [(8, 3, 4096), (3, 2, 150), (5, 40, 300)])
def test_matches_search_over_all_pairs(spark, monkeypatch, width, labels, block):
    monkeypatch.setattr("larder.llm.negatives.BLOCK_ROWS", block)
    rows = made_up_rows(width, labels)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    expected = searched(rows, lambda i: i % 10 == 0)
    assert len(expected) > 1000
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_other_limits(spark):
    rows = made_up_rows(4, 3)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 1, 3, 4, 55, 100)
    assert {tuple(r) for r in found.collect()} == searched(rows, lambda i: i % 50 == 1, 3, 4, 55, 100)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
