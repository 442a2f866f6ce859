"""Linked embeddings against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from larder.llm.embeddings import near_duplicate_vectors
from tests.test_components import union_find


def vectors(width):
    """Made-up vectors: copies, chains of near copies around the threshold, and odd rows."""
    rng = np.random.default_rng(width)
    rows = list(rng.normal(size=(300, width)))
    for k in range(60):
        step = rows[k]
        for _ in range(k % 7):
            step = step + rng.normal(size=width) * np.linalg.norm(step) / np.sqrt(width) * rng.choice([0, 0.1, 0.45])
            rows.append(step * rng.choice([1e-3, 1, 1e6]))
    rows += [rows[0]] * 40
    rows = [r.tolist() for r in rows]
    return [*rows, None, [], [0.0] * width, [float("nan")] * width, [None] * width, [float("inf")] + [1.0] * (width - 1), [1.0]]


@pytest.mark.parametrize(("width", "block"), [(64, 8192), (48, 150), (3, 100)])
def test_links_match_all_cosines(spark, monkeypatch, width, block):
    monkeypatch.setattr("larder.llm.embeddings.BLOCK_ROWS", block)
    rows = vectors(width)
    good = [k for k, r in enumerate(rows) if r and len(r) == width and None not in r and np.isfinite(r).all() and any(r)]
    matrix = np.array([rows[k] for k in good])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    link = matrix @ matrix.T >= 0.9
    np.fill_diagonal(link, False)
    links = dict(zip(good, link.sum(axis=1).tolist(), strict=True))
    group = union_find([(good[a], good[b]) for a, b in np.argwhere(link)])
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").repartition(4)
    found = near_duplicate_vectors(table).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = group.get(row.vec_id, row.vec_id)
        assert (row.n_links, row.component_id) == (links.get(row.vec_id, 0), expected)
        assert row.kept == (row.vec_id == expected)


def test_repeated_ids_and_clashing_columns(spark):
    """Rows that share an id each come back, with the links of both."""
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [0.1, 1.0])]
    table = spark.createDataFrame([(*r, 9, 9, 9) for r in rows], "vec_id long, embedding array<double>, n_links int, unit int, component_id int")
    found = sorted((r.vec_id, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect())
    assert found == [(1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True), (4, 3, False)]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
