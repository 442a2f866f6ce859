"""The one-plan load equals a literal file-by-file fold of the export files."""

from __future__ import annotations

from collections import Counter

import pytest

from larder import jobs
from larder.operators.load import load_feed
from larder.tables import CORE_TABLES
from tests import brute


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


def _fold(folder):
    feed = brute.read_rows(f"{folder}/feed_rows.parquet")
    core = {n: brute.read_rows(f"{folder}/{n}.parquet") for n in CORE_TABLES}
    return brute.fold(feed, core)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_matches_file_by_file_fold(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = _fold(folder)
    loaded = load_feed(jobs.feed(spark, folder), jobs.core(spark, folder))
    for name, spec in CORE_TABLES.items():
        got = _bag([r.asDict() for r in loaded[name].collect()], spec.columns)
        want = _bag(expected[name], spec.columns)
        assert got == want, f"{name}: {len(got - want)} unexpected, {len(want - got)} missing"


def test_counts_match_fold(spark, sf001):
    expected = _fold(sf001)
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_core_from_feed(spark, sf001).collect()}
    assert counts == {n: len(v) for n, v in expected.items()}
