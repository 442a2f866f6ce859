"""Differences in word use between sources, against reference SQL and plain arithmetic."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from larder.llm.divergence import ADDED, SCALE, CountTrees, reference_sql, shares, source_divergence
from tests import oracle

SCHEMA = "doc_id long, text string, lang string, source string, value int, term int"


def documents():
    """Made-up texts whose words depend on the source, with rows that lack something."""
    rng = random.Random(5)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(90)] + ["É", "é", "ÑandU", "x\x00y", "a1b"]
    rows = []
    for k in range(600):
        source = rng.choice(["a", "a", "a", "b", "c", "Ä", None])
        start = {"a": 0, "b": 20}.get(source, 5)
        text = " ".join(rng.choices(words[start:], k=rng.randrange(30))).replace("w", rng.choice("wW"))
        rows.append((k, text, rng.choice(["en", "en", "de", None]), source))
    rows += [(1000, None, "en", "silent"), (1001, "1 2 .", "en", "b"), (1002, "few words", "fr", "a"), (1003, "", "fr", "b")]
    rows += [(1004, "wab " * 50_000, "en", "c")] + [rows[0]] * 40
    return [(*row, 0, 0) for row in rows]


@pytest.mark.parametrize("block", [1 << 18, 64])
def test_matches_reference_sql(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr("larder.llm.divergence.BLOCK_COUNTS", block)
    monkeypatch.setattr("larder.llm.divergence.SLICE_BYTES", 1000)
    table = spark.createDataFrame(documents(), SCHEMA).repartition(3)
    con = duckdb.connect()
    table.write.parquet(str(tmp_path / "documents"))
    con.execute(f"create view documents as select * from read_parquet('{tmp_path}/documents/*.parquet')")
    found = source_divergence(table)
    oracle.assert_same(found, con, reference_sql())
    assert found.where("lang = 'fr' and value = 0 and part = 'pair'").count() == 2


def test_stored_documents_match_reference_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        con = duckdb.connect()
        con.execute(f"create view documents as select * from read_parquet('{folder}/documents.parquet')")
        oracle.assert_same(source_divergence(spark.read.parquet(f"{folder}/documents.parquet")), con, reference_sql())


def test_shares_are_exact_for_large_counts():
    rng = random.Random(1)
    for _ in range(200):
        words, terms = rng.randrange(1, 10**14), rng.randrange(1, 10**7)
        count = rng.randrange(words + 1)
        exact = 1 + SCALE * (count + ADDED) // (words + ADDED * terms)
        assert shares(np.array([count]), words, terms)[0] == exact


def test_trees_share_nodes_and_give_all_distances():
    rng = np.random.default_rng(2)
    counts = np.where(rng.random((6, 3000)) < 0.02, rng.integers(1, 9, (6, 3000)), 0)
    counts[3] = counts[2]
    trees, words = CountTrees(counts), counts.sum(axis=1)
    assert trees.roots[3] == trees.roots[2]
    assert sum(len(left) for left, _ in trees.levels) < counts.size / 10
    share = np.array([shares(row, n, 3000) for row, n in zip(counts, words, strict=True)])
    for k in range(6):
        found = trees.distances(k, np.arange(6), words, 3000)
        assert (found == np.abs(share - share[k]).sum(axis=1)).all()


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
