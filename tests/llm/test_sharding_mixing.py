"""Shards and mixes of small made-up corpora with a hot text, a hot source and odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from larder.llm.mixing import closest_subset, mix_documents, mix_plan
from larder.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, source string, slot string"


def corpus():
    rows = [(i, f"text {i} " + "word " * (i % 37), f"s{i % 5}" if i % 3 else "hot", "x") for i in range(1500)]
    rows += [(i, "the same text again and again", "hot", None) for i in range(1500, 2200)]
    return rows + [(3000, None, None, None), (3001, "", None, ""), (None, "é é", "rare", ""), (5, "x", "none", "")]


def test_shards_hold_equal_bytes_and_gapless_slots(spark):
    rows = shard_documents(spark.createDataFrame(corpus(), SCHEMA).repartition(7), shards=8).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in rows) == Counter(r[:3] for r in corpus())
    size, slots = Counter(), defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 16
        size[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert set(size) == set(range(8))
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_sorted_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr("larder.llm.sharding.PART_ROWS", 100)
    rows = shard_documents(spark.createDataFrame(corpus(), SCHEMA), shards=3).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(spark.createDataFrame(corpus(), SCHEMA), shards=1).where("shard <> 0").count() == 0


def test_equal_texts_share_a_shard(spark, odd):
    copies = [(k, f"copy {k // 3} " + "word " * (k // 3 % 50), "a", "") for k in range(3000)]
    stored = [(r.doc_id, r.text, "", "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    for rows in (copies, stored):
        found = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), shards=40).collect()
        shards, sizes = defaultdict(set), Counter()
        for row in found:
            shards[row.text].add(row.shard)
            sizes[row.shard] += row.size
        assert {len(s) for s in shards.values()} == {1}
        mean = sum(sizes.values()) / 40
        assert max(abs(s - mean) for s in sizes.values()) <= 2 * max(r.size for r in found)


def test_small_sources_come_close_to_their_targets(spark, sf001, odd):
    """Also where one document holds much of a source."""
    for folder in (sf001, odd):
        rows = mix_plan(spark.read.parquet(f"{folder}/documents.parquet")).collect()
        taken, targets = Counter(), {}
        for row in rows:
            taken[row.source] += row.size * row.copies
            targets[row.source] = row.target
            assert 0 <= row.copies <= 3
        assert max(abs(taken[s] - t) / t for s, t in targets.items()) < 0.01


def test_closest_subset_of_a_few_sizes():
    rng = np.random.default_rng(3)
    for _ in range(100):
        sizes = rng.integers(1, 1000, rng.integers(1, 9))
        wanted = rng.random() * 1.2 * sizes.sum()
        sums = [sum(s) for n in range(len(sizes) + 1) for s in combinations(sizes.tolist(), n)]
        assert abs(sizes[closest_subset(sizes, wanted)].sum() - wanted) == min(abs(s - wanted) for s in sums)


def test_texts_stay_out_of_the_join_with_sources(spark, monkeypatch):
    for most in (10_000, 0):
        monkeypatch.setattr("larder.llm.mixing.MOST_BROADCAST", most)
        plan = mix_plan(spark.createDataFrame(corpus(), SCHEMA)).select("doc_id", "copies")
        text = plan._jdf.queryExecution().optimizedPlan().toString()
        assert "text" not in text[: text.index("Project", text.index("Join"))]
        assert plan.agg(F.sum("copies")).first()[0] > 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shard_documents(empty).count() == 0
    assert mix_plan(empty).count() == 0
    assert mix_documents(empty).count() == 0


def fill(sizes, weights, cap=3.0):
    """Clamp and share again, one round at a time."""
    total, target, free = sum(sizes.values()), {}, dict(weights)
    while True:
        left = total - sum(target.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] > cap * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = cap * sizes[s]
            del free[s]


def test_targets_and_sampled_copies(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mix_plan(docs).collect()
    assert len(found) == len(rows)
    sizes, taken = Counter(), Counter()
    for row in found:
        assert row.size == len((row.text or "").split())
        assert 0 <= row.copies <= 3
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fill(sizes, {s: k % 3 + 1 for k, s in enumerate(order)})
    for row in found:
        assert abs(row.target - targets[row.source]) < 1e-6
    longest = max(r.size for r in found)
    assert all(abs(taken[s] - targets[s]) <= longest for s in sizes)
    again = {(r.doc_id, r.source): r.copies for r in mix_plan(docs.repartition(2)).collect()}
    assert again == {(r.doc_id, r.source): r.copies for r in found}
    mixed = Counter((r.doc_id, r.source, r.slot) for r in mix_documents(docs).collect())
    assert mixed == Counter({(r.doc_id, r.source, r.slot): r.copies for r in found if r.copies})


def test_rows_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"word{k} " * 10, "a", None) for k in range(300)] + [(k, "some words " * 5, "b", None) for k in range(300)]
    found = mix_plan(spark.createDataFrame(rows, SCHEMA)).where("doc_id is null").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")
    ).first()
    assert found.target == 2000
    assert abs(found.taken - found.target) <= 5
