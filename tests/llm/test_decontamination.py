"""Leaked benchmark items in made-up documents, and tiling of word lists."""

from __future__ import annotations

import random
import time

import numpy as np

from larder.llm.decontamination import find_leaks, tiles


def test_leaks_are_found_in_any_order(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"x{rng.randrange(10**9)}" for _ in range(n)]
    items = {k: fresh(n) for k, n in enumerate([30, 40, 7, 5, 3, 24])}
    a, b = items[0], items[1]
    docs = {
        10: fresh(300) + a + fresh(200),
        11: fresh(50) + b[25:] + fresh(9) + b[:25],
        12: fresh(40) + [w.upper() for w in a[:16]] + fresh(3),
        13: fresh(40) + a[:13] + fresh(3),
        14: [w for k in range(0, 40, 4) for w in [*b[k : k + 4], "and"]],
        15: items[2] + items[3] + items[4],
        16: items[5][:6] + a[:5] + b[:5] + fresh(20000),
        17: fresh(10),
        18: ["x"] * 3000,
    }
    rows = [(d, "\n ".join(w), "x") for d, w in docs.items()] + [(19, None, ""), (20, "", None), (None, " ".join(a), "")]
    documents = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, item_id string")
    texts = [(k, " ".join(w)) for k, w in items.items()] + [(98, None), (99, ""), (None, " ".join(b)), (100, "x " * 50)]
    found = find_leaks(documents.repartition(3), spark.createDataFrame(texts, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id): r.n_tiles for r in found if r.item_id != 100} == {
        (10, 0): 1, (11, 1): 2, (12, 0): 1, (15, 2): 1, (15, 3): 1, (15, 4): 1,
    }
    assert [(r.doc_id, r.coverage) for r in found if r.item_id == 100] == [(18, 1.0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs, items).count() == 1


def greedy(item, text, least):
    """Longest common run first, one tile at a time; returns the tiles' lengths."""
    item, text, sizes = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and item[i + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        if best[0] < least:
            return sizes
        n, i, j = best[0], -best[1], -best[2]
        item[i : i + n], text[j : j + n] = [None] * n, [0] * n
        sizes.append(n)


def test_tiles_are_longest_first():
    rng = np.random.default_rng(6)
    for _ in range(200):
        words = rng.choice([4, 12])
        text = rng.integers(1, words, rng.integers(0, 60)).astype(np.uint64)
        item = rng.integers(1, words, rng.integers(1, 25)).astype(np.uint64)
        if len(text) > 20:
            item = np.concatenate([text[10:18], item, text[:7]])
        found = tiles(item, text, 3)
        for size, a, b in found:
            assert (item[a : a + size] == text[b : b + size]).all()
        assert [t[0] for t in found] == greedy(item.tolist(), text.tolist(), 3)
        for k in (1, 2):
            marked = [x for t in found for x in range(t[k], t[k] + t[0])]
            assert len(marked) == len(set(marked))


def test_long_repetitive_texts_take_little_time():
    ones = lambda n: np.ones(n, dtype=np.uint64)
    cycle = lambda n, k: np.arange(n).astype(np.uint64) % np.uint64(k)
    started = time.process_time()
    assert tiles(ones(400), ones(100_000)) == [(400, 0, 0)]
    assert sum(t[0] for t in tiles(cycle(400, 7), cycle(1_000_000, 11))) > 350
    assert tiles(ones(400), cycle(1_000_000, 2)) == []
    assert time.process_time() - started < 10
