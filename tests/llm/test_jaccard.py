"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from larder.llm.jaccard import near_duplicates

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows):
    """Per document the size of its set, its group, and how many others it links with."""
    sets = {d: shingles(t) for d, t in rows}
    group = {d: d for d in sets}
    linked = dict.fromkeys(sets, 0)
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                linked[a] += 1
                linked[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], linked[d]) for d in ids}


def corpus(seed):
    """Made-up texts: copies with a few or many words changed, of every length."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    shared = rng.choices(words, k=40)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three four five six é", " x y"]
    for length in [3, 6, 7, 8, 9, 10, 11, 12, 14, 20, 24, 28, 33, 60, 76, 90, 250, 700, 2500]:
        base = rng.choices(words, k=length)
        if length > 50:
            base[5:45] = shared
        for copy in range(14):
            new = list(base)
            for _ in range(rng.randrange(0, 2 + length // 22)):
                new[rng.randrange(len(new))] = rng.choice(words)
            if copy % 4 == 3:
                new = new[: max(1, len(new) - rng.randrange(1, 3 + length // 5))]
            texts.append(" ".join(new).upper() if copy == 5 else "\n ".join(new))
    rng.shuffle(texts)
    return list(enumerate(texts, start=10))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, component_id string")
    found = near_duplicates(docs.repartition(5)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == by_all_pairs(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("larder.llm.jaccard.GROUP_SHINGLES", 500)
    rows = corpus(3)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == by_all_pairs(rows)


def test_rows_without_an_id_or_with_a_shared_one(spark):
    """All rows come back; one without an id counts for no group, and rows that share one are in the same."""
    text = "one two three four five six seven"
    rows = [(None, text), (None, None), (3, text), (3, "other words than those above entirely"), (5, text), (8, "other words than those above entirely")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles) for r in found) == [(0, 0), (0, 3), (3, 2), (3, 3), (5, 3), (8, 2)]
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == {3: 3, 5: 3, 8: 3}
    assert sorted((r.doc_id or 0, r.n_links) for r in found) == [(0, 0), (0, 2), (3, 1), (3, 1), (5, 1), (8, 1)]


def test_near_copies_under_shared_ids(spark):
    """Texts under one id are told apart, and repeated rows count as often as they come."""
    base = [f"w{k}" for k in range(80)]
    near, far = " ".join([*base, "end"]), " ".join(base[::-1])
    rows = [(1, " ".join(base)), (1, far), (2, near), (2, near), (3, far + " end"), (None, near)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.n_links) for r in found) == [
        (0, 77, 3), (1, 76, 1), (1, 76, 2), (2, 77, 2), (2, 77, 2), (3, 77, 1),
    ]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
