"""Language model scores against plain counts, and on held-out texts with a pattern."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.language_model import PRIOR, ask_bundle, score_texts
from larder.llm.ngram_trie import COUNTS, WORD_BITS, Monotone, Store, TrieLevel, quantise

WORD = re.compile("[^\x20\x09-\x0d]+")


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]


def corpus():
    """Made-up texts in which each word mostly settles the next one."""
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Unheard-of É words"), (None, "a b"), (7, "w1 w2")]
    for doc in range(10, 700):
        word, text = rng.randrange(200), []
        for _ in range(rng.randrange(1, 120)):
            text.append(f"W{word}" if rng.random() < 0.1 else f"w{word}")
            word = (word * 7 + 3) % 200 if rng.random() < 0.8 else rng.randrange(200)
        rows.append((doc, " ".join(text)))
    return [*rows, (7, "w1 w2")]


def scored(rows, held):
    """The model by its definition: (n_tokens, n_known, train_tokens, base score, score) of each text."""
    counts = Counter()
    for doc, text in rows:
        own = tokens(text)
        if not held(doc):
            counts.update((t,) for t in own)
            counts.update(zip([None, *own], own))
            counts.update(zip([None, *own], own, own[1:]))
    total, words = sum(n for k, n in counts.items() if len(k) == 1), sum(len(k) == 1 for k in counts)
    for _, text in rows:
        own, base, score = tokens(text), 0.0, 0.0
        for k, word in enumerate(own):
            before = own[k - 1] if k else None
            one = (counts[word,] + 0.5) / (total + 0.5 * (words + 1))
            two = (counts[before, word] + PRIOR[1] * one) / (counts[before,] + PRIOR[1])
            earlier = own[k - 2] if k > 1 else None
            three = (counts[earlier, before, word] + PRIOR[2] * two) / (counts[earlier, before] + PRIOR[2]) if k else two
            base, score = base + math.log10(one), score + math.log10(three)
        yield len(own), sum(counts[t,] > 0 for t in own), total, base, score


@pytest.mark.parametrize(("shards", "bundle"), [(64, 2_000_000), (1000, 2_000_000), (3, 500)])
def test_scores_match_the_definition(spark, monkeypatch, shards, bundle):
    monkeypatch.setattr("larder.llm.language_model.LEAST_SHARDS", shards)
    monkeypatch.setattr("larder.llm.language_model.BUNDLE_TOKENS", bundle)
    rows = corpus()
    held = lambda doc: doc is not None and zlib.crc32(str(doc).encode()) % 5 == 1
    expected = {(d, text): values for (d, text), values in zip(rows, scored(rows, held), strict=True)}
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, ids int, bundle int")
    found = score_texts(table.repartition(3)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(d) for d, _ in rows)
    texts = dict(rows)
    for row in found:
        n_tokens, n_known, total, base, score = expected[row.doc_id, texts[row.doc_id]]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held(row.doc_id), n_tokens, n_known, total)
        assert abs(row.base_score - base) < 1e-6
        assert abs(row.score - score) < 5e-4 * n_tokens
    unseen = [r for r in found if r.held_out]
    assert len(unseen) > 50
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)


def test_what_moves_does_not_grow_with_the_number_of_shards():
    """Made-up texts dealt into few and many shards: each different sequence is asked for once."""
    rng = random.Random(1)
    texts = pa.array([" ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(400)] * 2)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), texts], names=["doc_id", "text"])
    sizes = []
    for shards in (64, 1000):
        asked = ask_bundle([batch], 5, shards, 5, 1)
        assert len(asked) <= shards
        sizes.append(asked.nbytes)
    assert sizes[1] < 1.5 * sizes[0] < 1.5 * texts.nbytes


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_monotone_sequences_and_levels_are_found_again():
    rng, store = np.random.default_rng(1), Store()
    for size, top in ((0, 1), (1, 1), (5, 3), (3000, 50), (20000, 10**12), (300, 2**40)):
        values = np.sort(rng.integers(0, top, size)).astype(np.uint64)
        code = Monotone(values, store)
        assert (code[np.arange(size)] == values).all()
        wanted = rng.integers(0, top + 2, 500).astype(np.uint64)
        at, value = code.successor(np.zeros(500, dtype=np.int64), np.full(500, size), wanted)
        assert (at == np.searchsorted(values, wanted)).all()
        assert (value[at < size] == values[at[at < size]]).all()
    for contexts in (1, 50, 2**32):
        pairs = rng.integers(0, contexts, 4000).astype(np.uint64) << np.uint64(WORD_BITS) | rng.integers(0, 5000, 4000).astype(np.uint64)
        keys = np.unique(pairs)
        stored, counts = keys[::2], rng.integers(1, 10**9, len(keys[::2]))
        found = COUNTS[TrieLevel(stored, counts, store).find(keys)]
        assert (found[1::2] == 0).all()
        assert np.abs(found[::2] / counts - 1).max() < 3e-4
    assert (COUNTS[quantise(np.array([0, 1]))] == [0, 1]).all()
    assert not TrieLevel(keys[:0], keys[:0], store).find(keys).any()
