"""The stages from raw documents to shards, alone and one after another, over small made-up corpora."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest

from larder.llm import stages

WORDS = {
    "fr": "la une maison rivière matin les gens marchent souvent avec leurs vieux amis dans des champs verts et calmes",
    "en": "the a house river morning people often walk with their old friends through green fields and quiet streets",
    "de": "das ein haus fluss morgen leute gehen oft mit ihren alten freunden durch grüne felder und ruhige straßen",
}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, plan string, found int"


def prose(seed: int, lang: str = "en", words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang].split()) + str(draw.randrange(30)) * draw.randrange(2) for _ in range(words))


def table(spark, rows: list[tuple]):
    """Documents from (doc_id, text, lang, source), with columns that stages use names of."""
    rows = [(*r, None if r[1] is None else len(r[1]), f"s{r[0]}", "p", 7) for r in rows]
    return spark.createDataFrame(rows, COLUMNS)


def ids(docs) -> list:
    assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    rows = docs.collect()
    assert all((r.score, r.plan, r.found) == (f"s{r.doc_id}", "p", 7) for r in rows)
    return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i))


def test_language_stage_rejects_texts_without_letters_and_names_the_rest(spark):
    rows = [(k, prose(k, lang), lang, "web") for k, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, None, "en", "web"), (101, "", None, None), (102, "12 34 !!", "en", "web"), (None, prose(7, "de"), None, None)]
    kept = stages.in_known_language(spark, table(spark, rows), "")
    assert ids(kept) == [*range(40), None]
    assert kept.where("doc_id is null").first().lang == "de"


def test_language_stage_keeps_mixed_texts_and_unlabelled_corpora(spark):
    rows = [(k, prose(k, lang), lang, "web") for k, lang in enumerate(["en", "de", "fr"] * 20)]
    rows += [(100, " ".join(prose(90 + k, lang) for k, lang in enumerate(["en", "de", "fr"])), None, "web")]
    assert ids(stages.in_known_language(spark, table(spark, rows), "")) == [*range(60), 100]
    plain = [(k, text, None, source) for k, text, _, source in rows] + [(101, "12 !!", None, "web")]
    kept = stages.in_known_language(spark, table(spark, plain), "")
    assert ids(kept) == [*range(60), 100]
    assert kept.where("lang is not null").isEmpty()


def test_one_document_of_each_group_stays(spark):
    text = prose(1, words=100)
    rows = [
        (3, text, "en", "a"), (5, text + " end", "en", "b"), (None, text, "en", "a"),  # near copies
        (7, prose(2), "en", "a"), (7, prose(2), "en", "a"),  # a repeated row
        (9, prose(3), "en", "a"), (9, prose(4), "en", "a"),  # two texts under one id
        (None, prose(5), "en", "a"), (None, prose(5), "en", "a"), (None, prose(6), None, None),
        (11, None, "en", "a"), (12, None, "en", "a"), (13, "", "en", "a"),
    ]
    assert ids(stages.without_near_duplicates(spark, table(spark, rows), "")) == [3, 7, 9, 9, 11, 12, 13, None, None]


@pytest.fixture
def folder(spark, tmp_path):
    items = [(k, prose(1000 + k, words=40)) for k in range(3)] + [(8, None), (None, prose(1))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_documents_with_benchmark_items_go(spark, folder):
    first, second = (prose(1000 + k, words=40).split() for k in range(2))
    rows = [
        (1, prose(1), "en", "a"),
        (2, f"{prose(2)} {' '.join(first)} {prose(3)}", "en", "a"),
        (3, f"{' '.join(second[20:])} {prose(4)} {' '.join(second[:20])}", "en", "a"),  # in another order
        (None, " ".join(first), None, None), (None, prose(5), None, None), (4, None, None, None),
    ]
    assert ids(stages.clean_of_benchmarks(spark, table(spark, rows), folder)) == [1, 4, None]


def test_all_stages_together(spark, folder):
    rows = [(k, prose(k, lang, 50 + k), lang, "abc"[k % 3]) for k, lang in enumerate(["en", "de"] * 60)]
    copies = [(200 + k, rows[k][1], "en", "a") for k in range(20)]
    leak = [(300, prose(1001, words=40), "en", "a"), (301, None, "en", "a")]
    table(spark, rows + copies + leak).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    times = Counter(r.doc_id for r in found)
    assert set(times) <= set(range(120)) and max(times.values()) <= 3
    assert all(r.text == rows[r.doc_id][1] for r in found)
    places = Counter((r.shard, r.slot) for r in found)
    assert max(places.values()) == 1 and all(0 <= shard < 40 for shard, _ in places)


def test_all_stages_on_an_empty_table(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.count() == 0 and {"doc_id", "text", "shard", "slot"} <= set(found.columns)
