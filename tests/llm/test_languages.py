"""Language labels: held-out accuracy, mixed texts and odd ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm.languages import SWITCH_COST, LanguageModel, fit_languages, predict_languages

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


@pytest.fixture(scope="module")
def documents(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet")


@pytest.fixture(scope="module")
def model(documents):
    return fit_languages(documents.where(f"not ({HELD_OUT})"))


def test_held_out_accuracy(documents, model):
    held = predict_languages(documents.where(HELD_OUT), model)
    right, total = held.where("lang is not null").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 150
    assert right >= 0.98


def test_mixed_text_falls_into_spans(documents, model):
    texts = {r.lang: r.text for r in documents.where("lang is not null and n_chars between 400 and 900").collect()}
    both = texts["de"] + " " + texts["es"]
    labels, _, _ = model.label(pa.array([both, texts["fr"]]))
    names = [model.languages[k] for k in labels]
    split = len(texts["de"].split())
    assert np.mean([n == "de" for n in names[:split]]) > 0.95
    assert np.mean([n == "es" for n in names[split : len(both.split())]]) > 0.95
    assert sum(a != b for a, b in zip(names[: len(both.split())], names[1:])) <= 3


def test_spans_are_returned(spark):
    texts = {"ru": "мама мыла раму", "en": "mother washed the frame", "el": "η μητέρα έπλυνε"}
    model = fit_languages(spark.createDataFrame([(t, lang) for lang, t in texts.items()] * 3, "text string, lang string"))
    docs = spark.createDataFrame([(1, " ".join(texts.values())), (2, "12"), (3, None), (4, texts["en"])], "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in predict_languages(docs, model).collect()}
    assert found == {1: [("ru", 0, 3), ("en", 3, 4), ("el", 7, 3)], 2: [], 3: [], 4: [("en", 0, 4)]}


def test_odd_texts_have_defined_results(spark, model):
    rows = [(1, None), (2, ""), (3, "123 --- €"), (4, "\n\t "), (5, "мир"), (6, "a" * 300_000), (7, "𝄞"), (8, "é")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 4, 7)] == ["und"] * 5
    assert all(found[k].lang_pred in model.languages and 0 <= found[k].score <= 1 for k in (5, 6, 8))
    assert predict_languages(docs.limit(0), model).count() == 0


def test_script_rules_languages_out(spark):
    rows = [("мама мыла раму", "ru"), ("mother washed the frame", "en"), (None, "en"), ("none", None)]
    model = fit_languages(spark.createDataFrame(rows * 3, "text string, lang string"))
    labels, letters, _ = model.label(pa.array(["рама frame 12"]))
    assert [model.languages[k] for k in labels[:1]] == ["ru"]
    assert letters.tolist() == [True, True, False]


def test_languages_in_less_common_scripts(spark):
    texts = {
        "te": "నేను ప్రతి రోజు ఉదయం నది దగ్గర నడుస్తాను", "km": "ខ្ញុំ ដើរ នៅ ក្បែរ ទន្លេ រៀងរាល់ ព្រឹក",
        "am": "በየቀኑ ጠዋት በወንዙ አጠገብ እሄዳለሁ", "ff": "𞤀𞤣𞤤𞤢𞤥 𞤨𞤵𞤤𞤢𞤪 𞤬𞤵𞤤𞤬𞤵𞤤𞤣𞤫", "en": "i walk by the river every morning",
    }
    model = fit_languages(spark.createDataFrame([(t, lang) for lang, t in texts.items()] * 5, "text string, lang string"))
    words = [(lang, " ".join(text.split()[::-1])) for lang, text in texts.items()]
    found = predict_languages(spark.createDataFrame(words, "lang string, text string"), model).collect()
    assert {r.lang: (r.lang_pred, r.score) for r in found} == {lang: (lang, 1.0) for lang in texts}


def test_search_finds_the_best_path():
    rng = np.random.default_rng(2)
    sizes = [5, 0, 7, 1, 6]
    words = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(0, 9, (words[-1], 3)).astype(np.float32)
    path = LanguageModel._viterbi(scores, words)

    def value(labels, part):
        return sum(part[k, s] for k, s in enumerate(labels)) - SWITCH_COST * sum(a != b for a, b in zip(labels, labels[1:]))

    for low, high in zip(words, words[1:]):
        part = scores[low:high]
        if high > low:
            best = max(value(labels, part) for labels in np.ndindex(*[3] * (high - low)))
            assert value(path[low:high], part) == pytest.approx(best, abs=1e-3)
