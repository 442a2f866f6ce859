"""Label the languages of texts, word by word, and name each text's main one.

The script of a word's letters narrows the languages it can be in. Each word is
scored in those by its letter runs, and a Viterbi search picks the likeliest
sequence of languages, at a fixed cost for every switch. So a text in several
languages falls into spans, and a word that looks foreign by itself does not.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tokens import slices, text_bytes, word_spans

#: First and last code points of the letters of common scripts.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x531, 0x587)],
    "hebrew": [(0x5D0, 0x5F2)],
    "arabic": [(0x620, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7A3)],
}
#: Numbers of scripts: 0 for no letter, then those above in order, and one for all other letters.
OTHER_SCRIPT = len(SCRIPTS) + 1
SCRIPT_COUNT = OTHER_SCRIPT + 1

RUN_BITS = 16
#: A script is a language's own if at least this share of its words are in it.
SCRIPT_SHARE = 0.01
SWITCH_COST = 12.0


@cache
def _script_table() -> np.ndarray:
    """The script number of every code point."""
    letters = np.fromiter((chr(k).isalpha() for k in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)
    table = np.where(letters, OTHER_SCRIPT, 0).astype(np.int8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for low, high in ranges:
            table[low : high + 1] = number
    return table


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all four-byte runs, the first of each word, each word's script, each text's first word.

    Runs start at each byte of a word, one byte early, and end with the word. A-Z count as a-z.
    """
    data, bounds = text_bytes(texts)
    starts, ends, words = word_spans(data, bounds)
    sizes = ends - starts
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(starts - first[:-1], sizes)
    left = np.repeat(ends, sizes) - at
    data = np.concatenate([data, np.zeros(4, dtype=np.uint8)]).astype(np.uint32)
    lower = data + np.uint32(32) * ((data >= 65) & (data <= 90))
    runs = np.where(np.repeat(starts, sizes) < at, lower[at - 1], 0)
    for k in range(3):
        runs = runs * np.uint32(0x01000193) + np.where(left > k, lower[at + k], 0)
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - RUN_BITS)

    lead, second, third, fourth = data[at], data[at + 1] & 0x3F, data[at + 2] & 0x3F, data[at + 3] & 0x3F
    wide = np.select(
        [lead < 0x80, lead < 0xC0, lead < 0xE0, lead < 0xF0],
        [lead, np.zeros_like(lead), (lead & 0x1F) << 6 | second, (lead & 0xF) << 12 | second << 6 | third],
        (lead & 0x7) << 18 | second << 12 | third << 6 | fourth,
    )
    script = _script_table()[wide]
    scripts = np.maximum.reduceat(script, first[:-1]) if len(starts) else script
    return runs, first, scripts, words


class LanguageModel:
    """Per language, log probabilities of letter runs and which scripts it is written in."""

    def __init__(self, counts: dict[str, np.ndarray]) -> None:
        """Counts of letter runs, then of scripts, per language."""
        self.languages = sorted(counts)
        table = np.array([counts[k] for k in self.languages], dtype=np.float64).T
        runs, scripts = table[: 1 << RUN_BITS] + 0.5, table[1 << RUN_BITS :]
        self.runs = np.log(runs / runs.sum(axis=0)).astype(np.float32)
        own = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        own[~own.any(axis=1)] = True  # a script that no language has rules none out
        own[0] = True
        self.barred = np.where(own, 0, -1000).astype(np.float32)

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's language number, whether it has letters, and each text's first word."""
        runs, first, scripts, words = letter_runs(texts)
        if not len(scripts):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool), words
        scores = np.add.reduceat(self.runs[runs], first[:-1]) + self.barred[scripts]
        scores[scripts == 0] = 0
        return self._viterbi(scores, words), scripts > 0, words

    @staticmethod
    def _viterbi(scores: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The best path of every text at once: texts go from long to short, those that end drop out."""
        sizes = np.diff(words)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = words[:-1][order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        state = np.zeros((len(order), scores.shape[1]), dtype=np.float32)
        switched = np.zeros(scores.shape, dtype=bool)
        best = np.zeros(len(scores), dtype=np.int16)
        for step, count in enumerate(active):
            at, now = starts[:count] + step, state[:count]
            top = now.argmax(axis=1)
            jump = now[np.arange(count), top][:, None] - np.float32(SWITCH_COST if step else 0)
            best[at] = top
            switched[at] = now < jump
            np.maximum(now, jump, out=now)
            now += scores[at]
            now -= now.max(axis=1, keepdims=True)
        path = np.zeros(len(scores), dtype=np.int64)
        label = state.argmax(axis=1)
        for step in range(len(active) - 1, -1, -1):
            at, own = starts[: active[step]] + step, label[: active[step]]
            path[at] = own
            label[: active[step]] = np.where(switched[at, own], best[at], own)
        return path


def fit_languages(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Learn from ``labelled`` (text, lang): about ``per_language`` random texts of each language.

    Rows without a language are left out. At most one table of counts per
    language comes to the driver.
    """
    labelled = labelled.where("lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel({"und": np.zeros((1 << RUN_BITS) + SCRIPT_COUNT)})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sample = labelled.select("lang", "text").where(drawn < share[F.col("lang")]).repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                names = np.array(part.column("lang").to_pylist(), dtype=object)
                for name in set(names):
                    runs, _, scripts, _ = letter_runs(part.column("text").filter(pa.array(names == name)))
                    table = found.setdefault(name, np.zeros((1 << RUN_BITS) + SCRIPT_COUNT, dtype=np.int64))
                    table[: 1 << RUN_BITS] += np.bincount(runs, minlength=1 << RUN_BITS)
                    table[1 << RUN_BITS :] += np.bincount(scripts, minlength=SCRIPT_COUNT)
        for name, table in found.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [table.tobytes()]})

    counts: dict[str, np.ndarray] = {name: np.zeros((1 << RUN_BITS) + SCRIPT_COUNT) for name in sizes}
    for row in sample.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        counts[row.lang] = counts[row.lang] + np.frombuffer(row.counts, dtype=np.int64)
    return LanguageModel(counts)


#: Columns that predictions add, with their types.
ADDED = {"lang_pred": "string", "score": "double", "spans": "array<struct<lang: string, first_word: int, words: int>>"}


def _spans(model: LanguageModel, labels: np.ndarray, words: np.ndarray) -> pa.Array:
    """Each text's runs of words of one language, in order."""
    new = np.ones(len(labels), dtype=bool)
    new[1:] = labels[1:] != labels[:-1]
    new[words[:-1][words[:-1] < len(labels)]] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(words, starts, side="right") - 1
    lengths = np.diff(np.append(starts, len(labels)))
    fields = {
        "lang": pa.array(model.languages, pa.string()).take(pa.array(labels[starts])),
        "first_word": pa.array((starts - words[text]).astype(np.int32)),
        "words": pa.array(lengths.astype(np.int32)),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words).astype(np.int32)), spans)


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                labels, letters, words = model.label(part.column("text"))
                width = len(model.languages)
                texts = np.repeat(np.arange(len(part)), np.diff(words))
                votes = np.bincount(texts[letters] * width + labels[letters], minlength=len(part) * width)
                votes = votes.reshape(len(part), width)
                total = np.maximum(votes.sum(axis=1), 1)
                top = votes.argmax(axis=1)
                names = pa.array(model.languages, pa.string()).take(pa.array(top))
                arrays = [names, pa.array(votes[np.arange(len(part)), top] / total), _spans(model, labels, words)]
                kept = [part.column(k) for k in range(part.num_columns)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *arrays], names=[*part.schema.names, *ADDED]
                )

    return run


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to documents, from ``text`` alone.

    ``lang_pred`` is the language of most words, and ``score`` their share of all
    words with letters. ``spans`` lists the runs of words in one language: lang,
    first_word (from 0) and words, where white space separates words. A null text,
    or one without any letter, is ``und`` with a score of 0 and no spans. Words in
    a script that no learned language uses can be in any. If no language was
    learned, texts with letters are ``und`` with a score of 1. Columns of the input
    that have the names of added ones are replaced.
    """
    documents = documents.drop(*ADDED)
    schema = ", ".join([documents._jdf.schema().toDDL(), *(f"{name} {kind}" for name, kind in ADDED.items())])
    labelled = documents.mapInArrow(_predict(model), schema)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return labelled.withColumns(
        {
            "lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"),
            "score": F.when(letters, F.col("score")).otherwise(0.0),
            "spans": F.when(letters, F.col("spans")).otherwise(F.array().cast(ADDED["spans"])),
        }
    )
