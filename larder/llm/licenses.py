"""Recognise licences by digests of their canonical texts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.storage import ensure_checkpoint_dir

TEXTS = Path(__file__).with_name("license_texts")

#: Licences by identifier, with the names that notices call them by.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}
NOTICES = [
    "Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}",
    "This work is licensed under {}", "This project is licensed under {}", "This software is licensed under {}",
    "License: {}", "SPDX-License-Identifier: {}",
]

#: Spellings that mean the same, as patterns over lower-case words, with the one kept.
SPELLINGS = [
    (r"\blicenc", "licens"),
    (r"\bsub\s+licens", "sublicens"),
    (r"\bnon\s*(commercial|infringement)", "non$1"),
    (r"\backnowledgement", "acknowledgment"),
    (r"\b(recogni|organi|authori)s(?=e|ing|ation)", "$1z"),
    (r"\bcopyright(\s+)(?:owner|holder)s?\b", "copyright$1holder"),
    (r"\bv(?=\d)", ""),
    (r"\b(?:(?:the|version)\b ?|(?:terms of|terms and conditions of|and or) )", ""),
]
#: Left out too where a line ends within them.
PHRASES = r"\b(?:terms of|terms and conditions of|and or) "

#: What follows "copyright" in the sentences of licences, whose lines may start anywhere, but not in copyright lines.
PROSE = (
    r"\s+(?:holder|owner|notice|law|interest|disclaimer|doctrine|licen[cs]e|permission|statement|treaty|resulting|the software"
    r"|(?:and|are|if|including|on|or)\b)|\W+(?:also means|line and)|-(?:-|like)|\.\s|,\s+(?:patent|moral|related|database|trademark|publicity)"
)
#: Further lines of a copyright line: only signs, years and placeholders.
REST = r"\n[^\p{L}\n]*(?:\(c\)|<[^<>\n]{1,40}>|\d{4})[^\p{L}\n]*$"
#: Ends the terms of some licences; advice on how to apply them may follow.
TERMS_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower-case words without punctuation or copyright lines, one spelling each; lines stay apart."""
    text = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    text = F.regexp_replace(text, rf"(?m)^[^\p{{L}}\n©]*(?:copyright\b(?!{PROSE})|©|c\) \d|all rights reserved)[^\n]*$(?:{REST})*", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, kept in SPELLINGS:
        text = F.regexp_replace(text, pattern, kept)
    return F.regexp_replace(text, r"(?m)^ +| +$", "")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digests of all known texts and notices: (digest, whole, license_id, words)."""
    texts = [(path.stem, True, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    for key, _, text in texts[:]:
        terms, end, _ = text.partition(TERMS_END)
        texts += [(key, True, terms), (key, True, terms + end)] if end else []
    texts += [(key, False, form.format(name)) for key, names in NAMES.items() for name in names for form in NOTICES]
    known = spark.createDataFrame(texts, "license_id string, whole boolean, text string")
    # A whole text counts with and without the licence's name above it.
    named = F.when(F.col("whole"), F.array("text", F.regexp_replace("text", r"^[^\n]{0,30}[Ll]icense\n", "")))
    known = known.withColumn("text", F.explode(F.coalesce(named, F.array("text"))))
    known = known.select("license_id", "whole", _one_line(canonical(F.col("text"))).alias("text"))
    return known.select(F.md5("text").alias("digest"), "whole", "license_id", F.length("text").alias("length")).distinct()


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"\s+", " "), PHRASES, ""))


def find_licenses(documents: DataFrame) -> DataFrame:
    """Licences of documents: (doc_id, license_id, notices), one row each.

    Takes doc_id and text. ``license_id`` is the licence whose text the whole
    document is, or null. ``notices`` lists, in order, the licences that lines of
    it declare, such as "Licensed under CC BY 4.0." Both are told by looking up
    digests of canonical texts, so case, punctuation, copyright lines and some
    spellings don't count, and any other change does. Null and empty texts have
    neither. Rows that repeat a doc_id are put together as one.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    known = known_licenses(spark).checkpoint()
    # A few hundred rows, whatever the corpus.
    lengths = [r.length for r in known.where("not whole").select("length").distinct().collect()]
    texts = documents.select("doc_id", canonical(F.col("text")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(line).isin(lengths))
    whole = F.struct(F.md5(_one_line(F.col("text"))).alias("digest"), F.lit(True).alias("whole"))
    parts = F.transform(F.array_distinct(lines), lambda line: F.struct(F.md5(line).alias("digest"), F.lit(False).alias("whole")))
    parts = texts.select("doc_id", F.explode(F.concat(F.array(whole), F.coalesce(parts, F.array()))).alias("part"))
    found = parts.select("doc_id", "part.*").join(F.broadcast(known), ["digest", "whole"])
    found = found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"),
    )
    rows = documents.select("doc_id").distinct().alias("d").join(found.alias("f"), F.expr("d.doc_id <=> f.doc_id"), "left")
    return rows.select("d.doc_id", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
