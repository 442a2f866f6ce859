"""Licences told by digest, in changed spellings and layouts."""

from __future__ import annotations

import re
import textwrap

from larder.llm.licenses import NAMES, TEXTS, find_licenses


def test_whole_texts_and_notices(spark):
    mit, bsd = ((TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause"))
    plain = mit.split("\n", 1)[1].replace("<year> <copyright holders>", "2019-2024 Ann Example\nAll rights reserved.")
    rows = {
        1: mit, 2: plain.upper(), 3: "  " + plain.replace("\n", "\r\n").replace("sublicense", "sub-licence"),
        4: bsd.replace('"AS IS"', "``AS IS''").replace(" ", "\n  "), 5: mit.replace("free of charge", "for a fee"),
        6: "Some prose.\nReleased under the MIT Licence.\nMore.\n* licensed under CC-BY-NC 4.0 *",
        7: "This work is licensed under the GNU General Public License, version 3.",
        8: "I licensed under the Apache stars.", 9: None, 10: "", 11: "x " * 100_000, None: mit,
        12: "SPDX-License-Identifier: Apache-2.0\nLicensed under the Apache License, Version 2.0",
    }
    table = spark.createDataFrame([(d, t, "x") for d, t in rows.items()], "doc_id long, text string, license_id string")
    found = {r.doc_id: (r.license_id, r.notices) for r in find_licenses(table.union(table.limit(3))).collect()}
    assert found == {
        1: ("MIT", []), 2: ("MIT", []), 3: ("MIT", []), 4: ("BSD-3-Clause", []), 5: (None, []),
        6: (None, ["CC-BY-NC-4.0", "MIT"]), 7: (None, ["GPL-3.0"]), 8: (None, []), 9: (None, []), 10: (None, []),
        11: (None, []), None: ("MIT", []), 12: (None, ["Apache-2.0"]),
    }


def test_every_stored_text_is_known_in_any_line_width(spark):
    texts = {path.stem: path.read_text(encoding="utf-8") for path in TEXTS.glob("*.txt")}
    assert set(NAMES) - set(texts) == {"AGPL-3.0", "CC-BY-NC-4.0"}

    def wrapped(text: str, width: int) -> str:
        parts = re.split(r"\n\s*\n", text)
        keep = re.compile(r"copyright \(c\)|copyright \[", re.IGNORECASE)
        fill = lambda part: textwrap.fill(part, width, break_on_hyphens=False, break_long_words=False)
        return "\n\n".join(part if keep.search(part) else fill(part) for part in parts)

    rows = [(key, wrapped(text, width)) for key, text in texts.items() for width in (50, 61, 72, 83, 10_000)]
    rows += [(key, texts[key].split("END OF TERMS")[0]) for key in ("Apache-2.0", "GPL-2.0", "GPL-3.0")]
    table = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id int, text string")
    found = {r.doc_id: r.license_id for r in find_licenses(table).collect()}
    assert [(key, found[k]) for k, (key, _) in enumerate(rows) if found[k] != key] == []


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
