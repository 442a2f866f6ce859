"""Main text of pages: made-up ones with known articles, and layouts held out from training."""

from __future__ import annotations

import html
import random
import re
import time

import numpy as np

from larder.llm.block_labeller import features
from larder.llm.page_blocks import MOST_NAMES, PageBlocks
from larder.llm.page_layouts import random_page
from larder.llm.pages import extract_main_text, trained_labeller


def test_articles_of_the_stored_pages(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    found = {r.page_id: r for r in extract_main_text(pages).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        row = found[page.page_id]
        assert (row.url, row.text, row.n_chars) == (page.url, text, len(text))


def test_held_out_layouts():
    rng = random.Random(123)
    pages = [random_page(rng) for _ in range(400)]
    found = np.concatenate(trained_labeller().predict([features([b[:3] for b in page]) for page in pages]))
    assert np.mean(found == np.array([b[3] for page in pages for b in page])) > 0.97


def test_broken_pages_take_time_by_their_length():
    """Made-up pages of a megabyte or more in which tags stay open, or end without a start."""
    pages = {
        "div": "<div>a" * 170_000,
        "names": "".join(f'<div class="c{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676 % 26)}">a' for k in range(50_000)),
        "inline": "<b>a" * 100_000 + "<div>b</i></section>" * 50_000,
        "mixed": "<b><div>" + "<i>a" * 100_000 + "</b>x" * 100_000 + "<li>y" * 50_000,
    }
    started = time.process_time()
    blocks = {name: PageBlocks(page).blocks for name, page in pages.items()}
    assert time.process_time() - started < 20
    assert {name: len(found) for name, found in blocks.items()} == {"div": 170_000, "names": 50_000, "inline": 50_001, "mixed": 50_001}
    assert blocks["div"][-1] == (("div",), "a", 0.0)
    assert len(blocks["names"][-1][0]) == MOST_NAMES


def test_parts_around_an_article_go(spark):
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    rng = random.Random(1)
    prose = [" ".join(rng.choices(words, k=40)) for _ in range(4)]
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body>
      <header class="site-header"><a href="/">Welcome</a></header>
      <nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
      <div class="cookie-notice"><p>We use cookies</p></div>
      <main><article><h1>A &amp; B</h1><p>{prose[0]}<br>end<p>H<sub>2</sub>O &lt;x&gt; {prose[1]}
      <script>document.write("<p>no</p>")</script><blockquote><p>{prose[2]}</p></blockquote></article></main>
      <aside class="sidebar"><h3>Related</h3><ul><li><a href="/c">More stories</a></ul></aside>
      <section id="comments"><h3>Comments</h3><p>Ann says: nice</p><p>Bob says: no</p></section>
      <form class="newsletter">Your email <input></form><footer>&copy; all rights reserved</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "", ""), (4, "", "<p"), (5, "", "<nav><a href=x>Home</a></nav>")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert found[1] == f"A & B {prose[0]} end H2O <x> {prose[1]} {prose[2]}"
    assert [found[k] for k in (2, 3, 5)] == ["", "", ""]
    assert extract_main_text(table.limit(0)).count() == 0


def test_broken_markup_is_read_as_far_as_it_goes():
    for page in ("</p></div>x", "<b><p>a<p>b</b>c", "<table><tr><td>a<td>b<tr><td>c", "<!-- <p>", "<p>&#xD800;&#0;&bogus;"):
        PageBlocks(page)
    assert [b[1] for b in PageBlocks("<ul><li>a<li>b <i>c</i>d</ul>e").blocks] == ["a", "b cd", "e"]
    deep = PageBlocks("<div>" * 3000 + "x")
    assert deep.blocks[0][1] == "x"
