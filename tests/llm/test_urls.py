"""Verdicts on addresses against a plain-Python version, and links read from pages."""

from __future__ import annotations

import random
import re

import pytest

from larder.llm.urls import judge_urls, page_links
from tests.test_components import union_find

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("a.org", "/", "block"), ("a.org", "/", "allow"), ("b.org", "/x", "block"), ("deep.b.org", "", "allow"),
]


def parts(url):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def rule_of(url):
    host, path = parts(url)
    fit = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return min(((-len(h + p), h + p, v) for h, p, v in fit), default=(0, None, None))[1:]


def expected(urls, links):
    cut = lambda u: u.split("#")[0]
    group = union_find([(cut(a), cut(b)) for a, b in links if a is not None and b is not None])
    said = {}
    for url, top in group.items():
        said.setdefault(top, set()).add(rule_of(url)[1])
    rows = []
    for url in urls:
        rule, verdict = rule_of(url)
        others = said.get(group.get(cut(url)), set()) if url is not None else set()
        verdict = verdict or ("allow" if "allow" in others else "block" if "block" in others else "allow")
        rows.append((url, *parts(url), rule, verdict))
    return rows


def test_verdicts_match_plain_version(spark):
    rng = random.Random(4)
    hosts = ["a.net", "EXAMPLE.net", "www.example.net", "example.com", "x.example.com", "a.org", "b.org", "deep.b.org", "c.info", "d.info", "net", "xnet", ""]
    paths = ["", "/", "/en/1", "/de/2", "/fr/3", "/x", "/xy?q=/en/", "/en", "?a#b", "#top"]
    urls = [f"http{rng.choice(['', 's'])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no address", "mailto:x", "://", "http://" + "a." * 3000 + "net/", "x://y://z.net/", *urls[:30]]
    real = [u for u in urls if u]
    links = [(rng.choice(real), rng.choice(real)) for _ in range(45)]
    links += [(f"http://t{k}.info/", f"http://t{k + 1}.info/") for k in range(60)]  # a long chain to a blocked end
    links += [("http://t60.info/", "http://end.net/"), (None, "http://a.net/"), ("http://c.info/", None)]
    urls += ["http://t0.info/#x", "http://t30.info/"]
    pages = spark.createDataFrame([(u, 1, 2, 3) for u in urls], "url string, verdict int, address int, component int").repartition(3)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules, spark.createDataFrame(links, "from_url string, to_url string"))
    rows = [(r.url, r.host, r.path, r.rule, r.verdict) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(expected(urls, links), key=str)
    assert ("http://t0.info/#x", "t0.info", "/", None, "block") in rows
    assert found.columns == ["url", "address", "component", "host", "path", "rule", "verdict"]


@pytest.mark.parametrize(
    ("tag", "target"),
    [
        ('<link rel="canonical" href="https://b.org/x?a=1&amp;b=2">', "https://b.org/x?a=1&b=2"),
        ("<LINK HREF='/top' REL=canonical />", "https://A.org/top".lower()),
        ("<link href=//c.org/ rel='canonical'>", "https://c.org/"),
        ("<link rel=canonical href=next.html>", "https://a.org/d/next.html"),
        ('<meta http-equiv="refresh" content="0; url=http://n.net/">', "http://n.net/"),
        ('<link rel="stylesheet" href="/a.css"><meta name="refresh" content="url=x">', None),
        ("<link rel=canonical", None),
        (None, None),
    ],
)
def test_links_of_pages(spark, tag, target):
    rows = [("https://A.org/d/page?q", tag), (None, tag)]
    found = page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [tuple(r) for r in found] == ([("https://A.org/d/page?q", target)] if target else [])


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "url string, page_id long")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    links = spark.createDataFrame([], "from_url string, to_url string")
    assert judge_urls(pages, rules, links).count() == 0
    pages = spark.createDataFrame([("http://a.net/", 1)], "url string, page_id long")
    assert judge_urls(pages, rules, links).first().verdict == "allow"
