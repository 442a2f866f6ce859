"""Block and allow web pages by rules on their address, also those known under another one.

A blocked site is often reached through addresses that no rule names: a
redirect, a shortener, a mirror whose pages give the site's own as canonical.
Such links join addresses into groups, and what the rules say of one address in
a group counts for those that no rule fits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import unused_name
from larder.operators.components import connected_components

#: A host name has at most 127 parts, so a rule can't fit by more.
MOST_LABELS = 127


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; '' without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; '' without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    """The address without its fragment, which servers never see."""
    return F.substring_index(url, "#", 1)


def page_links(pages: DataFrame) -> DataFrame:
    """Addresses that pages redirect to or name as canonical: (from_url, to_url).

    Takes url and html. A relative target is completed from the page's own
    address. Pages without such a tag, or without an address, give no row.
    """
    tags = F.regexp_extract_all("html", F.lit("(?i)<(?:link|meta)\\b[^<>]*>"), F.lit(0))
    canonical = F.filter(tags, lambda t: t.rlike("(?i)\\brel\\s*=\\s*[\"']?\\s*canonical\\b"))
    refresh = F.filter(tags, lambda t: t.rlike("(?i)\\bhttp-equiv\\s*=\\s*[\"']?\\s*refresh\\b"))
    targets = F.concat(
        F.transform(canonical, lambda t: F.regexp_extract(t, "(?i)\\bhref\\s*=\\s*[\"']?\\s*([^\"'\\s>]+)", 1)),
        F.transform(refresh, lambda t: F.regexp_extract(t, "(?i)\\burl\\s*=\\s*[\"']?\\s*([^\"'\\s>]+)", 1)),
    )
    found = pages.where(F.col("url").contains("://")).select("url", F.explode(targets).alias("to")).where("to <> ''")
    scheme, host, path = F.substring_index("url", "://", 1), url_host(F.col("url")), url_path(F.col("url"))
    to = (
        F.when(F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(scheme, F.lit(":"), "to"))
        .when(F.col("to").startswith("/"), F.concat(scheme, F.lit("://"), host, "to"))
        .otherwise(F.concat(scheme, F.lit("://"), host, F.regexp_replace(path, "[^/]*$", ""), "to"))
    )
    return found.select(F.col("url").alias("from_url"), F.replace(to, F.lit("&amp;"), F.lit("&")).alias("to_url"))


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each address: (url, rule, verdict), without those that none fits."""
    rules = rules.select("host", F.col("path").alias("start"), "verdict")
    host = url_host(F.col("url"))
    parts = F.sequence(F.lit(1), F.least(F.size(F.split(host, "\\.")), F.lit(MOST_LABELS)))
    ends = F.explode(F.transform(parts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)))
    fits = urls.select("url", url_path(F.col("url")).alias("path"), ends.alias("host")).join(rules, "host")
    fits = fits.where(F.col("path").startswith(F.col("start")))
    # "allow" precedes "block", so of two verdicts on one rule it is the lesser.
    rule = F.concat("host", "start")
    longest = F.min(F.struct(-F.length(rule), rule.alias("rule"), "verdict")).alias("best")
    return fits.groupBy("url").agg(longest).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Whether each page may be used: its row with host, path, rule and verdict.

    Takes url of ``pages`` (other columns are kept), host, path and verdict
    (``allow`` or ``block``) of ``rules``, and from_url and to_url of ``links``,
    which are redirects and canonical links. A rule fits its host and all
    subdomains where the address's path starts with the rule's. The longest rule
    that fits decides, and of equal ones that which allows.

    Where none fits, the page's aliases decide: all addresses that links lead to
    or from, over any number of steps, whether or not they are pages. If a rule
    allows one of them the page is allowed, else if a rule blocks one it is
    blocked. Without either it is allowed. Fragments don't tell addresses apart
    here. A null url, or one without ://, has an empty host and path and is
    allowed. Links that lack an end count for nothing.
    """
    ends = links.select(_address(F.col("from_url")).alias("a"), _address(F.col("to_url")).alias("b")).dropna()
    groups = connected_components(ends).withColumnRenamed("node", "url")
    address = unused_name(pages, "address")
    keyed = pages.withColumn(address, _address(F.col("url")))
    urls = keyed.select(F.col(address).alias("url")).union(groups.select("url")).dropna().distinct()
    ruled = _ruled(urls, rules).checkpoint()

    said = groups.join(ruled, "url").groupBy("component").agg(F.min("verdict").alias("said"))
    aliases = groups.join(said, "component").select("url", "said")
    known = ruled.join(aliases, "url", "full").select(F.col("url").alias(address), "rule", F.coalesce("verdict", "said").alias("verdict"))
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = keyed.select(*own, address).join(known, address, "left")
    return judged.select(
        *own,
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )
