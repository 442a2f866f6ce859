"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.storage import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), the smallest node reachable.

    ``edges`` has the columns ``a`` and ``b``, of one ordered type; direction,
    repeats and self-links don't matter, and rows with a null are left out.
    Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest of them. The number of rounds grows with the logarithm of
    the longest path, and neighbours are only ever aggregated, so a hub's
    edges are combined before the shuffle.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stars.where("a <> b").distinct().checkpoint()
    seen = None
    while seen != (seen := _fingerprint(stars)):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = smaller.where("a <> b").union(least).distinct().checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and the xor of their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
