"""Misspelt streets and what they should read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import canonical_spelling

#: How many times as many orders a street needs to correct another one.
MORE_ORDERS = 10


def street_corrections(order_headers: DataFrame, more_orders: int = MORE_ORDERS) -> DataFrame:
    """Each street spelling per city, its orders, and the far more frequent one that differs by one character.

    The street is the delivery address up to its first comma; case and the amount
    of white space don't count. One character may be inserted, removed or
    replaced, but no digit: numbered streets differ on purpose. Of several such
    streets the one with the most orders is taken, then the first in binary order.
    A correction isn't corrected in turn.

    Two spellings are that close if they are equal once each lacks the character at
    one place, or if one equals the other without a character. So each spelling is
    listed under itself and under itself without each of its characters, and looks
    only at the most frequent spelling listed alike: none is compared in pairs.
    """
    street = canonical_spelling(F.substring_index("delivery_address", ",", 1))
    streets = order_headers.select(canonical_spelling(F.col("delivery_city")).alias("city"), street.alias("street"))
    streets = streets.where("street <> ''").groupBy("city", "street").agg(F.count("*").alias("orders"))
    places = F.filter(
        F.sequence(F.lit(1), F.length("street")), lambda k: ~F.substring("street", k, F.lit(1)).rlike(r"\p{Nd}")
    )
    without = lambda k: F.concat(F.substring("street", F.lit(1), k - 1), F.substring("street", k + 1, F.length("street")))
    whole = F.array(F.struct(F.col("street").alias("key"), F.lit(0).alias("place"), F.lit(True).alias("whole")))
    replaced = F.transform(places, lambda k: F.struct(without(k).alias("key"), k.alias("place"), F.lit(False).alias("whole")))
    removed = F.transform(places, lambda k: F.struct(without(k).alias("key"), F.lit(0).alias("place"), F.lit(False).alias("whole")))
    listed = streets.select("city", "street", "orders", F.inline(F.concat(whole, replaced, removed)))

    alike = Window.partitionBy("city", "key", "place")
    spelling = F.struct((-F.col("orders")).alias("fewest"), F.col("street").alias("text"))
    first = lambda rows: F.min(F.when(rows, spelling)).over(alike)
    near = (
        F.when(F.col("place") > 0, first(F.lit(True)))
        .when(F.col("whole"), first(~F.col("whole")))
        .otherwise(first(F.col("whole")))
    )
    found = listed.withColumn("near", near)
    better = (F.col("near.text") != F.col("street")) & (-F.col("near.fewest") >= more_orders * F.col("orders"))
    best = F.min(F.when(better, F.col("near"))).alias("best")
    found = found.groupBy("city", "street", "orders").agg(best)
    return found.select("city", "street", "orders", F.coalesce("best.text", "street").alias("corrected_street"))
