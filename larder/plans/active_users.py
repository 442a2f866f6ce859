"""Distinct active users over any range of days, from one stored summary per store and day.

Distinct counts of days can't be added up, since a user may come back. Each
day's users are therefore kept as a HyperLogLog sketch; sketches of any days can
be merged, and orders are never read again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches of 2**14 registers are off by 0.8% (one standard deviation); few users are counted exactly.
SKETCH_BITS = 14


def daily_user_sketches(order_headers: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """(store_id, day, users): a sketch of the users with an order at the store on that day."""
    orders = order_headers.where("created_at is not null")
    return orders.groupBy("store_id", F.to_date("created_at").alias("day")).agg(F.hll_sketch_agg("user_id", bits).alias("users"))


def active_users_between(sketches: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Estimated distinct users of each store from day ``first`` to day ``last``, both included."""
    days = sketches.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.groupBy("store_id").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"))


def rolling_active_users(sketches: DataFrame, ranges: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per store and day with an order: estimated users in the ``ranges`` of days that end with it."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("ago")
    spread = sketches.select("store_id", F.col("day").alias("of"), "users", later)
    spread = spread.withColumn("day", F.date_add("of", F.col("ago")))
    active = sketches.select("store_id", "day")
    merged = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("users")))).cast("double").alias(f"users_{days}d")
        for days in ranges
    ]
    return spread.join(active, ["store_id", "day"], "left_semi").groupBy("store_id", "day").agg(*merged)
