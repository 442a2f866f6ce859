"""Deliveries that a courier has under way at the same time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _seen_from(ends: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each end of each interval, what it adds to the number of others that overlap it.

    An interval overlaps those that began before it ends, but for those that ended
    by the time it begins. So its end adds the former number and its begin takes
    away the latter, and no two intervals need to meet. Numbers run on within a
    day; a row just before each day carries those of earlier days into it.
    """
    by_day = ends.groupBy(*keys, "day").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.select(
        *keys,
        "day",
        (F.col("day").cast("timestamp_ntz") - F.expr("interval 1 microsecond")).alias("at"),
        F.sum("began").over(earlier).alias("began"),
        F.sum("ended").over(earlier).alias("ended"),
    )
    so_far = Window.partitionBy(*keys, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    began_before = F.sum("began").over(so_far) - F.sum("began").over(Window.partitionBy(*keys, "day", "at"))
    others = F.when(F.col("ended") == 1, began_before - 1).otherwise(-F.sum("ended").over(so_far))
    return ends.unionByName(carried, allowMissingColumns=True).withColumn("others", others).where("order_id is not null")


def courier_overlaps(order_headers: DataFrame, courier_assignments: DataFrame) -> DataFrame:
    """Deliveries under way while the same courier had others, and how many of these came from other stores.

    A delivery lasts from its order's start up to, but not including, its own
    hand-over. Overlaps are counted, never listed, so a courier id that a fault
    gave to thousands of deliveries at once costs no more than its rows.
    """
    started = order_headers.where("delivery_started_at is not null").select("order_id", "store_id", "delivery_started_at")
    deliveries = (
        courier_assignments.where("delivered_at is not null and driver_id is not null")
        .select("order_id", "driver_id", "delivered_at")
        .join(started, "order_id")
        .where("delivered_at > delivery_started_at")
    )
    both = F.array(
        F.struct(F.col("delivery_started_at").alias("at"), F.lit(1).alias("began"), F.lit(0).alias("ended")),
        F.struct(F.col("delivered_at").alias("at"), F.lit(0).alias("began"), F.lit(1).alias("ended")),
    )
    ends = deliveries.select("order_id", "driver_id", "store_id", F.inline(both)).withColumn("day", F.to_date("at"))
    of_courier = _seen_from(ends, ["driver_id"]).select("order_id", "driver_id", "others", F.lit(0).alias("same_store"))
    of_store = _seen_from(ends, ["driver_id", "store_id"]).select("order_id", "driver_id", F.lit(0).alias("others"), F.col("others").alias("same_store"))
    return (
        of_courier.unionByName(of_store)
        .groupBy("order_id", "driver_id")
        .agg(F.sum("others").alias("overlapping"), F.sum(F.col("others") - F.col("same_store")).alias("from_other_stores"))
        .where("overlapping > 0")
    )
