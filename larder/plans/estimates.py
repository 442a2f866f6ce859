"""Approximate summaries and sampling of orders.

These trade a bounded error for bounded memory per group: every aggregate
here is a mergeable sketch (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so
Spark combines partial sketches map-side and a hot city never needs all
of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.operations import order_delivery_minutes

# Relative standard deviation asked of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100_000


def approx_distinct_users_by_city_day(order_headers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (order_date, delivery city): estimated distinct ordering users."""
    return order_headers.groupBy(
        F.to_date("created_at").alias("order_date"), F.col("delivery_city").alias("city")
    ).agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_delivery_quantiles(
    order_headers: DataFrame, courier_assignments: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per delivery city: exact delivery count and estimated p50, p90 and p99 minutes.

    Only non-negative durations count, as in the exact duration report.
    """
    minutes = order_delivery_minutes(order_headers, courier_assignments).where(F.col("minutes") >= 0)
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        minutes.groupBy("city")
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
        .select(
            "city",
            "deliveries",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def approx_top_items(order_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items on at least ``share`` of all order lines, with their line counts.

    The number of distinct items is bounded by the catalog, so the counts
    are taken exactly with a map-side combined ``groupBy``: one small row
    per item and partition is shuffled, which is cheaper than merging
    frequency sketches and has no estimation error at all.  The threshold
    is compared against the total line count, a scalar subquery of the same plan.
    """
    counts = order_lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"))
    total = order_lines.select(F.count(F.lit(1))).scalar()
    return (
        counts.where(F.col("lines") >= total * F.lit(share))
        .select(F.col("item_id").cast("long").alias("item_id"), F.col("lines").cast("double").alias("lines_estimate"))
    )


def bernoulli_keep(key: F.Column, fraction: float, seed: int) -> F.Column:
    """True for a pseudo-random ``fraction`` of keys, fixed by ``seed``.

    The draw hashes the key itself, so it does not depend on how the rows
    are partitioned or ordered: a re-run, or a task recomputed after an
    executor loss, keeps exactly the same rows.
    """
    h = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11)
    return h.cast("double") / F.lit(float(1 << 53)) < F.lit(fraction)


def stratified_order_sample(order_headers: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Keep each order independently with probability ``fraction``, the same in every city."""
    return order_headers.where(bernoulli_keep(F.col("order_id"), fraction, seed)).select(
        F.col("order_id").cast("long").alias("order_id"), F.col("delivery_city").alias("city")
    )
