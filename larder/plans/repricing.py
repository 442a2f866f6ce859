"""What price changes do to figures already reported.

The marts price every line by the current catalog, so a new price rewrites
old orders.  These plans set the rewritten figures beside the original ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import apply_order_discount, money_sum, ten_thousandths_to_money
from larder.operators.asof import asof_join, valid_until
from larder.plans.marts import net_total
from larder.sources.core import Core
from larder.tables import MONEY, SRC_FILE, SRC_ROW


def restated_store_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Store days of the orders mart ``before`` whose orders, revenue or profit differ in ``after``."""
    columns = ["store_id", "order_date", "revenue", "profit"]
    rows = before.select(*columns, F.lit(True).alias("_before")).unionByName(
        after.select(*columns, F.lit(False).alias("_before"))
    )
    old = F.col("_before")
    none = F.lit(0).cast("decimal(18,2)")
    sums = [
        F.coalesce(money_sum(F.when(side, F.col(name))), none).alias(f"{name}_{label}")
        for name in ("revenue", "profit")
        for label, side in (("before", old), ("after", ~old))
    ]
    days = rows.groupBy("store_id", "order_date").agg(
        F.count_if(old).alias("orders_before"), F.count_if(~old).alias("orders_after"), *sums
    )
    changed = F.lit(False)
    for name in ("orders", "revenue", "profit"):
        changed = changed | (F.col(f"{name}_before") != F.col(f"{name}_after"))
    return days.where((F.col("orders_before") > 0) & changed)


def first_recorded_prices(feed: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Per order and item: the price in the first feed row that has one; ``known_orders`` are left out."""
    priced = feed.where(F.col("item_price").isNotNull() & F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
    return (
        priced.join(known_orders, "order_id", "left_anti")
        .groupBy("order_id", "item_id")
        .agg(F.min_by("item_price", F.struct(SRC_FILE, SRC_ROW)).alias("_first_price"))
    )


def revenue_as_ordered(feed: DataFrame, before: Core, after: Core) -> DataFrame:
    """Revenue of each order at first recorded prices, beside its revenue at current ones.

    Orders that were there before the load keep the catalog prices of that
    time; newer ones take the price of their first feed row.  Where neither
    is known the current price stands.  Both sums come from one pass.
    """
    known = before["order_headers"].select("order_id").distinct()
    old_prices = before["catalog"].groupBy("item_id").agg(F.max("item_price").alias("_old_price"))
    lines = (
        after["order_lines"]
        .select("order_id", "item_id", "item_quantity", "item_canceled_quantity", "item_discount")
        .join(after["catalog"].select("item_id", "item_price"), "item_id")
        .join(old_prices, "item_id", "left")
        .join(first_recorded_prices(feed, known), ["order_id", "item_id"], "left")
        .join(known.withColumn("_known", F.lit(True)), "order_id", "left")
    )
    first = F.coalesce(F.when(F.col("_known"), F.col("_old_price")).otherwise(F.col("_first_price")), F.col("item_price"))
    totals = lines.groupBy("order_id").agg(
        net_total(F.col("item_price")).alias("_now"), net_total(first).alias("_then"), F.lit(True).alias("_lines")
    )
    orders = (
        after["order_headers"]
        .select("order_id", "store_id", "order_discount")
        .join(after["shops"].select("store_id"), "store_id")
        .join(totals, "order_id", "left")
    )

    def revenue(name: str):
        total = F.when(F.col("_lines").isNull(), F.lit(0).cast("decimal(38,0)")).otherwise(F.col(name))
        return ten_thousandths_to_money(apply_order_discount(total, F.col("order_discount")), MONEY)

    return orders.select("order_id", revenue("_now").alias("revenue"), revenue("_then").alias("revenue_as_ordered")).withColumn(
        "repricing_effect", (F.col("revenue") - F.col("revenue_as_ordered")).cast("decimal(13,2)")
    )


def listed_prices(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price periods of each item: (item_id, valid_from, valid_until, item_price).

    Export files with a time in their path list prices: the last row of an item
    among one time's files sets its price from then on. The first listed price
    also holds before; an item never listed keeps its catalog price. Equal
    neighbouring prices are one period, and the first has no ``valid_from``.
    """
    time = F.regexp_replace(F.regexp_extract(SRC_FILE, r"(\d{4}-\d\d-\d\dT\d\d)", 1), "T(..)", " $1:00:00")
    rows = feed.where("item_id is not null and item_price is not null").select(
        "item_id", time.try_cast("timestamp_ntz").alias("time"), F.struct(SRC_FILE, SRC_ROW).alias("place"), "item_price"
    )
    listed = rows.where("time is not null").groupBy("item_id", "time").agg(F.max_by("item_price", "place").alias("item_price"))
    known = catalog.where("item_price is not null").groupBy("item_id").agg(F.max("item_price").cast("long").alias("item_price"))
    unlisted = known.join(listed, "item_id", "left_anti")
    by_time = Window.partitionBy("item_id").orderBy("time")
    before = F.lag("item_price").over(by_time)
    changes = listed.withColumn("_before", before).where("_before is null or _before <> item_price")
    valid_from = F.when(F.col("_before").isNotNull(), F.col("time")).alias("valid_from")
    periods = changes.select("item_id", valid_from, "item_price").unionByName(unlisted, allowMissingColumns=True)
    return valid_until(periods, ["item_id"], "valid_from")


def sales_by_price(prices: DataFrame, order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders and units that each item sold in each of its price periods, unsold periods included.

    An order counts at the price valid when it was placed. Lines are summed per
    order and item before they meet the prices.
    """
    units = F.greatest(F.col("item_quantity") - F.coalesce("item_canceled_quantity", F.lit(0)), F.lit(0))
    sold = order_lines.groupBy("order_id", "item_id").agg(F.sum(units).alias("units"))
    placed = order_headers.where("created_at is not null").select("order_id", "created_at")
    priced = asof_join(sold.join(placed, "order_id"), prices, ["item_id"], "created_at", "valid_from", "valid_until")
    periods = prices.select("item_id", "valid_from", "item_price", F.lit(0).cast("long").alias("orders"), F.lit(0).cast("long").alias("units"))
    return (
        priced.select("item_id", "valid_from", "item_price", F.lit(1).cast("long").alias("orders"), F.coalesce("units", F.lit(0)).alias("units"))
        .unionByName(periods)
        .groupBy("item_id", "valid_from", "item_price")
        .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"))
    )
