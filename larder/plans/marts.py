"""The two reporting marts, as pure functions of the core tables.

``mart_orders``: one row per order with turnover, revenue, courier expenses,
profit, status flags and the sorted courier ids.  ``mart_items``: one row
per day, store, item and delivery city with item turnover, quantities and
distinct order counts.

Metric names follow the business, and some mislead:

* turnover is every ordered unit at the discounted price, canceled units
  included; revenue counts only units not canceled.  Canceling an order
  does not zero its revenue: only canceled quantities reduce it.
* item and order discounts compound in the orders mart; the items mart
  ignores the order discount, so the two marts do not reconcile.
* prices are the catalog's current ones, so a price change reprices history.
* ``city`` is the delivery city, not the store's city.

Both child tables are reduced to order grain before joining the orders,
which keeps courier rows from multiplying line sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.money import (
    WIDE,
    apply_order_discount,
    discounted_price,
    fulfilled_quantity,
    hundredths_to_money,
    percent_left,
    roubles_to_ten_thousandths,
    ten_thousandths_to_money,
    times,
)
from larder.functions.timefns import calendar_parts
from larder.operators.dealing import dealt
from larder.tables import MART_ITEMS, MART_ORDERS, TableSpec

# Wide enough for any amount the marts can sum; stored money is narrower.
WIDE_MONEY = T.DecimalType(38, 2)

# Cancellation reasons that count as the service's own fault: an app error
# and payment problems, matched exactly as stored.
SERVICE_ERROR_REASONS = ["Ошибка приложения", "Проблемы с оплатой"]


def order_line_totals(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per order: ``gross`` and ``net`` in hundredths of a rouble, before the order discount.

    gross = Σ price × (100 − item discount) × ordered quantity;
    net = Σ price × (100 − item discount) × max(ordered − canceled, 0).
    Lines whose item is not in the catalog drop out (inner join).
    """
    priced = order_lines.select(
        "order_id", "item_id", "item_quantity", "item_canceled_quantity", "item_discount"
    ).join(catalog.select("item_id", "item_price"), "item_id", "inner")
    unit = discounted_price(F.col("item_price"), F.col("item_discount"))
    return priced.groupBy("order_id").agg(
        F.try_sum(times(unit, F.col("item_quantity"))).alias("gross"),
        net_total(F.col("item_price")).alias("net"),
        F.lit(True).alias("has_lines"),
    )


def net_total(price: Column) -> Column:
    """Sum over lines of price × (100 − item discount) × units not canceled."""
    units = fulfilled_quantity(F.col("item_quantity"), F.col("item_canceled_quantity"))
    return F.try_sum(times(discounted_price(price, F.col("item_discount")), units))


def order_has_replacements(order_lines: DataFrame) -> DataFrame:
    """Per order with lines: 1 if any line names a replacement item, and how many do."""
    return order_lines.groupBy("order_id").agg(
        F.max(F.col("item_replaced_id").isNotNull().cast("int")).alias("has_replacements"),
        F.count_if(F.col("item_replaced_id").isNotNull()).alias("replaced_lines"),
    )


def order_courier_summary(courier_assignments: DataFrame) -> DataFrame:
    """Per order: courier expenses, ascending distinct courier ids, delivered flag.

    Expenses sum the cost of every courier row, delivered or not, repeated
    rows each time.  ``size(collect_set)`` gives the exact distinct count in
    the same aggregate, with no second shuffle.
    """
    return courier_assignments.groupBy("order_id").agg(
        F.try_sum("delivery_cost").alias("expenses_roubles"),
        F.sort_array(F.collect_set("driver_id")).alias("driver_ids"),
        F.max(F.col("delivered_at").isNotNull().cast("int")).alias("delivered"),
        F.lit(True).alias("has_couriers"),
    )


def ids_or_empty(col: Column) -> Column:
    """A NULL id list becomes an empty ``array<bigint>``."""
    return F.coalesce(col, F.array().cast(T.ArrayType(T.LongType())))


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def mart_orders(
    order_headers: DataFrame,
    order_lines: DataFrame,
    catalog: DataFrame,
    courier_assignments: DataFrame,
    shops: DataFrame,
) -> DataFrame:
    """One row per order whose store is in ``shops`` (the orders mart).

    Money is exact and rounded once to cents, halves away from zero; an
    amount beyond ``decimal(12,2)`` is NULL, never 0 or wrapped.  An order
    without lines has zero turnover and revenue; without couriers, zero
    expenses, no delivery and an empty courier list.
    """
    return _stored(exact_orders(order_headers, order_lines, catalog, courier_assignments, shops), MART_ORDERS)


def _stored(exact: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns in their declared types; a value that does not fit is NULL."""
    return exact.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def exact_orders(
    order_headers: DataFrame,
    order_lines: DataFrame,
    catalog: DataFrame,
    courier_assignments: DataFrame,
    shops: DataFrame,
) -> DataFrame:
    """The rows of ``mart_orders`` with money rounded to cents but not yet cut to its stored range."""
    orders = order_headers.select(
        "order_id",
        "user_id",
        "store_id",
        "created_at",
        "canceled_at",
        "order_cancellation_reason",
        "order_discount",
        "delivery_city",
    ).join(shops.select("store_id", "store_name"), "store_id", "inner")
    joined = orders.join(order_line_totals(order_lines, catalog), "order_id", "left").join(
        order_courier_summary(courier_assignments), "order_id", "left"
    )

    d = F.col("order_discount")
    zero = F.lit(0).cast("decimal(38,0)")
    gross = F.when(F.col("has_lines").isNull(), zero).otherwise(F.col("gross"))
    net = F.when(F.col("has_lines").isNull(), zero).otherwise(F.col("net"))
    expenses = F.when(F.col("has_couriers").isNull(), F.lit(0).cast("long")).otherwise(F.col("expenses_roubles"))
    revenue_exact = apply_order_discount(net, d)
    profit_exact = F.try_subtract(revenue_exact, roubles_to_ten_thousandths(expenses))

    canceled = F.col("canceled_at").isNotNull()
    delivered = F.coalesce(F.col("delivered"), F.lit(0)) == 1
    ids = ids_or_empty(F.col("driver_ids"))

    return joined.select(
        F.col("order_id").cast("long").alias("order_id"),
        *calendar_parts(F.col("created_at"), "order"),
        F.col("delivery_city").alias("city"),
        "store_name",
        F.col("store_id").cast("long").alias("store_id"),
        F.col("user_id").cast("long").alias("user_id"),
        ten_thousandths_to_money(apply_order_discount(gross, d), WIDE_MONEY).alias("turnover"),
        ten_thousandths_to_money(revenue_exact, WIDE_MONEY).alias("revenue"),
        expenses.cast("decimal(38,0)").try_cast(WIDE_MONEY).alias("expenses"),
        ten_thousandths_to_money(profit_exact, WIDE_MONEY).alias("profit"),
        F.lit(1).alias("orders_created"),
        _flag(delivered).alias("orders_delivered"),
        _flag(canceled).alias("orders_canceled"),
        _flag(canceled & delivered).alias("orders_canceled_after_delivery"),
        _flag(canceled & F.col("order_cancellation_reason").isin(SERVICE_ERROR_REASONS)).alias(
            "orders_canceled_service_error"
        ),
        _flag(F.size(ids) > 1).alias("courier_changed"),
        ids.alias("driver_ids"),
    )


def sales_lines(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Order lines with their order's date, store and delivery city (inner join).

    Nearly every line is a group of its own in what follows, so lines are dealt
    out by order to tasks of bounded size.
    """
    orders = order_headers.select(
        "order_id",
        F.col("created_at").cast("date").alias("report_date"),
        "store_id",
        F.col("delivery_city").alias("city"),
    )
    lines = order_lines.select("order_id", "item_id", "item_quantity", "item_canceled_quantity", "item_discount")
    return dealt(lines, order_lines.count(), "order_id").join(orders, "order_id", "inner")


def item_daily_totals(sales: DataFrame) -> DataFrame:
    """Per (report_date, store_id, item_id, city): exact sums and distinct order counts.

    Aggregates to (grain, order) first, so both distinct counts become
    plain counts of one pass instead of an ``Expand`` that multiplies rows;
    the first level reuses the join's partitioning on ``order_id``.
    ``units`` is Σ (100 − item discount) × quantity, which times the item's
    price gives the turnover in hundredths of a rouble.
    """
    grain = ["report_date", "store_id", "item_id", "city"]
    per_order = sales.groupBy(*grain, "order_id").agg(
        F.try_sum(times(percent_left(F.col("item_discount")), F.col("item_quantity"))).alias("units"),
        F.try_sum(F.col("item_quantity").cast(WIDE)).alias("ordered"),
        F.try_sum(F.col("item_canceled_quantity").cast(WIDE)).alias("canceled"),
        F.max(F.col("item_canceled_quantity") > 0).alias("any_canceled"),
    )
    return per_order.groupBy(*grain).agg(
        F.try_sum("units").alias("units"),
        F.try_sum("ordered").alias("ordered"),
        F.try_sum("canceled").alias("canceled"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("any_canceled")).alias("canceled_orders"),
    )


def mart_items(
    order_lines: DataFrame, order_headers: DataFrame, catalog: DataFrame, shops: DataFrame
) -> DataFrame:
    """One row per (report_date, store_id, item_id, city): the items mart.

    turnover = Σ price × (100 − item discount)/100 × quantity, the order
    discount ignored; the order's own cancellation plays no part in
    ``canceled_orders_with_item_count``.  Lines whose order, item or store
    is missing are left out.  The price is constant within a row's item, so
    lines are aggregated first and joined to the catalog and shops once per
    row; that equals joining every line.  Counts or sums beyond int are NULL.
    """
    return _stored(exact_items(order_lines, order_headers, catalog, shops), MART_ITEMS)


def exact_items(
    order_lines: DataFrame, order_headers: DataFrame, catalog: DataFrame, shops: DataFrame
) -> DataFrame:
    """The rows of ``mart_items`` before sums and counts are cut to their stored range."""
    totals = item_daily_totals(sales_lines(order_lines, order_headers))
    named = totals.join(
        catalog.select("item_id", "item_title", "item_category", "item_price"), "item_id", "inner"
    ).join(shops.select("store_id", "store_name"), "store_id", "inner")
    return named.select(
        "report_date",
        "store_id",
        "item_id",
        F.year("report_date").alias("report_year"),
        F.month("report_date").alias("report_month"),
        F.dayofmonth("report_date").alias("report_day"),
        "city",
        "store_name",
        F.col("item_category").alias("category"),
        F.col("item_title").alias("item"),
        hundredths_to_money(times(F.col("units"), F.col("item_price")), WIDE_MONEY).alias("turnover"),
        F.col("ordered").alias("ordered_quantity"),
        F.col("canceled").alias("canceled_quantity"),
        F.col("orders").alias("orders_with_item_count"),
        F.col("canceled_orders").alias("canceled_orders_with_item_count"),
    )
