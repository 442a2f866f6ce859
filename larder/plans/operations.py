"""Operational analyses of orders, deliveries and couriers.

All take core tables (or the orders mart) and return DataFrames.  Groups
that grow with the data (a city, a store, a courier's history) are never
sorted or collected whole in one task: they are pre-aggregated to distinct
values first, or split by day and stitched from small per-day summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import discounted_price, fulfilled_quantity, money_sum
from larder.functions.text import canonical_city
from larder.functions.timefns import minutes_between, seconds_between
from larder.plans.marts import SERVICE_ERROR_REASONS, order_has_replacements
from larder.operators.ordering import rank_within


def _bool(cond: Column) -> Column:
    """A predicate where a comparison with NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def first_delivery(courier_assignments: DataFrame) -> DataFrame:
    """Per order with a delivered courier row: the earliest ``delivered_at``."""
    return (
        courier_assignments.where(F.col("delivered_at").isNotNull())
        .groupBy("order_id")
        .agg(F.min("delivered_at").alias("delivered_at"))
    )


def daily_city_kpis(mart: DataFrame) -> DataFrame:
    """Per (order_date, city) of the orders mart: outcome counts and exact money sums."""
    return mart.groupBy("order_date", "city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("orders_delivered").cast("long").alias("delivered"),
        F.sum("orders_canceled").cast("long").alias("canceled"),
        F.sum("orders_canceled_after_delivery").cast("long").alias("canceled_after_delivery"),
        F.sum("orders_canceled_service_error").cast("long").alias("service_errors"),
        F.sum("courier_changed").cast("long").alias("courier_changed"),
        money_sum(F.col("turnover")).alias("turnover"),
        money_sum(F.col("revenue")).alias("revenue"),
        money_sum(F.col("expenses")).alias("expenses"),
        money_sum(F.col("profit")).alias("profit"),
    )


def store_monthly_pnl(mart: DataFrame) -> DataFrame:
    """Per store and month: orders, exact money sums and margin = profit / revenue."""
    out = mart.groupBy("store_id", "order_year", "order_month", "store_name").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.col("turnover")).alias("turnover"),
        money_sum(F.col("revenue")).alias("revenue"),
        money_sum(F.col("expenses")).alias("expenses"),
        money_sum(F.col("profit")).alias("profit"),
    )
    margin = F.when(F.col("revenue") != 0, F.col("profit").cast("double") / F.col("revenue").cast("double"))
    return out.select(
        "store_id", "order_year", "order_month", "store_name", "orders", "turnover", "revenue", "expenses", "profit",
        margin.alias("margin"),
    )


def courier_daily_performance(courier_assignments: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per courier and order day: assignments, deliveries, pay and median delivery minutes.

    The median is exact (the mean of the two middle values for an even
    count); a courier's day is a small group.
    """
    rows = courier_assignments.join(
        order_headers.select("order_id", F.col("created_at").cast("date").alias("day"), "delivery_started_at"),
        "order_id",
        "inner",
    )
    minutes = minutes_between(F.col("delivered_at"), F.col("delivery_started_at"))
    return rows.groupBy("driver_id", "day").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.count_if(F.col("delivered_at").isNotNull()).alias("deliveries"),
        F.try_sum("delivery_cost").alias("cost"),
        F.median(F.when(minutes >= 0, minutes)).alias("median_minutes"),
    )


def nearest_rank_quantiles(values: DataFrame, group: list[str], value: str, quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank quantiles per group: the smallest v with at least q·n values ≤ v.

    ``quantiles`` maps an output name to q as a fraction (numerator,
    denominator), compared in integers.  Values are first counted per
    distinct value, so a large group shrinks to its distinct values before
    the cumulative window runs.
    """
    counted = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("_cum", F.sum("_k").over(w)).withColumn(
        "_n", F.sum("_k").over(Window.partitionBy(*group))
    )
    aggs = [
        F.min(F.when(F.col("_cum") * den >= F.col("_n") * num, F.col(value))).alias(name)
        for name, (num, den) in quantiles.items()
    ]
    return cum.groupBy(*group).agg(*aggs)


def order_delivery_minutes(order_headers: DataFrame, courier_assignments: DataFrame) -> DataFrame:
    """Per order with a start and a delivery: minutes from start to the first hand-over."""
    return (
        order_headers.where(F.col("delivery_started_at").isNotNull())
        .select("order_id", F.col("delivery_city").alias("city"), "delivery_started_at")
        .join(first_delivery(courier_assignments), "order_id", "inner")
        .select("order_id", "city", minutes_between(F.col("delivered_at"), F.col("delivery_started_at")).alias("minutes"))
    )


def delivery_duration_by_city(order_headers: DataFrame, courier_assignments: DataFrame) -> DataFrame:
    """Per delivery city: count, mean, exact p50 and p90 minutes, and negative durations."""
    minutes = order_delivery_minutes(order_headers, courier_assignments)
    ok = minutes.where(F.col("minutes") >= 0)
    basic = minutes.groupBy("city").agg(
        F.count_if(F.col("minutes") >= 0).alias("deliveries"),
        F.avg(F.when(F.col("minutes") >= 0, F.col("minutes"))).alias("mean_minutes"),
        F.count_if(F.col("minutes") < 0).alias("negative_durations"),
    )
    q = nearest_rank_quantiles(ok, ["city"], "minutes", {"p50_minutes": (1, 2), "p90_minutes": (9, 10)})
    return basic.join(q, "city", "left").select(
        "city", "deliveries", "mean_minutes", "p50_minutes", "p90_minutes", "negative_durations"
    )


def cancellation_reason_breakdown(order_headers: DataFrame) -> DataFrame:
    """Per store and stored reason (NULL its own group): canceled orders and their share."""
    counts = (
        order_headers.where(F.col("canceled_at").isNotNull())
        .groupBy("store_id", F.col("order_cancellation_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("canceled_orders"))
    )
    total = F.sum("canceled_orders").over(Window.partitionBy("store_id"))
    return counts.select(
        "store_id",
        "reason",
        "canceled_orders",
        (F.col("canceled_orders") / total).cast("double").alias("share"),
        _bool(F.col("reason").isin(SERVICE_ERROR_REASONS)).alias("service_error"),
    )


# Payment types reported as their own column, matched exactly.
PAYMENT_TYPES = ["card", "cash", "card_online", "sbp"]


def payment_mix_pivot(order_headers: DataFrame) -> DataFrame:
    """Orders per delivery city and month, one column per payment type plus other and total."""
    known = [F.count_if(F.col("payment_type") == t).alias(t) for t in PAYMENT_TYPES]
    other = F.count_if(~_bool(F.col("payment_type").isin(PAYMENT_TYPES))).alias("other")
    return order_headers.groupBy(
        F.col("delivery_city").alias("city"),
        F.year("created_at").alias("order_year"),
        F.month("created_at").alias("order_month"),
    ).agg(*known, other, F.count(F.lit(1)).alias("total"))


def order_delivered_flags(courier_assignments: DataFrame) -> DataFrame:
    """Per order with a courier row having ``delivered_at``: delivered = true."""
    return first_delivery(courier_assignments).select("order_id", F.lit(True).alias("delivered"))


def order_funnel_daily(order_headers: DataFrame, courier_assignments: DataFrame) -> DataFrame:
    """Per (order_date, city): created, paid, started, delivered and canceled counts, each on its own."""
    rows = order_headers.join(order_delivered_flags(courier_assignments), "order_id", "left")
    return rows.groupBy(F.col("created_at").cast("date").alias("order_date"), F.col("delivery_city").alias("city")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("paid_at").isNotNull()).alias("paid"),
        F.count_if(F.col("delivery_started_at").isNotNull()).alias("started"),
        F.count_if(F.col("delivered").isNotNull()).alias("delivered"),
        F.count_if(F.col("canceled_at").isNotNull()).alias("canceled"),
    )


def stage_durations(order_headers: DataFrame, courier_assignments: DataFrame) -> DataFrame:
    """Per order: minutes between life-cycle stages; NULL when an end is missing, negatives kept."""
    rows = order_headers.join(first_delivery(courier_assignments), "order_id", "left")
    return rows.select(
        "order_id",
        minutes_between(F.col("paid_at"), F.col("created_at")).alias("to_paid"),
        minutes_between(F.col("delivery_started_at"), F.col("created_at")).alias("to_start"),
        minutes_between(F.col("delivered_at"), F.col("delivery_started_at")).alias("in_delivery"),
        minutes_between(F.col("canceled_at"), F.col("created_at")).alias("to_cancel"),
        minutes_between(F.col("delivered_at"), F.col("created_at")).alias("total"),
    )


def order_anomalies(order_headers: DataFrame, courier_assignments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders breaking a plausibility rule, one boolean per rule; only orders with a true flag."""
    over = (
        order_lines.where(F.col("item_canceled_quantity") > F.col("item_quantity"))
        .select("order_id")
        .distinct()
        .withColumn("cancel_exceeds_quantity", F.lit(True))
    )
    rows = order_headers.join(first_delivery(courier_assignments), "order_id", "left").join(over, "order_id", "left")
    flags = {
        "paid_before_created": _bool(F.col("paid_at") < F.col("created_at")),
        "delivered_before_start": _bool(F.col("delivered_at") < F.col("delivery_started_at")),
        "delivered_without_start": F.col("delivered_at").isNotNull() & F.col("delivery_started_at").isNull(),
        "canceled_before_created": _bool(F.col("canceled_at") < F.col("created_at")),
        "discount_out_of_range": _bool((F.col("order_discount") < 0) | (F.col("order_discount") > 100)),
        "cancel_exceeds_quantity": _bool(F.col("cancel_exceeds_quantity")),
        "reason_without_cancel": F.col("order_cancellation_reason").isNotNull() & F.col("canceled_at").isNull(),
    }
    out = rows.select("order_id", *[c.alias(n) for n, c in flags.items()])
    any_flag = None
    for n in flags:
        any_flag = F.col(n) if any_flag is None else any_flag | F.col(n)
    return out.where(any_flag)


def store_city_mismatch(order_headers: DataFrame, shops: DataFrame) -> DataFrame:
    """Orders delivered to another city than their store's, compared in canonical form."""
    rows = order_headers.select("store_id", canonical_city(F.col("delivery_city")).alias("delivery_city")).join(
        shops.select("store_id", canonical_city(F.col("store_city")).alias("store_city")), "store_id", "inner"
    )
    mismatched = rows.where(
        (F.col("delivery_city") != "") & (F.col("store_city") != "") & (F.col("delivery_city") != F.col("store_city"))
    )
    return mismatched.groupBy("store_id", "delivery_city", "store_city").agg(F.count(F.lit(1)).alias("orders"))


def hourly_demand_heatmap(order_headers: DataFrame) -> DataFrame:
    """Per (city, ISO weekday 1–7, hour): orders, distinct users and distinct days."""
    return order_headers.groupBy(
        F.col("delivery_city").alias("city"),
        (F.weekday("created_at") + 1).alias("weekday"),
        F.hour("created_at").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("users"),
        # At most one date a week: a set of them spares a second distinct count, which would double the rows.
        F.size(F.collect_set(F.col("created_at").cast("date"))).cast("long").alias("days"),
    )


def peak_deliveries(order_headers: DataFrame, courier_assignments: DataFrame) -> DataFrame:
    """Per store and day: the most deliveries under way at one moment, and when first.

    A delivery lasts from its order's start up to, but not including, its
    first hand-over.  Starts and ends are counted per store and moment before
    any sorting, so a day holds at most as many rows as it has seconds,
    however busy the store; deliveries left over from earlier days come from
    a running sum over the store's days.
    """
    ends = courier_assignments.where(F.col("delivered_at").isNotNull()).select("order_id", "delivered_at")
    deliveries = (
        order_headers.where(F.col("delivery_started_at").isNotNull())
        .select("order_id", "store_id", "delivery_started_at")
        .join(ends, "order_id")
        .groupBy("order_id", "store_id", "delivery_started_at")
        .agg(F.min("delivered_at").alias("_end"))
        .where(F.col("_end") > F.col("delivery_started_at"))
    )
    changes = F.array(
        F.struct(F.col("delivery_started_at").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("_end").alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    moments = (
        deliveries.select("store_id", F.inline(changes))
        .groupBy("store_id", "at")
        .agg(F.sum("started").alias("_started"), F.sum(F.col("started") - F.col("ended")).alias("_change"))
        .withColumn("day", F.to_date("at"))
    )
    earlier = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        moments.groupBy("store_id", "day")
        .agg(F.sum("_change").alias("_change"))
        .select(F.col("store_id").alias("_store"), F.col("day").alias("_day"), F.sum("_change").over(earlier).alias("_carried"))
    )
    so_far = Window.partitionBy("store_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = moments.withColumn("_today", F.sum("_change").over(so_far)).where(F.col("_started") > 0)
    same_day = F.col("store_id").eqNullSafe(F.col("_store")) & (F.col("day") == F.col("_day"))
    active = F.col("_today") + F.coalesce("_carried", F.lit(0))
    return (
        under_way.join(carried, same_day)
        .groupBy("store_id", "day")
        .agg(F.min(F.struct((-active).alias("least"), F.col("at"))).alias("_top"))
        .select("store_id", "day", (-F.col("_top.least")).alias("peak"), F.col("_top.at").alias("peak_at"))
    )


SHIFT_GAP_MICROS = 2 * 3600 * 1_000_000


def courier_shifts(courier_assignments: DataFrame, gap_micros: int = SHIFT_GAP_MICROS) -> DataFrame:
    """Split each courier's deliveries into shifts at gaps of more than two hours.

    A courier's history grows with the data, so it is never sorted in one
    task: deliveries are ordered within (courier, day), each day is
    summarised by its first and last time and its internal shift starts,
    and a small window over a courier's day summaries decides whether a
    day opens with a new shift and how many shifts came before it.
    """
    d = courier_assignments.where(F.col("delivered_at").isNotNull()).select(
        "driver_id", "delivered_at", F.col("delivered_at").cast("date").alias("_day")
    )
    w_day = Window.partitionBy("driver_id", "_day").orderBy("delivered_at")
    longest = F.lit(gap_micros) / 1_000_000
    gap = seconds_between(F.col("delivered_at"), F.lag("delivered_at").over(w_day))
    local = d.withColumn("_start", F.coalesce((gap > longest).cast("int"), F.lit(0))).withColumn(
        "_local", F.sum("_start").over(w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    days = local.groupBy("driver_id", "_day").agg(
        F.min("delivered_at").alias("_first"),
        F.max("delivered_at").alias("_last"),
        F.sum("_start").alias("_inner"),
    )
    w_courier = Window.partitionBy("driver_id").orderBy("_day")
    prev_last = F.lag("_last").over(w_courier)
    opens = F.when(
        prev_last.isNull() | (seconds_between(F.col("_first"), prev_last) > longest), 1
    ).otherwise(0)
    days = days.withColumn("_opens", opens).withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_inner")).over(w_courier.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    numbered = local.join(days.select("driver_id", "_day", "_opens", "_before"), ["driver_id", "_day"], "inner")
    shift_no = (F.col("_before") + F.col("_opens") + F.col("_local")).cast("int")
    return (
        numbered.groupBy("driver_id", shift_no.alias("shift_no"))
        .agg(
            F.min("delivered_at").alias("shift_start"),
            F.max("delivered_at").alias("shift_end"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


def replacement_pairs(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per store, item and replacement item: lines, distinct orders and quantity."""
    rows = order_lines.where(F.col("item_replaced_id").isNotNull()).join(
        order_headers.select("order_id", "store_id"), "order_id", "inner"
    )
    per_order = rows.groupBy("store_id", "item_id", "item_replaced_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.try_sum("item_quantity").alias("_qty")
    )
    return per_order.groupBy("store_id", "item_id", "item_replaced_id").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("orders"), F.try_sum("_qty").alias("quantity")
    )


def item_fill_rate(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per item on order lines: ordered and fulfilled units and the fill rate."""
    per_item = order_lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.try_sum("item_quantity").alias("ordered"),
        F.try_sum(fulfilled_quantity(F.col("item_quantity"), F.col("item_canceled_quantity"))).alias("fulfilled"),
    )
    out = per_item.join(catalog.select("item_id", "item_category"), "item_id", "left")
    rate = F.when(F.col("ordered") != 0, F.col("fulfilled").cast("double") / F.col("ordered").cast("double"))
    return out.select("item_id", "item_category", "lines", "ordered", "fulfilled", rate.alias("fill_rate"))


def order_replacement_flags(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per order: whether any line names a replacement item, and how many lines do."""
    rows = order_headers.select("order_id").join(order_has_replacements(order_lines), "order_id", "left")
    return rows.select(
        "order_id",
        F.coalesce(F.col("has_replacements"), F.lit(0)).alias("has_replacements"),
        F.coalesce(F.col("replaced_lines"), F.lit(0)).cast("long").alias("replaced_lines"),
    )


def number_order_lines(order_lines: DataFrame) -> DataFrame:
    """Every line's position within its order by ascending ``line_id``, from 1."""
    return rank_within(order_lines.select("line_id", "order_id"), ["order_id"], "line_id").select(
        "line_id", "order_id", F.col("line_no").cast("int").alias("line_no")
    )


def line_turnover_hundredths(price: Column, pct: Column, qty: Column) -> Column:
    """price × (100 − pct) × quantity: a line's turnover in hundredths of a rouble."""
    return F.try_multiply(discounted_price(price, pct), qty.cast("decimal(20,0)"))


def city_name_variants(order_headers: DataFrame, shops: DataFrame) -> DataFrame:
    """Spellings of each city that differ only in case or white space, across orders and shops.

    Rows are first counted per raw spelling, so the grouping by canonical
    form collects only distinct spellings.
    """
    orders = order_headers.groupBy(F.col("delivery_city").alias("raw")).agg(
        F.count(F.lit(1)).alias("_o"), F.lit(0).cast("long").alias("_s")
    )
    stores = shops.groupBy(F.col("store_city").alias("raw")).agg(
        F.lit(0).cast("long").alias("_o"), F.count(F.lit(1)).alias("_s")
    )
    spellings = orders.unionByName(stores).where(F.col("raw").isNotNull())
    spellings = spellings.withColumn("canonical_city", canonical_city(F.col("raw"))).where(F.col("canonical_city") != "")
    return spellings.groupBy("canonical_city").agg(
        F.sort_array(F.collect_set("raw")).alias("variants"),
        F.sum("_o").alias("order_rows"),
        F.sum("_s").alias("shop_rows"),
    )
