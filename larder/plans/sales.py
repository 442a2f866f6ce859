"""Sales analyses over the marts: rankings, roll-ups, rolling sums and cohorts.

Money sums are exact ``decimal(18,2)`` sums of the marts' rounded values,
NULLs skipped.  Top-k rankings use ``row_number`` with a filter, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle, so even the hot
store sends at most k rows per map task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import hundredths_to_money, money_sum
from larder.operators.ranking import equal_buckets, global_positions
from larder.plans.operations import line_turnover_hundredths
from larder.sources.storage import ensure_checkpoint_dir
from larder.tables import MONEY_SUM


def top_items_by_city_month(items_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the highest turnover per delivery city and month, ties by item_id."""
    per_item = items_mart.groupBy("city", "report_year", "report_month", "item_id").agg(
        money_sum(F.col("turnover")).alias("turnover"), F.max("item").alias("item")
    )
    w = Window.partitionBy("city", "report_year", "report_month").orderBy(
        F.col("turnover").desc_nulls_last(), F.col("item_id").asc()
    )
    ranked = per_item.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", "report_year", "report_month", "rank", "item_id", "item", "turnover")


def category_turnover_rollup(items_mart: DataFrame) -> DataFrame:
    """Turnover and quantity by (city, category), with city subtotals and a grand total.

    ``level`` tells a rolled-up NULL from a real NULL category.
    """
    out = items_mart.rollup("city", "category").agg(
        money_sum(F.col("turnover")).alias("turnover"),
        F.try_sum(F.col("ordered_quantity").cast("long")).alias("ordered_quantity"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "city_category").when(F.col("_g") == 1, "city").otherwise("total")
    return out.select(level.alias("level"), "city", "category", "turnover", "ordered_quantity")


def turnover_cube(
    order_lines: DataFrame, order_headers: DataFrame, catalog: DataFrame, shops: DataFrame
) -> DataFrame:
    """Line turnover over every subset of (delivery city, item category, payment type).

    ``rollup_mask`` has bit 4 for a rolled-up city, 2 for category and 1 for
    payment type.  Lines are first summed per (city, category, payment type),
    so the ``Expand`` of the cube multiplies only those groups.
    """
    lines = (
        order_lines.select("order_id", "item_id", "item_quantity", "item_discount")
        .join(order_headers.select("order_id", "store_id", F.col("delivery_city").alias("city"), "payment_type"), "order_id")
        .join(catalog.select("item_id", F.col("item_category").alias("category"), "item_price"), "item_id")
        .join(shops.select("store_id"), "store_id")
    )
    base = lines.groupBy("city", "category", "payment_type").agg(
        F.try_sum(line_turnover_hundredths(F.col("item_price"), F.col("item_discount"), F.col("item_quantity"))).alias("_h"),
        F.count(F.lit(1)).alias("_n"),
    )
    cube = base.cube("city", "category", "payment_type").agg(
        F.try_sum("_h").alias("_h"), F.sum("_n").alias("lines"), F.grouping_id().alias("rollup_mask")
    )
    turnover = hundredths_to_money(F.col("_h"), MONEY_SUM)
    return cube.select(
        "city", "category", "payment_type", F.col("rollup_mask").cast("int"), turnover.alias("turnover"), "lines"
    )


def user_order_summary(app_users: DataFrame, order_headers: DataFrame, mart: DataFrame) -> DataFrame:
    """Per user of app_users: order counts, delivered and canceled orders, revenue, first/last order, stores."""
    per_order = order_headers.groupBy("user_id", "store_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("created_at").alias("_first"), F.max("created_at").alias("_last")
    )
    headers = per_order.groupBy("user_id").agg(
        F.sum("_n").alias("orders"),
        F.min("_first").alias("first_order_at"),
        F.max("_last").alias("last_order_at"),
        F.count(F.lit(1)).alias("stores"),
    )
    marts = mart.groupBy("user_id").agg(
        F.sum("orders_delivered").cast("long").alias("delivered_orders"),
        F.sum("orders_canceled").cast("long").alias("canceled_orders"),
        money_sum(F.col("revenue")).alias("_revenue"),
        F.lit(True).alias("_in_mart"),
    )
    rows = app_users.select("user_id").join(headers, "user_id", "left").join(marts, "user_id", "left")
    zero = F.lit(0).cast("long")
    revenue = F.when(F.col("_in_mart").isNull(), F.lit(0).cast(MONEY_SUM)).otherwise(F.col("_revenue"))
    return rows.select(
        "user_id",
        F.coalesce(F.col("orders"), zero).alias("orders"),
        F.coalesce(F.col("delivered_orders"), zero).alias("delivered_orders"),
        F.coalesce(F.col("canceled_orders"), zero).alias("canceled_orders"),
        revenue.alias("revenue"),
        "first_order_at",
        "last_order_at",
        F.coalesce(F.col("stores"), zero).alias("stores"),
    )


def store_month_to_date(mart: DataFrame) -> DataFrame:
    """Daily revenue per store with a running total that restarts each calendar month."""
    daily = mart.groupBy("store_id", "order_date").agg(money_sum(F.col("revenue")).alias("revenue"))
    w = (
        Window.partitionBy("store_id", F.year("order_date"), F.month("order_date"))
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("revenue").over(w).cast(MONEY_SUM))


def store_profit_rank(mart: DataFrame, shops: DataFrame) -> DataFrame:
    """Stores ranked by monthly profit within their shop city; ties share a rank (1, 1, 3)."""
    monthly = mart.groupBy("store_id", "order_year", "order_month").agg(money_sum(F.col("profit")).alias("profit"))
    rows = monthly.join(shops.select("store_id", "store_city"), "store_id", "inner")
    w = Window.partitionBy("store_city", "order_year", "order_month").orderBy(F.col("profit").desc_nulls_last())
    return rows.select(
        "store_id", "order_year", "order_month", "store_city", "profit", F.rank().over(w).cast("int").alias("rank")
    )


def top_users_per_store(mart: DataFrame, k: int = 5) -> DataFrame:
    """The k users with the highest revenue at each store, ties by user_id."""
    per_user = mart.groupBy("store_id", "user_id").agg(
        money_sum(F.col("revenue")).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc_nulls_last(), F.col("user_id").asc())
    ranked = per_user.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("store_id", F.col("position").cast("int"), "user_id", "revenue", "orders")


def store_item_rolling_7d(items_mart: DataFrame) -> DataFrame:
    """Seven-day rolling turnover per store and item over every day from first to last sale.

    Gap days are generated with ``sequence`` per pair (bounded by the
    pair's span), so the window's rows are consecutive calendar days.
    """
    daily = items_mart.groupBy("store_id", "item_id", F.col("report_date").alias("day")).agg(
        money_sum(F.col("turnover")).alias("_t"), F.lit(True).alias("_sold")
    )
    spans = daily.groupBy("store_id", "item_id").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    days = spans.select("store_id", "item_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    rows = days.join(daily, ["store_id", "item_id", "day"], "left")
    zero = F.lit(0).cast(MONEY_SUM)
    day_turnover = F.when(F.col("_sold").isNull(), zero).otherwise(F.col("_t"))
    rows = rows.withColumn("day_turnover", day_turnover)
    w = Window.partitionBy("store_id", "item_id").orderBy("day").rowsBetween(-6, Window.currentRow)
    return rows.select(
        "store_id", "item_id", "day", "day_turnover", F.sum("day_turnover").over(w).cast(MONEY_SUM).alias("rolling_7d")
    )


def mart_reconciliation(mart: DataFrame, items_mart: DataFrame) -> DataFrame:
    """Per (date, store): orders-mart turnover, items-mart turnover and the gap between them.

    Written as a union and one aggregation instead of a full outer join.
    """
    o = mart.select(
        F.col("order_date").alias("report_date"), "store_id", F.col("turnover").alias("_o"), F.lit(None).cast("decimal(12,2)").alias("_i")
    )
    i = items_mart.select("report_date", "store_id", F.lit(None).cast("decimal(12,2)").alias("_o"), F.col("turnover").alias("_i"))
    both = o.unionByName(i).groupBy("report_date", "store_id").agg(
        money_sum(F.col("_o")).alias("_os"), money_sum(F.col("_i")).alias("_is")
    )
    zero = F.lit(0).cast(MONEY_SUM)
    ot, it = F.coalesce(F.col("_os"), zero), F.coalesce(F.col("_is"), zero)
    return both.select(
        "report_date", "store_id", ot.alias("orders_turnover"), it.alias("items_turnover"), (ot - it).cast(MONEY_SUM).alias("gap")
    )


def items_mart_key_clashes(items_mart: DataFrame) -> DataFrame:
    """(date, store, item) triples with more than one delivery city in the items mart."""
    out = items_mart.groupBy("report_date", "store_id", "item_id").agg(
        F.count(F.lit(1)).cast("int").alias("city_count"), F.sort_array(F.collect_set("city")).alias("cities")
    )
    return out.where(F.col("city_count") > 1)


def rfm_scores(mart: DataFrame, as_of: _dt.date = _dt.date(2026, 3, 16)) -> DataFrame:
    """Recency, frequency and monetary quintile scores 1–5 per ordering user.

    Scores come from global positions over all users (ties by user_id), cut
    into five buckets whose sizes differ by at most one, larger first.
    """
    users = mart.groupBy("user_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum(F.col("revenue")).alias("monetary"),
    )
    ensure_checkpoint_dir(mart.sparkSession)
    users = users.checkpoint(eager=True)
    n = F.lit(users.count())
    r = global_positions(users, [F.col("recency_days").desc(), F.col("user_id").asc()], "_pr")
    f = global_positions(users.select("user_id", "frequency"), [F.col("frequency").asc(), F.col("user_id").asc()], "_pf")
    m = global_positions(
        users.select("user_id", "monetary"), [F.col("monetary").asc_nulls_first(), F.col("user_id").asc()], "_pm"
    )
    rows = r.join(f.select("user_id", "_pf"), "user_id").join(m.select("user_id", "_pm"), "user_id")
    return rows.select(
        "user_id",
        F.col("recency_days").cast("int"),
        "frequency",
        "monetary",
        equal_buckets(F.col("_pr"), n, 5).alias("r_score"),
        equal_buckets(F.col("_pf"), n, 5).alias("f_score"),
        equal_buckets(F.col("_pm"), n, 5).alias("m_score"),
    )


def iso_week_start(day: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(day, F.weekday(day))


def weekly_cohort_retention(order_headers: DataFrame) -> DataFrame:
    """Of the users whose first order fell in a week, how many order in each later week."""
    active = order_headers.select("user_id", iso_week_start(F.col("created_at").cast("date")).alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    rows = active.join(cohorts, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    counts = rows.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    out = counts.join(sizes, "cohort_week")
    return out.select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention"),
    )
