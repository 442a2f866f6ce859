"""Loading the feed onto the core tables in one plan.

``load_feed`` gives the same final state as applying every export file in
path order, one after another, with upserts for parents and the header
rule for children (see ``larder.operators.merge``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import normalise as N
from larder.operators.dealing import dealt
from larder.operators.merge import replace_children, upsert
from larder.operators.ordering import number_lines
from larder.sources.core import Core, conform
from larder.tables import CORE_TABLE_NAMES, CORE_TABLES, ORDER_LINES, SRC_FILE


def empty_core(spark: SparkSession) -> Core:
    """Seven empty core tables with their declared schemas."""
    return {n: spark.createDataFrame([], CORE_TABLES[n].schema) for n in CORE_TABLE_NAMES}


def rows_by_order(feed: DataFrame) -> DataFrame:
    """The feed's rows with an order, dealt out by order to tasks of bounded size.

    What picks or sums an order's rows next does so where they are.
    """
    return dealt(feed.where(F.col("order_id").isNotNull()), feed.count(), "order_id")


def load_users(feed: DataFrame, app_users: DataFrame) -> DataFrame:
    """Users after the load: the last restating row sets the phone, NULL included."""
    return upsert(conform(app_users, "app_users"), N.extract_users(feed), ["user_id"])


def load_couriers(feed: DataFrame, couriers: DataFrame) -> DataFrame:
    """Couriers after the load: the last restating row sets the phone."""
    return upsert(conform(couriers, "couriers"), N.extract_couriers(feed), ["driver_id"])


def load_catalog(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog after the load: the last row of each item sets title, category and price.

    A later price reprices the item for all history.
    """
    return upsert(conform(catalog, "catalog"), N.extract_items(feed), ["item_id"])


def load_shops(feed: DataFrame, shops: DataFrame) -> DataFrame:
    """Shops after the load: the last packed address of each store, split."""
    return upsert(conform(shops, "shops"), N.extract_stores(feed), ["store_id"])


def load_order_headers(feed: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Order headers after the load: the last complete header replaces the whole row."""
    return upsert(conform(order_headers, "order_headers"), N.extract_orders(rows_by_order(feed)), ["order_id"])


def load_courier_assignments(
    feed: DataFrame, assignments: DataFrame, header_files: DataFrame | None = None
) -> DataFrame:
    """Courier assignments after the load, by the header rule; no key is enforced."""
    rows = rows_by_order(feed)
    h = N.last_header_files(rows) if header_files is None else header_files
    old, new = replace_children(conform(assignments, "courier_assignments"), N.extract_order_drivers(rows), h)
    return old.unionByName(new.drop(SRC_FILE))


def load_order_lines(feed: DataFrame, order_lines: DataFrame, header_files: DataFrame | None = None) -> DataFrame:
    """Order lines after the load, by the header rule, numbered within each order.

    Existing lines are ordered by ``line_id`` (a table as delivered) or by
    ``line_no`` (a table this library loaded before).  They are dealt out by
    order to tasks of bounded size, also for what groups them by order next.
    """
    rows = rows_by_order(feed)
    h = N.last_header_files(rows) if header_files is None else header_files
    pos = "line_id" if "line_id" in order_lines.columns else "line_no"
    value_cols = ["order_id", "item_id", "item_quantity", "item_canceled_quantity", "item_discount", "item_replaced_id"]
    existing = order_lines.select(*value_cols, F.col(pos).cast("long").alias("_old_pos"))
    old, new = replace_children(existing, N.extract_order_items(rows), h)
    lines = old.withColumn(SRC_FILE, F.lit(None).cast("string")).unionByName(
        new.withColumn("_old_pos", F.lit(None).cast("long"))
    )
    numbered = number_lines(dealt(lines, feed.count() + order_lines.count(), "order_id"), "_old_pos")
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_LINES.schema.fields])


def load_feed(feed: DataFrame, core: Core | None = None) -> Core:
    """All seven core tables after applying the typed feed onto ``core``.

    ``core`` defaults to empty tables.  The result is lazy: seven plans that
    each read only the feed columns they need.
    """
    spark = feed.sparkSession
    core = core or empty_core(spark)
    h = N.last_header_files(rows_by_order(feed))
    return {
        "app_users": load_users(feed, core["app_users"]),
        "couriers": load_couriers(feed, core["couriers"]),
        "shops": load_shops(feed, core["shops"]),
        "catalog": load_catalog(feed, core["catalog"]),
        "order_headers": load_order_headers(feed, core["order_headers"]),
        "courier_assignments": load_courier_assignments(feed, core["courier_assignments"], h),
        "order_lines": load_order_lines(feed, core["order_lines"], h),
    }


def table_row_counts(core: Core) -> DataFrame:
    """(table_name, row_count) for the seven core tables, always seven rows."""
    parts = [
        core[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in CORE_TABLE_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
