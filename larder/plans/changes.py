"""Change capture and incremental maintenance around a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.marts import mart_orders
from larder.sources.core import Core
from larder.tables import CORE_TABLES, MART_ORDERS

# The parent tables a load upserts, and their keys.
PARENTS = [("app_users", "user_id"), ("couriers", "driver_id"), ("shops", "store_id"), ("catalog", "item_id"), ("order_headers", "order_id")]


def row_changes(
    before: DataFrame, after: DataFrame, key: str, table: str, columns: list[str] | None = None
) -> DataFrame:
    """(table_name, key_id, change) for keys inserted or updated between two versions.

    ``columns`` (default: all) are compared NULL-safely; unchanged keys give no row and
    nothing is ever deleted by a load, so there is no 'delete'.
    """
    cols = columns or [c for c in CORE_TABLES[table].columns if c != key]
    b = before.select(F.col(key), *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_was"))
    rows = after.join(b, key, "left")
    same = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        same = e if same is None else same & e
    change = F.when(F.col("_was").isNull(), "insert").when(~same, "update")
    return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("key_id"), change.alias("change")).where(
        F.col("change").isNotNull()
    )


def core_snapshot_diff(before: Core, after: Core) -> DataFrame:
    """Inserted and updated keys of the five parent tables."""
    parts = [row_changes(before[t], after[t], k, t) for t, k in PARENTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_orders(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Orders whose rows differ between two versions of a table, repeated rows counted."""
    rows = before.select(*columns, F.lit(-1).alias("_n")).unionByName(after.select(*columns, F.lit(1).alias("_n")))
    return rows.groupBy(*columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0).select("order_id")


def touched_orders(feed: DataFrame, before: Core, after: Core) -> DataFrame:
    """Orders whose mart row may change in a load of ``feed`` onto ``before``.

    Only orders in the feed can have a changed header, lines or courier rows,
    so just their rows are compared, old against new; an order that is resent
    unchanged is not touched.  Beyond those, an order is touched when its
    store's name or the price of an item on its lines changed, found on the
    small shop and catalog tables.
    """
    in_feed = feed.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    parts = []
    for table in ("order_headers", "order_lines", "courier_assignments"):
        columns = [c for c in CORE_TABLES[table].columns if c != "line_no"]
        old, new = (core[table].join(in_feed, "order_id", "left_semi") for core in (before, after))
        parts.append(changed_orders(old, new, columns))
    for parent, key, column, child in (
        ("shops", "store_id", "store_name", "order_headers"),
        ("catalog", "item_id", "item_price", "order_lines"),
    ):
        changes = row_changes(before[parent], after[parent], key, parent, [column]).select(F.col("key_id").alias(key))
        parts.append(after[child].select("order_id", key).join(changes, key, "left_semi").select("order_id"))
    return reduce(DataFrame.unionByName, parts).distinct()


def incremental_orders_mart(stored_mart: DataFrame, touched: DataFrame, after: Core) -> DataFrame:
    """The stored orders mart with the ``touched`` orders recomputed over ``after``.

    Untouched rows are kept as stored; touched orders are rebuilt from the
    new core tables (restricted to those orders before the joins), and a
    touched order whose store is gone leaves the mart.
    """
    kept = stored_mart.join(touched, "order_id", "left_anti")

    def restrict(df: DataFrame) -> DataFrame:
        return df.join(touched, "order_id", "left_semi")

    fresh = mart_orders(
        restrict(after["order_headers"]),
        restrict(after["order_lines"]),
        after["catalog"],
        restrict(after["courier_assignments"]),
        after["shops"],
    )
    return kept.select(*MART_ORDERS.columns).unionByName(fresh)


