"""Cutting the wide feed into the seven core entities.

Each extractor takes the typed feed (``larder.sources.feed.typed_feed``),
drops rows missing its key first, picks the winning row, and only then
fills defaults and splits packed values.  Parents keep one row per key over
the whole feed; children are normalised within each export file and keep
``src_file`` so that the merge can decide which files survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import split_delivery_address, split_store_address
from larder.operators.ordering import keep_last
from larder.tables import SRC_FILE, SRC_ROW

POS = [SRC_FILE, SRC_ROW]


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with every listed key present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def restated_users(feed: DataFrame) -> DataFrame:
    """Every feed row naming a user, with its phone and position."""
    return drop_null_keys(feed, ["user_id"]).select("user_id", "user_phone", *POS)


def restated_couriers(feed: DataFrame) -> DataFrame:
    return drop_null_keys(feed, ["driver_id"]).select("driver_id", "driver_phone", *POS)


def restated_items(feed: DataFrame) -> DataFrame:
    """Item rows with the stored price: cut to whole roubles, 0 when missing."""
    return drop_null_keys(feed, ["item_id"]).select(
        "item_id",
        "item_title",
        "item_category",
        F.coalesce(F.col("item_price"), F.lit(0)).alias("item_price"),
        *POS,
    )


def restated_stores(feed: DataFrame) -> DataFrame:
    return drop_null_keys(feed, ["store_id"]).select("store_id", "store_address", *POS)


def shape_stores(df: DataFrame) -> DataFrame:
    """Split the packed 'name, city, street…' address into the shop columns."""
    name, city, street = split_store_address(F.col("store_address"))
    extra = [c for c in POS if c in df.columns]
    return df.select(
        "store_id",
        name.alias("store_name"),
        city.alias("store_city"),
        street.alias("store_address"),
        *extra,
    )


def header_rows(feed: DataFrame) -> DataFrame:
    """Rows that carry a complete order header: order, user and store ids present."""
    return drop_null_keys(feed, ["order_id", "user_id", "store_id"])


def shape_headers(df: DataFrame) -> DataFrame:
    """Defaults and the split delivery address of header rows."""
    city, address = split_delivery_address(F.col("address_text"))
    extra = [c for c in POS if c in df.columns]
    return df.select(
        "order_id",
        "user_id",
        "store_id",
        "created_at",
        "paid_at",
        "delivery_started_at",
        "canceled_at",
        F.coalesce(F.col("payment_type"), F.lit("")).alias("payment_type"),
        "order_cancellation_reason",
        F.coalesce(F.col("order_discount"), F.lit(0)).alias("order_discount"),
        city.alias("delivery_city"),
        address.alias("delivery_address"),
        *extra,
    )


def extract_users(feed: DataFrame) -> DataFrame:
    """The last phone per user over the feed, NULL phones included."""
    return keep_last(restated_users(feed), ["user_id"]).select("user_id", "user_phone")


def extract_couriers(feed: DataFrame) -> DataFrame:
    """The last phone per courier over the feed."""
    return keep_last(restated_couriers(feed), ["driver_id"]).select("driver_id", "driver_phone")


def extract_items(feed: DataFrame) -> DataFrame:
    """The last title, category and whole-rouble price per item."""
    return keep_last(restated_items(feed), ["item_id"]).select(
        "item_id", "item_title", "item_category", "item_price"
    )


def extract_stores(feed: DataFrame) -> DataFrame:
    """The last packed address per store, split into name, city and street."""
    return shape_stores(keep_last(restated_stores(feed), ["store_id"]).drop(*POS))


def extract_orders(feed: DataFrame) -> DataFrame:
    """The last complete header per order, all columns replaced, NULLs included."""
    return shape_headers(keep_last(header_rows(feed), ["order_id"]).drop(*POS))


def last_header_files(feed: DataFrame) -> DataFrame:
    """Per order with a header: ``last_header_file``, its latest header file."""
    return header_rows(feed).groupBy("order_id").agg(F.max(SRC_FILE).alias("last_header_file"))


def extract_order_drivers(feed: DataFrame) -> DataFrame:
    """Per file, one assignment per (order, courier): the file's last such row.

    A missing cost is 0.  ``src_file`` is kept for the merge.
    """
    rows = drop_null_keys(feed, ["order_id", "driver_id"]).select(
        "order_id", "driver_id", "delivered_at", "delivery_cost", *POS
    )
    last = keep_last(rows, [SRC_FILE, "order_id", "driver_id"])
    return last.select(
        "order_id",
        "driver_id",
        "delivered_at",
        F.coalesce(F.col("delivery_cost"), F.lit(0)).alias("delivery_cost"),
        SRC_FILE,
    )


def consolidate_lines(lines: DataFrame) -> DataFrame:
    """Within one file, sum the quantities of lines with an equal natural key.

    The key is (order_id, item_id, item_discount, item_replaced_id); a NULL
    replacement forms its own group, as ``groupBy`` keeps NULL keys.
    """
    return lines.groupBy(SRC_FILE, "order_id", "item_id", "item_discount", "item_replaced_id").agg(
        F.try_sum("item_quantity").alias("item_quantity"),
        F.try_sum("item_canceled_quantity").alias("item_canceled_quantity"),
    )


def extract_order_items(feed: DataFrame) -> DataFrame:
    """Per file, the consolidated order lines.

    Quantities and the discount default to 0 before consolidating, so a NULL
    and a 0 discount merge; nothing else is deduplicated, so a line repeated
    once per courier is counted once per repetition.
    """
    rows = drop_null_keys(feed, ["order_id", "item_id"]).select(
        "order_id",
        "item_id",
        F.coalesce(F.col("item_quantity"), F.lit(0)).alias("item_quantity"),
        F.coalesce(F.col("item_canceled_quantity"), F.lit(0)).alias("item_canceled_quantity"),
        F.coalesce(F.col("item_discount"), F.lit(0)).alias("item_discount"),
        "item_replaced_id",
        SRC_FILE,
    )
    return consolidate_lines(rows)
