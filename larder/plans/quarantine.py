"""Loading what is sound of an export, and setting the rest aside with what is wrong in it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import outside_int32
from larder.tables import FEED_INTEGER_COLUMNS, SRC_FILE

#: Columns that a row must fill if it names what they describe.
NEEDED = {
    "user_id": ["user_phone"],
    "driver_id": ["driver_phone"],
    "item_id": ["item_title", "item_category"],
    "order_id": ["created_at"],
}


def with_faults(raw_feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feed rows with ``faults``: what would break a constraint of the core tables, in the row itself."""
    known = catalog.select(F.col("item_id").alias("_known")).dropna().distinct()
    rows = raw_feed.join(known, F.col("item_replaced_id") == F.col("_known"), "left")
    faults = [
        F.when(F.col(key).isNotNull() & F.col(name).isNull(), f"{name} is missing") for key, names in NEEDED.items() for name in names
    ]
    faults.append(F.when(F.col("item_replaced_id").isNotNull() & F.col("_known").isNull(), "item_replaced_id is unknown"))
    faults += [F.when(outside_int32(F.col(c), raw_feed.schema[c].dataType), f"{c} is out of range") for c in FEED_INTEGER_COLUMNS]
    return rows.withColumn("faults", F.array_compact(F.array(*faults))).drop("_known")


def split_faulty(
    raw_feed: DataFrame, catalog: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> tuple[DataFrame, DataFrame]:
    """The feed's sound rows, and the others with the ``faults`` of their bundle.

    A bundle is all that one file says of an order, or a single row without an
    order. It is sound if all its rows are and, for an order, if one of them names
    the user and the store. A faulty bundle is set aside whole, so that an order
    keeps its last sound state. Where both parts are read more than once, ``store``
    keeps the checked rows and returns them read back, so that they are checked once.
    """
    rows = with_faults(raw_feed, catalog)
    header = F.col("user_id").isNotNull() & F.col("store_id").isNotNull()
    bundles = rows.where("order_id is not null").groupBy(SRC_FILE, "order_id").agg(
        F.array_distinct(F.flatten(F.collect_set("faults"))).alias("_faults"), F.bool_or(header).alias("_header")
    )
    headless = F.when(F.col("_header"), F.array().cast("array<string>")).otherwise(F.array(F.lit("user_id or store_id is missing")))
    bundles = bundles.select(SRC_FILE, "order_id", F.array_sort(F.concat("_faults", headless)).alias("_faults"))
    told = rows.join(bundles.where(F.size("_faults") > 0), [SRC_FILE, "order_id"], "left")
    told = store(told.withColumn("faults", F.coalesce("_faults", "faults")).select(*raw_feed.columns, "faults"))
    return told.where(F.size("faults") == 0).drop("faults"), told.where(F.size("faults") > 0)
