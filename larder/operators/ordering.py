"""Order-dependent operators: the last row of a key wins, and line numbering.

"Last" is the physical feed order (export file path in binary order, then
row position), never a timestamp.  Rows of an existing table carry NULL
positions and so lose to every feed row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.tables import SRC_FILE, SRC_ROW


def feed_order_desc() -> list[Column]:
    """Latest feed position first; rows without a position last."""
    return [F.col(SRC_FILE).desc_nulls_last(), F.col(SRC_ROW).desc_nulls_last()]


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Top-1 per key: the latest row (by ``order_by``, default feed order) wins whole.

    Written as ``row_number() = 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most
    one row per key, which keeps a hot key from piling onto one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*(order_by or feed_order_desc()))
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def keep_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Top-1 per key: the earliest row in feed order wins."""
    return keep_last(df, keys, [F.col(SRC_FILE).asc_nulls_first(), F.col(SRC_ROW).asc_nulls_first()])


def number_lines(lines: DataFrame, order_key: str = "line_id") -> DataFrame:
    """Number each order's lines from 1 (``line_no``).

    Rows that already belong to the table (NULL ``src_file``) come first, in
    ``order_key`` order; then lines from files in path order, and within a
    file by item_id, item_discount and item_replaced_id with NULLs last.
    The numbering depends only on the order's own rows, so no global sort
    or serial number is needed.
    """
    order = [F.col(SRC_FILE).asc_nulls_first()]
    if order_key in lines.columns:
        order.append(F.col(order_key).asc_nulls_last())
    order += [
        F.col("item_id").asc_nulls_last(),
        F.col("item_discount").asc_nulls_last(),
        F.col("item_replaced_id").asc_nulls_last(),
    ]
    w = Window.partitionBy("order_id").orderBy(*order)
    return lines.withColumn("line_no", F.row_number().over(w))


def rank_within(df: DataFrame, keys: Sequence[str], order_key: str, name: str = "line_no") -> DataFrame:
    """Rank rows 1, 2, … within ``keys`` by ascending ``order_key``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_key).asc())
    return df.withColumn(name, F.row_number().over(w))
