"""Merges of a batch of export files onto existing tables.

Parents (users, couriers, shops, catalog, order headers) are type-1
upserts: a restated key is replaced whole, NULLs included, and other rows
stay.  Children (courier assignments, order lines) follow the header
rule: a file holding an order's header replaces all earlier children of
that order, and a file without it appends.  Over many files this has a
closed form, so the whole feed is merged in one plan instead of a loop:
for each order let h be its last header file; the order keeps only the
children of h and later files, or, without any header, its existing
children plus those of every file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.tables import SRC_FILE


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 merge: rows of ``source`` replace rows of ``target`` with the same key.

    ``source`` must hold one row per key.  Written as an anti join plus a
    union, so Spark shuffles each side once on the key (or broadcasts a
    small side) and no per-column ``coalesce`` can keep a stale value.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def delete_matching(target: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose ``on`` values do not occur in ``keys_df``."""
    return target.join(keys_df.select(*on).distinct(), list(on), "left_anti")


def surviving_children(children: DataFrame, header_files: DataFrame) -> DataFrame:
    """File children that survive the header rule: from the last header file on.

    ``header_files`` holds (order_id, last_header_file).  Children of orders
    without any header all survive (they were appended).
    """
    h = F.col("last_header_file")
    return (
        children.join(header_files, "order_id", "left")
        .where(h.isNull() | (F.col(SRC_FILE) >= h))
        .drop("last_header_file")
    )


def replace_children(
    target: DataFrame, children: DataFrame, header_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The existing children that stay and the file children that survive.

    Existing rows of an order with a header anywhere in the batch are
    replaced; the two parts are returned separately so the caller can
    number or tag them before the union.
    """
    old = target.join(header_files.select("order_id"), "order_id", "left_anti")
    return old, surviving_children(children, header_files)
