"""Integrity checks of the core tables, each returning a DataFrame of violations.

Parquet tables store declared constraints without enforcing them, so the
keys, required columns and references of the core schema are checked
here, over whole tables, as aggregations and anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.core import Core
from larder.tables import CORE_TABLE_NAMES, CORE_TABLES, LINE_NATURAL_KEY, TableSpec


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_count) for each required column, zero counts included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count").select(
        F.lit(table).alias("table_name"), "column_name", "null_count"
    )


def check_core_not_null(core: Core) -> DataFrame:
    """``check_not_null`` over the required columns of every core table."""
    parts = [check_not_null(core[n], n, CORE_TABLES[n].required) for n in CORE_TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(tables: Core) -> DataFrame:
    """(table_name, row_count, null_values) per table, NULLs counted over all columns."""
    parts = []
    for name, df in tables.items():
        nulls = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_values")).select(
                F.lit(name).alias("table_name"), "row_count", "null_values"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def key_text(keys: Sequence[str]):
    """A key's values in decimal joined by '|', NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def check_primary_key(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once or holding a NULL part: (table_name, key_text, occurrences)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    has_null = None
    for k in keys:
        c = F.col(k).isNull()
        has_null = c if has_null is None else has_null | c
    bad = counts.where((F.col("occurrences") > 1) | has_null)
    return bad.select(F.lit(table).alias("table_name"), key_text(keys).alias("key_text"), "occurrences")


def check_core_primary_keys(core: Core) -> DataFrame:
    parts = [check_primary_key(core[n], n, CORE_TABLES[n].key) for n in CORE_TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, keys: Sequence[str] = LINE_NATURAL_KEY) -> DataFrame:
    """Values of a unique key shared by several rows; a row with a NULL part never conflicts."""
    complete = df.dropna(subset=list(keys))
    counts = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


# The seven references of the core schema: child table and column, parent table and key.
FOREIGN_KEYS = [
    ("order_headers", "user_id", "app_users", "user_id"),
    ("order_headers", "store_id", "shops", "store_id"),
    ("courier_assignments", "order_id", "order_headers", "order_id"),
    ("courier_assignments", "driver_id", "couriers", "driver_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "item_id", "catalog", "item_id"),
    ("order_lines", "item_replaced_id", "catalog", "item_id"),
]


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str, table: str = "") -> DataFrame:
    """Missing parents of one reference: (table_name, column_name, missing_id, child_rows).

    Child rows are counted per referenced value before the anti join, so
    the join moves one row per distinct value; a NULL reference passes.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    missing = refs.join(parent.select(F.col(key).alias("missing_id")), "missing_id", "left_anti")
    return missing.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "child_rows")


def check_core_foreign_keys(core: Core) -> DataFrame:
    parts = [check_foreign_key(core[c], col, core[p], k, c) for c, col, p, k in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_declared_range(exact: DataFrame, spec: TableSpec) -> DataFrame:
    """How many values of each measure do not fit its declared type, and the largest one.

    ``exact`` holds the table's rows with measures not yet cut to their
    stored types; the measures are the columns with a declared default.  A
    value that even 38 digits cannot hold is NULL there: it violates, and
    leaves ``largest`` NULL.
    """
    measures = [f for f in spec.schema.fields if f.name in spec.defaults and f.name in exact.columns]
    counts = exact.agg(
        *[
            F.struct(
                F.count_if(F.col(f.name).try_cast(f.dataType).isNull()).alias("violations"),
                F.when(F.count_if(F.col(f.name).isNull()) == 0, F.max(F.abs(F.col(f.name))))
                .try_cast("decimal(38,2)")
                .alias("largest"),
            ).alias(f.name)
            for f in measures
        ]
    )
    rows = counts.unpivot([], [f.name for f in measures], "column_name", "_found")
    return rows.select(F.lit(spec.name).alias("table_name"), "column_name", "_found.violations", "_found.largest")


def cascade_delete(core: Core, order_ids: DataFrame) -> Core:
    """Delete orders and, by cascade, their courier rows and lines; other tables unchanged."""
    keys = order_ids.select("order_id").distinct()
    out = dict(core)
    for name in ("order_headers", "courier_assignments", "order_lines"):
        out[name] = core[name].join(keys, "order_id", "left_anti")
    return out


def cascade_delete_items(core: Core, item_ids: DataFrame) -> Core:
    """Delete items and every line naming one of them, as item or as replacement."""
    keys = item_ids.select("item_id").distinct()
    lines = core["order_lines"].join(keys, "item_id", "left_anti")
    lines = lines.join(keys.select(F.col("item_id").alias("item_replaced_id")), "item_replaced_id", "left_anti")
    out = dict(core)
    out["catalog"] = core["catalog"].join(keys, "item_id", "left_anti")
    out["order_lines"] = lines.select(*core["order_lines"].columns)
    return out


def cascade_delete_couriers(core: Core, driver_ids: DataFrame) -> Core:
    """Delete couriers and their assignments."""
    keys = driver_ids.select("driver_id").distinct()
    out = dict(core)
    out["couriers"] = core["couriers"].join(keys, "driver_id", "left_anti")
    out["courier_assignments"] = core["courier_assignments"].join(keys, "driver_id", "left_anti")
    return out
