"""Comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = [
    "feed_rows", "app_users", "couriers", "shops", "catalog", "order_headers", "courier_assignments", "order_lines",
    "past_orders", "past_lines", "documents", "embeddings", "pages",
]


def connect(folder: str | None = None, tables: dict[str, pa.Table] | None = None):
    con = duckdb.connect()
    if folder:
        for t in TABLES:
            p = Path(folder) / f"{t}.parquet"
            if p.exists():
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    for name, table in (tables or {}).items():
        con.register(f"_{name}_arrow", table)
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM _{name}_arrow")
    return con


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def sql_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def spark_rows(df, columns: list[str]):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    columns = columns or df.columns
    got, want = bag(spark_rows(df, columns)), bag(sql_rows(con, sql, columns))
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}"
    )


def rows_to_arrow(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=schema)
