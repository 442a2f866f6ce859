"""Both marts against reference SQL, over given and over loaded tables."""

from __future__ import annotations

import pyarrow as pa
import pytest

from larder import jobs
from larder.plans.reference import reference_sql
from larder.tables import CORE_TABLES, MART_ITEMS, MART_ORDERS
from tests import brute, oracle


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_orders_mart_over_given_tables(spark, which, request):
    folder = request.getfixturevalue(which)
    con = oracle.connect(folder)
    oracle.assert_same(jobs.orders_mart_over_given(spark, folder), con, reference_sql("orders_mart"), MART_ORDERS.columns)


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_items_mart_over_given_tables(spark, which, request):
    folder = request.getfixturevalue(which)
    con = oracle.connect(folder)
    oracle.assert_same(jobs.items_mart_over_given(spark, folder), con, reference_sql("items_mart"), MART_ITEMS.columns)


def _folded_tables(folder):
    feed = brute.read_rows(f"{folder}/feed_rows.parquet")
    core = {n: brute.read_rows(f"{folder}/{n}.parquet") for n in CORE_TABLES}
    out = brute.fold(feed, core)
    tables = {}
    for name, spec in CORE_TABLES.items():
        schema = pa.schema(
            [(f.name, pa.int32() if f.name == "line_no" else
              pa.int64() if f.dataType.typeName() == "long" else
              pa.timestamp("us") if "timestamp" in f.dataType.typeName() else pa.string())
             for f in spec.schema.fields]
        )
        tables[name] = pa.Table.from_pylist([{c: r[c] for c in spec.columns} for r in out[name]], schema=schema)
    return tables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_marts_from_feed_match_sql_over_fold(spark, which, request):
    folder = request.getfixturevalue(which)
    con = oracle.connect(tables=_folded_tables(folder))
    oracle.assert_same(jobs.orders_mart_from_feed(spark, folder), con, reference_sql("orders_mart"), MART_ORDERS.columns)
    oracle.assert_same(jobs.items_mart_from_feed(spark, folder), con, reference_sql("items_mart"), MART_ITEMS.columns)
