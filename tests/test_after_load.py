"""What a load changes: checks, snapshots, restated figures and the incremental mart, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from larder import jobs
from larder.operators.checks import FOREIGN_KEYS, check_declared_range
from larder.operators.load import load_feed
from larder.plans import marts
from larder.plans.changes import touched_orders
from larder.sources.feed import typed_feed
from larder.tables import CORE_TABLES, FEED_COLUMNS, LINE_NATURAL_KEY, MART_ITEMS, MART_ORDERS, TYPED_FEED_SCHEMA
from tests import brute

PARENTS = brute.PARENT_KEYS


@pytest.fixture(scope="module", params=["sf001", "odd"])
def loaded(request):
    """(folder, feed rows, core rows before, core rows after)"""
    folder = request.getfixturevalue(request.param)
    feed = brute.read_rows(f"{folder}/feed_rows.parquet")
    core = {n: brute.read_rows(f"{folder}/{n}.parquet") for n in CORE_TABLES}
    return folder, feed, core, brute.fold(feed, core)


def test_required_columns(spark, loaded):
    folder, _, _, after = loaded
    want = {(n, c): sum(r[c] is None for r in after[n]) for n, t in CORE_TABLES.items() for c in t.required}
    assert {(r.table_name, r.column_name): r.null_count for r in jobs.check_not_null(spark, folder).collect()} == want


def test_primary_keys(spark, loaded):
    folder, _, _, after = loaded
    want = Counter()
    for n, t in CORE_TABLES.items():
        for key, times in Counter(tuple(r[c] for c in t.key) for r in after[n]).items():
            if times > 1 or None in key:
                want[n, "|".join("" if v is None else str(v) for v in key), times] += 1
    assert Counter(map(tuple, jobs.check_primary_keys(spark, folder).collect())) == want


def test_line_uniqueness(spark, loaded):
    folder, _, _, after = loaded
    keys = Counter(tuple(r[c] for c in LINE_NATURAL_KEY) for r in after["order_lines"])
    want = {(*k, n) for k, n in keys.items() if n > 1 and None not in k}
    columns = [*LINE_NATURAL_KEY, "occurrences"]
    assert {tuple(r[c] for c in columns) for r in jobs.check_line_uniqueness(spark, folder).collect()} == want


def test_foreign_keys(spark, loaded):
    folder, _, _, after = loaded
    want = {}
    for child, column, parent, key in FOREIGN_KEYS:
        known = {r[key] for r in after[parent]}
        for value, n in Counter(r[column] for r in after[child]).items():
            if value is not None and value not in known:
                want[child, column, value] = n
    got = {(r.table_name, r.column_name, r.missing_id): r.child_rows for r in jobs.check_foreign_keys(spark, folder).collect()}
    assert got == want


def test_snapshot_diff(spark, sf001):
    feed = brute.read_rows(f"{sf001}/feed_rows.parquet")
    before = {n: brute.read_rows(f"{sf001}/{n}.parquet") for n in CORE_TABLES}
    after = brute.fold(feed, before)
    want = set()
    for name, key in PARENTS.items():
        old = {r[key]: r for r in before[name]}
        for row in after[name]:
            if row[key] not in old:
                want.add((name, row[key], "insert"))
            elif any(row[c] != old[row[key]][c] for c in CORE_TABLES[name].columns):
                want.add((name, row[key], "update"))
    assert {tuple(r) for r in jobs.core_snapshot_diff(spark, sf001).collect()} == want


def test_restated_store_days(spark, sf001):
    def days(mart):
        out = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
        for r in mart.collect():
            day = out[r.store_id, r.order_date]
            day[0] += 1
            day[1] += r.revenue or 0
            day[2] += r.profit or 0
        return out

    before, after = days(jobs.orders_mart_over_given(spark, sf001)), days(jobs.orders_mart_from_feed(spark, sf001))
    want = {k: (v, after[k]) for k, v in before.items() if v != after[k]}
    got = {
        (r.store_id, r.order_date): (
            [r.orders_before, r.revenue_before, r.profit_before],
            [r.orders_after, r.revenue_after, r.profit_after],
        )
        for r in jobs.restated_store_days(spark, sf001).collect()
    }
    assert want and got == want


def test_revenue_as_ordered(spark, sf001):
    feed = brute.read_rows(f"{sf001}/feed_rows.parquet")
    before = {n: brute.read_rows(f"{sf001}/{n}.parquet") for n in CORE_TABLES}
    after = brute.fold(feed, before)
    known = {r["order_id"] for r in before["order_headers"]}
    old = {r["item_id"]: r["item_price"] for r in before["catalog"]}
    now = {r["item_id"]: r["item_price"] for r in after["catalog"]}
    first = {}
    for r in map(brute.typed, sorted(feed, key=lambda r: (r["src_file"].encode(), r["src_row"]))):
        if r["item_price"] is not None:
            first.setdefault((r["order_id"], r["item_id"]), r["item_price"])
    lines = defaultdict(list)
    for r in after["order_lines"]:
        if r["item_id"] in now:
            lines[r["order_id"]].append(r)
    stores = {r["store_id"] for r in after["shops"]}
    want = {}
    for order in after["order_headers"]:
        sums = [0, 0]
        for r in lines[order["order_id"]]:
            key = r["order_id"], r["item_id"]
            then = old.get(r["item_id"]) if r["order_id"] in known else first.get(key)
            units = (100 - (r["item_discount"] or 0)) * max(r["item_quantity"] - r["item_canceled_quantity"], 0)
            sums[0] += now[r["item_id"]] * units
            sums[1] += (now[r["item_id"]] if then is None else then) * units
        if order["store_id"] in stores:
            a, b = ((Decimal(s * (100 - order["order_discount"])) / 10000).quantize(Decimal("0.01"), ROUND_HALF_UP) for s in sums)
            want[order["order_id"]] = (a, b, a - b)
    got = {r.order_id: (r.revenue, r.revenue_as_ordered, r.repricing_effect) for r in jobs.revenue_as_ordered(spark, sf001).collect()}
    assert got == want
    assert any(effect for _, _, effect in want.values())


def test_range_check_counts_what_the_marts_store_as_null(spark, odd):
    marts_by_name = {"mart_orders": jobs.orders_mart_over_given(spark, odd), "mart_items": jobs.items_mart_over_given(spark, odd)}
    report = jobs.check_mart_range(spark, odd).collect()
    assert len(report) == 9
    for r in report:
        assert r.violations == marts_by_name[r.table_name].where(f"{r.column_name} is null").count(), r


def test_range_check_names_the_largest_value(spark):
    day = dt.datetime(2026, 3, 2)
    headers = spark.createDataFrame(
        [(1, 1, 1, day, None, None, 0, "")],
        "order_id long, user_id long, store_id long, created_at timestamp_ntz, canceled_at timestamp_ntz, "
        "order_cancellation_reason string, order_discount long, delivery_city string",
    )
    lines = spark.createDataFrame(
        [(1, 1, 3_000_000_000, 0, 0, None)],
        "order_id long, item_id long, item_quantity long, item_canceled_quantity long, item_discount long, item_replaced_id long",
    )
    catalog = spark.createDataFrame([(1, "a", "b", 10)], CORE_TABLES["catalog"].schema)
    shops = spark.createDataFrame([(1, "s", "", "")], CORE_TABLES["shops"].schema)
    found = {r.column_name: r for r in check_declared_range(marts.exact_items(lines, headers, catalog, shops), MART_ITEMS).collect()}
    assert (found["ordered_quantity"].violations, found["ordered_quantity"].largest) == (1, 3_000_000_000)
    assert (found["turnover"].violations, found["turnover"].largest) == (1, 30_000_000_000)
    assert (found["canceled_quantity"].violations, found["canceled_quantity"].largest) == (0, 0)


def _order(spark, **changed):
    """A made-up export of one order with one line and one courier."""
    moment = dt.datetime(2026, 3, 2, 12)
    row = dict.fromkeys(FEED_COLUMNS) | {
        "user_id": 1, "driver_id": 2, "item_id": 3, "item_price": 100, "store_id": 4, "store_address": "Shop, City, Street",
        "order_id": 5, "created_at": moment, "item_quantity": 2, "delivery_cost": 50, "address_text": "City, Street",
    } | changed
    return typed_feed(spark.createDataFrame([("a", 0, *(row[c] for c in FEED_COLUMNS))], TYPED_FEED_SCHEMA))


@pytest.mark.parametrize(
    "changed, touched",
    [({}, 0), ({"item_title": "renamed"}, 0), ({"item_price": 101}, 1), ({"item_quantity": 3}, 1), ({"delivery_cost": 51}, 1),
     ({"store_address": "Other, City, Street"}, 1)],
)
def test_only_orders_whose_rows_changed_are_touched(spark, changed, touched):
    before = load_feed(_order(spark))
    resent = _order(spark, **changed)
    assert touched_orders(resent, before, load_feed(resent, before)).count() == touched


def test_incremental_mart_equals_a_full_rebuild(spark, sf001):
    updated, full = jobs.incremental_orders_mart(spark, sf001), jobs.orders_mart_from_feed(spark, sf001)
    assert updated.columns == MART_ORDERS.columns
    assert updated.exceptAll(full).count() == 0 and full.exceptAll(updated).count() == 0


LOADED_ALONE = {
    "app_users": jobs.load_users, "couriers": jobs.load_couriers, "catalog": jobs.load_catalog, "shops": jobs.load_shops,
    "order_headers": jobs.load_order_headers, "courier_assignments": jobs.load_courier_assignments,
    "order_lines": jobs.load_order_lines,
}


@pytest.mark.parametrize("name", LOADED_ALONE)
def test_each_table_loads_alone(spark, loaded, name):
    folder, _, _, after = loaded
    found = LOADED_ALONE[name](spark, folder)
    columns = [c for c in found.columns if c != "line_id"]
    assert Counter(tuple(r[c] for c in columns) for r in found.collect()) == Counter(tuple(r[c] for c in columns) for r in after[name])
