"""Faulty orders set aside and users forgotten, against plain Python and the marts' own rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.operators import checks
from larder.operators.load import load_feed
from larder.plans.privacy import CHANGED, forget_users
from larder.plans.quarantine import split_faulty
from larder.sources.core import publish_core
from larder.sources.feed import typed_feed
from tests import brute, oracle


def faulty_rows(rows: list[dict], items: set) -> set:
    """(src_file, src_row) of all rows in faulty bundles."""
    bundles = defaultdict(list)
    for r in rows:
        bundles[r["src_file"], r["order_id"] if r["order_id"] is not None else ("row", r["src_row"])].append(r)

    def bad(r):
        needs = [("user_id", "user_phone"), ("driver_id", "driver_phone"), ("item_id", "item_title"), ("item_id", "item_category"), ("order_id", "created_at")]
        numbers = [r[c] for c in brute.INTS if r[c] is not None and not (isinstance(r[c], float) and math.isnan(r[c]))]
        return (
            any(r[a] is not None and r[b] is None for a, b in needs)
            or r["item_replaced_id"] not in items | {None}
            or any(math.isinf(n) or not -(2**31) <= int(n) < 2**31 for n in numbers)
        )

    found = set()
    for bundle in bundles.values():
        headless = bundle[0]["order_id"] is not None and all(r["user_id"] is None or r["store_id"] is None for r in bundle)
        if headless or any(map(bad, bundle)):
            found |= {(r["src_file"], r["src_row"]) for r in bundle}
    return found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_faulty_orders_are_set_aside_whole(spark, which, request):
    folder = request.getfixturevalue(which)
    rows, core = brute.read_rows(f"{folder}/feed_rows.parquet"), jobs.core(spark, folder)
    expected = faulty_rows(rows, {r["item_id"] for r in brute.read_rows(f"{folder}/catalog.parquet")})
    sound, faulty = split_faulty(jobs.raw_feed(spark, folder), core["catalog"])
    aside = faulty.select("src_file", "src_row", "faults").collect()
    assert 0 < len(aside) < len(rows) and all(r.faults for r in aside)
    assert {(r.src_file, r.src_row) for r in aside} == expected
    assert sound.count() == len(rows) - len(expected)
    report = {r.table_name: r.row_count for r in jobs.load_with_quarantine(spark, folder).collect()}
    assert report.pop("quarantine") == len(expected)
    loaded = load_feed(typed_feed(sound), core)
    assert report == {name: table.count() for name, table in loaded.items()}


def test_sound_rows_keep_the_tables_sound(spark, sf001):
    core = jobs.core(spark, sf001)
    sound, _ = split_faulty(jobs.raw_feed(spark, sf001), core["catalog"])
    loaded = publish_core(load_feed(typed_feed(sound), core), jobs.new_run_dir(spark, "sound"))
    assert checks.check_core_foreign_keys(loaded).count() == 0
    assert checks.check_core_primary_keys(loaded).count() == 0
    assert checks.check_core_not_null(loaded).agg(F.sum("null_count")).first()[0] == 0


def test_forgotten_users_leave_every_report_as_it_was(spark, sf001, tmp_path):
    tables = [jobs.raw_feed(spark, sf001), *(spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("app_users", "order_headers"))]
    given = {t: brute.read_rows(f"{sf001}/{t}.parquet") for t in ("feed_rows", "app_users", "order_headers")}
    active = {r["user_id"] for r in given["order_headers"] if r["created_at"] >= dt.datetime(2026, 3, 9)}
    users = {r["user_id"] for r in given["app_users"]} - active
    theirs = {r["order_id"] for t in ("feed_rows", "order_headers") for r in given[t] if r["user_id"] in users} - {None}
    changed = {"app_users": sum(r["user_id"] in users and r["user_phone"] != "" for r in given["app_users"])}
    changed["order_headers"] = sum(r["order_id"] in theirs and r["delivery_address"] != "" for r in given["order_headers"])
    mine = [r for r in given["feed_rows"] if r["user_id"] in users or r["order_id"] in theirs]
    changed["feed_rows"] = sum(bool(r["user_phone"]) or "," in (r["address_text"] or "") for r in mine)
    report = {r.table_name: (r.row_count, r.changed_rows) for r in jobs.forget_users(spark, sf001).collect()}
    assert report == {t: (len(given[t]), changed[t]) for t in given}
    assert min(changed.values()) > 0

    forgotten = spark.createDataFrame([(u,) for u in users], "user_id long")
    after = forget_users(*tables, forgotten)
    again = forget_users(*(after[t].drop(CHANGED) for t in ("feed_rows", "app_users", "order_headers")), forgotten)
    assert all(rows.where(CHANGED).isEmpty() for rows in again.values())
    base = jobs.core(spark, sf001)
    marts = []
    for feed, core in ((tables[0], base), (after["feed_rows"].drop(CHANGED), base | {t: after[t].drop(CHANGED) for t in ("app_users", "order_headers")})):
        loaded = publish_core(load_feed(typed_feed(feed), core), str(tmp_path / str(len(marts))))
        marts.append((oracle.bag(jobs._orders_mart_of(loaded).collect()), oracle.bag(jobs._items_mart_of(loaded).collect())))
    assert marts[0] == marts[1]


def test_sound_and_faulty_rows_come_from_one_stored_check(spark, sf001):
    stored = []

    def store(rows):
        stored.append(rows)
        return rows.limit(0)

    sound, faulty = split_faulty(jobs.raw_feed(spark, sf001), jobs.core(spark, sf001)["catalog"], store)
    assert len(stored) == 1 and sound.isEmpty() and faulty.isEmpty()
