"""Large tables are dealt to as many tasks as their rows need."""

from __future__ import annotations

import pytest

from larder import jobs
from larder.operators import dealing
from larder.operators.load import load_courier_assignments, load_order_headers, load_order_lines
from larder.plans.marts import sales_lines
from larder.plans.resumable import LoadState
from larder.streaming.alerts import dedup_handler


def test_tasks_of_sales_lines_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 100)
    lines = spark.range(4000).selectExpr(
        "id div 2 order_id", "id item_id", "1L item_quantity", "0L item_canceled_quantity", "0L item_discount"
    )
    orders = spark.range(2000).selectExpr("id order_id", "timestamp_ntz'2026-03-01 10:00:00' created_at", "1L store_id", "'A' delivery_city")
    sales = sales_lines(lines, orders)
    assert sales.count() == 4000
    assert sales.rdd.getNumPartitions() == 40


def test_small_tables_are_left_alone(spark):
    rows = spark.range(10)
    assert dealing.dealt(rows, 10, "id") is rows


def test_tasks_of_loaded_lines_grow_with_the_feed(spark, sf001, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 100)
    feed, lines = jobs.feed(spark, sf001), jobs.core(spark, sf001)["order_lines"]
    expected = -(-(feed.count() + lines.count()) // 100)
    assert load_order_lines(feed, lines).rdd.getNumPartitions() == expected


@pytest.mark.parametrize("load, table", [(load_order_headers, "order_headers"), (load_courier_assignments, "courier_assignments")])
def test_tasks_of_loaded_orders_grow_with_the_feed(spark, sf001, monkeypatch, load, table):
    monkeypatch.setattr(dealing, "TASK_ROWS", 50)
    feed, stored = jobs.feed(spark, sf001), jobs.core(spark, sf001)[table]
    assert load(feed, stored).rdd.getNumPartitions() >= feed.count() // 50


def test_tasks_that_look_for_copies_grow_with_the_feed(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(dealing, "TASK_ROWS", 50)
    feed = jobs.raw_feed(spark, sf001)
    dedup_handler(spark)(feed, LoadState(), str(tmp_path))
    written = list(tmp_path.glob("passed/*/part-*.parquet"))
    assert len(written) > feed.count() // 100
