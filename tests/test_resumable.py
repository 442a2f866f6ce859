"""Loads and streams that stop and go on, and all-or-nothing loads, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.operators.load import load_feed
from larder.plans.operations import city_name_variants
from larder.plans.resumable import commit_step, pending_rows, resume_load
from larder.sources.core import read_published_core
from larder.sources.feed import typed_feed
from larder.sources.storage import publish_table
from larder.streaming import alerts, feed_stream
from larder.tables import LINE_NATURAL_KEY
from tests import brute


def counts(rows) -> dict:
    return {r.table_name: r.row_count for r in rows.collect()}


def by_file(folder: str) -> dict[str, list[dict]]:
    files = defaultdict(list)
    for r in sorted(brute.read_rows(f"{folder}/feed_rows.parquet"), key=lambda r: (r["src_file"].encode(), r["src_row"])):
        files[r["src_file"]].append(r)
    return files


@pytest.mark.parametrize("k", [0, 5, 10**6])
def test_a_load_stopped_after_any_file_ends_at_the_whole_load(spark, odd, k):
    assert counts(jobs.restart_load_after_stop(spark, odd, k)) == counts(jobs.load_core_from_feed(spark, odd))


def test_a_half_written_step_leaves_nothing(spark, sf001, tmp_path):
    feed, base, root = jobs.feed(spark, sf001), jobs.core(spark, sf001), str(tmp_path / "load")
    state = resume_load(spark, feed, root, base, files_per_step=4, max_files=10)
    assert len(state.step_dirs) == 3 and state.last_file == list(by_file(sf001))[9]
    rows = pending_rows(feed, state, 1)

    def stop_half_way(step_dir: str) -> None:
        partial = load_feed(rows, read_published_core(spark, state.core_dir))
        publish_table(partial["order_lines"], f"{step_dir}/order_lines")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        commit_step(spark, root, rows, stop_half_way)
    assert counts(jobs.resumable_load(spark, sf001, root)) == counts(jobs.load_core_from_feed(spark, sf001))
    assert resume_load(spark, feed, root, base) == resume_load(spark, feed, root, base)


def broken(file: list[dict], state: dict) -> bool:
    """Whether a file leaves a row it wrote in breach of a constraint; ``state`` holds the tables after it."""
    wrote = brute.entities([brute.typed(r) for r in file])
    required = [("app_users", "user_phone"), ("couriers", "driver_phone"), ("catalog", "item_title")]
    required += [("catalog", "item_category"), ("order_headers", "created_at")]
    if any(r[c] is None for n, c in required for r in wrote[n].values()):
        return True
    known = {n: {r[k] for r in state[n]} for n, k in brute.PARENT_KEYS.items()}
    for name, key in (("courier_assignments", ("order_id", "driver_id")), ("order_lines", LINE_NATURAL_KEY)):
        times = Counter(tuple(r[c] for c in key) for r in state[name])
        if any(times[k] > 1 and None not in k for k in (tuple(r[c] for c in key) for r in wrote[name])):
            return True
    lines = wrote["order_lines"]
    return (
        any(r["order_id"] not in known["order_headers"] for r in [*lines, *wrote["courier_assignments"]])
        or any(r["item_id"] not in known["catalog"] for r in lines)
        or any(r["item_replaced_id"] not in known["catalog"] | {None} for r in lines)
    )


def in_two_calls(spark, folder: str, tmp_path, stream):
    """What a stream over a growing folder returns after its second call."""
    feed, arriving = jobs.raw_feed(spark, folder), str(tmp_path / "arriving")
    cut = list(by_file(folder))[20]
    for part in (F.col("src_file") < cut, F.col("src_file") >= cut):
        feed.where(part).repartition(2).write.mode("append").parquet(arriving)
        found = stream(spark, arriving, str(tmp_path / "state"), files_per_trigger=1)
    return found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_orders_drop_rows_a_day_late(spark, which, request, tmp_path):
    folder = request.getfixturevalue(which)
    want, latest = defaultdict(set), None
    for rows in by_file(folder).values():
        for r in rows:
            at = r["created_at"]
            if r["order_id"] is not None and at and (latest is None or at >= latest - dt.timedelta(hours=24)):
                city = brute.split_parts(r["address_text"], 2)[0]
                want[at.replace(minute=0, second=0, microsecond=0), city].add(r["order_id"])
        latest = max([r["created_at"] for r in rows if r["created_at"]] + [latest] * (latest is not None), default=None)
    want = Counter({(*k, len(v)): 1 for k, v in want.items()})
    columns = ["window_start", "city", "orders"]
    for found in (
        jobs.stream_hourly_city_orders(spark, folder),
        in_two_calls(spark, folder, tmp_path, feed_stream.stream_hourly_city_orders),
    ):
        assert Counter(tuple(r) for r in found.select(columns).collect()) == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_cancellations_alert_once(spark, which, request, tmp_path):
    folder = request.getfixturevalue(which)
    delivered, want = {}, {}
    for name, rows in by_file(folder).items():
        canceled = {}
        for r in rows:
            order = r["order_id"]
            if r["delivered_at"]:
                delivered[order] = min(r["delivered_at"], delivered.get(order, r["delivered_at"]))
            if r["canceled_at"]:
                canceled[order] = max(r["canceled_at"], canceled.get(order, r["canceled_at"]))
        for order, at in canceled.items():
            if order is not None and order in delivered:
                hours = round((at - delivered[order]).total_seconds() / 3600, 6)
                want.setdefault(order, (name, at, delivered[order], hours))
    for found in (
        jobs.stream_late_cancellations(spark, folder),
        in_two_calls(spark, folder, tmp_path, alerts.stream_late_cancellations),
    ):
        rows = found.select("order_id", "alert_file", "canceled_at", "first_delivered_at", F.round("hours_after", 6)).collect()
        assert len(rows) == len(want) and {r[0]: tuple(r[1:]) for r in rows} == want


def overdue(files: dict[str, list[dict]]) -> dict:
    """Alerts found by looking at all orders after every single file."""
    clock, orders, alerts = None, defaultdict(list), {}
    for name, rows in files.items():
        for r in rows:
            at = r["created_at"]
            if r["order_id"] is not None and at and (clock is None or at >= clock - dt.timedelta(hours=24)):
                orders[r["order_id"]].append(r)
        clock = max([r["created_at"] for r in rows if r["created_at"]] + [clock] * (clock is not None), default=None)
        for order, known in orders.items():
            due = min(r["created_at"] for r in known) + dt.timedelta(minutes=90)
            ended = any(r[c] and r[c] <= due for r in known for c in ("delivered_at", "canceled_at"))
            if clock > due and not ended:
                alerts.setdefault(order, (name, due))
    return alerts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_overdue_orders_alert_once_in_any_split(spark, which, request, tmp_path):
    folder = request.getfixturevalue(which)
    want = overdue(by_file(folder))
    assert len(want) > 5
    for found in (
        jobs.stream_overdue_orders(spark, folder),
        in_two_calls(spark, folder, tmp_path, alerts.stream_overdue_orders),
    ):
        rows = found.collect()
        assert len(rows) == len(want) and {r.order_id: (r.alert_file, r.due_at) for r in rows} == want


def test_overdue_orders_file_by_file(spark, tmp_path):
    """Made-up exports: orders restated before and after their due time, and a file that moves no clock."""
    start = dt.datetime(2026, 3, 20)
    minute = lambda m: None if m is None else start + dt.timedelta(minutes=m)
    rows = [  # file, order, created, delivered, canceled
        ("a", 1, 0, None, None), ("a", 2, 5, 60, None), ("a", 3, 10, None, None), ("a", 4, 80, None, None), ("b", 3, 10, None, 50),
        ("b", 5, 95, None, None), ("c", None, 20, None, None), ("c", 4, 80, None, None), ("d", 4, 80, 100, None), ("d", 6, 200, None, None),
        ("e", 5, 95, 300, None), ("e", None, 5000, None, None), ("f", 6, 200, None, None), ("f", 7, 4000, None, None), ("f", 1, 0, 10, None),
    ]
    feed = [(f, k, order, *map(minute, times)) for k, (f, order, *times) in enumerate(rows)]
    columns = ["src_file", "src_row", "order_id", "created_at", "delivered_at", "canceled_at"]
    schema = ", ".join(f"{c} {t}" for c, t in zip(columns, ["string", "long", "long"] + ["timestamp_ntz"] * 3))
    files = defaultdict(list)
    for row in feed:
        files[row[0]].append(dict(zip(columns, row)))
    want = overdue(files)
    assert set(want) == {1, 5, 6, 7}
    for name, split in (("each", "abcdef"), ("some", ["ab", "cde", "f"]), ("all", ["abcdef"])):
        for part in split:
            table = spark.createDataFrame([r for r in feed if r[0] in part], schema)
            table.write.mode("append").parquet(str(tmp_path / name / "arriving"))
            found = alerts.stream_overdue_orders(spark, str(tmp_path / name / "arriving"), str(tmp_path / name / "state"))
        assert {r.order_id: (r.alert_file, r.due_at) for r in found.collect()} == want, name


def test_city_spellings_group_by_case_and_white_space(spark):
    """Made-up spellings, with a no-break and an ideographic space."""
    orders = ["Казань", " казань", "КАЗАНЬ ", "Нижний  Новгород", "нижний　новгород", "Орёл", "Орел", "", " ", None, "Казань"]
    shops = ["Казань", "Орёл ", None, "Тверь"]
    found = city_name_variants(
        spark.createDataFrame([(c,) for c in orders], "delivery_city string"),
        spark.createDataFrame([(c,) for c in shops], "store_city string"),
    )
    want = defaultdict(lambda: [set(), 0, 0])
    for place, names in ((1, orders), (2, shops)):
        for name in names:
            if canonical := " ".join((name or "").lower().split()):
                want[canonical][0].add(name)
                want[canonical][place] += 1
    got = {r.canonical_city: [r.variants, r.order_rows, r.shop_rows] for r in found.collect()}
    assert got == {k: [sorted(v, key=str.encode), a, b] for k, (v, a, b) in want.items()}
