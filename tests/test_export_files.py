"""Raw export files as input, declared tables, and the nightly run over both."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder import jobs
from larder.operators.load import load_feed
from larder.sources.feed import FeedError, export_files, scan_feed_files
from larder.sources.storage import insert_rows, read_published
from larder.tables import CORE_TABLE_NAMES, FEED_COLUMNS, MART_ORDERS


@pytest.fixture(scope="module")
def exports(sf001, tmp_path_factory):
    """The feed as one file per export; every second one stores whole numbers as doubles."""
    folder = tmp_path_factory.mktemp("exports")
    feed = pq.read_table(f"{sf001}/feed_rows.parquet").sort_by([("src_file", "ascending"), ("src_row", "ascending")])
    names = sorted(set(feed["src_file"].to_pylist()))
    for i, name in enumerate(names):
        rows = feed.filter(pa.compute.equal(feed["src_file"], name)).select(FEED_COLUMNS)
        if i % 2:
            rows = rows.cast(pa.schema([(f.name, pa.float64() if f.type == pa.int64() else f.type) for f in rows.schema]))
            rows = rows.append_column("note", pa.nulls(len(rows), pa.string()))
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, path)
    return str(folder)


def test_files_of_mixed_types_load_like_the_prepared_table(spark, sf001, exports):
    base = jobs.core(spark, sf001)
    from_files, from_table = load_feed(scan_feed_files(spark, exports), base), load_feed(jobs.feed(spark, sf001), base)
    for name in CORE_TABLE_NAMES:
        assert from_files[name].exceptAll(from_table[name]).count() == 0, name
        assert from_table[name].exceptAll(from_files[name]).count() == 0, name


def test_a_file_without_a_column_and_an_empty_folder_are_refused(spark, tmp_path):
    with pytest.raises(FeedError, match="no export file"):
        scan_feed_files(spark, str(tmp_path))
    with pytest.raises(FeedError, match="cannot list"):
        scan_feed_files(spark, str(tmp_path / "absent"))
    short = [c for c in FEED_COLUMNS if c != "paid_at"]
    pq.write_table(pa.table({c: pa.array([1]) for c in FEED_COLUMNS}), tmp_path / "a.parquet")
    pq.write_table(pa.table({c: pa.array([1]) for c in short}), tmp_path / "b.parquet")
    with pytest.raises(FeedError, match="b.parquet: missing column 'paid_at'"):
        scan_feed_files(spark, str(tmp_path))


def test_many_files_take_no_more_jobs_than_few(spark, exports, tmp_path):
    kinds = [pq.read_table(path).slice(0, 1) for path in sorted(Path(exports).rglob("*.parquet"))[:2]]
    jobs_run = {}
    for files in (4, 400):
        for k in range(files):
            folder = tmp_path / str(files) / f"part {k % 7}=%41"
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(kinds[k % 2], folder / f"{k}.parquet")
        spark.sparkContext.setJobGroup(f"{files} files", "")
        assert {len(paths) for paths in export_files(spark, str(tmp_path / str(files))).values()} == {files // 2}
        scan_feed_files(spark, str(tmp_path / str(files)))
        jobs_run[files] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{files} files"))
    spark.sparkContext.setJobGroup("", "")
    assert jobs_run[400] <= jobs_run[4] + 2  # Spark lists many folders in a job of its own


def test_files_that_only_spark_can_open(spark, exports, monkeypatch):
    from larder.sources import feed

    known = export_files(spark, exports)

    def unknown(path):
        raise pa.ArrowInvalid("made up for the test")

    monkeypatch.setattr(feed, "_file_system", unknown)
    assert export_files(spark, exports) == known


def test_nightly_run_replaces_marts_and_keeps_old_rows_when_a_rebuild_fails(spark, sf001, exports, tmp_path, monkeypatch):
    root, base = str(tmp_path / "tables"), jobs.core(spark, sf001)
    report = {r.table_name: r for r in jobs.nightly_run(spark, exports, root, base).collect()}
    assert set(report) == {*CORE_TABLE_NAMES, "mart_orders", "mart_items"}
    assert report["mart_orders"].row_count == jobs.orders_mart_from_feed(spark, sf001).count()
    again = jobs.nightly_run(spark, exports, root, base).collect()
    assert {r.table_name: r for r in again} == report

    def fail(tables):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(jobs, "_items_mart_of", fail)
    with pytest.raises(RuntimeError):
        jobs.nightly_run(spark, exports, root, base)
    assert read_published(spark, f"{root}/mart_items").count() == report["mart_items"].row_count


def test_inserted_rows_take_defaults_and_stored_rows_stay(spark, tmp_path):
    root = str(tmp_path / "mart_orders")
    columns = "order_id long, order_year int, order_month int, order_day int, order_date date, city string, store_name string, store_id long, user_id long"
    day = spark.sql("select date'2026-03-16' d").first().d
    rows = [(1, 2026, 3, 16, day, "", "A", 1, 1), (2, None, None, None, None, "", "A", 1, 1)]
    table = insert_rows(spark.createDataFrame(rows, columns), MART_ORDERS, root).collect()
    assert [(r.order_id, r.profit, r.orders_created, r.orders_canceled, r.driver_ids) for r in table] == [(1, 0, 1, 0, None)]
    later = [(1, 2026, 3, 16, day, "changed", "A", 1, 1), (3, 2026, 3, 16, day, "", "A", 1, 1)]
    table = insert_rows(spark.createDataFrame(later, columns), MART_ORDERS, root).collect()
    assert sorted((r.order_id, r.city) for r in table) == [(1, ""), (3, "")]


def test_a_repeated_key_enters_once_and_a_failed_insert_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "mart_orders")
    row = "2026 order_year, 3 order_month, 16 order_day, date'2026-03-16' order_date, 'A' store_name, 1L store_id, 1L user_id"
    orders = spark.sql(f"select id % 5 order_id, concat('city ', id) city, {row} from range(20)")
    table = insert_rows(orders.repartition(4), MART_ORDERS, root).collect()
    assert sorted((r.order_id, r.city) for r in table) == [(0, "city 0"), (1, "city 1"), (2, "city 12"), (3, "city 13"), (4, "city 14")]
    later = f"select id + 3 order_id, if(id = 6, raise_error('made up for the test'), 'new') city, {row} from range(7)"
    with pytest.raises(Exception, match="made up for the test"):
        insert_rows(spark.sql(later).repartition(7), MART_ORDERS, root)
    assert sorted(read_published(spark, root).collect()) == sorted(table)
    assert insert_rows(spark.sql(later).where("order_id < 9"), MART_ORDERS, root).count() == 9


def test_new_orders_are_registered_once(spark, sf001, tmp_path):
    root = str(tmp_path / "mart_orders")
    first = jobs.register_new_orders(spark, sf001, root)
    given = {r.order_id for r in spark.read.parquet(f"{sf001}/order_headers.parquet").select("order_id").collect()}
    loaded = jobs.load_order_headers(spark, sf001).where("created_at is not null").select("order_id").collect()
    expected = {r.order_id for r in loaded} - given
    assert expected and {r.order_id for r in first.collect()} == expected
    assert jobs.register_new_orders(spark, sf001, root).count() == len(expected)
