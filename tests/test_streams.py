"""File streams end where the batch jobs end."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from larder import jobs
from tests import brute, oracle


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_load_ends_at_the_batch_load(spark, which, request):
    folder = request.getfixturevalue(which)
    streamed = {r.table_name: r.row_count for r in jobs.stream_load_feed(spark, folder).collect()}
    batch = {r.table_name: r.row_count for r in jobs.load_core_from_feed(spark, folder).collect()}
    assert streamed == batch


def test_stream_orders_mart_ends_at_the_batch_mart(spark, sf001):
    streamed = jobs.stream_orders_mart(spark, sf001)
    batch = jobs.orders_mart_from_feed(spark, sf001)
    cols = batch.columns
    assert oracle.bag(oracle.spark_rows(streamed, cols)) == oracle.bag(oracle.spark_rows(batch, cols))


def _content_key(row: dict):
    return tuple(
        ("NaN",) if isinstance(v, float) and math.isnan(v) else (v,)
        for k, v in sorted(row.items())
        if k not in ("src_file", "src_row")
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_dedup_passes_the_first_row_of_each_content(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = brute.read_rows(f"{folder}/feed_rows.parquet")
    rows.sort(key=lambda r: (r["src_file"].encode("utf-8"), r["src_row"]))
    seen, want = set(), set()
    for r in rows:
        key = _content_key(r)
        if key not in seen:
            seen.add(key)
            want.add((r["src_file"], r["src_row"]))
    got = jobs.stream_dedup_feed(spark, folder).select("src_file", F.col("src_row").cast("long")).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_stream_keeps_files_that_arrive_in_parts_and_resumes(spark, sf001, tmp_path):
    """The feed spread over parts, one per trigger; then more files and a second call on the same folder."""
    from larder.streaming import feed_stream

    feed = jobs.raw_feed(spark, sf001)
    cut = sorted(r[0] for r in feed.select("src_file").distinct().collect())[20]
    arriving, root = str(tmp_path / "arriving"), str(tmp_path / "state")
    counts = []
    for part in (F.col("src_file") < cut, F.col("src_file") >= cut):
        rows = feed.where(part).repartition(3, F.rand(1))
        rows.write.mode("append").parquet(arriving)
        base = jobs.core(spark, sf001)
        found = feed_stream.stream_load_feed(spark, arriving, base, root, files_per_trigger=1)
        counts.append({r.table_name: r.row_count for r in found.collect()})
    assert counts[0] != counts[1]
    assert counts[1] == {r.table_name: r.row_count for r in jobs.load_core_from_feed(spark, sf001).collect()}
    again = feed_stream.stream_load_feed(spark, arriving, jobs.core(spark, sf001), root)
    assert {r.table_name: r.row_count for r in again.collect()} == counts[1]


def test_late_rows_are_set_aside_and_the_stream_goes_on(spark, sf001, tmp_path):
    """Two files, then rows for the first one again, then those with the rest of the feed."""
    from larder.streaming import feed_stream

    feed, arriving, root = jobs.raw_feed(spark, sf001), str(tmp_path / "arriving"), str(tmp_path / "state")
    names = sorted(r[0] for r in feed.select("src_file").distinct().collect())
    first = feed.where(F.col("src_file") == names[0])
    parts = [feed.where(F.col("src_file") <= names[1]), first, first.unionByName(feed.where(F.col("src_file") > names[1]))]
    late = []
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(arriving)
        found = {r.table_name: r.row_count for r in feed_stream.stream_load_feed(spark, arriving, jobs.core(spark, sf001), root).collect()}
        rows = feed_stream.late_rows(spark, root)
        late.append(rows.count() if rows else 0)
    assert late == [0, first.count(), 2 * first.count()]
    assert found == {r.table_name: r.row_count for r in jobs.load_core_from_feed(spark, sf001).collect()}


def test_a_step_reads_only_what_is_new(spark, sf001, tmp_path):
    """The rows that earlier steps applied may even be gone."""
    from larder.streaming import alerts

    feed, root = jobs.raw_feed(spark, sf001), str(tmp_path / "state")
    cut = sorted(r[0] for r in feed.select("src_file").distinct().collect())[20]
    for k, part in enumerate((F.col("src_file") < cut, F.col("src_file") >= cut)):
        feed.where(part).write.mode("append").parquet(str(tmp_path / "arriving"))
        found = alerts.stream_late_cancellations(spark, str(tmp_path / "arriving"), root)
        for batch in (tmp_path / "state" / "landed").iterdir():
            batch.rename(tmp_path / f"gone-{k}-{batch.name}")
    assert oracle.bag(found.collect()) == oracle.bag(jobs.stream_late_cancellations(spark, sf001).collect())
