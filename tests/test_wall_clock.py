"""Durations and cut-off times don't depend on the session's time zone."""

from __future__ import annotations

import pytest

from larder import jobs
from larder.functions.timefns import minutes_between
from larder.sources.storage import read_published, tables_dir


def test_minutes_across_a_clock_change(spark):
    # New York skips from 02:00 to 03:00 on this night.
    row = "select timestamp_ntz'2026-03-08 01:30:00' a, timestamp_ntz'2026-03-08 02:30:00.5' b, timestamp_ntz'2026-03-08 04:00:00' c"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            times = spark.sql(row)
            found = times.select(minutes_between(times.b, times.a), minutes_between(times.a, times.c)).first()
            assert tuple(found) == pytest.approx((60 + 0.5 / 60, -150))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("job", ["stage_durations", "courier_shifts", "cascade_delete_orders", "delivery_duration_by_city"])
def test_jobs_agree_in_two_zones(spark, sf001, job):
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(str, getattr(jobs, job)(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]


def test_a_mart_has_a_lasting_place_and_a_failed_rebuild_keeps_it(spark, sf001, monkeypatch):
    place = f"{tables_dir(spark, sf001)}/mart_orders"
    rows = jobs.build_orders_mart(spark, sf001).count()
    assert read_published(spark, place).count() == rows
    good = jobs.orders_mart_over_given
    monkeypatch.setattr(jobs, "orders_mart_over_given", lambda *a: good(*a).selectExpr("*", "raise_error('stop') as x"))
    with pytest.raises(Exception, match="stop"):
        jobs.build_orders_mart(spark, sf001)
    assert read_published(spark, place).count() == rows
    monkeypatch.setattr(jobs, "orders_mart_over_given", lambda *a: good(*a).limit(3))
    jobs.build_orders_mart(spark, sf001)
    assert read_published(spark, place).count() == 3
