"""Events joined with what was valid at their time, and sales at the prices of their day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from larder import jobs
from larder.operators.asof import asof_join, valid_until
from larder.plans.reference import reference_sql
from tests import oracle


def test_events_meet_the_entry_of_their_time(spark):
    rng = random.Random(8)
    start = dt.datetime(2026, 3, 1)
    moment = lambda: start + dt.timedelta(seconds=rng.randrange(0, 86400 * 12, 3600))
    history = {(k, None): 0 for k in range(5)} | {(rng.randrange(8), moment()): n for n in range(1, 60)}
    events = [(n, 1 if n % 3 else rng.randrange(10), moment()) for n in range(600)] + [(600, 1, None), (601, None, start)]
    rows = spark.createDataFrame([(k, t, v) for (k, t), v in history.items()], "key int, since timestamp_ntz, value int")
    table = spark.createDataFrame(events, "event int, key int, at timestamp_ntz").repartition(3)
    found = asof_join(table, valid_until(rows, ["key"], "since", "until"), ["key"], "at", "since", "until")
    expected = set()
    for event, key, at in events:
        past = [(t or dt.datetime.min, v) for (k, t), v in history.items() if at and k == key and (t is None or t <= at)]
        if past:
            expected.add((event, max(past)[1]))
    got = [(r.event, r.value) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_without_events(spark):
    rows = spark.createDataFrame([(1, None, None)], "key int, since timestamp_ntz, until timestamp_ntz")
    events = spark.createDataFrame([], "key int, at timestamp_ntz")
    assert asof_join(events, rows, ["key"], "at", "since", "until").count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_sales_by_price_match_reference_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    loaded = {
        "loaded_headers": jobs.load_order_headers(spark, folder).select("order_id", "created_at").toArrow(),
        "loaded_lines": jobs.load_order_lines(spark, folder).toArrow(),
    }
    found = jobs.sales_by_price(spark, folder)
    oracle.assert_same(found, oracle.connect(folder, loaded), reference_sql("sales_by_price"))
    assert found.where("valid_from is not null and orders > 0").count() > 5
