"""Periods of steady demand in each store's history."""

from __future__ import annotations

import datetime as _dt
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A split needs this score, and this many days on either side.
LEAST_SCORE, LEAST_DAYS = 20, 7


def steady_periods(counts: list[int], least_score: int = LEAST_SCORE, least_days: int = LEAST_DAYS) -> list[tuple[int, int]]:
    """Split daily counts where their level changes for good: (first, end) of each period, in order.

    A split after k of n days, with A of all S orders before it, scores
    (n*A - k*S)**2 / (k * (n - k) * S), which is the chi-square statistic of equal
    rates. The best split is made if it scores enough, the earliest of equal ones,
    and both parts are examined in turn. All sums are whole numbers, so a score at
    the limit is never lost to rounding.
    """
    sums = [0, *accumulate(counts)]
    open_parts, periods = [(0, len(counts))], []
    while open_parts:
        first, end = open_parts.pop()
        n, total = end - first, sums[end] - sums[first]
        best, over, cut = 0, 1, None
        for k in range(least_days, n - least_days + 1) if total else ():
            gain, share = (n * (sums[first + k] - sums[first]) - k * total) ** 2, k * (n - k) * total
            if gain * over > best * share:
                best, over, cut = gain, share, first + k
        if cut is not None and best >= least_score * over:
            open_parts += [(cut, end), (first, cut)]
        else:
            periods.append((first, end))
    return periods


def store_demand_periods(orders: DataFrame) -> DataFrame:
    """Each store's periods of steady demand, with their orders and orders per day.

    Takes store_id and created_at. All stores are seen from the first to the last
    day of the whole table. Orders are counted per day first, so what a task gets
    of a store has one number a day, however busy the store.
    """
    day = F.to_date("created_at")
    first, last = (orders.select(side(day)).scalar() for side in (F.min, F.max))
    daily = orders.where("created_at is not null").groupBy("store_id", day.alias("day")).agg(F.count("*").alias("orders"))
    daily = daily.withColumn("place", F.date_diff("day", first)).withColumn("days", F.date_diff(last, first) + 1)
    daily = daily.withColumn("start", first)

    def split(table: pa.Table) -> pa.Table:
        counts = [0] * table["days"][0].as_py()
        for place, orders in zip(table["place"].to_pylist(), table["orders"].to_pylist(), strict=True):
            counts[place] = orders
        start, rows = table["start"][0].as_py(), []
        for number, (a, b) in enumerate(steady_periods(counts), 1):
            total, days = sum(counts[a:b]), [start + _dt.timedelta(days=d) for d in (a, b - 1)]
            rows.append((table["store_id"][0].as_py(), number, *days, total, total / (b - a)))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PERIODS.types, strict=True)], schema=PERIODS)

    schema = "store_id long, period int, first_day date, last_day date, orders long, orders_per_day double"
    return daily.groupBy("store_id").applyInArrow(split, schema)


PERIODS = pa.schema(
    [("store_id", pa.int64()), ("period", pa.int32()), ("first_day", pa.date32()), ("last_day", pa.date32())]
    + [("orders", pa.int64()), ("orders_per_day", pa.float64())]
)
