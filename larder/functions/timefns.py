"""Timestamp expressions that stay in wall-clock time.

All timestamps are ``timestamp_ntz``: no session time zone ever applies,
so results do not move across daylight-saving changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def truncate_to_seconds(col: Column, dtype: T.DataType | None = None) -> Column:
    """Drop fractional seconds, rebuilding the value from its calendar fields.

    ``date_trunc`` would turn a zoneless value into a zoned one; rebuilding
    with ``make_timestamp_ntz`` keeps it zoneless.  A zoned input is first
    read as wall clock in the session zone.
    """
    ts = col.cast(T.TimestampNTZType()) if isinstance(dtype, T.TimestampType) else col
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def wall_clock(value: _dt.datetime) -> Column:
    """A constant time without a zone; ``F.lit`` would read it in the session's."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds, to the microsecond; NULL if either end is NULL.

    Zoneless values are subtracted as they are. ``timestamp_diff`` would take
    them through the session zone and lose or gain an hour at clock changes.
    """
    return (later - earlier).cast("interval second").cast("decimal(18,6)")


def minutes_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in minutes as a double."""
    return seconds_between(later, earlier).cast("double") / 60


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double."""
    return seconds_between(later, earlier).cast("double") / 3600


def calendar_parts(ts: Column, prefix: str) -> list[Column]:
    """The date, year, month and day of a timestamp, named ``<prefix>_date`` etc."""
    day = ts.cast("date")
    return [
        day.alias(f"{prefix}_date"),
        F.year(day).alias(f"{prefix}_year"),
        F.month(day).alias(f"{prefix}_month"),
        F.dayofmonth(day).alias(f"{prefix}_day"),
    ]
