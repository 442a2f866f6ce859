"""As-of joins: each event meets the entry of a history that was valid at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_until(history: DataFrame, keys: Sequence[str], valid_from: str, name: str = "valid_until") -> DataFrame:
    """Add when each entry ends: at the start of its key's next one, NULL for the last."""
    order = Window.partitionBy(*keys).orderBy(F.col(valid_from).asc_nulls_first())
    return history.withColumn(name, F.lead(valid_from).over(order))


def asof_join(events: DataFrame, history: DataFrame, keys: Sequence[str], at: str, valid_from: str, valid_until: str) -> DataFrame:
    """Inner join of events with the entry of their key that holds at time ``at``.

    An entry holds from ``valid_from``, inclusive, to ``valid_until``, exclusive;
    NULL means without limit. Entries of a key must not overlap, and the columns
    of the two tables must differ but for the keys. Events without a time meet
    nothing.

    Both sides are joined by key and day. An entry is repeated for each day of
    the events that it covers, so a key with very many events is spread over as
    many tasks as it has days, and no event meets more entries than a day holds.
    """
    first, last = (events.select(side(F.to_date(at))).scalar() for side in (F.min, F.max))
    start, end = F.greatest(first, F.to_date(valid_from)), F.least(last, F.to_date(valid_until))
    covered = history.where(start <= end).withColumn("_day", F.explode(F.sequence(start, end)))
    met = events.withColumn("_day", F.to_date(at)).join(covered, [*keys, "_day"]).drop("_day")
    begun = F.col(valid_from).isNull() | (F.col(valid_from) <= F.col(at))
    return met.where(begun & (F.col(valid_until).isNull() | (F.col(at) < F.col(valid_until))))
