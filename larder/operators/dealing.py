"""Dealing rows to tasks, so that a task's share does not grow with the table.

Adaptive execution joins shuffled partitions up until there are about as many
as cores. Rows compress well while they move, so a few megabytes of them fill
gigabytes of sort and hash memory in the task that takes them in. A number of
partitions given by name is kept, also by what is joined or grouped on the same
keys next.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

#: Rows that a task takes in at most, if no key holds very many.
TASK_ROWS = 500_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Number of tasks for ``rows`` rows: the session's shuffle partitions, or more where the rows need them."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / TASK_ROWS))


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``keys`` to enough tasks; a small one is left as it is."""
    return df if rows <= TASK_ROWS else df.repartition(task_count(df.sparkSession, rows), *keys)
