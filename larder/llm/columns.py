"""Column names for values that operators add to tables and take away again."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(table: DataFrame, name: str) -> str:
    """A column name that the table doesn't have."""
    while name.lower() in (c.lower() for c in table.columns):
        name += "_"
    return name
