"""Erasing the personal data of users without changing any report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGED = "_changed"


def _erased(rows: DataFrame, theirs: Column, kept: dict[str, Column]) -> DataFrame:
    """Replace columns in the rows of those users, and mark rows in which a value changes."""
    changed = F.lit(False)
    for name, value in kept.items():
        changed = changed | F.coalesce(F.col(name) != value, F.lit(False))
    columns = [F.when(theirs & F.col(c).isNotNull(), kept[c]).otherwise(F.col(c)).alias(c) if c in kept else F.col(c) for c in rows.columns]
    return rows.select(*columns, (theirs & changed).alias(CHANGED))


def forget_users(feed_rows: DataFrame, app_users: DataFrame, order_headers: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """The three tables without phones and streets of ``users`` (user_id), each with a column that marks changed rows.

    An order is theirs if any row, in the exports or the order headers, names it
    together with one of them; then all its rows are. Of a packed delivery address
    the city stays, which reports need. No row goes, so the marts built from the
    tables stay as they were, and erasing again changes nothing.
    """
    user = users.select(F.col("user_id").alias("_user")).dropna().distinct()
    named = feed_rows.select("order_id", "user_id").union(order_headers.select("order_id", "user_id"))
    order = named.join(user, F.col("user_id") == F.col("_user"), "left_semi").select(F.col("order_id").alias("_order")).dropna().distinct()
    by_user = lambda rows: rows.join(user, F.col("user_id") == F.col("_user"), "left")
    by_order = lambda rows: rows.join(order, F.col("order_id") == F.col("_order"), "left")
    empty, city = F.lit(""), F.substring_index("address_text", ",", 1)
    rows = _erased(
        by_order(by_user(feed_rows)), F.col("_user").isNotNull() | F.col("_order").isNotNull(), {"user_phone": empty, "address_text": city}
    )
    return {
        "feed_rows": rows.drop("_user", "_order"),
        "app_users": _erased(by_user(app_users), F.col("_user").isNotNull(), {"user_phone": empty}).drop("_user"),
        "order_headers": _erased(by_order(order_headers), F.col("_order").isNotNull(), {"delivery_address": empty}).drop("_order"),
    }
