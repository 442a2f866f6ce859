"""What users do next: sequences of purchases, and how long they wait before ordering again."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.timefns import seconds_between
from larder.operators.dealing import task_count
from larder.sources.storage import ensure_checkpoint_dir

#: A delivery that takes longer than this many minutes is slow.
SLOW_MINUTES = 45


def category_purchases(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """When each user bought each category: distinct (user_id, category, time)."""
    categories = catalog.where("item_category is not null").select("item_id", F.col("item_category").alias("category"))
    placed = orders.select("order_id", "user_id", F.col("created_at").alias("time")).dropna()
    return lines.select("order_id", "item_id").join(categories, "item_id").join(placed, "order_id").select("user_id", "category", "time").distinct()


def _next_purchases(purchases: DataFrame) -> DataFrame:
    """For each time a user bought something: when they next bought each category, if ever."""
    moments = purchases.select("user_id", "time").distinct()
    grid = moments.join(purchases.select("user_id", "category").distinct(), "user_id")
    grid = grid.join(purchases.withColumn("bought", F.col("time")), ["user_id", "category", "time"], "left")
    later = Window.partitionBy("user_id", "category").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, -1)
    return grid.select("user_id", "time", "category", F.min("bought").over(later).alias("next")).where("next is not null")


def purchase_sequences(purchases: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Category sequences that at least ``min_support`` of all users bought in this order, at rising times.

    Takes (user_id, category, time). Other purchases may lie between, and a
    category may repeat. Sequences grow by one category per round: for every user
    and frequent sequence only the earliest moment at which it is complete is
    kept, since whatever can follow a later one can follow that one too. A round is
    one join on user and moment, so a user with a long history is spread over tasks.
    """
    spark = purchases.sparkSession
    ensure_checkpoint_dir(spark)
    purchases = purchases.checkpoint()
    users, tasks = purchases.select("user_id").distinct().count(), task_count(spark, purchases.count())
    needed = max(1, math.ceil(Fraction(str(min_support)) * users))
    first = purchases.groupBy("user_id", "category").agg(F.min("time").alias("time"))
    reached = first.select("user_id", F.array("category").alias("categories"), "time")
    follow, found = None, []
    while True:
        reached = reached.checkpoint()
        frequent = reached.groupBy("categories").agg(F.count("*").alias("users")).where(F.col("users") >= needed).checkpoint()
        found.append(frequent)
        if frequent.isEmpty():
            break
        # However many users there are, at most 1 / min_support times as many are frequent as one user has on average.
        reached = reached.join(F.broadcast(frequent.select("categories")), "categories", "left_semi")
        if follow is None:
            kept = frequent.select(F.col("categories")[0].alias("category"))
            follow = _next_purchases(purchases.join(kept, "category", "left_semi"))
            # Kept where the rounds join it, so that only the sequences move.
            follow = follow.repartition(tasks, "user_id", "time").sortWithinPartitions("user_id", "time").persist(StorageLevel.DISK_ONLY)
        reached = reached.join(follow, ["user_id", "time"]).select(
            "user_id", F.concat("categories", F.array("category")).alias("categories"), F.col("next").alias("time")
        )
    if follow is not None:
        follow.unpersist()
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.select("categories", F.size("categories").alias("length"), "users", (F.col("users") / F.lit(max(users, 1))).alias("support"))


def next_order_times(orders: DataFrame) -> DataFrame:
    """Add ``next_at``: when the same user's next order was created, NULL for the last.

    Orders of one moment follow each other by id. They are ordered within a
    month; a month's last order is followed by the first of the user's next one.
    """
    month = F.date_format("created_at", "yyyy-MM")
    place = F.struct("created_at", "order_id")
    orders = orders.withColumn("_month", month)
    within = Window.partitionBy("user_id", "_month").orderBy("created_at", "order_id")
    months = orders.groupBy("user_id", "_month").agg(F.min(place).alias("_first"))
    later = F.lead("_first.created_at").over(Window.partitionBy("user_id").orderBy("_month")).alias("_later")
    months = months.select("user_id", "_month", later)
    joined = orders.withColumn("_next", F.lead("created_at").over(within)).join(months, ["user_id", "_month"], "left")
    return joined.withColumn("next_at", F.coalesce("_next", "_later")).drop("_month", "_next", "_later")


def reorder_survival(orders: DataFrame, slow_minutes: int = SLOW_MINUTES) -> DataFrame:
    """Share of orders not yet followed by another one, by days waited and by how the order went.

    A user's last order waits until the newest order of all, and counts among
    those at risk until then (a Kaplan-Meier estimate). Only days on which someone
    returns have a row.
    """
    slow = seconds_between(F.col("delivered_at"), F.col("delivery_started_at")) > 60 * slow_minutes
    outcome = F.when(F.col("canceled_at").isNotNull(), "canceled").when(slow, "slow").otherwise("normal")
    newest = orders.select(F.max("created_at")).scalar()
    waited = seconds_between(F.coalesce("next_at", newest), F.col("created_at"))
    waits = next_order_times(orders).groupBy(outcome.alias("outcome"), F.floor(waited / 86400).cast("int").alias("day"))
    waits = waits.agg(F.count("*").alias("waits"), F.count("next_at").alias("returns"))
    longer = Window.partitionBy("outcome").orderBy(F.desc("day"))
    waits = waits.withColumn("at_risk", F.sum("waits").over(longer)).where("returns > 0")
    so_far = Window.partitionBy("outcome").orderBy("day")
    left = F.product(1 - F.col("returns") / F.col("at_risk")).over(so_far)
    return waits.select("outcome", "day", "at_risk", "returns", left.alias("not_returned"))
