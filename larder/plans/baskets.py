"""Market-basket analyses over order lines.

A basket is the set of distinct items of one order.  Pair counts are a
self-join of the basket rows on ``order_id``: each order emits the pairs
of its own items, and the following ``groupBy`` combines them map-side
before the shuffle.  Items below the count threshold are removed before
the join (a pair is never more frequent than either of its items), which
bounds the pairs an order can emit by the frequent items it holds.  The
pairs of a large order are formed in several tasks (see ``_pairs_within``).

Frequent item sets of any size use Spark ML's parallel FP-growth, which
shards the conditional trees by item across tasks; baskets reach it as
arrays of their frequent items only; association rules are
then derived from the item sets with joins on the (sorted) item arrays.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.storage import ensure_checkpoint_dir

DEFAULT_MIN_ORDERS = 5
DEFAULT_MIN_SUPPORT = 0.002
DEFAULT_MIN_CONFIDENCE = 0.1
# Items of one order that a task pairs with the order's others.
PART_ITEMS = 256


def basket_rows(order_lines: DataFrame) -> DataFrame:
    """One row per (order_id, item_id) held by some line; quantities and replacements ignored."""
    return (
        order_lines.where(F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
        .select(F.col("order_id").cast("long").alias("order_id"), F.col("item_id").cast("long").alias("item_id"))
        .distinct()
    )


def _pairs_within(rows: DataFrame) -> DataFrame:
    """(item_a < item_b, count) over every basket of ``rows``: a self-join on ``order_id``.

    An order's items are dealt into parts of about ``PART_ITEMS``, and each part
    meets all items of the order under a join key of its own, so a very large
    order is spread over many tasks.
    """
    parts = rows.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / PART_ITEMS).alias("_parts"))
    dealt = rows.join(parts, "order_id")
    left = dealt.select("order_id", F.col("item_id").alias("item_a"), F.pmod(F.xxhash64("item_id"), "_parts").alias("_part"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    right = dealt.select("order_id", F.col("item_id").alias("item_b"), every_part.alias("_part"))
    return (
        left.join(right, ["order_id", "_part"])
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def co_purchase_counts(baskets: DataFrame, min_orders: int = 1) -> DataFrame:
    """Unordered pairs ``item_a < item_b`` with the number of baskets holding both.

    ``baskets`` has one row per (order_id, item_id).  Pairs found in fewer
    than ``min_orders`` baskets are dropped.
    """
    if min_orders > 1:
        frequent = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
        baskets = baskets.join(frequent.select("item_id"), "item_id", "left_semi")
    pairs = _pairs_within(baskets)
    if min_orders > 1:
        pairs = pairs.where(F.col("orders") >= min_orders)
    return pairs


def item_pair_counts(order_lines: DataFrame, min_orders: int = DEFAULT_MIN_ORDERS) -> DataFrame:
    """Pairs of distinct items bought together in at least ``min_orders`` orders, with support."""
    baskets = basket_rows(order_lines)
    n_orders = baskets.select(F.count_distinct("order_id")).scalar()
    return co_purchase_counts(baskets, min_orders).select(
        "item_a", "item_b", "orders", (F.col("orders") / n_orders).cast("double").alias("support")
    )


def support_threshold(min_support: float, n_baskets: int) -> int:
    """Smallest whole basket count reaching ``min_support`` of ``n_baskets``, and at least 2."""
    return max(2, math.ceil(min_support * n_baskets - 1e-9))


def frequent_itemsets(order_lines: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Every item set held by at least the support threshold of baskets, of any size.

    Columns: items (ascending ids), size, orders and support.  The result is
    checkpointed, since rules and reports read it more than once.
    """
    spark = order_lines.sparkSession
    empty = spark.createDataFrame([], "items array<bigint>, size int, orders bigint, support double")
    rows = basket_rows(order_lines)
    n_baskets = rows.select(F.count_distinct("order_id")).first()[0]
    if n_baskets == 0:
        return empty
    t = support_threshold(min_support, n_baskets)
    # An item in fewer than t baskets is in no frequent set.  Dropping such
    # items before the arrays are built bounds every basket array by the
    # frequent items it holds, and baskets left empty are not shipped at all.
    frequent = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= t)
    baskets = (
        rows.join(frequent.select("item_id"), "item_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_list("item_id").alias("items"))
    )
    n_kept = baskets.count()
    if n_kept == 0:
        return empty
    # FP-growth keeps sets with count >= ceil(minSupport * rows it is given);
    # half a basket below t makes that ceiling exactly t.  Support stays a
    # share of all baskets.
    model = FPGrowth(
        itemsCol="items",
        minSupport=(t - 0.5) / n_kept,
        minConfidence=1.0,
        numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions")),
    ).fit(baskets)
    sets = model.freqItemsets.select(
        F.array_sort(F.col("items").cast("array<bigint>")).alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.lit(n_baskets)).cast("double").alias("support"),
    )
    ensure_checkpoint_dir(spark)
    return sets.checkpoint(eager=True)


def association_rules(
    itemsets: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Rules ``S \\ {y} -> y`` for every frequent set S of size >= 2, with confidence and lift.

    ``itemsets`` is the output of :func:`frequent_itemsets`; since every
    subset of a frequent set is frequent, the antecedent's count and the
    consequent's support are found by equi-joins on the item arrays.
    """
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("orders").alias("_ante_orders"))
    single = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_y_support")
    )
    rules = (
        itemsets.where(F.col("size") >= 2)
        .select("items", "orders", F.explode("items").alias("consequent"))
        .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "orders")
    )
    confidence = (F.col("orders") / F.col("_ante_orders")).cast("double")
    return (
        rules.join(ante, "antecedent")
        .join(single, "consequent")
        .select("antecedent", "consequent", "orders", confidence.alias("confidence"), "_y_support")
        .where(F.col("confidence") >= min_confidence)
        .select("antecedent", "consequent", "orders", "confidence", (F.col("confidence") / F.col("_y_support")).alias("lift"))
    )
