"""Graph analyses expressed as iterated DataFrame joins.

They advance by joining node values onto edges and aggregating per target
node, so every step is a pair of shuffles sized by the graph, never by one
node's degree in one task (partial aggregation combines a hub's incoming
values map-side).  State is checkpointed to the shared checkpoint folder every
few steps, which cuts the lineage and lets a job that loses an executor
recompute only from the last checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.operators.dealing import task_count
from larder.plans.baskets import basket_rows
from larder.sources.storage import ensure_checkpoint_dir

STORE, COURIER = "store", "courier"


def courier_store_components(courier_assignments: DataFrame, order_headers: DataFrame, shops: DataFrame) -> DataFrame:
    """Connected components of the bipartite courier-store graph.

    Nodes are every shop and every courier with an assignment on a known
    order; a courier links to each shop whose orders it carried.  The
    component id is the smallest store id of the component, or the
    smallest courier id where it holds no store (a courier whose orders
    all name unknown shops).

    Nodes are (is_courier, id) pairs, so any store precedes any courier.
    """
    store = F.struct(F.lit(0).alias("kind"), F.col("store_id").cast("long").alias("id"))
    courier = F.struct(F.lit(1).alias("kind"), F.col("driver_id").cast("long").alias("id"))
    stores = shops.where("store_id is not null").select("store_id").distinct()
    carried = courier_assignments.select("order_id", "driver_id").join(order_headers.select("order_id", "store_id"), "order_id")
    links = carried.select("driver_id", "store_id").distinct()
    nodes = stores.select(store.alias("node")).union(links.where("driver_id is not null").select(courier.alias("node")).distinct())
    edges = links.dropna().join(stores, "store_id", "left_semi").select(courier.alias("a"), store.alias("b"))
    grouped = nodes.join(connected_components(edges), "node", "left")
    return grouped.select(
        F.when(F.col("node.kind") == 0, STORE).otherwise(COURIER).alias("node_type"),
        F.col("node.id").alias("node_id"),
        F.coalesce("component.id", "node.id").alias("component_id"),
    )


def iterate_to_fixpoint(
    start: DataFrame,
    step,
    key: str,
    tol: float,
    max_steps: int,
    steps_per_checkpoint: int,
    checkpoints_per_check: int = 1,
) -> DataFrame:
    """Apply ``step`` to a (``key``, ``s``) vector until it stops changing.

    ``steps_per_checkpoint`` steps are stacked between checkpoints, and
    convergence is checked every ``checkpoints_per_check`` checkpoints as
    the L1 change since the last check relative to the vector's sum.
    """
    s = step(start).checkpoint(eager=True)
    last = s
    done, since_check = 1, 0
    while done < max_steps:
        for _ in range(steps_per_checkpoint):
            s = step(s)
        s = s.checkpoint(eager=True)
        done += steps_per_checkpoint
        since_check += 1
        if since_check < checkpoints_per_check:
            continue
        since_check = 0
        delta, total = (
            s.join(last.withColumnRenamed("s", "_old"), key)
            .agg(F.sum(F.abs(F.col("s") - F.col("_old"))), F.sum("s"))
            .first()
        )
        last = s
        if delta <= tol * total:
            return s
    raise RuntimeError(f"iteration did not converge within {max_steps} steps")


def item_copurchase_pagerank(
    order_lines: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_steps: int = 1000,
    steps_per_checkpoint: int = 1,
) -> DataFrame:
    """PageRank of items, linked in both directions by the number of orders holding both.

    The weight ``w(a, b)`` counts the baskets holding both items, so the
    flow into ``b``, ``sum over a != b of w(a, b) * x(a)`` with
    ``x = s / out-weight``, equals the sum over ``b``'s baskets of the
    basket's total ``x`` minus ``b``'s own term ``cnt(b) * x(b)``.  A step
    therefore runs on the basket rows alone: one aggregation per order,
    one per item.  No pair of items is ever formed, so a huge basket costs
    its own rows, not their square.  An item's out-weight is the sum over
    its baskets of the basket size minus one; an item that only appears
    alone has none and jumps uniformly, as in :func:`pagerank`.

    A step reads the current vector twice (for the basket totals and for
    the item's own term), so steps are checkpointed one at a time: stacked
    steps would double the plan with every step.

    The basket rows are kept on disk twice, dealt out and sorted by order and
    by item, so a step moves one number per row to its order and one back to
    its item, never the rows themselves.  Every connected group of n items holds
    n / (1 - damping) times the base in the end; starting there leaves only
    differences within groups to settle, which fade much faster.
    """
    spark = order_lines.sparkSession
    ensure_checkpoint_dir(spark)
    tasks = task_count(spark, order_lines.count())

    def kept_by(rows: DataFrame, key: str) -> DataFrame:
        return rows.repartition(tasks, key).sortWithinPartitions(key).persist(StorageLevel.DISK_ONLY)

    by_order = kept_by(basket_rows(order_lines), "order_id")
    by_item = kept_by(by_order, "item_id")
    sizes = by_order.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
    items = (
        by_order.join(sizes, "order_id")
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).cast("double").alias("cnt"), F.sum(F.col("_k") - 1).cast("double").alias("deg"))
        .checkpoint(eager=True)
    )
    n = items.count()
    if n == 0:
        by_item.unpersist()
        by_order.unpersist()
        return spark.createDataFrame([], "item_id bigint, pagerank double")
    base = 1.0 / n

    def step(cur: DataFrame) -> DataFrame:
        x = cur.join(items, "item_id").select(
            "item_id", "cnt", F.when(F.col("deg") > 0, F.col("s") / F.col("deg")).otherwise(F.lit(0.0)).alias("x")
        )
        per_order = by_item.join(x.select("item_id", "x"), "item_id").groupBy("order_id").agg(F.sum("x").alias("_x"))
        into = by_order.join(per_order, "order_id").groupBy("item_id").agg(F.sum("_x").alias("_in"))
        return x.join(into, "item_id").select(
            "item_id", (F.lit(base) + F.lit(damping) * (F.col("_in") - F.col("cnt") * F.col("x"))).alias("s")
        )

    s = iterate_to_fixpoint(
        items.select("item_id", F.lit(base / (1.0 - damping)).alias("s")),
        step,
        "item_id",
        tol,
        max_steps,
        steps_per_checkpoint,
        checkpoints_per_check=2,
    )
    by_item.unpersist()
    by_order.unpersist()
    total = s.select(F.sum("s")).scalar()
    return s.select("item_id", (F.col("s") / total).alias("pagerank"))
