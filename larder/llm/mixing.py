"""Mix sources of documents to target shares, repeating scarce sources a bounded number of times."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.columns import unused_name
from larder.sources.storage import ensure_checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
SLOT_BITS = 12
#: Documents before and after the end of a source's extra copies that are chosen by their size.
SETTLED = 10
#: Plans of at most this many sources go to all tasks; more are joined by source.
MOST_BROADCAST = 10_000


def source_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    The sum of all sizes is shared by weight. Sources whose share exceeds
    ``max_epochs`` times their size are held there, and the excess is shared
    again among the rest, until none exceeds it. Each source so gets the lesser
    of its cap and ``level * weight``. Holding back the k sources that fill up
    first asks for some level; the right one is the highest of these.
    """
    cap = F.col("source_size") * max_epochs
    filled = Window.orderBy(cap / F.col("weight"), "weight", F.col("source"))
    every = Window.partitionBy()
    capped = F.coalesce(F.sum(cap).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("_level", (F.sum("source_size").over(every) - capped) / weight)
    level = F.max("_level").over(every)
    return levels.withColumn("target", F.least(cap, level * F.col("weight"))).drop("_level")


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A document's place in the seeded random order, from 0 to 2**63 - 1; one without an id is named by its text."""
    by_text = F.xxhash64(F.lit(seed), F.col("text"))
    return F.shiftrightunsigned(F.when(F.col("doc_id").isNull(), by_text).otherwise(F.xxhash64(F.lit(seed), F.col("doc_id"))), 1)


def source_plan(documents: DataFrame, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """What each source gives to the mix: (source, source_size, target, whole, last, more).

    All its documents are taken ``whole`` times, and once more those drawn up to
    ``last`` and those whose draw is in ``more``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    source = F.col("source").cast("string").alias("source")
    # Rows of one draw go together.
    rows = documents.select(source, _size().alias("size"), _draw(seed).alias("draw")).groupBy("source", "draw")
    rows = rows.agg(F.sum("size").alias("size")).checkpoint()
    slot = F.shiftright("draw", 63 - SLOT_BITS)
    slots = rows.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("slot_size")).checkpoint()
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = source_targets(sources.withColumn("weight", (place - 1) % 3 + 1), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole)
    sources = sources.withColumn("lacking", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()

    # The slot in which a source's extra copies end, then the last draw within it.
    so_far = F.sum("slot_size").over(Window.partitionBy("source").orderBy("slot")) - F.col("slot_size")
    ends = slots.withColumn("before", so_far).alias("s").join(
        sources.alias("t"), F.expr("s.source <=> t.source and before < lacking and before + slot_size >= lacking")
    )
    ends = ends.select(F.col("s.source").alias("end_source"), "slot", (F.col("lacking") - F.col("before")).alias("left"))
    inside = rows.join(ends, F.col("source").eqNullSafe(F.col("end_source")) & (slot == F.col("slot")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    taken = F.when(so_far <= F.col("left"), F.col("draw"))
    last = inside.withColumn("so_far", so_far).withColumn("taken", taken).groupBy("end_source").agg(
        F.coalesce(F.max("taken"), F.shiftleft(F.min("slot"), 63 - SLOT_BITS) - 1).alias("last"),
        (F.first("left") - F.coalesce(F.max(F.when(F.col("taken").isNotNull(), F.col("so_far"))), F.lit(0))).alias("gap"),
    )
    sources = sources.join(last, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        "source", "source_size", "target", F.col("whole").cast("int"), F.coalesce("last", F.lit(-1)).alias("last"), "gap"
    )
    return _filled(sources, rows)


def closest_subset(sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Which of a few sizes add up to most nearly ``wanted``.

    The sums of all subsets of one half are looked up among those of the other.
    """
    halves = sizes[: len(sizes) // 2], sizes[len(sizes) // 2 :]
    picks = [np.arange(1 << len(half))[:, None] >> np.arange(len(half)) & 1 for half in halves]
    left, right = (pick @ half for pick, half in zip(picks, halves, strict=True))
    order = np.argsort(right, kind="stable")
    above = np.searchsorted(right[order], wanted - left)
    near = order[np.clip(np.stack([above - 1, above]), 0, len(right) - 1)]
    side, at = np.unravel_index(np.argmin(np.abs(left + right[near] - wanted)), near.shape)
    return np.concatenate([picks[0][at], picks[1][near[side, at]]]).astype(bool)


def _filled(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Settle the last documents of each source, so that it comes as close to its target as they allow.

    The first document in the random order that doesn't fit may leave a gap, which
    is much for a source of few documents. So of those just before and just
    after it, the ones are taken that fill their part best.
    """
    ends = sources.where("gap is not null").select(F.col("source").alias("end_source"), "last", "gap")
    near = rows.where("size > 0").join(ends, F.col("source").eqNullSafe(F.col("end_source")))
    near = near.withColumn("inside", F.col("draw") <= F.col("last"))
    distance = Window.partitionBy("source", "inside").orderBy(F.abs(F.col("draw") - F.col("last")))
    near = near.withColumn("n", F.row_number().over(distance)).where(F.col("n") <= SETTLED)

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        draw, size, inside = (table[name].to_numpy() for name in ("draw", "size", "inside"))
        taken = closest_subset(size, table["gap"][0].as_py() + size[inside].sum())
        last = draw[0] - 1 if inside.any() else table["last"][0].as_py()
        source = pa.array([table["source"][0].as_py()], pa.string())
        return pa.table({"end_source": source, "from": pa.array([last]), "more": pa.array([draw[taken]], pa.list_(pa.int64()))})

    settled = near.groupBy("source").applyInArrow(settle, "end_source string, from long, more array<long>")
    return sources.join(settled, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        "source",
        "source_size",
        "target",
        "whole",
        F.coalesce("from", "last").alias("last"),
        F.coalesce("more", F.expr("cast(array() as array<long>)")).alias("more"),
    )


def _planned(documents: DataFrame, max_epochs: int, seed: int) -> tuple[DataFrame, str]:
    """Documents with the plan of their source, their own size and draw, and the name of the column that holds these."""
    name, own = unused_name(documents, "plan"), unused_name(documents, "own")
    plan = source_plan(documents, max_epochs, seed).select(F.struct("*").alias(name)).checkpoint()
    if plan.count() <= MOST_BROADCAST:
        plan = F.broadcast(plan)
    # Sizes and draws are found before the join, so that texts that aren't asked for needn't move.
    rows = documents.withColumn(own, F.struct(_size().alias("size"), _draw(seed).alias("draw")))
    joined = rows.join(plan, rows["source"].cast("string").eqNullSafe(F.col(name)["source"]))
    return joined.withColumn(name, F.struct(f"{name}.*", f"{own}.*")).drop(own), name


def _copies(plan: Column) -> Column:
    once_more = (plan["draw"] <= plan["last"]) | F.array_contains(plan["more"], plan["draw"])
    return plan["whole"] + once_more.cast("int")


def mix_plan(documents: DataFrame, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents: how the mix takes each.

    A document's size is its number of words; a null text has none. Sources,
    in code point order and null last, weigh 1, 2, 3 and so on in turn.

    Each source is taken a whole number of times; what its target then lacks
    comes from one more copy of documents in a seeded random order, up to the
    first that doesn't fit. Around that one, those are taken that come closest to
    the target.
    Rows that repeat a doc_id go together, and so do rows without one that repeat
    a text.
    A source without words gives none. Columns of the input that have the names
    of added ones are replaced.
    """
    rows, plan = _planned(documents, max_epochs, seed)
    return rows.withColumns(
        {
            "size": F.col(plan)["size"],
            "source_size": F.col(plan)["source_size"],
            "target": F.col(plan)["target"],
            "copies": _copies(F.col(plan)),
        }
    ).drop(plan)


def mix_documents(documents: DataFrame, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of documents, each as often as ``mix_plan`` takes it."""
    rows, plan = _planned(documents, max_epochs, seed)
    copy = unused_name(rows, "copy")
    return rows.withColumn(copy, F.explode(F.array_repeat(F.lit(0), _copies(F.col(plan))))).drop(plan, copy)
