"""Hard negatives: for an anchor and one of its positives, close rows of other labels.

Each positive asks for the best negatives in a range of scores that hangs on its
own. The ranges overlap, so they aren't searched one by one: their upper limits
cut the scores into slots, every score lies in one of them, and the best few of
each slot are kept. A positive's best are then the first of its own slot and all
lower ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.storage import ensure_checkpoint_dir

#: Anchors and rows that meet in one task, and anchors scored at a time.
BLOCK_ROWS, TILE_ROWS = 4096, 256


VECTORS = pa.schema(
    [("vec_id", pa.int64()), ("label", pa.int64()), ("anchor", pa.bool_()), ("width", pa.int32()), ("whole", pa.binary())]
)


def _whole_vectors(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors of floor(scale * x) as bytes of 64-bit integers; rows that can't be scored are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
            for key, values in zip(keys, batch.column(3), strict=True):
                if values.is_valid and len(values.values) and not values.values.null_count:
                    vector = np.floor(scale * values.values.to_numpy(zero_copy_only=False).astype(np.float64))
                    # Then no inner product of two such vectors outgrows a long.
                    if np.isfinite(vector).all() and np.linalg.norm(vector) < 2.0**31:
                        rows.append((*key, len(vector), vector.astype(np.int64).tobytes()))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), VECTORS.types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=VECTORS)

    return run


def _matrix(table: pa.Table) -> np.ndarray:
    width = table["width"][0].as_py()
    return np.frombuffer(b"".join(table["whole"].to_pylist()), dtype=np.int64).reshape(len(table), width)


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Exact inner products of some anchors at a time with all rows: (first anchor, scores)."""
    left, right = _matrix(anchors), _matrix(rows).T
    longest = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=axis).max()) for m, axis in ((left, 1), (right, 0))]
    if longest[0] * longest[1] < 2.0**52:  # doubles hold all sums exactly, and multiply faster
        left, right = left.astype(np.float64), right.astype(np.float64)
    for start in range(0, len(left), TILE_ROWS):
        yield start, (left[start : start + TILE_ROWS] @ right).astype(np.int64)


def _best(scores: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` of some rows by falling score; equal scores keep their order."""
    if len(rows) > 4 * most:
        least = np.partition(scores[rows], len(rows) - most)[len(rows) - most]
        rows = rows[scores[rows] >= least]
    return rows[np.argsort(-scores[rows], kind="stable")[:most]]


def _positives(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each anchor's best rows of its own label in one block."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            anchor, own = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
            for start, scores in _tiles(anchors, rows):
                for k, score in enumerate(scores, start):
                    for row in _best(score, np.flatnonzero((labels == own[k]) & (ids != anchor[k])), most):
                        found.append((anchor[k], ids[row], score[row]))
        columns = zip(*found, strict=True) if found else [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "vec_id", "score"])

    return run


def _negatives(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each anchor's best rows of other labels in each slot of scores, in one block.

    ``highs`` are the upper limits of the anchor's positives, falling; slot n has
    the scores that reach up to n of them. Scores below all ranges are skipped.
    """

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            anchor, own = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
            highs, least = anchors["highs"].to_pylist(), anchors["least"].to_numpy()
            for start, scores in _tiles(anchors, rows):
                for k, score in enumerate(scores, start):
                    limits = np.array(highs[k])
                    open_rows = np.flatnonzero((labels != own[k]) & (score >= least[k]) & (score <= limits[0]))
                    slots = len(limits) - np.searchsorted(limits[::-1], score[open_rows], "left")
                    for slot in np.unique(slots):
                        for row in _best(score, open_rows[slots == slot], most):
                            found.append((anchor[k], slot, ids[row], score[row]))
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "slot", "vec_id", "score"])

    return run


def _meet(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, compare: Callable, schema: str) -> DataFrame:
    """Deal anchors and rows into blocks and let every two blocks meet in one task."""
    many, few = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // BLOCK_ROWS))

    def dealt(table: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(anchors, "anchor_id", "few", few, "many", many).groupBy("width", "few", "many")
    right = dealt(rows, "vec_id", "many", many, "few", few).groupBy("width", "few", "many")
    return left.cogroup(right).applyInArrow(compare, schema)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """The best negatives of each anchor and positive, within a range set by the positive's score.

    Takes vec_id, embedding and label of ``rows``; those for which ``is_anchor``
    holds are anchors. A score is the inner product with the anchor, of components
    turned into whole numbers by floor(scale * x), hence exact. Higher scores come
    first, then smaller ids. An anchor's positives are its first ``positives``
    other rows of its label. Negatives have another label and a score from
    ``low_percent`` to ``high_percent`` of the positive's; the first ``negatives``
    of them are returned: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. A positive without such rows gives none.

    Rows with a null id, label, vector or component take no part, nor do those
    with an infinite component or NaN, without components, or so long that a score might
    outgrow a long. Vectors of different width don't meet. Of rows that share an
    anchor's id one is the anchor, and none is its positive.

    Every anchor is compared with every row, block by block. Two passes do: the
    first finds the positives, the second the best rows of every slot.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    usable = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        "embedding",
    ).dropna(subset=["vec_id", "label"])
    schema = "vec_id long, label long, anchor boolean, width int, whole binary"
    vectors = usable.mapInArrow(_whole_vectors(scale), schema).checkpoint()
    anchors = vectors.where("anchor").groupBy(F.col("vec_id").alias("anchor_id"))
    anchors = anchors.agg(F.min(F.struct("label", "width", "whole")).alias("row")).select("anchor_id", "row.*").checkpoint()
    n_anchors, n_rows = anchors.count(), vectors.count()

    order = [F.desc("score"), "vec_id"]
    close = _meet(anchors, vectors, n_anchors, n_rows, _positives(positives), "anchor_id long, vec_id long, score long")
    close = close.withColumn("n", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order)))
    close = close.where((F.col("n") <= positives) & (F.col("score") >= 0))  # below 0 the range is empty
    # A hundredth part first, so that large scores don't outgrow a long.
    low = F.expr(f"score div 100 * {low_percent} + (score % 100 * {low_percent} + 99) div 100")
    high = F.expr(f"score div 100 * {high_percent} + score % 100 * {high_percent} div 100")
    close = close.select("anchor_id", "n", "vec_id", "score", low.alias("low"), high.alias("high")).checkpoint()

    highs = F.sort_array(F.collect_list("high"), asc=False).alias("highs")
    ranges = close.groupBy("anchor_id").agg(highs, F.min("low").alias("least"))
    wanted = anchors.join(ranges, "anchor_id")
    schema = "anchor_id long, slot long, vec_id long, score long"
    slots = _meet(wanted, vectors, n_anchors, n_rows, _negatives(negatives), schema)
    slots = slots.withColumn("n", F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(*order)))
    slots = slots.where(F.col("n") <= negatives).select(
        "anchor_id", "slot", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )

    # The n-th positive's range ends above slot n, so it takes from that slot and the lower ones.
    ranked = Window.partitionBy("anchor_id", "n").orderBy(F.desc("negative_score"), "negative_id")
    merged = close.join(slots, "anchor_id").where("slot >= n").withColumn("rank", F.row_number().over(ranked))
    merged = merged.where((F.col("rank") <= negatives) & (F.col("negative_score") >= F.col("low")))
    positive, score = F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    return merged.select("anchor_id", positive, "rank", "negative_id", score, "negative_score")
