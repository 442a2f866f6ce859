"""Near-duplicate embeddings, found by binary codes and confirmed exactly."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.sources.storage import ensure_checkpoint_dir

#: Vectors in a block, and of them how many are compared with another block at a time.
BLOCK_ROWS, TILE_ROWS = 8192, 1024
#: How many standard deviations an estimate may be off before a pair is missed: about one in 10**7.
CONFIDENCE = 5.5


class BinaryCodes:
    """Signs of randomly rotated unit vectors, each with the factor that corrects estimates.

    With x the rotated vector and s its signs over the root of the dimension,
    <s, y> / <s, x> estimates <x, y> without bias for any unit vector y. It is
    off by the part of y across x times a random direction's share of it, so
    the spread is known from <s, x> alone.
    """

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray) -> None:
        self.rotated = (vectors @ rotation).astype(np.float32)
        self.bits = np.packbits(self.rotated > 0, axis=1)
        self.factor = np.abs(self.rotated).sum(axis=1) / np.sqrt(vectors.shape[1])

    def corrected(self) -> np.ndarray:
        """The codes as rows whose product with a rotated vector is the estimate."""
        width = self.rotated.shape[1]
        signs = np.unpackbits(self.bits, axis=1, count=width).astype(np.float32) * 2 - 1
        return signs / (np.sqrt(width) * self.factor[:, None]).astype(np.float32)

    def least_estimate(self, threshold: float) -> np.ndarray:
        """Per vector, the lowest estimate that a pair at the threshold may get."""
        width = self.rotated.shape[1]
        share = min(1.0, CONFIDENCE / np.sqrt(max(1, width - 1)))
        across = np.sqrt(np.maximum(0, 1 - self.factor**2)) / self.factor * np.sqrt(1 - threshold**2)
        return (threshold - across * share - 1e-5).astype(np.float32)


def random_rotation(width: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for equal arguments."""
    q, r = np.linalg.qr(np.random.default_rng([seed, width]).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors whose cosine reaches the threshold.

    Pairs whose estimate leaves that open are computed exactly, the others skipped.
    """
    rotation = random_rotation(left.shape[1])
    codes = BinaryCodes(right, rotation)
    corrected, least = codes.corrected().T, codes.least_estimate(threshold)
    rotated = (left @ rotation).astype(np.float32)
    rows, columns = [], []
    for start in range(0, len(left), TILE_ROWS):
        a, b = np.nonzero(rotated[start : start + TILE_ROWS] @ corrected >= least)
        if len(a) > 200_000:
            # So many open pairs are mostly one group of copies: one product computes them together.
            some, other = np.unique(a), np.unique(b)
            exact = (left[start + some] @ right[other].T)[np.searchsorted(some, a), np.searchsorted(other, b)]
        else:
            exact = np.einsum("ij,ij->i", left[start + a], right[b])
        keep = exact >= threshold
        rows.append((start + a[keep]).astype(np.int32))
        columns.append(b[keep].astype(np.int32))
    return np.concatenate(rows), np.concatenate(columns)


def _joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of some nodes, the first node that links (a, b) lead to."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label[a] == label[b]).all():
            break
    return label


def _compare(threshold: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Rows (vec_id, n, other) of a pair of blocks: how many links a vector has, and one that joins its group."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        one, two = key[1].as_py(), key[2].as_py()
        block, ids = table["block"].to_numpy(), table["vec_id"].to_numpy()
        width = table["width"][0].as_py()
        vectors = np.frombuffer(b"".join(table["unit"].to_pylist()), dtype=np.float64).reshape(-1, width)
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        a, b = linked_pairs(vectors[left], vectors[right], threshold) if len(left) and len(right) else ([], [])
        a, b = left[a], right[b]
        if one == two:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        joined = _joined(len(ids), a, b)
        found = np.flatnonzero(links)
        return pa.table({"vec_id": ids[found], "n": links[found], "other": ids[joined[found]]})

    return run


def _units(batches):
    """Unit vectors as bytes of doubles; rows without a direction are left out."""
    for batch in batches:
        ids, widths, units = [], [], []
        for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if values.is_valid and len(values.values) and not values.values.null_count:
                vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
                top = np.abs(vector).max()
                if np.isfinite(top) and top > 0:
                    vector = vector / top
                    ids.append(vec_id)
                    widths.append(len(vector))
                    units.append((vector / np.linalg.norm(vector)).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(widths, pa.int32()), pa.array(units, pa.binary())],
            names=["vec_id", "width", "unit"],
        )


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links of each vector with others whose cosine reaches the threshold, and its group.

    Takes vec_id and embedding. Returns vec_id, n_links (vectors linked
    directly), component_id (the smallest vec_id that links lead to) and kept,
    true for one vector of each group. A vector that is null, empty, zero or
    holds a null or a non-finite number links with nothing; so do vectors of
    different length. A vec_id should be unique; the links of rows that share
    one are added up.

    Vectors are dealt into blocks and every two blocks meet in one task, which
    returns counts and a few links that hold each group together, never all
    pairs. The work grows with the square of the number of vectors, at about
    three nanoseconds a pair.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    units = rows.mapInArrow(_units, "vec_id long, width int, unit binary").checkpoint()
    blocks = max(1, -(-units.count() // BLOCK_ROWS))
    dealt = units.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.groupBy("width", F.least("block", "met").alias("one"), F.greatest("block", "met").alias("two"))
    links = pairs.applyInArrow(_compare(threshold), "vec_id long, n long, other long").checkpoint()
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    found = rows.select("vec_id").join(counts, "vec_id", "left")
    found = found.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
