"""Near-duplicate texts: groups of documents that share most of their word runs.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches 0.75. No linked pair is missed, by a pigeonhole argument:

* Sets are sorted into size bands. Per band the universe of shingles is cut
  by hash into segments. Linked sets differ in at most H shingles, so at most
  H segments of a set can differ from its partner's.
* Each set is indexed under the H + 1 cheapest of its non-empty segments,
  those without common shingles first. All sets use one order, so linked sets
  meet under one segment at least. How finely a band is cut is the coarsest
  choice under which every set of the corpus has more than H such segments.
* Sets of a few shingles differ in one at most, and are indexed whole and
  with each single shingle left out.

Sets that meet are brought together in groups, first as small bitmaps of their
shingles, which show most of them to be unlike all others there. Texts of the
rest are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tokens import distinct_runs, mix, shingle_hashes, slices, word_hashes
from larder.operators.components import connected_components
from larder.sources.storage import ensure_checkpoint_dir

#: Shingles in a segment, from coarse to fine, for the largest set of a band; 0: one shingle each.
SEGMENT_SIZES = (2.6, 1.3, 0)
#: Common shingles are noted in a bitmap of this many bits, whatever the corpus.
COMMON_BITS = 20
#: Shingles that one comparing task holds at a time.
GROUP_SHINGLES = 2_000_000


class Bands:
    """Size bands, and how far linked sets can differ at a similarity threshold."""

    def __init__(self, threshold: float) -> None:
        exact = Fraction(threshold).limit_denominator(1000)
        if not 0.5 <= exact <= 1:
            raise ValueError("the similarity threshold must lie between 0.5 and 1")
        self.num, self.den = exact.numerator, exact.denominator
        whole = 1
        while self.differ(whole + 1, whole + 1) <= 2 and self.differ(whole, whole + 1) <= 1:
            whole += 1
        edges = [whole + 1]
        while edges[-1] < 1 << 40:
            edges.append(edges[-1] * 3)
        self.edges = np.array(edges, dtype=np.int64)

    def differ(self, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
        """Most shingles in which linked sets of a and b shingles differ."""
        return (a + b) * (self.den - self.num) // (self.den + self.num)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        """The band of each size; -1 for sets that are indexed whole."""
        return np.searchsorted(self.edges, sizes, side="right") - 1

    def most_differing(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Most shingles in which a set differs from a linked one, no smaller, of the band."""
        return self.differ(sizes, np.minimum(sizes * self.den // self.num, self.edges[band + 1] - 1))

    def meets(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Whether a set can link with a larger one of the band."""
        return (band >= 0) & (sizes * self.den >= self.edges[np.maximum(band, 0)] * self.num)


def _segments(
    sets: np.ndarray, bounds: np.ndarray, tops: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """First shingle of every non-empty segment, and each shingle's segment number.

    Sets are sorted, and segments are ranges of hashes, so a segment's shingles are neighbours.
    """
    sizes = np.diff(bounds)
    parts = np.where(size > 0, tops / np.where(size > 0, size, 1), 0).astype(np.uint64)
    number = ((sets >> np.uint64(32)) * np.repeat(parts, sizes)) >> np.uint64(32)
    single = np.repeat(parts == 0, sizes)
    number[single] = sets[single]
    new = np.ones(len(sets), dtype=bool)
    new[1:] = number[1:] != number[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return np.flatnonzero(new), number


def text_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct shingles, and where they start."""
    return distinct_runs(*shingle_hashes(*word_hashes(texts), width))


def set_keys(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set; 0 for an empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets, 11))])
    keys = mix(sums[bounds[1:]] - sums[bounds[:-1]], 12)
    keys[np.diff(bounds) == 0] = 0
    return keys.view(np.int64)


def set_maps(sets: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A bitmap of each set's hashes, of two to four bits per shingle and 64 at least."""
    width = 1 << np.maximum(6, np.ceil(np.log2(2 * np.diff(bounds) + 1)).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(width)])
    bits = np.zeros(ends[-1], dtype=np.uint8)
    place = (sets & np.repeat(width - 1, np.diff(bounds)).astype(np.uint64)).astype(np.int64)
    bits[place + np.repeat(ends[:-1], np.diff(bounds))] = 1
    packed, ends = np.packbits(bits).tobytes(), ends // 8
    return [packed[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


PROFILE = (
    "doc_id long, n_shingles long, set_key long, band int, fits int, map binary, common array<int>, seen array<int>"
)


def _profile(bands: Bands, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its set's size and key, and what the choice of segments needs.

    Bit k of `fits` tells that cutting by SEGMENT_SIZES[k] leaves the set enough
    segments in its own band, bit 8 + k in the next. `common` and `seen` hold the
    shingles that many documents of the batch share, on its first row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows, seen = [], []
            for part in slices(batch):
                sets, bounds = text_sets(part.column("text"), width)
                sizes = np.diff(bounds)
                own = bands.of(sizes)
                fits = np.zeros(len(sizes), dtype=np.int32)
                for shift, band in ((0, own), (8, own + 1)):
                    inside = bands.meets(sizes, band)
                    at = np.maximum(band, 0)
                    needed = bands.most_differing(sizes, at)
                    for k, size in enumerate(SEGMENT_SIZES):
                        if size:
                            first, _ = _segments(sets, bounds, bands.edges[at + 1] - 1, np.full(len(sizes), size))
                            found = np.diff(np.searchsorted(first, bounds))
                            enough = found > needed
                        else:
                            enough = True
                        fits |= np.where(enough | ~inside, 1 << (shift + k), 0).astype(np.int32)
                rows.append((part.column("doc_id"), sizes, set_keys(sets, bounds), own, fits, set_maps(sets, bounds)))
                seen.append(sets)
            shingles, counts = np.unique(np.concatenate(seen), return_counts=True)
            often = counts >= max(2, len(batch) // 1000)
            spots = (shingles[often] >> np.uint64(64 - COMMON_BITS)).astype(np.int32)
            rest = [None] * (len(batch) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([r[0] for r in rows]).cast(pa.int64()),
                    *(pa.array(np.concatenate([r[k] for r in rows])) for k in (1, 2)),
                    *(pa.array(np.concatenate([r[k] for r in rows]).astype(np.int32)) for k in (3, 4)),
                    pa.array([m for r in rows for m in r[5]], pa.binary()),
                    pa.array([spots, *rest], pa.list_(pa.int32())),
                    pa.array([counts[often].astype(np.int32), *rest], pa.list_(pa.int32())),
                ],
                names=["doc_id", "n_shingles", "set_key", "band", "fits", "map", "common", "seen"],
            )

    return run


def _index(
    bands: Bands, width: int, cut: dict[int, float], common: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (entry, set_key) under which the sets of a batch are indexed, each distinct set once."""
    flags = np.zeros(1 << COMMON_BITS, dtype=bool)
    flags[common] = True
    sizes_by_band = np.array([cut.get(k, 0) for k in range(len(bands.edges) + 1)], dtype=np.float64)

    def segments(sets, bounds, keys, band):
        sizes = np.diff(bounds)
        budget = bands.most_differing(sizes, band) + 1
        first, number = _segments(sets, bounds, bands.edges[band + 1] - 1, sizes_by_band[band])
        owner = np.searchsorted(bounds, first, side="right") - 1
        entry = mix(np.add.reduceat(mix(sets, 7), first) + number[first] + band[owner].astype(np.uint64), 8)
        dear = np.logical_or.reduceat(flags[(sets >> np.uint64(64 - COMMON_BITS)).astype(np.int64)], first)
        order = np.lexsort(((entry >> np.uint64(1)) | (dear.astype(np.uint64) << np.uint64(63)), owner))
        starts = np.searchsorted(owner, np.arange(len(sizes)))
        kept = order[np.arange(len(order)) - starts[owner] < budget[owner]]
        return entry[kept], keys[owner[kept]]

    def whole(sets, bounds, keys):
        sizes = np.diff(bounds)
        parts = mix(sets, 9)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(parts)])
        totals = sums[bounds[1:]] - sums[bounds[:-1]]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        less = (sizes > 1)[owner]
        entries = np.concatenate([totals, (totals[owner] - parts)[less]])
        return mix(entries, 10), np.concatenate([keys, keys[owner[less]]])

    def chosen(sets, bounds, rows):
        """The sets of some rows, and where they start."""
        sizes = np.diff(bounds)
        mask = np.zeros(len(sizes), dtype=bool)
        mask[rows] = True
        return sets[np.repeat(mask, sizes)], np.concatenate([[0], np.cumsum(sizes[mask])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = np.zeros(0, dtype=np.int64)
            for part in slices(batch):
                sets, bounds = text_sets(part.column("text"), width)
                keys, rows = np.unique(set_keys(sets, bounds), return_index=True)
                rows = np.sort(rows[~np.isin(keys, done) & (keys != 0)])
                done = np.union1d(done, keys)
                sets, bounds = chosen(sets, bounds, rows)
                keys, sizes = set_keys(sets, bounds), np.diff(bounds)
                own = bands.of(sizes)
                found = []
                few = np.flatnonzero(own < 0)
                if len(few):
                    found.append(whole(*chosen(sets, bounds, few), keys[few]))
                for band in (own, own + 1):
                    inside = np.flatnonzero(bands.meets(sizes, band))
                    if len(inside):
                        found.append(segments(*chosen(sets, bounds, inside), keys[inside], band[inside]))
                for entry, key in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(entry.view(np.int64)), pa.array(key)], names=["entry", "set_key"]
                    )

    return run


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by entry and set: (leader, set_key), the first set under an entry and each other."""
    entry = leader = None
    for batch in batches:
        if not len(batch):
            continue
        entries, keys = (batch.column(k).to_numpy() for k in range(2))
        new = np.ones(len(entries), dtype=bool)
        new[1:] = entries[1:] != entries[:-1]
        new[0] = entries[0] != entry
        starts = np.flatnonzero(new)
        leaders = np.concatenate([[keys[0] if leader is None else leader], keys[starts]])[np.cumsum(new)]
        entry, leader = entries[-1], leaders[-1]
        pairs = np.unique(np.stack([leaders, keys], axis=1)[leaders != keys], axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["leader", "set_key"]
        )


class Overlaps:
    """How many items every two rows have in common, for items of any kind."""

    def __init__(self, owners: np.ndarray, items: np.ndarray, rows: int) -> None:
        """Item k belongs to row ``owners[k]``; no row has an item twice."""
        values, items, times = np.unique(items, return_inverse=True, return_counts=True)
        often = times[items] > 1
        owners, items = owners[often], items[often]
        by_owner, by_item = np.argsort(owners, kind="stable"), np.argsort(items, kind="stable")
        self.items, self.bounds = items[by_owner], np.searchsorted(owners[by_owner], np.arange(rows + 1))
        self.owners, self.starts = owners[by_item], np.searchsorted(items[by_item], np.arange(len(values) + 1))
        self.rows = rows

    def of(self, row: int) -> np.ndarray:
        """How many items of ``row`` each row has."""
        items = self.items[self.bounds[row] : self.bounds[row + 1]]
        starts, ends = self.starts[items], self.starts[items + 1]
        sizes = ends - starts
        at = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
        return np.bincount(self.owners[at], minlength=self.rows)


class SharedShingles:
    """How many shingles every two sets share.

    Near copies have most shingles in common. So each set is told by how it differs
    from the shingles that most sets have, and only differences are compared.
    """

    def __init__(self, sets: np.ndarray, bounds: np.ndarray) -> None:
        rows = len(bounds) - 1
        owners = np.repeat(np.arange(rows), np.diff(bounds))
        _, local, times = np.unique(sets, return_inverse=True, return_counts=True)
        usual = 2 * times > rows
        inside = usual[local]
        place = np.cumsum(usual) - 1
        lacking = np.ones((rows, np.count_nonzero(usual)), dtype=bool)
        lacking[owners[inside], place[local[inside]]] = False
        lacks, which = np.nonzero(lacking)
        extra = np.concatenate([local[~inside], np.flatnonzero(usual)[which]])
        self.differences = Overlaps(np.concatenate([owners[~inside], lacks]), extra, rows)
        self.lacks, self.usual = np.bincount(lacks, minlength=rows), lacking.shape[1]

    def of(self, row: int) -> np.ndarray:
        """How many shingles of ``row`` each set has."""
        return self.usual - self.lacks[row] - self.lacks + self.differences.of(row)


def links(
    sets: np.ndarray, bounds: np.ndarray, copies: np.ndarray, sides: np.ndarray, earlier: Overlaps, bands: Bands
) -> tuple[np.ndarray, np.ndarray]:
    """Each set's first one that links lead to, and how many texts it links with.

    Left to other groups are pairs that also meet in an ``earlier`` one, and those on one side of two.
    """
    sizes, rows = np.diff(bounds), np.arange(len(copies))
    first, found = rows.copy(), np.zeros(len(rows), dtype=np.int64)
    shingles = SharedShingles(sets, bounds)
    for one in rows[:-1]:
        open_pairs = (rows > one) & ((sides != sides[one]) | (sides == 0)) & (earlier.of(one) == 0)
        if not open_pairs.any():
            continue
        shared = shingles.of(one)
        linked = np.flatnonzero(open_pairs & (shared * bands.den >= (sizes[one] + sizes - shared) * bands.num))
        if len(linked):
            found[one] += copies[linked].sum()
            found[linked] += copies[one]
            joined = np.unique(first[[one, *linked]])
            if len(joined) > 1:
                first[np.isin(first, joined)] = joined[0]
    return first, found


def may_link(sizes: np.ndarray, maps: list[bytes], bands: Bands) -> np.ndarray:
    """Which sets may link with another, going by their bitmaps.

    Each bit that only one of two sets has stands for a shingle that the other lacks.
    A wider map is folded, as it is a power of two times as long.
    """
    possible = np.zeros(len(sizes), dtype=bool)
    lengths = np.array([len(m) for m in maps])
    for length in np.unique(lengths):
        near = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        near = near[np.argsort(sizes[near], kind="stable")]
        if len(near) < 2:
            continue
        size = sizes[near]
        table = np.zeros((len(near), length // 8), dtype=np.uint64)
        for row, k in enumerate(near):
            for half in range(lengths[k] // length):
                table[row] |= np.frombuffer(maps[k], np.uint64, length // 8, half * length)
        for row in np.flatnonzero(lengths[near] == length):
            end = np.searchsorted(size * bands.num, size[row] * bands.den, side="right")
            others = table[row + 1 : end]
            if len(others):
                alone = np.bitwise_count(table[row] & ~others).sum(axis=1, dtype=np.int64)
                other = np.bitwise_count(others & ~table[row]).sum(axis=1, dtype=np.int64)
                shared = np.minimum(size[row] - alone, size[row + 1 : end] - other)
                close = np.flatnonzero(shared * bands.den >= (size[row] + size[row + 1 : end] - shared) * bands.num)
                possible[near[row + 1 + close]] = True
                possible[near[row]] |= len(close) > 0
    return possible


def _prune(bands: Bands) -> Callable[[pa.Table], pa.Table]:
    """Keep the rows (bin, grp, side, leader, set_key, n, map) that may link with another of their group."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("grp")
        groups, sizes, maps = table["grp"].to_numpy(), table["n"].to_numpy(), table["map"].to_pylist()
        starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        ends = [*starts[1:], len(groups)]
        kept = [may_link(sizes[a:b], maps[a:b], bands) for a, b in zip(starts, ends, strict=True)]
        return table.drop_columns(["n", "map"]).filter(pa.array(np.concatenate(kept)))

    return run


LINKS = "set_key long, a long, b long, n_links long"


def _compare(bands: Bands, width: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the texts of each group: for each that has links, what ``links`` finds.

    Column a is the text's own document, b the first of the group that it is joined with.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("grp", "ascending"), ("doc_id", "ascending"), ("set_key", "ascending")])
        parts = [text_sets(part.column("text"), width) for b in table.to_batches() for part in slices(b)]
        if not parts:
            return pa.table({name: pa.array([], pa.int64()) for name in ("set_key", "a", "b", "n_links")})
        sets = np.concatenate([p[0] for p in parts])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
        groups, keys, ids, copies, sides = (table[c].to_numpy() for c in ("grp", "set_key", "doc_id", "copies", "side"))
        # Rows that share an id bring each other's texts, and repeated rows bring theirs again.
        own = keys == set_keys(sets, bounds)
        own[1:] &= ~((groups[1:] == groups[:-1]) & (keys[1:] == keys[:-1]) & own[:-1])
        sets, bounds = sets[np.repeat(own, np.diff(bounds))], np.concatenate([[0], np.cumsum(np.diff(bounds)[own])])
        groups, keys, ids, copies, sides = (column[own] for column in (groups, keys, ids, copies, sides))
        earlier = table["earlier"].filter(pa.array(own)).to_pylist()

        found = []
        starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else []
        for start, end in zip(starts, [*starts[1:], len(groups)], strict=False):
            owners = np.repeat(np.arange(end - start), [len(e) for e in earlier[start:end]])
            met = Overlaps(owners, np.array([k for e in earlier[start:end] for k in e], dtype=np.int64), end - start)
            low, high = bounds[start], bounds[end]
            first, n = links(sets[low:high], bounds[start : end + 1] - low, copies[start:end], sides[start:end], met, bands)
            some = np.flatnonzero(n)
            found.append((keys[start + some], ids[start + some], ids[start + first[some]], n[some]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, dtype=np.int64)] * 4
        return pa.table(dict(zip(("set_key", "a", "b", "n_links"), map(pa.array, columns), strict=True)))

    return run


def near_duplicates(documents: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """Size of each document's shingle set, its group of near-duplicates, and how many it links with.

    Takes ``doc_id`` and ``text`` of ``documents``; other columns are ignored.
    Returns doc_id, n_shingles, component_id, the smallest doc_id that links
    lead to, and n_links, the number of other documents that are similar enough
    themselves. A text of fewer than ``width`` words has one shingle, all of it. A
    null text, or one without words, has none, links with nothing and is its own
    group. Rows that repeat a doc_id are returned, and counted as links, as often
    as they come; rows without one aren't counted.

    Texts with equal sets are compared as one; sets are told apart by 64 bits,
    so of n texts about n * n / 2**65 pairs would be taken for equal by chance.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    bands = Bands(threshold)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = texts.mapInArrow(_profile(bands, width), PROFILE).checkpoint()

    # One row per band and one bit per common spot: sizes that don't grow with the corpus.
    fits: dict[int, int] = {}
    for row in profile.groupBy("band").agg(F.bit_and("fits").alias("fits")).collect():
        fits[row.band] = fits.get(row.band, 255) & row.fits & 255
        fits[row.band + 1] = fits.get(row.band + 1, 255) & row.fits >> 8
    cut = {band: next(s for k, s in enumerate(SEGMENT_SIZES) if bits >> k & 1) for band, bits in fits.items()}
    spots = profile.where("common is not null").select(F.explode(F.arrays_zip("common", "seen")).alias("c"))
    spots = spots.groupBy("c.common").agg(F.sum("c.seen").alias("n")).where("n >= 16")
    common = np.array([r.common for r in spots.select("common").collect()], dtype=np.int64)

    entries = texts.mapInArrow(_index(bands, width, cut, common), "entry long, set_key long")
    met = entries.repartition("entry").sortWithinPartitions("entry", "set_key")
    met = met.mapInArrow(_gather, "leader long, set_key long").distinct().checkpoint()

    firsts = profile.where("set_key <> 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"),
        F.count("doc_id").alias("copies"),
        F.max("n_shingles").alias("n"),
        F.max("map").alias("map"),
    )
    members = met.union(met.select("leader", F.col("leader").alias("set_key")).distinct())
    members = members.join(firsts.where("copies > 0"), "set_key").select("leader", "set_key", "n", "map").checkpoint()
    firsts = firsts.select("set_key", "first_id", "copies")
    found = _links(texts, members, firsts, bands, width).checkpoint()
    groups = connected_components(found.select("a", "b"))

    linked = found.groupBy("set_key").agg(F.sum("n_links").alias("others"))
    named = profile.select("doc_id", "n_shingles", "set_key").join(firsts.join(linked, "set_key", "left"), "set_key", "left")
    named = named.join(groups, F.col("first_id") == F.col("node"), "left")
    itself = F.col("doc_id").isNotNull().cast("long")
    return named.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "first_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("copies") - itself + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
    )


def _links(texts: DataFrame, members: DataFrame, firsts: DataFrame, bands: Bands, width: int) -> DataFrame:
    """Compare the members of each group; groups too large for a task go as pairs of blocks."""
    total = members.agg(F.sum("n")).first()[0] or 0
    bins = max(members.sparkSession.sparkContext.defaultParallelism, int(total // GROUP_SHINGLES) + 1)
    large = members.groupBy("leader").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks")).where("blocks > 1")
    placed = members.join(large, "leader", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    # With b blocks, block k is needed in the pairs (0, k) .. (k, k) .. (k, b - 1).
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64("leader", F.least("block", "other"), F.greatest("block", "other"))
    placed = placed.select(
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("leader"), F.lit(bins))).otherwise(pair).alias("bin"),
        F.when(F.col("blocks") == 1, F.col("leader")).otherwise(pair).alias("grp"),
        F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
        "leader",
        "set_key",
        "n",
        "map",
    )
    placed = placed.groupBy("bin").applyInArrow(_prune(bands), "bin long, grp long, side int, leader long, set_key long")
    places = placed.groupBy("set_key").agg(F.collect_list(F.struct("bin", "grp", "side", "leader")).alias("places"))
    places = places.join(firsts, "set_key").withColumnRenamed("first_id", "doc_id").checkpoint()
    # Two sets may meet under several leaders; they are compared under the first of these.
    rows = places.join(texts, "doc_id").withColumn("place", F.explode("places")).select(
        "place.bin",
        "place.grp",
        "place.side",
        F.expr("array_distinct(filter(places.leader, k -> k < place.leader))").alias("earlier"),
        "set_key",
        "doc_id",
        "copies",
        "text",
    )
    return rows.groupBy("bin").applyInArrow(_compare(bands, width), LINKS)
