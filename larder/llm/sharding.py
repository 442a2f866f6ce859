"""Cut documents into shards of nearly equal bytes, with equal texts side by side."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.columns import unused_name
from larder.sources.storage import ensure_checkpoint_dir

#: A key is 31 bits of the text's hash, then 32 of the id's.
KEY_BITS, TEXT_SHIFT = 63, 32
#: Key bits that the first count, and each count after it, tells apart.
FIRST_BITS, MORE_BITS = 12, 8
#: A shard is sorted in parts of about this many rows.
PART_ROWS = 1_000_000


def find_splitters(rows: DataFrame, parts: int, tolerance: float = 0.001) -> list[int]:
    """Keys that cut ``rows`` (key, size) into parts of nearly equal size.

    A histogram sort's search: count the exact size below candidate keys over
    all partitions at once, keep the ranges that still hold a boundary, and
    probe those more finely, until each boundary is within ``tolerance`` of a
    part's size or between two keys. Only the counts of at most ``parts``
    ranges come to the driver.
    """
    shift = KEY_BITS - FIRST_BITS
    counts = rows.groupBy(F.shiftright("key", shift).alias("k")).agg(F.sum("size").alias("s")).collect()
    counts = sorted((r.k, r.s) for r in counts)
    total = sum(size for _, size in counts)
    wanted = {i: total * i / parts for i in range(1, parts)}
    found: dict[int, int] = {}
    below = {None: 0}
    groups = {None: counts}
    while wanted:
        inside: dict[int, list[int]] = {}
        base: dict[int, int] = {}
        for group, counts in groups.items():
            ends = list(accumulate((size for _, size in counts), initial=below[group]))
            for i in [i for i, w in wanted.items() if group is None or i in owners[group]]:
                at = next((k for k in range(len(counts)) if ends[k + 1] >= wanted[i]), len(counts) - 1)
                if at < 0:
                    found[i] = 0
                    continue
                left, right = wanted[i] - ends[at], ends[at + 1] - wanted[i]
                if min(left, right) <= tolerance * total / parts or shift == 0:
                    found[i] = (counts[at][0] + (right < left)) << shift
                else:
                    inside.setdefault(counts[at][0], []).append(i)
                    base[counts[at][0]] = ends[at]
        wanted = {i: w for i, w in wanted.items() if i not in found}
        if wanted:
            owners, below, groups, old = inside, base, {k: [] for k in inside}, shift
            shift = max(0, shift - MORE_BITS)
            probes = rows.where(F.shiftright("key", old).isin(list(inside)))
            probes = probes.groupBy(F.shiftright("key", shift).alias("k")).agg(F.sum("size").alias("s"))
            for k, size in sorted((r.k, r.s) for r in probes.collect()):
                groups[k >> (old - shift)].append((k, size))
    return [min(found[i], (1 << KEY_BITS) - 1) for i in range(1, parts)]


def keep_texts_whole(rows: DataFrame, splitters: list[int], size: float) -> list[int]:
    """Move each splitter that parts rows of one text to an edge of them, if that moves little.

    Little is a hundredth of ``size``, the bytes of a shard, or one row. A text that
    fills more than that on both sides stays parted.
    """
    texts = sorted({s >> TEXT_SHIFT for s in splitters if s % (1 << TEXT_SHIFT)})
    if not texts:
        return splitters
    text, part = F.shiftright("key", TEXT_SHIFT).alias("text"), _part(F.col("key"), splitters).alias("part")
    parts = rows.where(F.shiftright("key", TEXT_SHIFT).isin(texts)).groupBy(text, part).agg(F.sum("size").alias("s"), F.max("size").alias("row"))
    found: dict[int, list] = {}
    for row in parts.collect():
        found.setdefault(row.text, []).append(row)
    moved = []
    for number, splitter in enumerate(splitters):
        sides = found.get(splitter >> TEXT_SHIFT, []) if splitter % (1 << TEXT_SHIFT) else []
        below, above = (sum(r.s for r in sides if (r.part > number) == over) for over in (False, True))
        if sides and min(below, above) <= max(size / 100, *(r.row for r in sides)):
            splitter = ((splitter >> TEXT_SHIFT) + (above < below)) << TEXT_SHIFT
        moved.append(min(splitter, (1 << KEY_BITS) - 1))
    return moved


def _numbers(values: list[int]) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _part(key: Column, splitters: list[int]) -> Column:
    """How many splitters a key has reached: by its first bits, then among the few that share them."""
    if not splitters:
        return F.lit(0)
    shift = KEY_BITS - FIRST_BITS
    starts = [0] * ((1 << FIRST_BITS) + 1)
    for splitter in splitters:
        starts[(splitter >> shift) + 1] += 1
    starts = list(accumulate(starts))
    cell = F.shiftright(key, shift).cast("int")
    first, last = (F.element_at(_numbers(starts), cell + k) for k in (1, 2))
    near = F.slice(_numbers(splitters), first.cast("int") + 1, (last - first).cast("int"))
    return first + F.size(F.filter(near, lambda s: s <= key))


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0) to documents.

    A document's size is the UTF-8 bytes of its text, none for a null, plus 16.
    Shards hold nearly equal sizes: they differ by about 1%, or by a document where
    one is larger than that. Documents are ordered by a hash of their text, then
    of their ``doc_id``, so equal texts stand side by side. They share a shard unless
    they fill more than a hundredth of it on either side of its boundary; a
    text that repeats in very many rows spreads over as many shards as it fills.
    Rows equal in both stay together. Columns of the input that have the names
    of added ones are replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 32).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    )
    size = (F.octet_length(text) + 16).cast("long")
    keys = documents.select(key.alias("key"), size.alias("size")).checkpoint()
    per_shard = max(1, -(-keys.count() // (shards * PART_ROWS)))
    splitters = find_splitters(keys, shards * per_shard)
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    splitters = keep_texts_whole(keys, splitters, total / shards)
    before = {r.part: r.n for r in keys.groupBy(_part(F.col("key"), splitters).alias("part")).agg(F.count("*").alias("n")).collect()}
    offsets = []
    for part in range(shards * per_shard):
        offsets.append(0 if part % per_shard == 0 else offsets[-1] + before.get(part - 1, 0))

    part_name, key_name = (unused_name(documents, name) for name in ("part", "key"))
    placed = documents.withColumn(key_name, key).withColumn("size", size)
    placed = placed.withColumn(part_name, _part(F.col(key_name), splitters))
    place = F.row_number().over(Window.partitionBy(part_name).orderBy(key_name, "doc_id"))
    offset = F.element_at(_numbers(offsets), F.col(part_name).cast("int") + 1)
    placed = placed.withColumn("slot", place - 1 + offset)
    placed = placed.withColumn("shard", F.floor(F.col(part_name) / per_shard).cast("int"))
    return placed.drop(part_name, key_name)
