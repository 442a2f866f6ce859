"""Find benchmark items in documents, also where their passages come in another order.

Only documents that share a run of words with an item are compared with it, by
greedy string tiling: the longest runs that both share are marked as tiles, one
after another, without overlap. What share of the item its tiles cover decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from larder.llm.tokens import shingle_hashes, slices, word_hashes
from larder.sources.storage import ensure_checkpoint_dir

#: Word runs of items are noted in a bitmap of this many bits, whatever their number.
MAP_BITS = 27


def _windows(tokens: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of unmarked words of a length, and the runs' Karp-Rabin hashes.

    A run's hash is that of its first part times a power of the base, plus that of the
    rest, so hashes of 1, 2, 4, ... words are put together to the length.
    """
    count = len(tokens) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    hashes, done = np.zeros(count, dtype=np.uint64), 0
    part, span, power = tokens, 1, 0x9E3779B97F4A7C15
    while True:
        if length & span:
            hashes = hashes * np.uint64(power) + part[done : done + count]
            done += span
        if done == length:
            break
        part = part[:-span] * np.uint64(power) + part[span:]
        span, power = span * 2, power * power % (1 << 64)
    marked = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(marked[length:] == marked[:count])
    return starts, hashes[starts]


def _shared(item: np.ndarray, text: np.ndarray, free: tuple, length: int) -> tuple[np.ndarray, ...]:
    """Starts of the item's runs of a length that the text has too, and the text's starts of such runs.

    With each start comes the number of its run, equal for equal runs.
    """
    starts, wanted = _windows(item, free[0], length)
    places, hashes = _windows(text, free[1], length)
    runs = np.unique(wanted)
    if not len(runs) or not len(places):
        return (np.zeros(0, dtype=np.int64),) * 4
    number = np.minimum(np.searchsorted(runs, hashes), len(runs) - 1)
    hit = runs[number] == hashes
    places, number = places[hit], number[hit]
    own = np.searchsorted(runs, wanted)
    both = np.isin(own, number)
    return starts[both], own[both], places, number


def _near_matches(item: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the text's words in runs of ``least`` shared with the item, each followed by the next word; and which are shared."""
    free = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool)
    places = _shared(item, text, free, least)[2]
    edges = np.zeros(len(text) + least + 1, dtype=np.int64)
    np.add.at(edges, places, 1)
    np.add.at(edges, places + least, -1)
    shared = np.cumsum(edges)[: len(text)] > 0
    kept = np.flatnonzero(shared | np.concatenate([[False], shared[:-1]]))
    return kept, shared[kept]


def tiles(item: np.ndarray, text: np.ndarray, least: int = 5) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two lists of words: (length, start in item, start in text) of each tile.

    The longest run that both share is marked as a tile, then the longest of what
    is left, and so on down to ``least`` words; of equally long ones, the first in
    the item at its first place in the text. A shared run of some length holds
    shared runs of all lesser ones, so the longest is found by halving.
    """
    kept, free_text = _near_matches(item, text, least)
    text, free_item = text[kept], np.ones(len(item), dtype=bool)
    found, longest = [], min(len(item), len(text))
    while True:
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(_shared(item, text, (free_item, free_text), middle)[0]) else (low, middle - 1)
        if low < least:
            return found
        longest = low
        starts, own, places, number = _shared(item, text, (free_item, free_text), longest)
        order = np.argsort(number, kind="stable")
        places, number = places[order], number[order]
        for start, run in zip(starts.tolist(), own.tolist(), strict=True):
            if free_item[start : start + longest].all():
                for at in places[np.searchsorted(number, run, "left") : np.searchsorted(number, run, "right")]:
                    if free_text[at : at + longest].all():
                        free_item[start : start + longest] = free_text[at : at + longest] = False
                        found.append((longest, start, int(kept[at])))
                        break


def _items(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each item's words and the runs of ``least`` words in it; a shorter item is one run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, words = word_hashes(part.column("text"))
                runs, bounds = shingle_hashes(hashes, words, least)
                rows = [
                    (hashes[a:b], runs[c:d].view(np.int64))
                    for a, b, c, d in zip(words[:-1], words[1:], bounds[:-1], bounds[1:], strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("item_id"),
                        pa.array([r[0].tobytes() for r in rows], pa.binary()),
                        pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                    ],
                    names=["item_id", "item_words", "runs"],
                )

    return run


def _bits(key: tuple, table: pa.Table) -> pa.Table:
    """One 256th of the bitmap of items' word runs."""
    bits = np.zeros(1 << (MAP_BITS - 8), dtype=np.uint8)
    bits[table["spot"].to_numpy() & ((1 << (MAP_BITS - 8)) - 1)] = 1
    return pa.table({"at": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()])})


def find_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.5, least: int = 5) -> DataFrame:
    """Benchmark items that documents hold: (doc_id, item_id, coverage, n_tiles, longest).

    Takes doc_id and text of ``documents``, item_id and text of ``benchmark``. An
    item is found where tiles of at least ``least`` words cover at least the share
    ``coverage`` of its words, wherever in the document they stand; case doesn't
    count. An item of fewer than ``least`` words is found where all of it stands in
    a row. Null and empty texts are never found. Each pair of ids comes once, with
    its highest coverage.

    Every word run of every document is looked up in a bitmap of fixed size; only
    documents with a hit go on, and are joined with items by the runs they share.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.select("item_id", "text").where("item_id is not null")
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, item_words binary, runs array<long>"
    items = items.mapInArrow(_items(least), schema).where(F.size("runs") > 0).checkpoint()
    runs = items.select("item_id", F.size("runs").alias("n_runs"), F.explode("runs").alias("run"))
    runs = runs.groupBy("item_id", "n_runs", "run").agg(F.count("*").alias("times"))
    spots = runs.select(F.shiftrightunsigned("run", 64 - MAP_BITS).cast("int").alias("spot")).distinct()
    table = np.zeros((256, 1 << (MAP_BITS - 11)), dtype=np.uint8)
    for row in spots.groupBy(F.shiftright("spot", MAP_BITS - 8).alias("at")).applyInArrow(_bits, "at int, bits binary").collect():
        table[row["at"]] = np.frombuffer(row.bits, dtype=np.uint8)
    bitmap = spark.sparkContext.broadcast(table.ravel())
    short = items.select((F.octet_length("item_words") / 8).cast("int").alias("n")).where(F.col("n") < least).distinct()
    widths = [least, *(row.n for row in short.collect())]

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, words = word_hashes(part.column("text"))
                runs, owners = [], []
                for width in widths:
                    found, bounds = shingle_hashes(hashes, words, width)
                    spot = (found >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                    hits = np.flatnonzero(bitmap.value[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8) & 1)
                    runs.append(found[hits])
                    owners.append(np.searchsorted(bounds, hits, "right") - 1)
                owner = np.concatenate(owners)
                order = np.argsort(owner, kind="stable")
                found, ends = np.concatenate(runs)[order], np.searchsorted(owner[order], np.arange(len(part) + 1))
                rows = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows)),
                        pa.array([hashes[words[k] : words[k + 1]].tobytes() for k in rows], pa.binary()),
                        pa.array(
                            [np.unique(found[ends[k] : ends[k + 1]]).view(np.int64) for k in rows],
                            pa.list_(pa.int64()),
                        ),
                    ],
                    names=["doc_id", "words", "runs"],
                )

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, item_id, words, item_words in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                item = np.frombuffer(item_words, dtype=np.uint64)
                found = tiles(item, np.frombuffer(words, dtype=np.uint64), min(least, len(item)))
                share = sum(t[0] for t in found) / len(item)
                if share >= coverage:
                    rows.append((doc_id, item_id, share, len(found), max(t[0] for t in found)))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "coverage", "n_tiles", "longest"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    suspected = texts.mapInArrow(suspects, "doc_id long, words binary, runs array<long>").checkpoint()
    shared = suspected.select("doc_id", F.explode("runs").alias("run")).distinct().join(runs, "run")
    # Tiles consist of shared runs, and each covers `least` words at most.
    enough = F.sum("times") * least >= F.first("n_runs") * coverage
    pairs = shared.groupBy("doc_id", "item_id").agg(enough.alias("enough")).where("enough").select("doc_id", "item_id")
    pairs = pairs.join(suspected.select("doc_id", "words"), "doc_id").join(items.select("item_id", "item_words"), "item_id")
    pairs = pairs.select("doc_id", "item_id", "words", "item_words")
    types = [pa.int64(), to_arrow_type(items.schema["item_id"].dataType), pa.float64(), pa.int32(), pa.int32()]
    kind = items.schema["item_id"].dataType.simpleString()
    leaks = pairs.mapInArrow(tile, f"doc_id long, item_id {kind}, coverage double, n_tiles int, longest int")
    best = F.max(F.struct("coverage", "n_tiles", "longest")).alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")

