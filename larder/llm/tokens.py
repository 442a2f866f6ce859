"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the six ASCII white-space characters;
A-Z count as a-z. Those are all single bytes in UTF-8, so a column is cut
into words on its raw bytes, without a Python string per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 21

_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = values + np.uint64((salt * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(256, dtype=np.uint64), 1)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
#: Odd factors that tell a word's place in a run.
_PLACE = mix(np.arange(64, dtype=np.uint64), 3) | np.uint64(1)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown as needed."""
    global _powers
    if len(_powers[0]) < length:
        grown = max(length, SLICE_BYTES)
        steps = [np.full(grown, base, dtype=np.uint64) for base in (_BASE, _BASE_INVERSE)]
        for table in steps:
            table[0] = 1
            np.multiply.accumulate(table, out=table)
        _powers = steps[0], steps[1]
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each text starts and the last ends.

    A null text is empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about SLICE_BYTES of text, and one row at least."""
    sizes = batch.column(column).fill_null("").cast(pa.large_string())
    _, bounds = text_bytes(sizes)
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(batch))
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and where each text's words start in that list."""
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_GAP[data], out=word[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words start in that list."""
    data, bounds = text_bytes(texts)
    starts, ends, words = word_spans(data, bounds)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), words


def shingle_hashes(
    hashes: np.ndarray, words: np.ndarray, width: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of `width` words, and where each text's runs start.

    A text with fewer words has one run, all of them; a text without words has none.
    """
    counts = np.diff(words)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    padded = np.concatenate([hashes, np.zeros(width, dtype=np.uint64)])
    total = length.astype(np.uint64)
    short = np.flatnonzero(length < width)
    for k in range(width):
        part = padded[first + k] * _PLACE[k % len(_PLACE)] ^ np.uint64(k)
        part[short[length[short] <= k]] = 0
        total += part
    return mix(total), bounds


def distinct_runs(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values and keep each once; returns them and where each text's start."""
    ordered = values.copy()
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        ordered[start:end].sort()
    keep = np.ones(len(ordered), dtype=bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    keep[bounds[:-1][bounds[:-1] < len(ordered)]] = True
    return ordered[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]
