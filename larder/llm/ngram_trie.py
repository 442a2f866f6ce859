"""A compact trie of word sequences: Elias-Fano levels with quantised counts, in a mapped file.

Each level holds the sequences of one length: their contexts, where each context's
successors start, and the successors. All three are rising
sequences of numbers, of which an Elias-Fano code stores little more than the low
bits. A word is looked up among the successors of its context only.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

#: Bits of a sequence's key that name the word looked up; the others name its context.
WORD_BITS = 24
#: Stored counts have steps of 1/4000 of a power of ten.
STEPS = 4000


class Store:
    """A scratch file that keeps arrays and maps them back; it goes when they do."""

    def __init__(self) -> None:
        self._file = tempfile.TemporaryFile()

    def keep(self, array: np.ndarray) -> np.ndarray:
        """The same values, read from the file where they are needed."""
        if not array.nbytes:
            return array
        start = -(-self._file.seek(0, 2) // mmap.ALLOCATIONGRANULARITY) * mmap.ALLOCATIONGRANULARITY
        self._file.seek(start)
        self._file.write(np.ascontiguousarray(array).data)
        self._file.flush()
        area = mmap.mmap(self._file.fileno(), array.nbytes, access=mmap.ACCESS_READ, offset=start)
        return np.frombuffer(area, dtype=array.dtype)


class Monotone:
    """Elias-Fano code of a non-decreasing sequence, with access to any element.

    The low bits of each value are packed side by side. The high bits are
    written in unary: value i sets bit ``high + i``.
    """

    def __init__(self, values: np.ndarray, store: Store) -> None:
        self.size = len(values)
        top = int(values[-1]) + 1 if self.size else 1
        self.low_bits = max(0, (top // max(1, self.size)).bit_length() - 1)
        values = values.astype(np.uint64)
        places = np.arange(self.low_bits, dtype=np.uint64)
        low = np.zeros(self.size * self.low_bits + 64, dtype=np.uint8)
        for place in places:
            low[int(place) : self.size * self.low_bits : self.low_bits] = (values >> place) & np.uint64(1)
        self._low = store.keep(np.packbits(low, bitorder="little"))
        ones = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(self.size)
        high = np.zeros((int(ones[-1]) // 64 + 2 if self.size else 1) * 64, dtype=np.uint8)
        high[ones] = 1
        self._high = store.keep(np.packbits(high, bitorder="little").view(np.uint64))
        # Set bits before each 64-bit word, and clear ones, to find the i-th of either.
        self._ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self._high), dtype=np.int64)])
        self._zeros = np.arange(len(self._ones)) * 64 - self._ones

    @staticmethod
    def _select(before: np.ndarray, bits: np.ndarray, index: np.ndarray, flip: bool) -> np.ndarray:
        """Where the index-th set bit stands, or with ``flip`` the index-th clear one."""
        word = np.searchsorted(before, index, side="right") - 1
        inside, left = bits[word], (index - before[word]).astype(np.uint8)
        if flip:
            inside = ~inside
        place = word * 64
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(inside & np.uint64((1 << half) - 1))
            skip = left >= count
            left -= count * skip
            shift = skip * np.uint8(half)
            inside = inside >> shift
            place += shift
        return place

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at some places."""
        high = (self._select(self._ones, self._high, index, False) - index).astype(np.uint64)
        if not self.low_bits:
            return high
        bit = index * self.low_bits
        low = np.zeros(len(index), dtype=np.uint64)
        for k in range((self.low_bits + 14) // 8):
            low |= self._low[(bit >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
        low = (low >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)
        return (high << np.uint64(self.low_bits)) | low

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many values have a high part below the given ones."""
        # As many as there are set bits before the clear bit that opens the high part.
        clear = np.minimum(high, self._zeros[-1]) - 1
        found = self._select(self._zeros, self._high, np.maximum(clear, 0), True) - clear
        return np.where(high > 0, found, 0)

    def successor(
        self, start: np.ndarray, end: np.ndarray, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first place from start, below end, whose value reaches the wanted one, and that value.

        Without such a place: end, and the largest possible value. Only places that
        share the wanted value's high part are searched, by halving.
        """
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        at = np.minimum(np.maximum(start, self._before(high)), end)
        last = np.maximum(at, np.minimum(end, self._before(high + 1)))
        left = np.flatnonzero(at < last)
        while len(left):
            middle = (at[left] + last[left]) // 2
            short = self[middle] < wanted[left]
            at[left[short]] = middle[short] + 1
            last[left[~short]] = middle[~short]
            left = left[at[left] < last[left]]
        value = np.full(len(at), np.iinfo(np.uint64).max)
        found = np.flatnonzero(at < end)
        value[found] = self[at[found]]
        return at, value


def quantise(counts: np.ndarray) -> np.ndarray:
    """Two bytes for each count: 0 for none, else one more than the steps of its logarithm."""
    return np.where(counts > 0, np.rint(np.log10(np.maximum(counts, 1)) * STEPS) + 1, 0).astype(np.uint16)


#: The count that each pair of bytes stands for.
COUNTS = np.concatenate([[0.0], 10 ** (np.arange((1 << 16) - 1) / STEPS)])


class TrieLevel:
    """Counts of word sequences of one length, looked up by context, then by the word that follows it."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, store: Store) -> None:
        """``keys`` rise; the high bits of each name a context, the low WORD_BITS a word."""
        contexts, starts = np.unique(keys >> np.uint64(WORD_BITS), return_index=True)
        self._contexts = Monotone(contexts, store)
        self._starts = Monotone(np.append(starts, len(keys)), store)
        self._successors = Monotone(self._placed(np.repeat(np.arange(len(contexts)), np.diff(np.append(starts, len(keys)))), keys), store)
        self._codes = store.keep(quantise(counts))

    @staticmethod
    def _placed(context: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Words behind the number of their context, which makes all successors one rising sequence."""
        return context.astype(np.uint64) << np.uint64(WORD_BITS) | keys & np.uint64((1 << WORD_BITS) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The stored code of each key's count, 0 where it isn't there."""
        codes = np.zeros(len(keys), dtype=np.uint16)
        if not self._successors.size or not len(keys):
            return codes
        contexts, place = np.unique(keys >> np.uint64(WORD_BITS), return_inverse=True)
        first = np.zeros(len(contexts), dtype=np.int64)
        at, value = self._contexts.successor(first, first + self._contexts.size, contexts)
        known = np.flatnonzero((value == contexts)[place])
        at = at[place[known]]
        start, end = (self._starts[at + k].astype(np.int64) for k in (0, 1))
        wanted = self._placed(at, keys[known])
        at, value = self._successors.successor(start, end, wanted)
        hit = value == wanted
        codes[known[hit]] = self._codes[at[hit]]
        return codes
