"""NumPy and Arrow building blocks for the work that runs inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd multipliers with well spread bits, from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Ragged(NamedTuple):
    """Rows of different lengths, laid end to end. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """The bytes of Arrow strings or binaries, with null as empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        """The row that each value is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in that order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_binary(self) -> pa.Array:
        """Each row's memory as one Arrow binary."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Each row as one Arrow list."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes of integers. Different integers get different hashes."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def chunk_row_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive spans of at most `size` values. A longer row is a span alone."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield start, stop
        start = stop


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as an integer, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def label_components(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0, 1, 2 and so on, the least one that the edges connect it to."""
    root = np.arange(nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := root[root], root):
            root = above
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return root


class HashIndex:
    """Finds many 64-bit keys at once in a fixed set, by open addressing."""

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys).astype(np.uint64)
        self.size = len(keys)
        self._bits = (4 * self.size + 1).bit_length()
        self._keys = np.append(keys, np.uint64(0))
        self._table = np.full(1 << self._bits, self.size, np.int32)
        waiting = np.arange(self.size)
        slots = self._first_slots(keys)
        while len(waiting):
            free = self._table[slots] == self.size
            self._table[slots[free]] = waiting[free]
            unplaced = self._table[slots] != waiting
            waiting = waiting[unplaced]
            slots = (slots[unplaced] + 1) % len(self._table)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position in the set, or `size` for a key that is absent."""
        keys = keys.view(np.uint64)
        slots = self._first_slots(keys)
        found = self._table[slots].astype(np.intp)
        searching = np.flatnonzero((found != self.size) & (self._keys[found] != keys))
        slots = slots[searching]
        while len(searching):
            slots = (slots + 1) % len(self._table)
            found[searching] = held = self._table[slots]
            other = (held != self.size) & (self._keys[held] != keys[searching])
            searching, slots = searching[other], slots[other]
        return found

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> (64 - self._bits)).view(np.int64)
