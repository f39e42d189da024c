"""Flat numpy views of Arrow text columns, shared by the text operators.

Working on the bytes of many documents at once keeps the per-word cost at a few
nanoseconds instead of a Python object per word. Columns are cut into blocks of
whole documents, so memory follows the block size and never the batch size; only
a single document longer than the block makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 22
SMALL_BLOCK = 1 << 18  # for operators that need many bytes of memory for each byte of text
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def string_parts(column) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; NULL texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


def blocks(column, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, offsets from 0, bytes) for runs of whole documents."""
    offsets, data = string_parts(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span [start, end) of a sequence of 64-bit values, equal for equal content.

    A polynomial in an odd multiplier, summed once over the whole sequence; a
    span's part is moved to position 0 by the multiplier's inverse modulo 2**64.
    """
    global _powers, _inverses
    if len(_powers) <= len(values):
        n = max(len(values), SMALL_BLOCK) + 1
        inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _MULTIPLIER)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse)])
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def gather_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the spans, span after span."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


class HashTable:
    """A read-only map from 64-bit keys to int32 values with vectorised lookup."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys = keys.astype(np.uint64)
        self.bits = max(8, int(np.ceil(np.log2(max(1, len(keys)) * 4))))
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.full(1 << self.bits, -1, np.int32)
        self.probes = 0
        left = np.arange(len(keys))
        while len(left):
            slot = self._slots(keys[left], self.probes)
            free = self.values[slot] < 0
            self.keys[slot[free]] = keys[left[free]]
            self.values[slot[free]] = values[left[free]]
            left = left[self.keys[slot] != keys[left]] if len(left) else left
            self.probes += 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        at = ((keys + np.uint64(1)) * _MULTIPLIER) >> np.uint64(64 - self.bits)
        return ((at + np.uint64(probe)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where the key is absent."""
        keys = keys.astype(np.uint64, copy=False)
        slot = self._slots(keys, 0)
        found = np.where(self.keys[slot] == keys, self.values[slot], -1)
        left = np.flatnonzero((found < 0) & (self.values[slot] >= 0))
        for probe in range(1, self.probes):
            if not len(left):
                break
            slot = self._slots(keys[left], probe)
            hit = self.keys[slot] == keys[left]
            found[left[hit]] = self.values[slot[hit]]
            left = left[~hit & (self.values[slot] >= 0)]
        return found
