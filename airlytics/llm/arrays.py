"""Ragged arrays, hashing and hash tables in NumPy, for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 * 1024**2
# The 64-bit golden ratio and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class PackedTexts(NamedTuple):
    """Byte strings laid end to end: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> PackedTexts:
        """A view of an Arrow array of texts or bytes without nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """The strings as an Arrow array of bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        wide = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return wide.cast(pa.binary())

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The string in which each byte position lies."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> PackedTexts:
        """A copy of the byte ranges, one string for each."""
        lengths = ends - starts
        parts = (
            self.data[concat_ranges(starts[part], lengths[part])]
            for part in slice_by_size(lengths, 2**18)
        )
        return PackedTexts(
            np.concatenate([self.data[:0], *parts]), lengths_to_offsets(lengths)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each range, all in one array."""
    offsets = lengths_to_offsets(lengths)
    found = np.repeat(starts - offsets[:-1], lengths)
    found += np.arange(offsets[-1])
    return found


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end: the item to which each element belongs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and where the last one ends."""
    begins = np.ones(len(keys[0]) + 1, bool)
    begins[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(begins)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to ``limit`` at most. A larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_blocks(array: pa.Array) -> Iterator[slice]:
    """Runs of whole texts or lists that are small enough to be worked on at once."""
    measure = pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    return slice_by_size(measure(array).fill_null(0).to_numpy(), BLOCK_BYTES)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uint64_windows(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on, as one integer. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{order}u8", padded, strides=(1,))


class HashTable:
    """A fixed map from distinct 64-bit keys to numbers that looks up whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float) -> None:
        bits = max(15, (4 * len(keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._missing = missing
        keys = keys.astype(np.uint64)
        homes = self._home(keys)
        order = np.argsort(homes)
        steps = np.arange(len(keys))
        # Linear probing: a key takes its home slot, or the one after the key before it.
        slots = np.maximum.accumulate(homes[order] - steps) + steps
        size = max(2**bits, slots.max(initial=0) + 1) + 1
        self._keys = np.zeros(size, np.uint64)
        self._values = np.full(size, missing, values.dtype)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    @classmethod
    def of(cls, members: np.ndarray | pa.ChunkedArray) -> HashTable:
        """A set: the map that is true for its members and false for all other keys."""
        keys = np.unique(members)
        return cls(keys, np.ones(len(keys), bool), False)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ``missing``, which no key of the table may have."""
        wanted = keys.ravel().view(np.uint64)
        slots = self._home(wanted)
        found = self._values[slots]
        unsure = np.flatnonzero(found != self._missing)
        while len(unsure):
            unsure = unsure[self._keys[slots[unsure]] != wanted[unsure]]
            slots[unsure] += 1
            found[unsure] = self._values[slots[unsure]]
            unsure = unsure[found[unsure] != self._missing]
        return found.reshape(keys.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)
