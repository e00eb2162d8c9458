"""Word tokenization and hashing of words and n-grams.

A word is a maximal run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z
lowercased. ASCII punctuation and whitespace are ignored, and no language-specific rules are needed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from airlytics.llm.arrays import (
    GOLDEN_RATIO_64,
    PackedTexts,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.arange(256) >= 128
_IS_WORD_BYTE[list((string.ascii_letters + string.digits).encode())] = True
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """Flattened words of a batch of texts. The words of text ``i`` start at ``offsets[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = PackedTexts.of(texts)
        self._lowered = PackedTexts(_LOWERCASE_TABLE[data], text_offsets)
        is_word_byte = _IS_WORD_BYTE[data]
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = parent_indices(self.counts)
        self.hashes = hash_ranges(self._lowered.data, self.starts, self.ends)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the lowercased bytes of the words at ``indices``."""
        return self._lowered.cut(self.starts[indices], self.ends[indices]).to_arrow()

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and ``length``-byte prefix hashes of words over ``length`` bytes long."""
        indices = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[indices]
        return indices, ~hash_ranges(self._lowered.data, starts, starts + length)

    def grams(self, pattern: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram with word offsets ``pattern`` in a text.

        ``(0, 1, 2)`` produces trigrams, and ``(0, 2)`` produces skip-grams with a one-word gap.
        """
        count = max(len(self.hashes) - pattern[-1], 0)
        hashes = np.zeros(count, np.uint64)
        for offset in pattern:
            hashes += np.uint64(offset)
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[offset : offset + count]
        start_indices = np.flatnonzero(self.rows[:count] == self.rows[pattern[-1] :])
        return start_indices, hashes[start_indices]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, processing eight bytes at a time."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    if len(long_ranges):
        chunk_counts = (lengths[long_ranges] - 1) // 8
        offsets = 8 * concat_ranges(1, chunk_counts)
        range_ids = np.repeat(long_ranges, chunk_counts)
        chunks = (
            windows[starts[range_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
        )
        chunk_hashes = mix64(chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_ranges] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]
        )
    return hashes
