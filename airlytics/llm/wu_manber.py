"""Multi-pattern matching (Wu and Manber, 1994) using words as symbols.

A cursor inspects only the block of words ending at its position. The shift table gives how far it
can advance without skipping a match. When the shift is zero, the block hash selects candidate
patterns ending in that block. These are filtered by prefix hash and then verified word by word.
The scan is vectorized over many cursors, each covering its own range of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airlytics.llm.arrays import GOLDEN_RATIO_64, concat_ranges, slice_by_size
from airlytics.llm.words import Words

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 128
_COMPARE_BATCH_SIZE = 2**18


class PatternSet:
    """Distinct, equal-length patterns stored as rows of vocabulary indices."""

    def __init__(
        self, patterns: np.ndarray, vocab: pa.Array, vocab_hashes: np.ndarray
    ) -> None:
        self._patterns, self._spellings = patterns, vocab
        num_patterns, self.length = patterns.shape
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        max_shift = self.length - self._block + 1
        table_bits = min(max((16 * num_patterns * max_shift).bit_length(), 16), 26)
        self._surplus_bits = np.uint64(64 - table_bits)

        word_hashes = vocab_hashes[patterns].ravel()
        ends = np.arange(1, num_patterns + 1) * self.length - 1
        self._shifts = np.full(2**table_bits, min(max_shift, 255), np.uint8)
        for shift in reversed(range(min(max_shift, 255))):
            self._shifts[self._slots(word_hashes, ends - shift)] = shift
        keys = self._bucket_keys(word_hashes, ends)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern index of every match."""
        ends = self._possible_ends(words.hashes)
        ends = ends[words.rows[ends] == words.rows[ends - self.length + 1]]
        keys = self._bucket_keys(words.hashes, ends)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        matches = [np.zeros((2, 0), np.int64)]
        for batch in slice_by_size(bucket_sizes, _COMPARE_BATCH_SIZE):
            starts = np.repeat(ends[batch] - self.length + 1, bucket_sizes[batch])
            pattern_ids = self._by_key[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            for offset in range(self.length):
                expected = self._spellings.take(self._patterns[pattern_ids, offset])
                is_match = np.asarray(
                    pc.equal(words.spelled(starts + offset), expected)
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append(np.stack([starts, pattern_ids]))
        return tuple(np.concatenate(matches, axis=1))

    def _possible_ends(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return candidate match ends: positions with a zero shift, which cursors cannot skip."""
        cursors = np.arange(self.length - 1, len(word_hashes), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(word_hashes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(word_hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _slots(self, word_hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            _hash_trailing_words(word_hashes, ends, self._block) >> self._surplus_bits
        )

    def _bucket_keys(self, word_hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the last block's slot into the high bits and the prefix hash into the low bits."""
        prefix_hashes = _hash_trailing_words(
            word_hashes, ends - self._block, self.length - self._block
        )
        return self._slots(word_hashes, ends) << np.uint64(
            32
        ) | prefix_hashes >> np.uint64(32)


def _hash_trailing_words(
    word_hashes: np.ndarray, ends: np.ndarray, num_words: int
) -> np.ndarray:
    """Hash the ``num_words`` words ending at each position in ``ends``."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(num_words):
        hashes += word_hashes[ends - offset]
        hashes *= GOLDEN_RATIO_64
    return hashes
