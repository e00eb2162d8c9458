"""Minimizer-based grouping keys (anchors) for sliding windows of text.

A window's anchor is the minimum hash of its half-width substrings, so identical windows always
share an anchor and adjacent windows usually do. A *fragment* is a run of consecutive windows with
the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from airlytics.llm.arrays import (
    GOLDEN_RATIO_64,
    HashTable,
    PackedTexts,
    uint64_windows,
    concat_ranges,
    run_offsets,
)
from airlytics.llm.words import hash_ranges

# Number of windows hashed per batch. Also the maximum number of windows in a fragment.
_HASH_BATCH_SIZE = 2**15


class Fragments(NamedTuple):
    """The start byte offset, window count and anchor of each fragment."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: PackedTexts, width: int) -> Fragments:
        """Group all ``width``-byte windows of the texts into fragments."""
        tail_lengths = np.minimum(np.diff(texts.offsets), width - 1)
        is_valid_start = np.ones(len(texts.data), bool)
        is_valid_start[
            concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
        ] = False
        batches = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ]
        for start in range(0, len(is_valid_start) - width + 1, _HASH_BATCH_SIZE):
            anchors = _compute_anchors(
                texts.data[start : start + _HASH_BATCH_SIZE + width - 1], width
            )
            bounds = run_offsets(anchors, is_valid_start[start : start + len(anchors)])
            valid = np.flatnonzero(is_valid_start[start + bounds[:-1]])
            batches.append(
                (start + bounds[valid], np.diff(bounds)[valid], anchors[bounds[valid]])
            )
        return cls(*map(np.concatenate, zip(*batches)))

    def split(
        self, hot_anchors: HashTable, texts: PackedTexts, width: int
    ) -> Fragments:
        """Split fragments with a hot anchor into single windows, rekeyed by full-window hash."""
        is_hot = hot_anchors.get(self.anchors)
        starts = concat_ranges(self.starts[is_hot], self.windows[is_hot])
        rekeyed = (
            starts,
            np.ones_like(starts),
            hash_ranges(texts.data, starts, starts + width),
        )
        return Fragments(
            *(np.concatenate([old[~is_hot], new]) for old, new in zip(self, rekeyed))
        )


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    ngram_size = (width + 1) // 2
    uint64_view = uint64_windows(data)
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        excess_bits = np.uint64(8 * max(offset + 8 - ngram_size, 0))
        hashes += (
            uint64_view[offset : offset + len(hashes)] << excess_bits >> excess_bits
        )
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    span, num_ngrams = 1, width - ngram_size + 1
    while step := min(span, num_ngrams - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
