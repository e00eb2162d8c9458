"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy ("Bayesian locality sensitive hashing for fast
similarity search", VLDB 2012). Two signatures match at a given position with probability equal to
the Jaccard similarity. Under a uniform prior, ``m`` matches in ``n`` values give the posterior
Beta(m + 1, n - m + 1). A pair is pruned once too little posterior mass lies above the threshold.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from airlytics.llm.arrays import (
    GOLDEN_RATIO_64,
    PackedTexts,
    to_list_array,
    mix64,
    lengths_to_offsets,
    run_offsets,
    slice_by_size,
)
from airlytics.llm.words import Words, hash_ranges

SKETCH_SCHEMA = "size int, digest binary, signature binary"
VALUE_BYTES = 2
_HASH_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate detection and LSH candidate generation.

    Signatures have ``bands`` bands of ``band_values`` values each. With the defaults, a pair at the
    threshold shares no band in three cases per million. The miss rate is far lower for more similar
    pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    # Prune a pair when its posterior probability of meeting the threshold falls below this value.
    tolerance: float = 1e-6
    values_per_step: int = 16

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values

    def least_agreements(self) -> dict[int, int]:
        """Map the number of values compared to the minimum matches needed to keep a pair."""
        steps = [
            *range(self.values_per_step, self.values, self.values_per_step),
            self.values,
        ]
        return {
            n: sum(posterior < self.tolerance for posterior in self.posteriors(n))
            for n in steps
        }

    def posteriors(self, num_compared: int) -> list[float]:
        """Return the probability of meeting the threshold given 0 to ``num_compared`` matches."""
        # The upper tail of a beta distribution equals the lower tail of a binomial distribution.
        trials, t = num_compared + 1, self.threshold
        pmf = (
            math.comb(trials, m) * t**m * (1 - t) ** (trials - m) for m in range(trials)
        )
        return list(accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct shingle hashes of each text. Sets are never empty.

        A text with too few words gets a single shingle of all its words. A text with no words gets
        a single hash of its raw bytes.
        """
        words, raw = Words(texts), PackedTexts.of(texts)
        shingle_starts, hashes = words.grams(range(self.shingle_words))
        offsets = np.searchsorted(shingle_starts, words.offsets)
        short_rows = np.flatnonzero(offsets[1:] == offsets[:-1])
        text_hashes = hash_ranges(
            raw.data, raw.offsets[short_rows], raw.offsets[short_rows + 1]
        )
        text_hashes[words.counts[short_rows] > 0] = 0
        for i in range(self.shingle_words - 1):
            has_word = words.counts[short_rows] > i
            text_hashes[has_word] = (
                text_hashes[has_word]
                + words.hashes[words.offsets[short_rows[has_word]] + i]
            ) * GOLDEN_RATIO_64
        hashes = np.insert(hashes, offsets[short_rows], text_hashes)
        offsets = lengths_to_offsets(np.maximum(np.diff(offsets), 1))
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = np.zeros(len(hashes) + 1, bool)
        distinct_mask[run_offsets(hashes)] = distinct_mask[offsets] = True
        return to_list_array(
            lengths_to_offsets(distinct_mask)[offsets], hashes[distinct_mask[:-1]]
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle set ``size``, 128-bit ``digest`` and MinHash ``signature``."""
        shingle_sets = self.shingle_sets(texts)
        shingles = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy()
        seeds = mix64(shingles).astype(np.uint32) | 1
        multipliers = mix64(np.arange(1, self.values + 1)).astype(np.uint32) | 1
        min_hashes = np.empty((self.values, len(texts)), np.uint32)
        for rows in slice_by_size(np.diff(offsets), _HASH_BATCH_SIZE):
            batch_seeds = seeds[offsets[rows.start] : offsets[rows.stop]]
            starts = offsets[rows] - offsets[rows.start]
            hashes = np.empty_like(batch_seeds)
            for multiplier, minima in zip(multipliers, min_hashes[:, rows]):
                np.minimum.reduceat(
                    np.multiply(batch_seeds, multiplier, out=hashes), starts, out=minima
                )
        signatures = np.ascontiguousarray(mix64(min_hashes).T, np.uint16)
        shingles_by_text = np.split(shingles, offsets[1:-1])
        digests = [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in shingles_by_text
        ]
        columns = [
            np.diff(offsets),
            digests,
            [signature.tobytes() for signature in signatures],
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "signature"])

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature into an array of shape (bands, signatures)."""
        hashes = np.zeros((self.bands, len(signatures)), np.uint64)
        for i in range(self.band_values):
            hashes = mix64(hashes + signatures[:, i :: self.band_values].T)
        return hashes

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare signatures incrementally and return the indices of pairs that are not pruned."""
        candidates = np.arange(len(left))
        match_counts = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self.least_agreements().items():
            chunk = signatures[:, start:end]
            match_counts += np.count_nonzero(
                chunk[left[candidates]] == chunk[right[candidates]], axis=1
            )
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
            start = end
        return candidates
