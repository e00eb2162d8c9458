"""Batched deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004).

Each bucket of suffixes is sorted to a shallow depth with multikey quicksort, eight bytes at a time.
Suffixes still tied at that depth share a long prefix, which quicksort would scan repeatedly. Each
tied group is instead inserted into a blind trie, which stores only branching positions and so reads
each suffix in full just once. Groups too large for a trie are partitioned further first.

Each step is vectorized across all groups and takes only a few array operations.
"""

from __future__ import annotations

import numpy as np

from airlytics.llm.arrays import (
    uint64_windows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

SHALLOW_DEPTH = 16
MAX_TRIE_SIZE = 32


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of ``data`` by their first ``depth`` bytes. Each must be at least that long.

    ``suffixes`` holds the start positions, and ``bucket_offsets`` divides it into ranges that are
    sorted independently. Returns the sort order and, within that order, the offsets of the runs of
    suffixes whose first ``depth`` bytes are equal.
    """
    reader = _PrefixReader(data, depth)
    order = np.arange(len(suffixes))
    is_tied = np.zeros(len(suffixes) + 1, bool)
    starts, sizes = _shallow_sort(reader, suffixes, order, is_tied, bucket_offsets)
    positions = concat_ranges(starts, sizes)
    ranks = (
        np.repeat(starts, sizes)
        + _BlindTries(reader, suffixes[order[positions]], sizes).ranks()
    )
    rank_order = np.argsort(ranks)
    indices = order[positions][rank_order]
    positions = np.sort(positions)
    order[positions], is_tied[positions] = indices, True
    is_tied[positions[run_offsets(ranks[rank_order])[:-1]]] = False
    return order, np.flatnonzero(~is_tied)


class _PrefixReader:
    """Reads the first ``depth`` bytes of suffixes."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self.depth, self._data = depth, data
        self._eights = uint64_windows(data, ">").astype(np.uint64)
        excess_bytes = [max(offset + 8 - depth, 0) for offset in range(depth)]
        self._masks = np.array(
            [2**64 - 256**count for count in excess_bytes], np.uint64
        )

    def key(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the eight bytes at each offset as an order-preserving integer sort key."""
        return self._eights[suffixes + offsets] & self._masks[offsets]

    def bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._data[suffixes + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first differing bit for each suffix pair, or -1 if equal."""
        offsets = np.arange(0, self.depth, 8)
        diffs = self.key(left[:, None], offsets) ^ self.key(right[:, None], offsets)
        word_idx = (diffs != 0).argmax(axis=1)
        bits = diffs[np.arange(len(left)), word_idx]
        for shift in (1, 2, 4, 8, 16, 32):
            bits |= bits >> np.uint64(shift)
        return np.where(bits != 0, 64 * (word_idx + 1) - np.bitwise_count(bits), -1)


def _shallow_sort(
    reader: _PrefixReader,
    suffixes: np.ndarray,
    order: np.ndarray,
    is_tied: np.ndarray,
    bucket_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort ``order`` in place. Return starts and sizes of groups needing a trie."""
    starts, sizes = bucket_offsets[:-1], np.diff(bucket_offsets)
    depths, trie_groups = np.zeros_like(sizes), [(starts[:0], sizes[:0])]
    rng = np.random.default_rng(0)
    while len(starts):
        all_equal = depths >= reader.depth
        is_tied[concat_ranges(starts[all_equal] + 1, sizes[all_equal] - 1)] = True
        use_trie = ~all_equal & (depths >= SHALLOW_DEPTH) & (sizes <= MAX_TRIE_SIZE)
        trie_groups.append((starts[use_trie], sizes[use_trie]))
        starts, sizes, depths = (
            arr[~all_equal & ~use_trie] for arr in (starts, sizes, depths)
        )

        positions = concat_ranges(starts, sizes)
        groups = parent_indices(sizes)
        indices = order[positions]
        keys = reader.key(suffixes[indices], depths[groups])
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][groups]
        part_ids = 3 * groups + (keys >= pivots) + (keys > pivots)
        order[positions] = np.sort(part_ids << 32 | indices) & 0xFFFFFFFF

        part_sizes = np.bincount(part_ids, minlength=3 * len(sizes))
        unsorted = np.flatnonzero(part_sizes > 1)
        starts, sizes = (
            positions[lengths_to_offsets(part_sizes)[unsorted]],
            part_sizes[unsorted],
        )
        depths = depths[unsorted // 3] + 8 * (unsorted % 3 == 1)
    return tuple(np.concatenate(trie_groups, axis=1))


class _BlindTries:
    """One binary blind trie for each group of suffixes.

    Suffix ``i`` is leaf ``i``, and inserting it may add branch node ``n + i``. ``_links`` stores
    the child pointers of node ``v`` at ``2v`` and ``2v + 1``, with the root pointers at the end.
    """

    _LEAF = np.iinfo(np.int64).max

    def __init__(
        self, reader: _PrefixReader, suffixes: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._prefixes, self._suffixes = reader, suffixes
        n_suffixes = len(suffixes)
        starts = lengths_to_offsets(sizes)[:-1]
        self._roots = 4 * n_suffixes + parent_indices(sizes)
        self._links = np.concatenate([np.zeros(4 * n_suffixes, np.int64), starts])
        self._branch_bits = np.full(2 * n_suffixes, self._LEAF)
        self._leaves = np.ones(2 * n_suffixes, np.int64)
        for offset in range(1, sizes.max(initial=0)):
            starts = starts[sizes > offset]
            sizes = sizes[sizes > offset]
            self._insert(starts + offset)

    def ranks(self) -> np.ndarray:
        """Return the zero-based dense rank of each suffix within its group."""
        ranks = np.zeros_like(self._roots)
        active = np.arange(len(self._roots))
        nodes = self._links[self._roots]
        while len(branch_idx := np.flatnonzero(self._branch_bits[nodes] < self._LEAF)):
            active = active[branch_idx]
            nodes = nodes[branch_idx]
            sides = self._prefixes.bit(self._suffixes[active], self._branch_bits[nodes])
            ranks[active] += sides * self._leaves[self._links[2 * nodes]]
            nodes = self._links[2 * nodes + sides]
        return ranks

    def _insert(self, indices: np.ndarray) -> None:
        """Insert the given suffixes, at most one per trie, skipping any equal to a leaf."""
        nearest = self._links[
            self._descend(indices, np.full(len(indices), self._LEAF), grow=0)
        ]
        bits = self._prefixes.first_difference(
            self._suffixes[indices], self._suffixes[nearest]
        )
        indices = indices[bits >= 0]
        bits = bits[bits >= 0]
        links = self._descend(indices, bits, grow=1)
        branches = len(self._suffixes) + indices
        subtrees = self._links[links]
        sides = self._prefixes.bit(self._suffixes[indices], bits)
        self._branch_bits[branches], self._leaves[branches] = (
            bits,
            self._leaves[subtrees] + 1,
        )
        self._links[2 * branches + sides], self._links[2 * branches + 1 - sides] = (
            indices,
            subtrees,
        )
        self._links[links] = branches

    def _descend(
        self, indices: np.ndarray, stop_bits: np.ndarray, grow: int
    ) -> np.ndarray:
        """Traverse all branches before each suffix's stop bit and return the links reached."""
        links = self._roots[indices]
        active = np.arange(len(indices))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = self._branch_bits[nodes] < stop_bits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            self._leaves[nodes] += grow
            sides = self._prefixes.bit(
                self._suffixes[indices[active]], self._branch_bits[nodes]
            )
            links[active] = 2 * nodes + sides
        return links
