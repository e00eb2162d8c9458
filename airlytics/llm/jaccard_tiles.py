"""Per-task pruning and verification for the similarity join. Input rows must be sorted by tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from airlytics.llm.arrays import (
    PackedTexts,
    iter_blocks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from airlytics.llm.minhash import SimilarityConfig
from airlytics.llm.tasks import Batches, rebatch_by_key
from airlytics.operators.components import min_connected_nodes

PRUNED_SCHEMA = "tile long, place int, node long, partners binary"
VERIFIED_SCHEMA = "a long, b long, links long"
_PAIR_BATCH_SIZE = 2**18
_COLUMN_BATCH_SIZE = 2**12


def prune_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Prune each tile's candidate pairs and yield the nodes that still belong to a pair.

    ``side`` is 0 when a tile compares a chunk with itself, and 1 or 2 when it compares two chunks.
    ``place`` is a node's position in its tile. Bit ``i`` of ``partners`` marks a candidate pair
    with the node at position ``i``.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tiles, sides, bands = (
            batch[name].to_numpy() for name in ("tile", "side", "band")
        )
        signatures = (
            PackedTexts.of(batch["signature"])
            .data.view(np.uint16)
            .reshape(len(batch), -1)
        )
        band_hashes = similarity.band_hashes(signatures)
        tile_offsets = run_offsets(tiles)
        positions = concat_ranges(0, np.diff(tile_offsets))
        tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        side_offsets = run_offsets(tiles, sides)
        side_ends = np.repeat(side_offsets[1:], np.diff(side_offsets))
        candidate_starts = np.where(sides == 0, np.arange(len(batch)) + 1, side_ends)

        mask_offsets = lengths_to_offsets(positions[tile_ends - 1] // 8 + 1)
        mask_bits = np.zeros(8 * mask_offsets[-1], bool)
        is_paired = np.zeros(len(batch), bool)
        for rows in slice_by_size(tile_ends - candidate_starts, _PAIR_BATCH_SIZE):
            counts = tile_ends[rows] - candidate_starts[rows]
            left = rows.start + parent_indices(counts)
            right = concat_ranges(candidate_starts[rows], counts)
            for band, hashes in enumerate(band_hashes[: bands[rows].max()]):
                is_new_pair = (hashes[left] != hashes[right]) | (bands[left] <= band)
                left = left[is_new_pair]
                right = right[is_new_pair]
            candidates = similarity.survivors(signatures, left, right)
            mask_bits[
                8 * mask_offsets[left[candidates]] + positions[right[candidates]]
            ] = True
            is_paired[left[candidates]] = is_paired[right[candidates]] = True
        partner_masks = PackedTexts(np.packbits(mask_bits), mask_offsets).to_arrow()
        columns = [tiles, positions.astype(np.int32), batch["node"], partner_masks]
        yield pa.record_batch(columns, ["tile", "place", "node", "partners"]).filter(
            is_paired
        )


def verify_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Verify each tile's candidate pairs using exact Jaccard similarity.

    For each matched node ``a``, yield the smallest node ``b`` of its connected component within
    the tile and the number of rows it matches, as ``links``.
    """
    for batch in rebatch_by_key(batches, "tile"):
        texts = batch["text"]
        shingle_sets = pa.concat_arrays(
            [similarity.shingle_sets(texts[block]) for block in iter_blocks(texts)]
        )
        positions, nodes, copies = (
            batch[name].to_numpy() for name in ("place", "node", "copies")
        )
        masks = PackedTexts.of(batch["partners"])
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        link_counts = np.zeros(len(batch), np.int64)
        min_nodes = np.zeros(len(batch), np.int64)
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            tile_masks = masks.data[masks.offsets[start] : masks.offsets[end]].reshape(
                end - start, -1
            )
            pairs = np.stack(
                np.nonzero(np.unpackbits(tile_masks, axis=1)[:, positions[start:end]])
            )
            pairs = pairs[
                :, _jaccard(shingle_sets[start:end], *pairs) >= similarity.threshold
            ]
            np.add.at(
                link_counts, start + pairs.ravel(), copies[start + pairs[::-1].ravel()]
            )
            min_nodes[start:end] = nodes[
                start + min_connected_nodes(pairs, end - start)
            ]
        yield pa.record_batch(
            [nodes, min_nodes, link_counts], ["a", "b", "links"]
        ).filter(link_counts > 0)


def _jaccard(
    shingle_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair using bitmaps of shared shingles."""
    sizes = np.diff(shingle_sets.offsets.to_numpy()).astype(np.int64)
    _, shingle_ids, doc_freqs = np.unique(
        shingle_sets.flatten(), return_inverse=True, return_counts=True
    )
    # A shingle found in all sets is in every intersection; one found in a single set is in none.
    is_informative = (doc_freqs > 1) & (doc_freqs < len(shingle_sets))
    intersection_sizes = np.full(
        len(left), np.count_nonzero(doc_freqs == len(shingle_sets))
    )
    cells = np.flatnonzero(is_informative[shingle_ids])
    rows = parent_indices(sizes)[cells]
    columns = lengths_to_offsets(is_informative)[shingle_ids[cells]]
    for start in range(0, np.count_nonzero(is_informative), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        membership = np.zeros(
            (len(shingle_sets), (columns[in_batch].max() - start) // 64 * 64 + 64), bool
        )
        membership[rows[in_batch], columns[in_batch] - start] = True
        for bitmaps in np.packbits(membership, axis=1).view(np.uint64).T:
            intersection_sizes += np.bitwise_count(bitmaps[left] & bitmaps[right])
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
