"""Byte-level byte-pair encoding (BPE) and decoding using the ranks in a ``.tiktoken`` file.

Encoding and decoding are column functions, so neither needs a shuffle. Each task pre-tokenizes a
block of texts into pieces and encodes each distinct piece once. Pieces are bucketed by length into
padded matrices. On each pass, every row merges its leftmost lowest-rank pair, shifts the remaining
tokens left, and looks up the two new pairs in a hash table. Fully merged rows are removed.
"""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce

from airlytics.llm.arrays import (
    HashTable,
    PackedTexts,
    to_list_array,
    lengths_to_offsets,
)
from airlytics.llm.pieces import PreTokenizer
from airlytics.llm.tasks import map_column, share, to_utf8_bytes

# Sentinel for padding and unmergeable pairs. Sorts after every valid rank.
_NO_RANK = np.iinfo(np.int32).max
# Merging a row is quadratic in its width, so pieces longer than the last width use a heap instead.
_PADDED_WIDTHS = (1, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)


class ByteBpe:
    """A tokenizer whose ids match ``tiktoken`` with the spaced pattern from ``pieces``.

    Rows are processed independently: duplicates get the same result and other columns are ignored.
    ``ranks_file`` is read once on the driver and broadcast, at a few hundred bytes per token.
    """

    def __init__(self, spark: SparkSession, ranks_file: str) -> None:
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self._codec = share(spark, Codec(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text gives an empty array.

        Special tokens are not recognized: their strings are encoded as ordinary text.
        """
        codec = self._codec
        return map_column(
            lambda texts: codec.value.encode(texts), to_utf8_bytes(text), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null arrays, null ids and unknown ids produce no bytes."""
        codec = self._codec
        ids_or_empty = coalesce(ids, array()).cast("array<int>")
        return map_column(
            lambda id_lists: codec.value.decode(id_lists), ids_or_empty, "binary"
        )

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in a single UDF, returning a struct of ``ids`` and ``decoded`` bytes.

        If ``packed``, ids are contiguous little-endian 32-bit integers, the layout that training
        jobs memory-map.
        """
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            decoded = codec.value.decode(ids)
            if packed:
                flat_ids = ids.values.to_numpy().astype("<u4")
                ids = PackedTexts(
                    flat_ids.view(np.uint8), ids.offsets.to_numpy() * np.int64(4)
                ).to_arrow()
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        ids_type = "binary" if packed else "array<int>"
        return map_column(
            encode_and_decode, to_utf8_bytes(text), f"ids {ids_type}, decoded binary"
        )


class Codec:
    """Encodes and decodes blocks of rows using the lookup tables of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._splitter = PreTokenizer()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 2)]
        )
        # Two tokens can merge if their concatenation is a token. That token's id is the merge rank.
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs = np.fromiter(merges, np.int64)
        merge_ranks = np.fromiter(merges.values(), np.int32)
        self._merges = HashTable(pairs, merge_ranks, _NO_RANK)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        packed_texts = PackedTexts.of(texts)
        pieces = self._splitter.spaced(packed_texts)
        dict_array = pieces.to_arrow().dictionary_encode()
        ids_by_piece = self._encode_pieces(PackedTexts.of(dict_array.dictionary)).take(
            dict_array.indices
        )
        piece_offsets = np.searchsorted(pieces.offsets, packed_texts.offsets)
        return to_list_array(
            ids_by_piece.offsets.to_numpy()[piece_offsets], ids_by_piece.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
        tokens = PackedTexts.of(self._spellings.take(np.minimum(ids, unknown_id)))
        token_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return PackedTexts(tokens.data, tokens.offsets[token_offsets]).to_arrow()

    def _encode_pieces(self, pieces: PackedTexts) -> pa.Array:
        # A piece never has more tokens than bytes, so merged ids can be written back in place.
        ids = np.append(self._byte_ids[pieces.data], np.int32(_NO_RANK))
        starts = pieces.offsets[:-1]
        lengths = np.diff(pieces.offsets)
        buckets = np.searchsorted(_PADDED_WIDTHS, lengths)
        for bucket, width in enumerate(_PADDED_WIDTHS[1:], 1):
            rows = np.flatnonzero(buckets == bucket)[:, None]
            columns = np.arange(width)
            indices = np.where(columns < lengths[rows], starts[rows] + columns, -1)
            ids[indices] = self._merge_rows(ids[indices])
        for row in np.flatnonzero(buckets == len(_PADDED_WIDTHS)):
            indices = slice(starts[row], starts[row] + lengths[row])
            ids[indices] = self._merge_long(ids[indices].tolist())
        is_token = ids != _NO_RANK
        return to_list_array(
            lengths_to_offsets(is_token)[pieces.offsets], ids[is_token]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get(left.astype(np.int64) << 32 | right)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of a padded matrix until no mergeable pairs remain."""
        merged, rows = np.full_like(ids, _NO_RANK), np.arange(len(ids))
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            done = min_rank == _NO_RANK
            merged[rows[done], : ids.shape[1] - 2] = ids[done, 1:-1]
            rows, ids, ranks, pos, min_rank = (
                arr[~done] for arr in (rows, ids, ranks, pos, min_rank)
            )

            row_idx = np.arange(len(rows))
            before_merge = np.arange(ranks.shape[1]) < pos[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[row_idx, pos] = min_rank
            ranks[row_idx, pos - 1] = self._rank(ids[row_idx, pos - 1], min_rank)
            ranks[row_idx, pos] = self._rank(min_rank, ids[row_idx, pos + 1])
        return merged

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long piece using a heap, in the same order as ``_merge_rows``.

        Positions freed by a merge are filled with padding.
        """
        size, rank_cache = len(ids), {}
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        ids.append(_NO_RANK)

        def get_pair_rank(pos: int) -> int:
            pair = ids[pos] << 32 | ids[next_pos[pos]]
            if pair not in rank_cache:
                rank_cache[pair] = int(self._merges.get(np.array([pair]))[0])
            return rank_cache[pair]

        heap = sorted(get_pair_rank(pos) << 32 | pos for pos in range(size))
        while heap[0] >> 32 != _NO_RANK:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank == get_pair_rank(pos):
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos], next_pos[pos] = (
                    rank,
                    _NO_RANK,
                    next_pos[removed_pos],
                )
                prev_pos[next_pos[pos]] = pos
                for changed_pos in {max(prev_pos[pos], 0), pos}:
                    heapq.heappush(heap, get_pair_rank(changed_pos) << 32 | changed_pos)
        return ids[:size]
