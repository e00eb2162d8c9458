"""Count the BPE tokens of every prefix of a word using dynamic programming.

A token sequence is a word's encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair on its own yields the same two tokens. So exactly one of the tokens ending at a
position can follow the last token of the preceding prefix. It is stored as the position's last
token, and the count is that prefix's count plus one. Merges are never applied to the word itself.

For tokenizers with an end-of-word marker, a prefix has two counts: *open*, as the start of a longer
word, and *closed*, as a complete word. Closed counts are derived from open ones in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from airlytics.llm.arrays import HashTable, PackedTexts

# (token bytes, end-of-word flag)
Token = tuple[bytes, bool]
_PAIR_CACHE_SIZE = 500_000
# Processing is vectorized across words, one byte per step. The longest few finish in a scalar loop.
_SMALL_BATCH_WORDS = 16


class PrefixCounter:
    """Counts prefix tokens from merges in ascending rank order, each producing a unique token."""

    def __init__(self, merges: Sequence[tuple[Token, Token]]) -> None:
        # Token ids are assigned in merge order, so an id is also a rank.
        tokens = [
            (bytes([byte]), closed) for closed in (False, True) for byte in range(256)
        ]
        self._singles = len(tokens)
        tokens += [(left + right, closed) for (left, _), (right, closed) in merges]
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        self._parts = [(vocab[left], vocab[right]) for left, right in merges]
        self._merged = {
            pair: token_id for token_id, pair in enumerate(self._parts, self._singles)
        }
        if len(vocab) < len(tokens) or any(max(p) > n for p, n in self._merged.items()):
            raise ValueError(
                "Each token must be made by one merge, after those of its parts."
            )
        self._start = len(tokens)
        self._verdicts: dict[int, bool] = {}
        self._index(tokens)

    def closed_counts(self, words: PackedTexts) -> np.ndarray:
        """Return the token count of the prefix ending at each byte, encoded as a complete word."""
        # Cell 2i holds the open prefix ending at byte i, and cell 2i + 1 the closed one. A
        # sentinel cell at index -1 represents the empty prefix.
        last_tokens = np.append(self._longest_tokens(words), self._start)
        counts = np.zeros(len(last_tokens), np.int32)
        positions = words.offsets[:-1]
        ends = words.offsets[1:]
        length = 1
        while len(positions) > _SMALL_BATCH_WORDS:
            cells = np.concatenate([2 * positions, 2 * positions + 1])
            while len(cells):
                tokens = last_tokens[cells]
                sizes = self._sizes[tokens]
                prev_cells = np.where(sizes < length, (cells & ~1) - 2 * sizes, -1)
                counts[cells] = counts[prev_cells] + 1
                cells = cells[~self._may_follow(last_tokens[prev_cells], tokens)]
                last_tokens[cells] = self._next_shorter[last_tokens[cells]]
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            length = length + 1
        for position, end in zip(positions.tolist(), ends.tolist()):
            self._finish(
                last_tokens, counts, 2 * (position - length + 1), 2 * position, 2 * end
            )
        return counts[1::2]

    def _finish(
        self,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        word_start: int,
        start: int,
        end: int,
    ) -> None:
        """Fill cells ``[start, end)`` for the word whose first cell is ``word_start``."""
        for cell in range(start, end):
            token = last_tokens.item(cell)
            while True:
                prev_cell = (cell & ~1) - 2 * self._sizes.item(token)
                prev_cell = prev_cell if prev_cell >= word_start else -1
                if self._verdict(last_tokens.item(prev_cell) << 32 | token):
                    break
                token = self._next_shorter.item(token)
            last_tokens[cell], counts[cell] = token, counts.item(prev_cell) + 1

    def _index(self, tokens: Sequence[Token]) -> None:
        """Build a trie and suffix links for the tokens that can appear in an encoding."""
        reachable = [True] * self._singles
        for token_id, (left, right) in enumerate(self._parts, self._singles):
            parts_reachable = reachable[left] and reachable[right]
            reachable.append(
                parts_reachable and self._stay_apart(left, right, until=token_id)
            )
        vocab = {
            token: token_id
            for token_id, token in enumerate(tokens)
            if reachable[token_id]
        }
        self._sizes = np.array([len(token_bytes) for token_bytes, _ in tokens])
        self._next_shorter = np.zeros(len(tokens), np.int64)
        edges: dict[int, int] = {}
        terminals = {}
        for (token_bytes, closed), token_id in vocab.items():
            suffixes = (
                (token_bytes[start:], closed) for start in range(1, len(token_bytes))
            )
            self._next_shorter[token_id] = next(
                (vocab[s] for s in suffixes if s in vocab), token_id
            )
            node = 0
            for byte in token_bytes:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminals[int(closed), node] = token_id
        self._trie = HashTable(
            np.array(list(edges)), np.array(list(edges.values()), np.int32), 0
        )
        self._token_at = np.full((2, len(edges) + 1), -1, np.int32)
        self._token_at[tuple(zip(*terminals))] = list(terminals.values())

    def _longest_tokens(self, words: PackedTexts) -> np.ndarray:
        """Return the longest open and closed tokens ending at each byte."""
        longest = np.zeros((len(words.data), 2), np.int64)
        word_ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
        positions = np.arange(len(words.data))
        nodes = np.zeros(len(words.data), np.int32)
        while len(positions):
            nodes = self._trie.get(nodes.astype(np.int64) << 8 | words.data[positions])
            for closed in (0, 1):
                tokens = self._token_at[closed][nodes]
                match_idx = np.flatnonzero(tokens >= 0)
                longest[positions[match_idx], closed] = tokens[match_idx]
            active = np.flatnonzero(
                (nodes > 0) & (positions + 1 < word_ends[positions])
            )
            positions = positions[active] + 1
            nodes = nodes[active]
        return longest

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, inverse = np.unique(left << 32 | right, return_inverse=True)
        return np.fromiter(map(self._verdict, pairs.tolist()), bool, len(pairs))[
            inverse
        ]

    def _verdict(self, pair: int) -> bool:
        """Return whether a token pair, packed as ``left << 32 | right``, is compatible."""
        is_valid = self._verdicts.get(pair)
        if is_valid is None:
            if len(self._verdicts) > _PAIR_CACHE_SIZE:
                self._verdicts.clear()
            left, right = divmod(pair, 1 << 32)
            is_valid = self._verdicts[pair] = left == self._start or self._stay_apart(
                left, right
            )
        return is_valid

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse order. A pair spanning the boundary takes precedence
        over the merge just undone if it has a lower rank, or has the same rank and is further left.
        """
        while self._merged.get((left, right), math.inf) >= until:
            if max(left, right) < self._singles:
                return True
            if left > right:
                until = left
                left = self._parts[left - self._singles][1]
            else:
                until = right + 1
                right = self._parts[right - self._singles][0]
        return False
