"""Exact token counts for texts and all their prefixes, computed without encoding them.

For each text, a task builds a table with the token count of every character prefix. The total
count and the longest prefix within any token budget are looked up in that table. Truncating a list
of token IDs is not equivalent: a partial word tokenizes differently and can produce more tokens
than the full word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers.normalizers import NFC, Lowercase

from airlytics.llm.arrays import PackedTexts, to_list_array
from airlytics.llm.pieces import BARE_PATTERN, CONTRACTIONS, PreTokenizer, is_char_start
from airlytics.llm.prefix_table import PrefixCounter, Token
from airlytics.llm.tasks import map_column, share, to_utf8_bytes

# Uppercase letters that Arrow lowercases differently: the dotted I and those added in Unicode 17.
_RARE_CAPITALS = "[İ\ua7ce\ua7d2\ua7d4\U00016ea0-\U00016eb8]"
# In a vocabulary file these bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class TokenCounter:
    """Token counter matching ``tokenizers`` for a lowercasing BPE model with an end-of-word suffix.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token.
    Null text is treated as empty and has no tokens. Positions are character offsets into the
    NFC-normalized text, which is usually identical to the input.

    Each row is processed independently and in full, so duplicates get the same result and other
    columns have no effect. ``tokenizer_file`` is read once on the driver and broadcast.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        self._tables = share(
            spark, PrefixTableBuilder(json.loads(Path(tokenizer_file).read_bytes()))
        )

    def prefix_counts(self, text: Column | str) -> Column:
        """Return an array whose element ``i`` is the token count of the first ``i`` characters."""
        builder_bc = self._tables

        def count_prefix_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                builder_bc.value.of(builder_bc.value.composed(texts)),
                pa.list_(pa.int32()),
            )

        return map_column(count_prefix_tokens, to_utf8_bytes(text), "array<int>")

    def measure(self, text: Column | str, budgets: Sequence[int] = ()) -> Column:
        """Return a struct of ``n_tokens`` and ``fitting_chars`` (max prefix length per budget)."""
        builder_bc = self._tables

        def measure_texts(texts: pa.Array) -> pa.Array:
            tables = builder_bc.value.of(builder_bc.value.composed(texts))
            totals = pa.array([counts[-1] for counts in tables], pa.int64())
            lengths = [
                _longest_prefix_within_budget(counts, budget)
                for counts in tables
                for budget in budgets
            ]
            fitting_chars = to_list_array(
                np.arange(len(tables) + 1) * len(budgets), pa.array(lengths, pa.int64())
            )
            return pa.StructArray.from_arrays(
                [totals, fitting_chars], ["n_tokens", "fitting_chars"]
            )

        return map_column(
            measure_texts,
            to_utf8_bytes(text),
            "n_tokens long, fitting_chars array<long>",
        )

    def truncate(self, text: Column | str, budget: int) -> Column:
        """Truncate each text to its longest prefix with at most ``budget`` tokens."""
        builder_bc = self._tables

        def truncate_texts(texts: pa.Array) -> pa.Array:
            normalized = builder_bc.value.composed(texts)
            ends = (
                _longest_prefix_within_budget(counts, budget)
                for counts in builder_bc.value.of(normalized)
            )
            return pa.array(
                [full_text[:end] for full_text, end in zip(normalized, ends)],
                pa.string(),
            )

        return map_column(truncate_texts, to_utf8_bytes(text), "string")


class PrefixTableBuilder:
    """Builds prefix token count tables for a block of texts from a parsed ``tokenizer.json``."""

    def __init__(self, config: dict[str, Any]) -> None:
        _validate_tokenizer_config(config)
        self._splitter = PreTokenizer()
        self._words = PrefixCounter(_merges(config["model"]))
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )

    def composed(self, texts: pa.Array) -> list[str]:
        """Normalize texts to NFC with the tokenizer's Unicode tables, preserving special tokens."""

        def normalize(text: str) -> str:
            parts = self._special.split(text)
            parts[::2] = map(NFC().normalize_str, parts[::2])
            return "".join(parts)

        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return [
            t if unicodedata.is_normalized("NFC", t) else normalize(t) for t in decoded
        ]

    def of(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the prefix token counts of each NFC text, starting with the empty prefix."""
        # An incomplete special token is tokenized as plain text appended to the preceding segment.
        split_texts = [[*self._special.split(text), ""] for text in texts]
        segmented = [list(zip(parts[::2], parts[1::2])) for parts in split_texts]
        plain_counts = iter(
            self._plain(
                [
                    plain + special[:-1]
                    for segments in segmented
                    for plain, special in segments
                ]
            )
        )
        tables = []
        for segments in segmented:
            chunks = [np.zeros(1, np.int32)]
            for plain, special in segments:
                chunks.append(chunks[-1][-1] + next(plain_counts))
                if special:
                    preceding_count = (
                        chunks[-1][len(plain) - 1] if plain else chunks[-2][-1]
                    )
                    chunks.append(np.array([preceding_count + 1], np.int32))
            tables.append(np.concatenate(chunks))
        return tables

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token count after each character, for texts without special tokens."""
        lowered = PackedTexts.of(_lowered(texts))
        pieces, whitespace = self._splitter.bare(lowered)
        encoded = pieces.to_arrow().dictionary_encode()
        deltas = self._gains(encoded.dictionary, encoded.indices.to_numpy()[whitespace])
        cumulative = np.cumsum(
            np.r_[np.int8(0), deltas.take(encoded.indices).values], dtype=np.int32
        )
        is_char_end = np.append(is_char_start(lowered.data)[1:], True)
        tables = []
        for text, start, end in zip(texts, lowered.offsets, lowered.offsets[1:]):
            counts = (
                cumulative[start + 1 : end + 1][is_char_end[start:end]]
                - cumulative[start]
            )
            if len(counts) > len(text):
                # The dotted capital I is the only character that lowercases to two characters.
                counts = counts[np.cumsum([1 + (char == "İ") for char in text]) - 1]
            tables.append(counts)
        return tables

    def _gains(self, pieces: pa.Array, whitespace_indices: np.ndarray) -> pa.Array:
        """Return the token count delta at each byte of each distinct piece."""
        words = PackedTexts.of(pieces)
        starts = words.offsets[:-1]
        counts = self._words.closed_counts(words)
        # A two-letter contraction missing its last letter splits into an apostrophe and a letter.
        long_contractions = pa.array(
            [b"'" + suffix for suffix in CONTRACTIONS if len(suffix) == 2]
        )
        counts[starts[np.asarray(pc.is_in(pieces, long_contractions))] + 1] = 2
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[starts] = counts[starts]
        is_whitespace = np.bincount(whitespace_indices, minlength=len(pieces)) > 0
        deltas[np.repeat(is_whitespace, np.diff(words.offsets))] = 0
        return to_list_array(words.offsets, deltas)


def _longest_prefix_within_budget(counts: np.ndarray, budget: int) -> int:
    return int(np.flatnonzero(counts <= max(budget, 0))[-1])


def _lowered(texts: list[str]) -> pa.Array:
    array = pa.array(texts, pa.string())
    needs_fallback = pc.match_substring_regex(array, _RARE_CAPITALS)
    replacements = [
        Lowercase().normalize_str(text)
        for text in array.filter(needs_fallback).to_pylist()
    ]
    return pc.replace_with_mask(
        pc.utf8_lower(array), needs_fallback, pa.array(replacements, pa.string())
    )


def _merges(model: dict[str, Any]) -> list[tuple[Token, Token]]:
    escaped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = dict(enumerate(escaped_bytes, 256))
    suffix = model["end_of_word_suffix"]

    def parse_token(vocab_entry: str) -> Token:
        token_bytes = (
            vocab_entry.removesuffix(suffix).translate(byte_decoder).encode("latin-1")
        )
        return token_bytes, vocab_entry.endswith(suffix)

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [(parse_token(left), parse_token(right)) for left, right in pairs]


def _validate_tokenizer_config(config: dict[str, Any]) -> None:
    normalizers = (config.get("normalizer") or {}).get("normalizers", [])
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    if (
        [step["type"] for step in normalizers] != ["NFC", "Replace", "Lowercase"]
        or pre_tokenizers[0].get("pattern") != {"Regex": BARE_PATTERN}
        or not config["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            "The file must describe a lower-casing byte-pair model with word ends."
        )
