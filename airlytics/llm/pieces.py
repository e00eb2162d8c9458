r"""Vectorized pre-tokenization of UTF-8 text for byte-pair encoding (BPE).

Two common split patterns are implemented with character classes and applied to a whole batch:

spaced  ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
bare    ``'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+``, which drops whitespace
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airlytics.llm.arrays import PackedTexts

BARE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
OTHER, LETTER, NUMBER, BLANK = range(4)
# Contraction suffixes that both patterns keep attached to the apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# All letters and numbers are in the first four Unicode planes.
_CLASSED_POINTS = 0x40000


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


class PreTokenizer:
    """Splits texts into pre-tokens, the pieces that BPE encodes independently."""

    def __init__(self) -> None:
        code_points = np.r_[:0xD800, 0xE000:_CLASSED_POINTS]
        characters = pa.array(list(map(chr, code_points.tolist())))
        self._classes = np.full(_CLASSED_POINTS, OTHER, np.uint8)
        self._classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
        self._classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
        self._classes[_WHITE_SPACE] = BLANK

    def spaced(self, texts: PackedTexts) -> PackedTexts:
        """Split texts with the spaced pattern, preserving every input byte."""
        data = texts.data
        classes, is_start = self._class_runs(texts)
        is_whitespace_end = np.zeros(len(data) + 1, bool)
        is_whitespace_end[1:-1] = (classes[:-1] == BLANK) & (classes[1:] != BLANK)
        is_whitespace_end[texts.offsets] = False
        run_ends = np.flatnonzero(is_whitespace_end)
        # Split the last character off each whitespace run. A plain space joins the next pre-token.
        last_char_idx = run_ends - 1
        for _ in range(2):
            last_char_idx -= ~is_char_start(data[last_char_idx])
        is_start[run_ends[data[last_char_idx] == ord(" ")]] = False
        is_start[last_char_idx] = True
        return PackedTexts(data, _merge_contractions(texts, is_start))

    def bare(self, texts: PackedTexts) -> tuple[PackedTexts, np.ndarray]:
        """Return the bare pattern's pre-tokens and whitespace runs, with a mask of the latter."""
        classes, is_start = self._class_runs(texts)
        is_start[:-1] |= (classes == NUMBER) & is_char_start(texts.data)
        offsets = _merge_contractions(texts, is_start)
        return PackedTexts(texts.data, offsets), classes[offsets[:-1]] == BLANK

    def _class_runs(self, texts: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's character class and a mask of text and class boundaries."""
        data = np.concatenate([texts.data, np.zeros(3, np.uint8)])
        classes = np.r_[self._classes[:128], np.full(128, OTHER, np.uint8)][data]
        lead_idx = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
        for width in (2, 3, 4):
            idx = lead_idx[widths == width]
            code_points = data[idx].astype(np.int32) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | data[idx + offset] & 0x3F
            classes[idx + np.arange(width)[:, None]] = self._classes.take(
                code_points, mode="clip"
            )
        classes = classes[:-3]
        is_start = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_start[1:-1])
        is_start[texts.offsets] = True
        return classes, is_start


def _merge_contractions(texts: PackedTexts, is_start: np.ndarray) -> np.ndarray:
    """Merge leading apostrophes with their contraction suffixes and return pre-token offsets."""
    apostrophe_idx = np.flatnonzero(is_start[:-1] & (texts.data == ord("'")))
    remaining_bytes = texts.offsets[texts.row_of(apostrophe_idx) + 1] - apostrophe_idx
    for suffix in CONTRACTIONS:
        match_idx = apostrophe_idx[remaining_bytes > len(suffix)]
        for offset, byte in enumerate(suffix, 1):
            match_idx = match_idx[texts.data[match_idx + offset] == byte]
        is_start[match_idx + 1] = False
        is_start[match_idx + 1 + len(suffix)] = True
    return np.flatnonzero(is_start)
