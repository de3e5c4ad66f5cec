"""Pre-tokenization of UTF-8 text for byte-level BPE.

Pretokens are the matches of ``SPLIT_PATTERN`` and are encoded independently. A boundary depends
only on a few surrounding characters, so splitting is vectorized per batch using character classes.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import tiktoken

from panelcast.llm.arrays import parent_index_at

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pretoken boundary depends only on text within this many bytes.
CONTEXT_BYTES = 12

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses tiktoken's regex engine, because Python's is based on a different Unicode version.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(all_chars)).decode()
        classes[list(map(ord, matched_chars))] = char_class
    return classes


def _byte_classes(
    data: np.ndarray, is_text_boundary: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the character class of each byte. Truncated characters get an arbitrary class."""
    byte_classes = classes[:256][data]
    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    for width in (2, 3, 4):
        byte_idx = lead_idx[widths == width, None] + np.arange(width)
        byte_idx = byte_idx[
            ~is_text_boundary.take(byte_idx[:, 1:], mode="clip").any(axis=1)
        ]
        bits = data[byte_idx] & np.array([0x7F >> width, *[0x3F] * (width - 1)])
        code_points = (bits << 6 * np.arange(width)[::-1]).sum(axis=1)
        byte_classes[byte_idx] = classes.take(code_points, mode="clip")[:, None]
    return byte_classes


def pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all pretokens in ``data``, whose texts ``offsets`` delimits."""
    is_start, is_text_boundary = np.zeros((2, len(data) + 1), dtype=bool)
    is_text_boundary[offsets] = True
    byte_classes = _byte_classes(data, is_text_boundary, classes)
    is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_start[offsets] = False

    # The last character of a non-trailing whitespace run is its own pretoken, unless it is a space,
    # which prefixes the next pretoken.
    whitespace_ends = np.flatnonzero(is_start[1:] & (byte_classes == _SPACE)) + 1
    last_char_idx = whitespace_ends - 1
    is_start[whitespace_ends] = data[last_char_idx] != ord(" ")
    for _ in range(2):
        last_char_idx -= (data[last_char_idx] & 0xC0 == 0x80) & ~is_text_boundary[
            last_char_idx
        ]
    is_start[last_char_idx] = True
    is_start[offsets] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    remaining_bytes = offsets[parent_index_at(offsets, apostrophes) + 1] - apostrophes
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for step, letter in enumerate(suffix, 1):
            matches = matches[data[matches + step] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_start)
