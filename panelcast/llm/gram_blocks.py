"""Find word pairs at edit distance 1 within small blocks, using matrix products.

An insertion or deletion changes one letter count by one, and a substitution changes two. Words one
edit apart therefore have letter-count vectors at a squared distance of at most 2, and all distances
in a block follow from its Gram matrix. Only the few pairs that pass are compared letter by letter.

A *block* holds words of ``size`` and ``size + 1`` letters, and covers the pairs whose first
mismatch is at a position in ``[low, high)`` of the shorter word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from panelcast.llm import arrays

BLOCK_KEY = ("block", "size", "low", "high")

_MAX_SQUARED_DISTANCE = 2

# Larger alphabets share columns. Collisions never push a pair at edit distance 1 past the bound.
_COLUMNS = 64

# The shape of one matrix product, which covers many small blocks or part of a large one.
_TILE_ROWS, _TILE_COLUMNS = 128, 2_048


def near_words(entries: pa.Table) -> pa.RecordBatch:
    """Count each word's neighbors per block as ``n_near``, with the first as ``best``, ``best_n``.

    ``entries`` must hold complete, contiguous blocks, with each ``word`` and its count ``n``.
    Words without neighbors are omitted.
    """
    blocked = _BlockedWords(entries)
    counts = np.zeros(len(entries), np.int64)
    best = np.full(len(entries), len(entries))
    for left, right in blocked.close_in_counts():
        is_match = blocked.one_edit_apart(left, right)
        for word, neighbor in (
            (left[is_match], right[is_match]),
            (right[is_match], left[is_match]),
        ):
            np.add.at(counts, word, 1)
            np.minimum.at(best, word, neighbor)
    matched = np.flatnonzero(counts)
    words, frequencies = (
        arrays.combine_chunks(entries[name]) for name in ("word", "n")
    )
    columns = [
        words.take(matched),
        counts[matched],
        words.take(best[matched]),
        frequencies.take(best[matched]),
    ]
    return pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


class _BlockedWords:
    """Words stored as a flat array of code points, with their block assignments."""

    def __init__(self, entries: pa.Table) -> None:
        words = entries["word"].to_pylist()
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.lengths = np.fromiter(map(len, words), np.int64)
        self.starts = arrays.lengths_to_offsets(self.lengths)
        keys = _, self.size, self.low, self.high = [
            entries[name].to_numpy() for name in BLOCK_KEY
        ]
        self.edges = arrays.run_offsets(*keys)
        self.block = arrays.parent_indices(np.diff(self.edges))

    def close_in_counts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs per tile: a block's shorter word and a later or longer one."""
        bins = (
            arrays.parent_indices(self.lengths) * _COLUMNS
            + arrays.factorize(self.letters) % _COLUMNS
        )
        flat_counts = np.bincount(bins, minlength=len(self.lengths) * _COLUMNS)
        counts = flat_counts.reshape(-1, _COLUMNS).astype(np.float64)
        sq_norms = np.einsum("ij,ij->i", counts, counts)
        shorter = np.flatnonzero(self.lengths == self.size)
        for row_start in range(0, len(shorter), _TILE_ROWS):
            rows = shorter[row_start : row_start + _TILE_ROWS]
            col_end = self.edges[self.block[rows[-1]] + 1]
            for col_start in range(
                self.edges[self.block[rows[0]]], col_end, _TILE_COLUMNS
            ):
                columns = slice(col_start, min(col_start + _TILE_COLUMNS, col_end))
                sq_distances = (
                    sq_norms[rows, None]
                    + sq_norms[columns]
                    - 2 * counts[rows] @ counts[columns].T
                )
                row, column = np.nonzero(sq_distances <= _MAX_SQUARED_DISTANCE)
                left, right = rows[row], col_start + column
                is_ordered = (right > left) | (self.lengths[right] > self.lengths[left])
                is_candidate = is_ordered & (self.block[left] == self.block[right])
                yield left[is_candidate], right[is_candidate]

    def one_edit_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that differ by one edit at a position their block covers."""
        size = self.size[left]
        pair = arrays.parent_indices(size)
        position = arrays.concat_ranges(0, size)
        offsets = np.cumsum(size) - size
        left_letters = self.letters[self.starts[left][pair] + position]
        length_diff = self.lengths[right] - size
        right_indices = self.starts[right][pair] + position
        prefix_mismatches = np.where(
            left_letters != self.letters[right_indices], position, size[pair]
        )
        suffix_mismatches = np.where(
            left_letters != self.letters[right_indices + length_diff[pair]],
            position,
            -1,
        )
        first_mismatch = np.minimum.reduceat(prefix_mismatches, offsets)
        last_mismatch = np.maximum.reduceat(suffix_mismatches, offsets)
        edit_pos = np.minimum(first_mismatch, size - 1)
        return (
            (last_mismatch + length_diff <= first_mismatch)
            & (self.low[left] <= edit_pos)
            & (edit_pos < self.high[left])
        )
