"""Executor-side helpers for ragged arrays (flat NumPy values plus offsets) and Arrow conversion."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_ITEMS = 2 << 20

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def parent_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent list index for each of the ``positions`` in the flattened values."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode ``values`` as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> np.uint64(31)


def combine_chunks(column: ArrowColumn) -> pa.Array:
    """Return ``column`` as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_binary(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    array = combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_list(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened elements and list lengths, treating nulls as empty."""
    return combine_chunks(column).flatten().to_numpy(), value_lengths(column)


def value_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the number of elements or bytes in each value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values`` between consecutive ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from the ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(column: ArrowColumn, target_size: int = SLICE_ITEMS) -> Iterator[slice]:
    """Split the rows into slices of about ``target_size`` bytes or elements to bound memory use."""
    boundaries = run_offsets(
        lengths_to_offsets(value_lengths(column))[:-1] // target_size
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds a bounded amount of data in ``column``."""
    return (batch[rows] for batch in batches for rows in iter_slices(batch[column]))


class GroupBuffer:
    """Regroups batches that are sorted by ``key`` into tables of about ``rows`` rows.

    Rows with the same key are never split across tables.
    """

    def __init__(self, key: str, rows: int) -> None:
        self._key, self._rows = key, rows
        self.rest: list[pa.Table] = []

    def add(self, batch: pa.RecordBatch) -> list[pa.Table]:
        """Append ``batch`` and return any completed tables. Remaining rows are buffered in ``rest``."""
        buffered = pa.concat_tables([*self.rest, pa.Table.from_batches([batch])])
        group_starts = run_offsets(buffered[self._key].to_numpy())[:-1]
        boundaries = [0]
        while (
            group_idx := np.searchsorted(group_starts, boundaries[-1] + self._rows)
        ) < len(group_starts):
            boundaries.append(group_starts[group_idx])
        self.rest = [buffered[boundaries[-1] :]] if buffered.num_rows else []
        return [buffered[start:end] for start, end in zip(boundaries, boundaries[1:])]
