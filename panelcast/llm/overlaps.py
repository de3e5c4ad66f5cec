"""Tiled multiplication of the incidence matrix by its transpose.

Rows belong to *groups*, which are split into *blocks* of bounded size. A *tile* is the product of
two blocks: one task computes its overlap counts and links rows that meet the Jaccard threshold. It
returns a spanning forest instead of every link, so its output is no larger than its input.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.functions.expressions import inline_rows
from panelcast.llm import arrays
from panelcast.llm.frames import salted_join, settle
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    select,
    repartition_by_keys,
)

BLOCK_ROWS = 512

# Which side of a tile a row is on. A block multiplied by itself uses BOTH.
LEFT, BOTH, RIGHT = range(3)

# A row with more columns than this counts as multiple rows when sizing blocks.
_ROW_COLUMNS = 512
# A column uses dense multiplication if it adds to at least 1 / _DENSITY_DIVISOR of a tile's cells.
_DENSITY_DIVISOR = 256
_PANEL_COLUMNS = 2048
_ROW_BATCH_SIZE = 1024


def multiply(
    matrix: DataFrame,
    members: DataFrame,
    group_pairs: DataFrame,
    threshold: Fraction,
    block_rows: int,
) -> DataFrame:
    """Link similar rows between each ``left`` and ``right`` group in ``group_pairs``.

    ``matrix`` has ``doc_id``, ``size``, ``copies`` and ``columns``. ``members`` assigns each
    ``doc_id``, with its ``n_columns``, to any number of ``group``s. Returns one row per tile and
    linked document: ``doc_id``, its ``side``, the ``root`` of its component within the tile, and
    ``n_links``, the total ``copies`` of its neighbours.
    """
    fractional_blocks = (
        f"sum(greatest(n_columns, {_ROW_COLUMNS})) / {_ROW_COLUMNS * block_rows}"
    )
    groups = settle(aggregate(members, ["group"], blocks=f"ceil({fractional_blocks})"))
    doc_blocks = select(
        salted_join(members, groups, "group", "doc_id"),
        "doc_id",
        block="struct(group, pmod(xxhash64(doc_id), blocks) AS number)",
    )
    rows = (
        doc_blocks.join(_assign_blocks_to_tiles(group_pairs, groups), "block")
        .drop("block")
        .join(matrix, "doc_id")
    )

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_buffer = arrays.GroupBuffer("tile", _ROW_BATCH_SIZE)
        for batch in batches:
            yield from (
                _link_tiles(table, threshold) for table in tile_buffer.add(batch)
            )
        yield from (_link_tiles(table, threshold) for table in tile_buffer.rest)

    sorted_rows = repartition_by_keys(rows, "tile").sortWithinPartitions(
        "tile", "side", "doc_id"
    )
    return sorted_rows.mapInArrow(
        multiply_tiles, "doc_id long, side int, root long, n_links long"
    )


def overlap_counts(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows, given flattened column ids."""
    shape = len(left_sizes), len(right_sizes)
    left_row = arrays.parent_indices(left_sizes)
    right_row = arrays.parent_indices(right_sizes)
    codes = arrays.factorize(np.concatenate([left, right]))
    left, right = codes[: len(left)], codes[len(left) :]
    left_freq, right_freq = (
        np.bincount(side, minlength=codes.max() + 1) for side in (left, right)
    )
    is_dense = left_freq * right_freq * _DENSITY_DIVISOR >= shape[0] * shape[1]

    sparse_idx = np.flatnonzero(~is_dense[right])
    postings = right_row[sparse_idx[np.argsort(right[sparse_idx])]]
    lengths = np.where(is_dense, 0, right_freq)
    matched_rows = postings[
        arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[left], lengths[left])
    ]
    cells = np.repeat(left_row, lengths[left]) * shape[1] + matched_rows
    counts = np.bincount(cells, minlength=shape[0] * shape[1]).reshape(shape)

    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = is_dense.sum()
    for start in range(0, n_dense, _PANEL_COLUMNS):
        width = min(_PANEL_COLUMNS, n_dense - start)
        left_panel = _build_dense_panel(
            left_row, dense_idx[left] - start, shape[0], width
        )
        right_panel = _build_dense_panel(
            right_row, dense_idx[right] - start, shape[1], width
        )
        counts += (left_panel @ right_panel.T).astype(np.int64)
    return counts


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < width)
    panel = np.zeros((height, width), dtype=np.float32)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel


def _assign_blocks_to_tiles(group_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand group pairs into tiles, returning the ``block`` on each ``side`` of each ``tile``."""
    tiles = group_pairs
    for side in ("left", "right"):
        exploded = add_columns(groups, number="explode(sequence(0L, blocks - 1))")
        blocks = select(
            exploded, **{side: "group", f"{side}_block": "struct(group, number)"}
        )
        tiles = tiles.join(blocks, side)
    sides = inline_rows(
        [
            {
                "block": "left_block",
                "side": f"IF(left_block = right_block, {BOTH}, {LEFT})",
            },
            {"block": "nullif(right_block, left_block)", "side": str(RIGHT)},
        ]
    )
    unique_tiles = tiles.filter("left <> right OR left_block <= right_block")
    return select(unique_tiles, sides, tile="xxhash64(left_block, right_block)")


def _link_tiles(rows: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    doc_id, side, size, copies = (
        rows[c].to_numpy() for c in ("doc_id", "side", "size", "copies")
    )
    columns, lengths = arrays.flatten_list(rows["columns"])
    offsets = arrays.lengths_to_offsets(lengths)
    root = np.arange(rows.num_rows)
    n_links = np.zeros_like(doc_id)

    def get_block(row_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        return (
            columns[offsets[row_slice.start] : offsets[row_slice.stop]],
            lengths[row_slice],
        )

    tile_offsets = arrays.run_offsets(rows["tile"].to_numpy())
    for start, end in zip(tile_offsets, tile_offsets[1:]):
        left = slice(start, start + np.searchsorted(side[start:end], RIGHT))
        right = slice(start + np.searchsorted(side[start:end], BOTH), end)
        overlap = overlap_counts(*get_block(left), *get_block(right))
        union = size[left, None] + size[right] - overlap
        adjacency = overlap * threshold.denominator >= union * threshold.numerator
        adjacency &= doc_id[left, None] != doc_id[right]
        n_links[left], n_links[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        _propagate_roots(root, adjacency, left, right)
    result = {"doc_id": doc_id, "side": side, "root": doc_id[root], "n_links": n_links}
    return pa.record_batch(result).filter(n_links > 0)


def _propagate_roots(
    root: np.ndarray, adjacency: np.ndarray, left: slice, right: slice
) -> None:
    """Set ``root`` in place to the smallest row index in each connected component of a tile."""
    while (adjacency & (root[left, None] != root[right])).any():
        for dst, src, links in ((right, left, adjacency.T), (left, right, adjacency)):
            min_neighbour_root = np.where(links, root[src], len(root)).min(axis=1)
            root[dst] = root[np.minimum(root[dst], min_neighbour_root)]
