"""Histogram aggregation for tree growth, over rows held in memory by a single task."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Mapping, Sequence
from functools import cached_property, reduce

import numpy as np

from panelcast.models.growth import Path, BoostingRound, TrainingRows
from panelcast.models.params import BoostingParams
from panelcast.models.quantiles import LogGrid, quantile_ranks
from panelcast.models.trees import Tree

# Residuals are normalised by the label range, so this grid works for labels of any scale.
RESIDUAL_GRID = LogGrid(bits=4, min_exponent=-40, max_exponent=2)

# Rows are aggregated in chunks of this size to keep the working set in the CPU cache.
_CHUNK_ROWS = 1_024

# Minimum rows per joint histogram cell at which counting features in pairs is faster.
_ROWS_PER_PAIR_CELL = 0.5

# A row's residual signs for this many models fit into a one-byte bitmask.
_ROOTS_PER_BATCH = 8


class Block(TrainingRows):
    """In-memory ``bins`` (features x rows) with per-model ``residuals``, updated in place."""

    def __init__(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        levels: Mapping[Hashable, float | None],
        params: BoostingParams,
    ) -> None:
        super().__init__(levels, len(bins), params)
        self.bins = bins
        self.residuals = dict(zip(levels, residuals, strict=True))
        self._size = self.width * params.max_bins
        # Node masks and leaf assignments, cached until the current round's trees are subtracted.
        self._members: dict[Path, np.ndarray] = {}
        self._leaves: dict[Hashable, np.ndarray] = {}

    def sums(self, nodes: Sequence[tuple[Hashable, Path]]) -> np.ndarray:
        hists = np.empty((len(nodes), 2, self._size))
        for node_hists, (key, path) in zip(hists, nodes):
            build_hists = self._totals if self.levels[key] is None else self._signs
            node_hists[0], node_hists[1] = build_hists(
                key, *self._reaches(path).nonzero()
            )
        return hists.reshape(len(nodes), 2, self.width, self.params.max_bins)

    def leaf_quantiles(self, trees: BoostingRound) -> dict[Hashable, np.ndarray]:
        self._leaves = {key: tree.leaves(self.bins) for key, tree in trees.items()}
        return {
            key: self._quantiles(key, leaf_ids)
            for key, leaf_ids in self._leaves.items()
        }

    def subtract(self, trees: BoostingRound) -> None:
        self._members.clear()
        for key, residuals in self.residuals.items():
            leaf_ids = (
                self._leaves.pop(key)
                if key in self._leaves
                else trees[key].leaves(self.bins)
            )
            residuals -= np.array(trees[key].value, residuals.dtype).take(leaf_ids)

    @cached_property
    def _cells(self) -> np.ndarray:
        """Indices into a flattened (features x bins) histogram, for each row and feature."""
        offsets = np.arange(self.width, dtype=np.uint16) * np.uint16(
            self.params.max_bins
        )
        return np.add(self.bins.T, offsets, order="C")

    @cached_property
    def _all_rows(self) -> np.ndarray:
        """The root's count histogram, which is the same for every model and round."""
        return self._count(np.arange(self.bins.shape[1]))

    def _totals(
        self, key: Hashable, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute row counts and residual sums in one pass by packing them into complex numbers."""
        packed_hist = np.zeros(self._size, np.complex128)
        for chunk, cells in self._chunks(row_ids):
            weights = 1 + 1j * self.residuals[key].take(chunk).astype(np.float64)
            np.add.at(packed_hist, cells.astype(np.intp), weights.repeat(self.width))
        return packed_hist.real, packed_hist.imag

    def _signs(
        self, key: Hashable, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count all rows and positive residuals. At the root, only the rarer sign is scanned."""
        is_positive = self.residuals[key].take(row_ids) > 0
        positive_ids = row_ids.compress(is_positive)
        other_ids = row_ids.compress(~is_positive)
        if len(row_ids) < self.bins.shape[1]:
            positive_counts = self._count(positive_ids)
            return positive_counts + self._count(other_ids), positive_counts
        if len(positive_ids) < len(other_ids):
            return self._all_rows, self._count(positive_ids)
        return self._all_rows, self._all_rows - self._count(other_ids)

    def _count(self, row_ids: np.ndarray) -> np.ndarray:
        counts = np.zeros(self._size, np.intp)
        for _, cells in self._chunks(row_ids):
            counts += np.bincount(cells, minlength=self._size)
        return counts

    def _chunks(self, row_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(row_ids), _CHUNK_ROWS):
            chunk = row_ids[offset : offset + _CHUNK_ROWS]
            yield chunk, self._cells.take(chunk, axis=0).ravel()

    def _reaches(self, path: Path) -> np.ndarray:
        if not path:
            return np.ones(self.bins.shape[1], dtype=bool)
        if (node_mask := self._members.get(path)) is None:
            feature, cut, is_right = path[-1]
            split_mask = (
                self.bins[feature] > cut if is_right else self.bins[feature] <= cut
            )
            node_mask = self._members[path] = split_mask & self._reaches(path[:-1])
        return node_mask

    def _quantiles(self, key: Hashable, leaf_ids: np.ndarray) -> np.ndarray:
        by_leaf = self.residuals[key].take(leaf_ids.argsort(kind="stable"))
        sizes = np.bincount(leaf_ids)
        ends = sizes.cumsum()
        for start, end in zip((ends - sizes).tolist(), ends.tolist()):
            by_leaf[start:end].sort()
        return by_leaf[ends - sizes + quantile_ranks(self.levels[key], sizes)].astype(
            np.float64
        )


class PooledBlock(Block):
    """A block for pooled training. Quantiles use a fixed grid so counts merge across blocks."""

    def leaf_counts(self, key: Hashable, tree: Tree) -> np.ndarray:
        """Count a model's residuals per leaf and :data:`RESIDUAL_GRID` cell."""
        grid_size = RESIDUAL_GRID.size
        leaf_ids = tree.leaves(self.bins).astype(np.intp)
        cells = leaf_ids * grid_size + RESIDUAL_GRID.cells(self.residuals[key])
        return np.bincount(cells, minlength=len(tree.value) * grid_size).reshape(
            -1, grid_size
        )

    def _quantiles(self, key: Hashable, leaf_ids: np.ndarray) -> np.ndarray:
        return RESIDUAL_GRID.values(
            RESIDUAL_GRID.cells(super()._quantiles(key, leaf_ids))
        )


class TransientBlock(PooledBlock):
    """A block loaded for a single request, where a row-major copy of the bins is not worthwhile.

    Histograms for the sampled features (``offered``) are built column by column, for all nodes of
    a model at once. Those nodes must have disjoint rows, as the frontier nodes of a tree do.
    """

    def __init__(
        self,
        bins: np.ndarray,
        residuals: Sequence[np.ndarray],
        levels: Mapping[Hashable, float | None],
        params: BoostingParams,
        offered: Sequence[int],
    ) -> None:
        super().__init__(bins, residuals, levels, params)
        self._offered = list(offered)

    def sums(self, nodes: Sequence[tuple[Hashable, Path]]) -> np.ndarray:
        hists = np.zeros((len(nodes), 2, self.width, self.params.max_bins))
        root_ids = [index for index, (_, path) in enumerate(nodes) if not path]
        for offset in range(0, len(root_ids), _ROOTS_PER_BATCH):
            batch = root_ids[offset : offset + _ROOTS_PER_BATCH]
            hists[np.ix_(batch, (0, 1), self._offered)] = self._roots(
                [nodes[i][0] for i in batch]
            )
        for key in {key for key, path in nodes if path}:
            paths = {
                index: path for index, (model, path) in enumerate(nodes) if model == key
            }
            hists[np.ix_(list(paths), (0, 1), self._offered)] = self._tables(
                key, list(paths.values())
            )
        return hists

    def excerpt(self, key: Hashable, path: Path) -> tuple[np.ndarray, np.ndarray]:
        """Return the bins and a model's residuals for the rows in one of its non-root nodes."""
        (row_ids,) = self._places([path]).view(bool).nonzero()
        return self.bins.take(row_ids, axis=1), self.residuals[key].take(row_ids)

    @cached_property
    def _pairs(self) -> list[np.ndarray]:
        """Joint bin indices per pair of sampled features. A leftover feature pairs with itself."""
        num_bins = self.params.max_bins
        bins = self.bins
        feature_ids = self._offered
        pairs = zip(feature_ids[::2], feature_ids[1::2] + feature_ids[-1:])
        return [
            bins[first].astype(np.uint16) * num_bins + bins[second]
            for first, second in pairs
        ]

    def _roots(self, keys: Sequence[Hashable]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build both root histograms per model, counting rows once by residual sign bitmask."""
        sign_masks = np.zeros(self.bins.shape[1], np.uint8)
        for bit, key in enumerate(keys):
            if self.levels[key] is not None:
                sign_masks += (self.residuals[key] > 0).view(np.uint8) * np.uint8(
                    1 << bit
                )
        (unique,) = np.bincount(sign_masks).nonzero()
        group_ids = unique.searchsorted(np.arange(unique[-1] + 1)).take(sign_masks)
        (counts,) = self._by_group(None, group_ids, len(unique), [None])
        hists = {
            key: counts[unique >> bit & 1 == 1].sum(axis=0)
            for bit, key in enumerate(keys)
        }
        if point_keys := [key for key in keys if self.levels[key] is None]:
            weights = [self.residuals[key].astype(np.float64) for key in point_keys]
            residual_sums = self._by_group(None, np.zeros_like(sign_masks), 1, weights)
            hists.update(zip(point_keys, residual_sums[:, 0]))
        return [(counts.sum(axis=0), hists[key]) for key in keys]

    def _tables(self, key: Hashable, paths: Sequence[Path]) -> np.ndarray:
        """Build both histograms for a model's non-root nodes, over the sampled features only."""
        node_ids = self._places(paths)
        num_nodes = len(paths)
        (rows,) = (node_ids > 0).nonzero()
        residuals = self.residuals[key].take(rows)
        groups = node_ids.take(rows).astype(np.uint16) - 1
        if self.levels[key] is None:
            hists = self._by_group(
                rows, groups, num_nodes, [None, residuals.astype(np.float64)]
            )
            return hists.swapaxes(0, 1)
        (by_sign,) = self._by_group(
            rows, 2 * groups + (residuals > 0), 2 * num_nodes, [None]
        )
        return np.stack([by_sign[::2] + by_sign[1::2], by_sign[1::2]], axis=1)

    def _by_group(
        self,
        row_ids: np.ndarray | None,
        group_ids: np.ndarray,
        num_groups: int,
        weights: Sequence[np.ndarray | None],
    ) -> np.ndarray:
        """Sum each of the ``weights`` by group, feature and bin, over ``row_ids`` or all rows.

        Large groups use joint histograms of two features, which halves the number of additions.
        The per-feature histograms are the marginals of the joint histogram.
        """
        num_bins = self.params.max_bins
        use_pairs = len(group_ids) >= _ROWS_PER_PAIR_CELL * num_groups * num_bins**2
        size = num_bins**2 if use_pairs else num_bins
        offsets = group_ids.astype(np.min_scalar_type(num_groups * size)) * size
        results = []
        for column in (
            self._pairs if use_pairs else (self.bins[i] for i in self._offered)
        ):
            cells = (
                (column if row_ids is None else column.take(row_ids)) + offsets
            ).astype(np.intp)
            hists = [
                np.bincount(cells, weight, num_groups * size) for weight in weights
            ]
            if use_pairs:
                joint = [hist.reshape(num_groups, num_bins, num_bins) for hist in hists]
                results += (
                    [np.einsum(f"gab->g{axis}", hist) for hist in joint]
                    for axis in "ab"
                )
            else:
                results.append(hists)
        by_feature = np.reshape(
            results[: len(self._offered)], (-1, len(weights), num_groups, num_bins)
        )
        return np.moveaxis(by_feature, 0, 2)

    def _places(self, paths: Sequence[Path]) -> np.ndarray:
        """Return the 1-based index of the path that each row matches, or 0 if none matches."""
        node_masks = [reduce(np.bitwise_and, map(self._side, path)) for path in paths]
        node_ids = np.zeros(self.bins.shape[1], np.uint8)
        for bit in reversed(range(len(paths).bit_length())):
            masks_with_bit = (
                mask for i, mask in enumerate(node_masks, start=1) if i >> bit & 1
            )
            node_ids += node_ids
            node_ids += np.unpackbits(
                reduce(np.bitwise_or, masks_with_bit), count=len(node_ids)
            )
        return node_ids

    def _side(self, step: tuple[int, int, bool]) -> np.ndarray:
        """Return the mask for one side of a split, bit-packed as hundreds of nodes are open."""
        feature, cut, is_right = step
        cache_key = ((feature, cut, True),)
        if cache_key not in self._members:
            self._members[cache_key] = np.packbits(self.bins[feature] > cut)
        return self._members[cache_key] if is_right else ~self._members[cache_key]
