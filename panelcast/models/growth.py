"""Best-first (leaf-wise) tree growth: always split the leaf with the highest gain next.

Trees only need histograms of the data, which :class:`TrainingRows` provides. When each histogram
request is a Spark job, a tree also prefetches the nodes that it is likely to split later. This
takes one job per level instead of one per leaf and produces the same tree. The result is also the
same if a :class:`Branch` is grown to completion in another task, using only its own rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from panelcast.models.params import BoostingParams
from panelcast.models.trees import Tree

# Minimum gain relative to the unsplit leaf's score. Anything smaller is rounding noise.
_NEGLIGIBLE_GAIN = 1e-9

# Splits are searched in chunks of this many nodes to keep their histograms in the CPU cache.
_CHUNK_NODES = 8

# The path from the root to a node, as (feature, threshold, whether rows exceed it) steps.
Path = tuple[tuple[int, int, bool], ...]

# The trees added in one boosting round, keyed by model.
BoostingRound = Mapping[Hashable, Tree]


@dataclass(eq=False)
class _Node:
    """A tree node with its cumulative count and gradient histograms (``up_to``) and best split.

    A node is ``explored`` once each child's best split has been found or ruled out.
    """

    path: Path = ()
    rows: float = 0.0
    gradient: float = 0.0
    up_to: np.ndarray | None = None
    gain: float = 0.0
    children: tuple[_Node, ...] = ()
    explored: bool = False

    def outline(self) -> list[tuple]:
        """Serialise this node's descendants to plain values, omitting their histograms."""
        get_fields = attrgetter("path", "rows", "gradient", "gain", "explored")
        return [(*get_fields(child), child.outline()) for child in self.children]

    def adopt(self, subtree: Sequence[tuple]) -> _Node:
        """Rebuild the descendants from a ``subtree`` serialised from a copy of this node."""
        self.children = tuple(
            _Node(path, row_count, gradient, gain=gain, explored=explored).adopt(
                children
            )
            for path, row_count, gradient, gain, explored, children in subtree
        )
        return self


class Branch(NamedTuple):
    """An unexplored ``node`` in the tree of model ``key``, which has ``spare`` splits remaining.

    Descendants with a gain below ``least_gain`` are skipped, as enough other splits rank higher.
    """

    key: Hashable
    node: _Node
    spare: int
    least_gain: float = 0.0


class _Frontier:
    """The current leaves of a tree growing from ``start``, and the splits applied so far."""

    def __init__(self, start: Branch) -> None:
        self.leaves = [start.node]
        self._splits: list[tuple[int, int, int, float]] = []
        self._start = start

    def advance(self, look_ahead: bool) -> list[Branch]:
        """Apply the known splits and return the branches to explore next (empty when done)."""
        while remaining_splits := self._start.spare - len(self._splits):
            best = max(self.leaves, key=attrgetter("gain"))
            if not best.gain or best.gain < self._start.least_gain:
                break
            if remaining_splits > 1 and not best.explored:
                if look_ahead:
                    return self._contenders(remaining_splits)
                return [self._start._replace(node=best, spare=remaining_splits)]
            leaf_id, (left, right) = self.leaves.index(best), best.children
            self._splits.append((leaf_id, *left.path[-1][:2], best.gain))
            self.leaves[leaf_id] = left
            self.leaves.append(right)
        return []

    def tree(self, params: BoostingParams) -> Tree:
        """Build the current tree, with leaf values from the regularised mean gradients."""
        counts, gradients = np.array(
            [(leaf.rows, leaf.gradient) for leaf in self.leaves]
        ).T
        values = params.learning_rate * compute_leaf_values(counts, gradients, params)
        return Tree(
            *([split[i] for split in self._splits] for i in range(4)), values.tolist()
        )

    def _contenders(self, remaining_splits: int) -> list[Branch]:
        """Return unexplored nodes among the next ``remaining_splits - 1`` splits by known gain."""
        candidates = list(self.leaves)
        unexplored = []
        gains = []
        for _ in range(remaining_splits - 1):
            best = max(candidates, key=attrgetter("gain"), default=_Node())
            gains.append(best.gain)
            if not best.gain:
                break
            candidates.remove(best)
            if best.explored:
                candidates += best.children
            else:
                unexplored.append(best)
        return [
            Branch(self._start.key, node, remaining_splits, min(gains))
            for node in unexplored
        ]


class TrainingRows(ABC):
    """Binned training rows with ``width`` features, plus each model's current residuals.

    ``levels`` maps each model key to its quantile level, or to ``None`` for squared loss.
    """

    # Whether histogram requests are expensive enough to justify prefetching nodes speculatively.
    look_ahead = False

    def __init__(
        self,
        levels: Mapping[Hashable, float | None],
        width: int,
        params: BoostingParams,
    ) -> None:
        self.levels = levels
        self.width = width
        self.params = params

    @abstractmethod
    def sums(self, nodes: Sequence[tuple[Hashable, Path]]) -> Sequence[np.ndarray]:
        """Return two (features x bins) histograms per node: row counts and residual sums.

        The pinball gradient only depends on a residual's sign, so for quantile models the second
        histogram counts the positive residuals instead.
        """

    @abstractmethod
    def leaf_quantiles(self, trees: BoostingRound) -> Mapping[Hashable, np.ndarray]:
        """Return the residual quantile in each leaf, at each quantile model's level."""

    @abstractmethod
    def subtract(self, trees: BoostingRound) -> None:
        """Subtract the predictions of finished trees from the residuals."""

    def boost(self, rounds: range) -> list[BoostingRound]:
        """Add one tree to every model for each of the zero-based ``rounds``."""
        boosted = []
        learning_rate = self.params.learning_rate
        for feature_ids in sample_features(self.width, self.params)[
            rounds.start : rounds.stop
        ]:
            trees = self._grow(feature_ids)
            if quantile_trees := {
                key: tree for key, tree in trees.items() if self.levels[key]
            }:
                # The loss cannot increase: it is convex and a step never overshoots the quantile.
                for key, quantiles in self.leaf_quantiles(quantile_trees).items():
                    trees[key] = trees[key]._replace(
                        value=(learning_rate * quantiles).tolist()
                    )
            self.subtract(trees)
            boosted.append(trees)
        return boosted

    def exhaust(self, branch: Branch, feature_ids: np.ndarray) -> None:
        """Grow ``branch`` as far as its tree could need. Only the branch's rows are required."""
        frontier = _Frontier(branch)
        while pending := frontier.advance(look_ahead=False):
            self._deepen(pending, feature_ids)

    def _grow(self, feature_ids: np.ndarray) -> dict[Hashable, Tree]:
        roots = [(key, _Node()) for key in self.levels]
        max_splits = self.params.max_leaves - 1
        self._add_up(roots, feature_ids)
        for _, root in roots:
            root.rows, root.gradient = root.up_to[:, -1].tolist()
        self._find_splits(roots, feature_ids)
        frontiers = [_Frontier(Branch(key, root, max_splits)) for key, root in roots]
        while pending := [
            branch for f in frontiers for branch in f.advance(self.look_ahead)
        ]:
            self._deepen(pending, feature_ids)
        return {
            key: frontier.tree(self.params)
            for key, frontier in zip(self.levels, frontiers)
        }

    def _deepen(self, branches: Sequence[Branch], feature_ids: np.ndarray) -> None:
        """Expand the ``branches`` by at least one level."""
        parents = [(branch.key, branch.node) for branch in branches]
        self._find_splits(self._explore(parents, feature_ids), feature_ids)

    def _add_up(
        self, nodes: Sequence[tuple[Hashable, _Node]], feature_ids: np.ndarray
    ) -> None:
        """Compute and store each node's cumulative histograms for the given features."""
        hists = np.take(
            self.sums([(key, node.path) for key, node in nodes]), feature_ids, axis=2
        )
        cum_hists = hists.cumsum(axis=3, out=hists).reshape(len(nodes), 2, -1)
        offsets = np.array([1 - (self.levels[key] or 1) for key, _ in nodes])
        cum_hists[:, 1] -= offsets[:, None] * cum_hists[:, 0]
        for (_, node), node_hists in zip(nodes, cum_hists):
            node.up_to = node_hists

    def _explore(
        self, parents: Sequence[tuple[Hashable, _Node]], feature_ids: np.ndarray
    ) -> list[tuple[Hashable, _Node]]:
        """Return the splittable children, using histogram subtraction for the larger sibling."""
        pairs = [
            (key, *sorted(node.children, key=attrgetter("rows")))
            for key, node in parents
        ]
        self._add_up([(key, smaller) for key, smaller, _ in pairs], feature_ids)
        for (_, parent), (_, smaller, larger) in zip(parents, pairs):
            larger.up_to, parent.up_to, parent.explored = parent.up_to, None, True
            larger.up_to -= smaller.up_to
        return [
            (key, child)
            for key, *pair in pairs
            for child in pair
            if self._may_split(child)
        ]

    def _may_split(self, node: _Node) -> bool:
        at_max_depth = len(node.path) == self.params.max_depth
        return node.rows >= 2 * self.params.min_leaf_rows and not at_max_depth

    def _find_splits(
        self, nodes: Sequence[tuple[Hashable, _Node]], feature_ids: np.ndarray
    ) -> None:
        """Set each node's best split, if it has one with positive gain."""
        for i in range(0, len(nodes), _CHUNK_NODES):
            self._split_chunk(
                [node for _, node in nodes[i : i + _CHUNK_NODES]], feature_ids
            )

    def _split_chunk(self, nodes: Sequence[_Node], feature_ids: np.ndarray) -> None:
        cum_hists = np.array([node.up_to for node in nodes])
        split_ids, gains = find_best_splits(cum_hists, self.params)
        positions, cuts = np.divmod(split_ids, self.params.max_bins)
        splits = (
            gains,
            feature_ids[positions],
            cuts,
            cum_hists[np.arange(len(nodes)), :, split_ids],
        )
        for node, gain, feature, cut, left in zip(
            nodes, *(array.tolist() for array in splits)
        ):
            if gain:
                left_path, right_path = (
                    (*node.path, (feature, cut, is_right)) for is_right in (False, True)
                )
                right = node.rows - left[0], node.gradient - left[1]
                node.gain, node.children = gain, (
                    _Node(left_path, *left),
                    _Node(right_path, *right),
                )
                node.explored = not any(map(self._may_split, node.children))


def sample_features(num_features: int, params: BoostingParams) -> np.ndarray:
    """Sample the feature indices that trees may split on in each boosting round."""
    sample_size = max(1, round(num_features * params.feature_share))
    draws = np.random.default_rng(params.seed).random((params.rounds, num_features))
    return np.sort(draws.argsort(axis=1)[:, :sample_size])


def compute_leaf_values(
    counts: np.ndarray, gradients: np.ndarray, params: BoostingParams
) -> np.ndarray:
    """Return each leaf's L2-regularised mean gradient from its row count and gradient sum."""
    denominator = np.maximum(counts, 1)
    denominator += params.l2_penalty
    return np.divide(gradients, denominator, out=denominator)


def find_best_splits(
    cum_hists: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split index and gain (zero if none) from cumulative histograms."""
    left_counts = cum_hists[:, 0]
    left_grad = cum_hists[:, 1]
    right_counts = left_counts[:, -1:] - left_counts
    right_grad = left_grad[:, -1:] - left_grad
    scores = compute_leaf_values(left_counts, left_grad, params)
    scores *= left_grad
    right_grad *= compute_leaf_values(right_counts, right_grad, params)
    scores += right_grad

    # Cast to float32 to drop rounding noise from the sums, so equal gains stay tied.
    gains = (scores - scores[:, -1:]).astype(np.float32)
    gains *= (left_counts >= params.min_leaf_rows) & (
        right_counts >= params.min_leaf_rows
    )
    best_gains = gains.max(axis=1)
    return gains.argmax(axis=1), best_gains * (
        best_gains > _NEGLIGIBLE_GAIN * scores[:, -1]
    )
