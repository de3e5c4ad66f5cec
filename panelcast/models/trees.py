"""Regression trees of arbitrary shape, stored as ordered lists of splits."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A regression tree encoded as a sequence of splits.

    All rows start in leaf 0. Split ``n`` moves rows whose ``feature[n]`` exceeds the threshold
    ``cut[n]`` from ``leaf[n]`` to leaf ``n + 1``. Thresholds are bin indices during training and
    feature values in a trained model. ``value`` holds the leaf outputs. Tree size and prediction
    time depend on the number of leaves, regardless of depth.
    """

    leaf: Sequence[int]
    feature: Sequence[int]
    cut: Sequence[float]
    gain: Sequence[float]
    value: Sequence[float]

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. ``features`` has shape ``(n_features, n_rows)``."""
        leaf_ids = np.zeros(features.shape[1], np.uint8)
        for new_leaf, (leaf, feature, threshold) in enumerate(
            zip(self.leaf, self.feature, self.cut), start=1
        ):
            goes_right = (leaf_ids == leaf) & (features[feature] > threshold)
            np.maximum(
                leaf_ids, goes_right.view(np.uint8) * np.uint8(new_leaf), out=leaf_ids
            )
        return leaf_ids

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return np.take(self.value, self.leaves(features))

    def unbinned(self, edges: np.ndarray) -> Tree:
        """Return a copy with thresholds converted from bin indices to feature values."""
        return self._replace(cut=edges[list(self.feature), list(self.cut)].tolist())

    def scaled(self, scale: float, level: float | None) -> Tree:
        """Return a copy for labels multiplied by ``scale``. Pinball gains are scale-invariant."""
        gain = [gain * scale**2 for gain in self.gain] if level is None else self.gain
        return self._replace(gain=gain, value=[value * scale for value in self.value])


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, the number of its feature's ``edges`` below it."""
    return np.array(
        [e.searchsorted(column) for e, column in zip(edges, features)], np.uint8
    )


def predict_round(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return one round's contribution to the predictions, with shape ``(n_models, n_rows)``."""
    return np.array([tree.outputs(features) for tree in trees])
