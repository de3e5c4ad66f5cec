"""Trained models and their serialisation to and from table rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.models.params import POINT, Objective
from panelcast.models.trees import Tree, predict_round
from panelcast.settings import FEATURES

TREE_FIELDS = {
    **dict.fromkeys(("leaf", "feature"), pa.list_(pa.int32())),
    **dict.fromkeys(("cut", "gain", "value"), pa.list_(pa.float64())),
}

# One row per model. Plain columns keep saved models queryable and free of pickled code.
MODEL_SCHEMA = pa.schema(
    {
        "horizon": pa.string(),
        "model": pa.string(),
        "level": pa.float64(),
        "feature_cols": pa.list_(pa.string()),
        "train_rows": pa.int64(),
        "trained_through": pa.date32(),
        "start": pa.float64(),
        "trees": pa.list_(pa.struct(TREE_FIELDS)),
    }
)


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """Independent models that were trained on the same rows.

    ``boosted`` holds one tree per model for each boosting round. Its size is bounded by the
    boosting parameters, regardless of the amount of training data.
    """

    objectives: tuple[Objective, ...]
    features: tuple[str, ...]
    train_rows: int
    trained_through: date
    start: np.ndarray
    boosted: Sequence[Sequence[Tree]]

    @property
    def mean_labels(self) -> dict[str, float]:
        """The mean training label per horizon, which is the base score of its point model."""
        pairs = zip(self.objectives, self.start.tolist())
        return {
            objective.horizon: score
            for objective, score in pairs
            if objective.name == POINT
        }

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return (models x rows) predictions for a (features x rows) input matrix."""
        predictions = np.repeat(self.start[:, None], features.shape[1], axis=1)
        for trees in self.boosted:
            predictions += predict_round(trees, features)
        return predictions

    def to_table(self) -> pa.Table:
        """Serialise the models to an Arrow table with :data:`MODEL_SCHEMA`."""
        rows = [
            {
                "horizon": objective.horizon,
                "model": objective.name,
                "level": objective.level,
                "feature_cols": self.features,
                "train_rows": self.train_rows,
                "trained_through": self.trained_through,
                "start": self.start[index],
                "trees": [trees[index]._asdict() for trees in self.boosted],
            }
            for index, objective in enumerate(self.objectives)
        ]
        return pa.Table.from_pylist(rows, MODEL_SCHEMA)

    @classmethod
    def from_rows(cls, rows: Sequence[Mapping[str, Any]]) -> ModelBundle:
        """Rebuild a bundle from model rows that were saved together."""
        return cls(
            objectives=tuple(
                Objective(r["horizon"], r["model"], r["level"]) for r in rows
            ),
            features=tuple(rows[0]["feature_cols"]),
            train_rows=rows[0]["train_rows"],
            trained_through=rows[0]["trained_through"],
            start=np.array([row["start"] for row in rows]),
            boosted=[
                [Tree(*(tree[name] for name in Tree._fields)) for tree in trees]
                for trees in zip(*(row["trees"] for row in rows), strict=True)
            ],
        )


def quantile_levels(objectives: Sequence[Objective]) -> np.ndarray:
    """Return each objective's quantile level as a float, with NaN for point models."""
    return np.array([objective.level for objective in objectives], dtype=np.float64)


def to_column_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Stack the given numeric columns into a (columns x rows) matrix."""
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns], np.float64
    )


def unpack_features(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of feature arrays to a (features x rows) matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), len(FEATURES)).T)
