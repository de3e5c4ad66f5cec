"""Model objectives and boosting hyperparameters."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from panelcast.settings import Targets

POINT = "point"


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters shared by all models in a training run, with production defaults.

    Trees grow best-first up to ``max_leaves``. Depth is unlimited unless ``max_depth`` is set.
    """

    rounds: int = 600
    learning_rate: float = 0.03
    max_leaves: int = 31
    min_leaf_rows: int = 20
    feature_share: float = 0.9
    l2_penalty: float = 0.5
    max_bins: int = 64
    seed: int = 42
    max_depth: int | None = None

    def __post_init__(self) -> None:
        in_range = {
            "rounds": self.rounds >= 0,
            "learning_rate": 0 < self.learning_rate <= 1,
            "max_leaves": 2 <= self.max_leaves <= 128,
            "min_leaf_rows": self.min_leaf_rows >= 1,
            "feature_share": 0 < self.feature_share <= 1,
            "l2_penalty": self.l2_penalty >= 0,
            "max_bins": 2 <= self.max_bins <= 255,
            "max_depth": self.max_depth is None or self.max_depth >= 1,
        }
        for name, valid in in_range.items():
            if not valid:
                raise ValueError(f"{name} is out of range: {getattr(self, name)}")


PRODUCTION = BoostingParams()

# Full-size trees, fewer rounds, higher learning rate: most of the accuracy in 1/30 of the time.
QUICK = BoostingParams(rounds=20, learning_rate=0.15)


@dataclass(frozen=True)
class Objective:
    """A model's target column, name and quantile level (``None`` to predict the mean)."""

    horizon: str
    name: str = POINT
    level: float | None = None


def build_objectives(targets: Targets, point: bool = True) -> tuple[Objective, ...]:
    """Build each horizon's objectives: one per quantile, plus a point model if ``point`` is set."""
    models = ([(POINT, None)] if point else []) + list(targets.bands.items())
    return tuple(
        Objective(horizon, *model) for horizon in targets.horizons for model in models
    )


def get_horizons(objectives: Iterable[Objective]) -> list[str]:
    """Return the distinct target columns of ``objectives``, preserving order."""
    return list(dict.fromkeys(objective.horizon for objective in objectives))
