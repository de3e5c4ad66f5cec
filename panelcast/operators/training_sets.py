"""Build model training sets from the panel."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from panelcast.functions.expressions import explode_horizons, literal, quoted
from panelcast.functions.windows import UNBOUNDED_FRAME, over
from panelcast.operators.bars import BAR_KEY
from panelcast.operators.relational import add_columns, select
from panelcast.settings import FEATURES, TARGETS, WINDOW_YEARS, Targets, window_days


@dataclass(frozen=True)
class Holdout:
    """A train/test split at ``start``. No training label overlaps the test period."""

    start: date

    @property
    def is_train(self) -> str:
        return f"label_date < {literal(self.start)}"

    @property
    def is_test(self) -> str:
        return f"date >= {literal(self.start)}"


def assemble_features(df: DataFrame) -> DataFrame:
    """Replace the feature columns with ``features``, the array that models take as input."""
    passthrough_columns = (quoted(name) for name in df.columns if name not in FEATURES)
    vector = f"array({', '.join(f'DOUBLE({name})' for name in FEATURES)})"
    return select(df, *passthrough_columns, features=vector)


def build_training_matrix(labelled: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """Expand each labelled row to one per horizon, with features in model order and a ``label``."""
    exploded = select(
        labelled,
        *BAR_KEY,
        *FEATURES,
        explode_horizons(targets.horizons, label="{horizon}"),
    )
    return select(exploded, *BAR_KEY, "horizon", *FEATURES, "label")


def window_cutoff(eligible: str, years: float | None) -> str:
    """Return SQL for a series' window start date, ``years`` before its last ``eligible`` row.

    Evaluates to null if the window is unbounded, as it is when ``years`` is zero or negative.
    """
    last_date = over(f"max(IF({eligible}, date, NULL))", UNBOUNDED_FRAME)
    return f"date_sub({last_date}, CAST({literal(window_days(years))} AS INT))"


def in_trailing_window(eligible: str, years: float | None) -> str:
    """Build a predicate that matches the last ``years`` of each series' ``eligible`` rows."""
    return f"({eligible}) AND coalesce(date >= {window_cutoff(eligible, years)}, true)"


def with_training_window(
    panel: DataFrame, years: float | None = WINDOW_YEARS
) -> DataFrame:
    """Add ``in_window``, which marks the rows that the nightly job trains on."""
    return add_columns(panel, in_window=in_trailing_window("labelled", years))


def filter_training_window(
    panel: DataFrame, years: float | None = WINDOW_YEARS
) -> DataFrame:
    """Keep labelled rows on or after each series' ``cutoff``. Features still use full history."""
    with_cutoff = add_columns(
        panel.filter("labelled"), cutoff=window_cutoff("true", years)
    )
    return with_cutoff.filter("cutoff IS NULL OR date >= cutoff")
