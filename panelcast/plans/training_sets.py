"""Queries that build training sets and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import folds as splits
from panelcast.operators import training_sets
from panelcast.operators.bars import BAR_KEY
from panelcast.operators.relational import select
from panelcast.plans.inputs import SNAPSHOT_RANGE, load_market_data
from panelcast.settings import (
    EMBARGO_ROWS,
    FEATURES,
    FOLD_COUNT,
    TARGETS,
    WINDOW_YEARS,
    HistoryRange,
)
from panelcast.sources.reports import report
from panelcast.workspace import materialize


def training_matrix(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Return one row per labelled bar and horizon, in long format for external ML libraries."""
    panel = load_market_data(spark, data_dir, history).panel()
    return training_sets.build_training_matrix(panel.filter("labelled"))


def training_window(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    years: int = WINDOW_YEARS,
) -> DataFrame:
    """Return the rows in the nightly job's training window.

    The window extends ``years`` back from each series' last labelled bar, so a delisted series
    still contributes a full window.
    """
    training_df = training_sets.filter_training_window(
        load_market_data(spark, data_dir, history).panel(), years
    )
    return select(training_df, *BAR_KEY, "cutoff", *FEATURES, *TARGETS.horizons)


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    folds: int = FOLD_COUNT,
    embargo: int = EMBARGO_ROWS,
) -> DataFrame:
    """Assign each labelled bar a ``role`` per fold, splitting every series independently.

    These folds are intended for per-series models. Series with too few rows are reported and excluded.
    """
    panel = materialize(
        select(load_market_data(spark, data_dir, history).panel(), *BAR_KEY, "labelled")
    )
    report(splits.short_series(panel, folds), "series are too short to split")
    fold_assignments = splits.walk_forward_folds(
        panel.filter("labelled"), folds, embargo
    )
    return select(fold_assignments, "series_id", "fold", "date", "row_no", "role")


def panel_folds(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    folds: int = FOLD_COUNT,
    embargo: int = EMBARGO_ROWS,
) -> DataFrame:
    """Return the test period and row counts by role for each fold used to evaluate pooled models.

    All series are split on the same dates. Otherwise, one series' test period would leak into a
    pooled model through the training rows of another.
    """
    panel = load_market_data(spark, data_dir, history).panel()
    labelled_df = materialize(select(panel.filter("labelled"), *BAR_KEY, "label_date"))
    return splits.describe_panel_folds(
        labelled_df, splits.plan_panel_folds(labelled_df, folds, embargo)
    )
