"""Queries that evaluate out-of-fold predictions."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import evaluation
from panelcast.operators.bars import BAR_KEY
from panelcast.operators.events import with_event_proximity_flag
from panelcast.operators.folds import walk_forward_folds
from panelcast.operators.relational import select
from panelcast.plans.features import recent_events
from panelcast.plans.inputs import SNAPSHOT_RANGE, load_market_data
from panelcast.settings import TARGETS, HistoryRange
from panelcast.sources.tables import load_table


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pool_fold_predictions(
        [load_table(spark, data_dir, "fold_predictions")]
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five standard metrics from stored predictions, one row per series and horizon."""
    return evaluation.compute_forecast_metrics(_load_predictions(spark, data_dir))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format :func:`forecast_metrics` as text for a message or job log."""
    return evaluation.build_metrics_report(_load_predictions(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per fold and across ``all`` folds to check stability over time."""
    return evaluation.compute_fold_metrics(_load_predictions(spark, data_dir))


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quantile calibration. ``share_below`` should be close to the nominal quantile level."""
    return evaluation.compute_quantile_calibration(_load_predictions(spark, data_dir))


def metrics_near_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by horizon and ``er_flag`` to check that bands widen enough around earnings."""
    flagged = with_event_proximity_flag(
        _load_predictions(spark, data_dir), recent_events(spark, data_dir)
    )
    return evaluation.compute_forecast_metrics(flagged, by=["horizon", "er_flag"])


def series_skill_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank watchlist series by skill score within each horizon.

    ``skill`` is the relative RMSE reduction over a baseline that always predicts zero. A negative
    score means the model is worse than that baseline.
    """
    watchlist = load_table(spark, data_dir, "watchlist")
    return evaluation.rank_series_by_skill(
        _load_predictions(spark, data_dir), watchlist
    )


def baseline_walk_forward(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Compute walk-forward metrics for a constant baseline that uses no features.

    Each fold predicts the mean and quantiles of its own training targets. A model must beat this
    baseline to show any predictive value.
    """
    panel = load_market_data(spark, data_dir, history).panel()
    folds = walk_forward_folds(
        select(panel.filter("labelled"), *BAR_KEY, *TARGETS.horizons)
    )
    return evaluation.compute_forecast_metrics(
        evaluation.predict_constant_baseline(folds)
    )
