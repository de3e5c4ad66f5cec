"""Queries for data profiling and completeness checks."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import profiles, quality
from panelcast.operators.evaluation import pool_fold_predictions
from panelcast.plans.features import build_features, forward_returns
from panelcast.plans.inputs import SNAPSHOT_RANGE, load_market_data
from panelcast.settings import FEATURES, TARGETS, HistoryRange
from panelcast.sources.tables import load_table
from panelcast.workspace import materialize


def validate_series(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    strict: bool = False,
) -> DataFrame:
    """Check readiness for the nightly job, returning one ``status`` per known series.

    Watchlist series with no data are included. With ``strict``, any status other than ``ok``
    raises an error.
    """
    market = load_market_data(spark, data_dir, history)
    watchlist = load_table(spark, data_dir, "watchlist")
    statuses = quality.validate_series(market.panel(), market.deliveries, watchlist)
    if strict:
        statuses = materialize(statuses)
        quality.require_all_ready(statuses)
    return statuses


def null_profile(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Profile nulls in each series' features and targets. Any null excludes a row from training."""
    column_groups = {"features": FEATURES, "targets": list(TARGETS.horizons)}
    return quality.profile_nulls(
        build_features(spark, data_dir, history), column_groups
    )


def approx_return_bands(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Compute approximate empirical bands from all historical returns per series and horizon."""
    return profiles.compute_return_bands(forward_returns(spark, data_dir, history))


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Compute the range and approximate percentiles per feature and year.

    Trees cannot extrapolate, so a feature drifting outside its past range is a reason to retrain.
    """
    return profiles.compute_feature_quantiles(build_features(spark, data_dir, history))


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate absolute error percentiles per horizon and month to find error spikes."""
    predictions = pool_fold_predictions(
        [load_table(spark, data_dir, "fold_predictions")]
    )
    return profiles.compute_error_percentiles(predictions)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price feed's weekly row count and approximate distinct series and bar counts.

    A drop in series suggests throttling. Far more rows than bars suggests redundant downloads.
    """
    return profiles.compute_feed_coverage(load_table(spark, data_dir, "daily_bars"))
