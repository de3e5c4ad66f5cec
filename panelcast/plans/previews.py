"""Previews of the training queries that use fewer trees to run in seconds instead of minutes.

They use the full dataset but accept no output paths, so preview models never reach persistent storage.
For production runs, call the functions of the same names in :mod:`~panelcast.plans.models` and
:mod:`~panelcast.plans.forecasts`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.params import PRODUCTION, QUICK
from panelcast.plans import forecasts, models
from panelcast.plans.inputs import SNAPSHOT_DATE

# The first boosting rounds of a production fit.
LEARNING_CURVE_PARAMS = replace(PRODUCTION, rounds=20)

# Use fewer rounds because per-series training fits hundreds of times as many trees.
QUICK_PER_SERIES_PARAMS = replace(QUICK, rounds=4)


def train_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the eight models and return their losses before and after saving."""
    return models.train_model_bundle(spark, data_dir, params=QUICK)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for each model."""
    return models.feature_importance(spark, data_dir, params=QUICK)


def fit_point_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the point model and predict mean returns for holdout dates."""
    return models.fit_point_model(spark, data_dir, params=QUICK)


def fit_quantile_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quantile models and predict bands for holdout dates."""
    return models.fit_quantile_models(spark, data_dir, params=QUICK)


def direction_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a positive return for holdout dates."""
    return models.direction_probability(spark, data_dir, params=QUICK)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss curve over the first 20 boosting rounds."""
    return models.boosting_loss_curve(spark, data_dir, params=LEARNING_CURVE_PARAMS)


def compare_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error across training window lengths."""
    return models.compare_training_windows(spark, data_dir, params=QUICK)


def pooled_versus_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of pooled and per-series models for each series."""
    return models.pooled_versus_per_series(
        spark, data_dir, params=QUICK_PER_SERIES_PARAMS
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate out-of-fold predictions from a walk-forward evaluation."""
    return models.out_of_fold_predictions(spark, data_dir, params=QUICK)


def per_series_evaluate_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validation metrics for each series on its own folds."""
    return models.per_series_evaluate_cv(
        spark, data_dir, params=QUICK_PER_SERIES_PARAMS
    )


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining over four weeks and return the predictions."""
    return models.weekly_retrain_backtest(spark, data_dir, params=QUICK)


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and return its forecasts."""
    return forecasts.daily_forecast(spark, data_dir, params=QUICK, today=SNAPSHOT_DATE)


def daily_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nightly inference with the previous week's models."""
    return forecasts.daily_inference(spark, data_dir, params=QUICK)


def evaluate_retrain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics from a nightly run that evaluates before retraining."""
    return forecasts.evaluate_retrain_forecast(spark, data_dir, params=QUICK)


def replay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a past nightly run and return its forecasts with actuals."""
    return forecasts.replay_forecast(spark, data_dir, params=QUICK)


def research_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate forecasts from the full history, with each series' metrics."""
    return forecasts.research_forecast(spark, data_dir, params=QUICK)


def per_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate forecasts with per-series models."""
    return forecasts.per_series_forecast(
        spark, data_dir, params=QUICK_PER_SERIES_PARAMS
    )


def catch_up_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the forecasts missing from the log."""
    return forecasts.catch_up_forecasts(spark, data_dir, params=QUICK)


def direction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each series' direction and flag whether its confidence meets the alert threshold."""
    return forecasts.direction_alerts(spark, data_dir, params=QUICK)


def scheduled_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summaries of five nightly runs that persist state between runs."""
    return forecasts.scheduled_nights(spark, data_dir, params=QUICK)


def requested_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the run requests and return the result of each."""
    return forecasts.requested_forecasts(
        spark, data_dir, params=QUICK_PER_SERIES_PARAMS
    )
