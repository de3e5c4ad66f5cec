"""Queries that audit the forecast log against the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import calibration, log_audit
from panelcast.operators.bars import get_bar_dates, get_current_bars, get_current_closes
from panelcast.plans.inputs import SNAPSHOT_RANGE, load_raw_bars, open_forecast_log
from panelcast.settings import HistoryRange
from panelcast.sources.tables import load_table


def _load_log_and_raw_bars(
    spark: SparkSession, data_dir: str, history: HistoryRange, log_path: str | None
) -> tuple[DataFrame, DataFrame]:
    log = open_forecast_log(spark, data_dir, log_path)
    return log.read(), log.relevant(load_raw_bars(spark, data_dir, history))


def logged_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    log_path: str | None = None,
) -> DataFrame:
    """Compute the accuracy of logged forecasts per series and horizon.

    Unlike a backtest, this cannot have look-ahead bias. Forecasts awaiting their close are excluded.
    """
    log, raw_bars = _load_log_and_raw_bars(spark, data_dir, history, log_path)
    return log_audit.track_record(log, get_current_closes(raw_bars))


def split_adjusted_actuals(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    log_path: str | None = None,
) -> DataFrame:
    """Compute split-adjusted actuals for each logged forecast, using only the current bars.

    The log's own actuals divide by the close at forecast time, so a later split appears as a loss.
    """
    log, raw_bars = _load_log_and_raw_bars(spark, data_dir, history, log_path)
    return log_audit.split_adjusted_actuals(log, get_current_closes(raw_bars))


def target_date_mismatches(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    log_path: str | None = None,
) -> DataFrame:
    """Find forecasts whose logged target date differs from the trading day they predict.

    Models predict a number of bars ahead while the log counts weekdays; ``shift_days`` is the gap.
    """
    log, raw_bars = _load_log_and_raw_bars(spark, data_dir, history, log_path)
    return log_audit.target_date_mismatches(log, get_bar_dates(raw_bars))


def missing_forecast_days(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    log_path: str | None = None,
) -> DataFrame:
    """Find nightly job outages to backfill, as ranges of consecutive bars with no log row."""
    log, raw_bars = _load_log_and_raw_bars(spark, data_dir, history, log_path)
    return log_audit.missing_forecast_days(raw_bars, log)


def stale_forecasts(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Find replay candidates: log rows whose as-of close no longer matches the feed."""
    log = open_forecast_log(spark, data_dir, log_path)
    bars = get_current_bars(log.relevant(load_table(spark, data_dir, "daily_bars")))
    return log_audit.stale_forecasts(log.read(), bars)


def crossed_bands(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Find log rows with quantile crossing or a point forecast outside its band.

    Both can occur because each model is fitted independently.
    """
    return log_audit.crossed_bands(open_forecast_log(spark, data_dir, log_path).read())


def recent_forecast_bands(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    log_path: str | None = None,
    days: int = log_audit.CHART_DAYS,
) -> DataFrame:
    """Return fan chart data for the watchlist: the last ``days`` forecasts with their actuals."""
    log, raw_bars = _load_log_and_raw_bars(spark, data_dir, history, log_path)
    watchlist = load_table(spark, data_dir, "watchlist")
    return log_audit.recent_forecast_bands(
        log, watchlist, get_current_closes(raw_bars), days
    )


def rerun_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts generated more than once and measure the differences between runs."""
    return log_audit.rerun_differences(load_table(spark, data_dir, "forecast_log"))


def calibrate_bands(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Calibrate the logged bands to 80% coverage using each series' historical errors.

    Each margin uses only the out-of-fold outcomes known on the forecast's as-of date.
    """
    predictions = load_table(spark, data_dir, "fold_predictions")
    return calibration.calibrate_bands(
        open_forecast_log(spark, data_dir, log_path).read(), predictions
    )


def calibrated_coverage(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    log_path: str | None = None,
) -> DataFrame:
    """Evaluate logged and calibrated bands on the same actuals to show which series improve."""
    log, raw_bars = _load_log_and_raw_bars(spark, data_dir, history, log_path)
    predictions = load_table(spark, data_dir, "fold_predictions")
    return calibration.compute_calibrated_coverage(
        log, predictions, get_current_closes(raw_bars)
    )
