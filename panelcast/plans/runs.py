"""Queries about past runs of the nightly job and the models they saved."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import arrivals, point_in_time, retraining
from panelcast.operators.bars import get_bar_dates
from panelcast.operators.relational import select
from panelcast.operators.requests import resolve_requests, get_valid_requests
from panelcast.plans.features import recent_events
from panelcast.plans.inputs import SNAPSHOT_RANGE, load_raw_bars
from panelcast.settings import HistoryRange
from panelcast.sources.tables import load_table


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_requests(load_table(spark, data_dir, "run_requests"))


def resolve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters of each nightly run request, with defaults applied to null values.

    ``status`` holds the first validation error, or ``ok``. The other queries in this module skip
    invalid requests.
    """
    return select(
        resolve_requests(load_table(spark, data_dir, "run_requests")),
        "request_id",
        "series_id",
        "start_date",
        "history_end",
        "end_policy",
        "retrain",
        "window_years",
        "window_days",
        "cv",
        "status",
    )


def requested_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bar history available to each valid request at its run time.

    This helps distinguish faulty runs from runs with insufficient input data.
    """
    deliveries = load_table(spark, data_dir, "daily_bars")
    return point_in_time.summarize_request_history(
        _load_valid_requests(spark, data_dir), deliveries
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the features of each valid request as of its run time, excluding later corrections.

    The current feature table cannot reproduce a past forecast, because its bars have since been revised.
    """
    return point_in_time.build_point_in_time_features(
        _load_valid_requests(spark, data_dir),
        load_table(spark, data_dir, "daily_bars"),
        load_table(spark, data_dir, "context_bars"),
        recent_events(spark, data_dir),
    )


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retrain policy to each past run, using the model files available at run time.

    ``looks_ahead`` flags look-ahead bias: replays whose saved models had already been trained on
    the as-of date.
    """
    requests = _load_valid_requests(spark, data_dir)
    as_of_dates = arrivals.get_as_of_dates(
        requests, load_table(spark, data_dir, "daily_bars")
    )
    return retraining.retrain_decision(
        requests, as_of_dates, load_table(spark, data_dir, "model_files")
    )


def model_bundle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the saved model bundles, one row per series.

    Detects incomplete saves, bundles that mix files from several training runs, and models with
    mismatched feature columns.
    """
    return retraining.model_bundle_status(load_table(spark, data_dir, "model_files"))


def weekly_retrain_schedule(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Return each series' training dates under the ``weekly`` policy and each model's serving period.

    A Monday holiday skips a retrain, which results in a larger ``max_age_days``.
    """
    return retraining.weekly_retrain_schedule(
        get_bar_dates(load_raw_bars(spark, data_dir, history))
    )
