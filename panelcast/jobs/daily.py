"""The nightly job: build features, load or retrain the models, forecast, and log."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from panelcast.functions.expressions import literal
from panelcast.jobs.readiness import assess, panel_summary
from panelcast.market import Market, PanelSource
from panelcast.models.bundle import ModelBundle
from panelcast.models.params import PRODUCTION, BoostingParams
from panelcast.models.pooled import train_models
from panelcast.models.progress import CheckpointStore
from panelcast.models.scoring import predict
from panelcast.models.validation import evaluate_and_train, out_of_fold_predictions
from panelcast.operators.bars import require_bars
from panelcast.operators.evaluation import build_evaluation_summary
from panelcast.operators.features import AS_OF_COLUMNS
from panelcast.operators.forecasts import as_forecasts, as_scores, pivot_scores_to_log
from panelcast.operators.log_audit import unlogged_rows
from panelcast.operators.quality import summarize_latest_rows
from panelcast.operators.relational import select
from panelcast.operators.retraining import retrain_reason
from panelcast.operators.training_sets import (
    filter_training_window,
    with_training_window,
)
from panelcast.settings import (
    DEFAULT_RETRAIN_POLICY,
    RETRAIN_POLICIES,
    TARGETS,
    WINDOW_YEARS,
    Targets,
)
from panelcast.sources.forecast_log import ForecastLog
from panelcast.sources.model_store import load_models, require_models, save_models
from panelcast.workspace import cached, materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Training settings for a run. The date range is set on :class:`~panelcast.market.Market`."""

    retrain: str = DEFAULT_RETRAIN_POLICY
    window_years: int = WINDOW_YEARS
    evaluate: bool = False
    boosting: BoostingParams = PRODUCTION
    targets: Targets = TARGETS

    def __post_init__(self) -> None:
        if self.retrain not in RETRAIN_POLICIES:
            raise ValueError(
                f"retrain must be one of {RETRAIN_POLICIES}, got {self.retrain!r}"
            )


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run. ``reason`` is the retraining reason, or ``loaded`` for saved models.

    ``statuses`` covers every series. ``metrics`` includes a human-readable ``line`` per horizon.
    """

    forecasts: DataFrame
    statuses: DataFrame
    skipped: DataFrame
    metrics: DataFrame | None
    bundle: ModelBundle
    reason: str

    @property
    def retrained(self) -> bool:
        return self.reason != "loaded"


def run_daily(
    market: PanelSource,
    model_dir: str,
    log: ForecastLog,
    settings: RunSettings,
    report_path: str | None = None,
    now: datetime | None = None,
) -> DailyRun:
    """Forecast every ready series from its latest bar and write the forecasts to the log.

    Skipped series are reported at ``report_path``. The models and the log are each updated
    atomically, in that order, so an interrupted run is safe to restart. A long training run then
    resumes from its last checkpoint.
    """
    spark = market.backdrop.spark
    targets = settings.targets
    window_years = settings.window_years
    bundle = (
        None if settings.retrain == "always" else load_models(spark, model_dir, targets)
    )

    with ExitStack() as cache_stack:
        training_df = None
        if bundle is None or settings.evaluate:
            panel = with_training_window(market.model_panel(targets), window_years)
            training_df = cache_stack.enter_context(cached(panel)).filter("in_window")
            summary = panel_summary(panel)
        else:
            summary = summarize_latest_rows(market.latest(targets, window_years))
        latest_df, as_of, statuses, skipped = assess(
            summary, market.expected_series(), report_path
        )
        reason = retrain_reason(settings.retrain, as_of, models_load=bundle is not None)
        if reason != "loaded" and training_df is None:
            window_df = filter_training_window(
                market.model_panel(targets), window_years
            )
            training_df = cache_stack.enter_context(cached(window_df))
        checkpoint_store = CheckpointStore(spark, model_dir)
        metrics, new_bundle = _evaluate_and_train(
            training_df, settings, checkpoint_store, train=reason != "loaded"
        )

    if new_bundle is not None:
        save_models(spark, bundle := new_bundle, model_dir)
    elif as_of is not None and bundle.trained_through >= as_of:
        logger.warning("the saved models were trained on %s or later days", as_of)
    forecasts = materialize(
        forecast_next(bundle, latest_df, targets, details=["train_rows"])
    )
    log_forecasts(log, forecasts, targets, now=now)
    return DailyRun(forecasts, statuses, skipped, metrics, bundle, reason)


def _evaluate_and_train(
    training_df: DataFrame | None,
    settings: RunSettings,
    checkpoint_store: CheckpointStore,
    train: bool,
) -> tuple[DataFrame | None, ModelBundle | None]:
    """Return metrics if ``settings.evaluate`` is set, and a new model bundle if ``train`` is."""
    targets = settings.targets
    params = settings.boosting
    if not settings.evaluate:
        return None, (
            train_models(training_df, targets, params, checkpoint_store)
            if train
            else None
        )
    if train:
        oof_predictions, bundle = evaluate_and_train(
            training_df, targets, params, progress=checkpoint_store
        )
    else:
        interval_targets = targets.interval_only()
        bundle = None
        oof_predictions = out_of_fold_predictions(
            training_df, interval_targets, params, progress=checkpoint_store
        )
    metrics = materialize(
        build_evaluation_summary(oof_predictions, ["horizon"], targets)
    )
    for row in metrics.orderBy("horizon").collect():
        logger.info("walk-forward evaluation of %s", row.line)
    return metrics, bundle


def train_and_save(
    market: Market,
    model_dir: str,
    settings: RunSettings,
    training_df: DataFrame | None = None,
) -> ModelBundle:
    """Fit the model bundle on the training window and save it, without forecasting.

    Callers that have already cached the training window can pass it as ``training_df``.
    """
    spark = require_bars(market.in_view()).sparkSession
    targets = settings.targets
    with ExitStack() as cache_stack:
        if training_df is None:
            window_df = filter_training_window(
                market.model_panel(targets), settings.window_years
            )
            projected_df = select(window_df, "date", "features", *targets.horizons)
            training_df = cache_stack.enter_context(cached(projected_df))
        checkpoint_store = CheckpointStore(spark, model_dir)
        bundle = train_models(
            training_df,
            targets,
            settings.boosting,
            checkpoint_store,
            release=cache_stack.close,
        )
    save_models(spark, bundle, model_dir)
    return bundle


def backfill_forecasts(
    market: Market, model_dir: str, log: ForecastLog, settings: RunSettings
) -> DataFrame:
    """Backfill forecasts for dates missing from the log, using the saved models.

    The models may since have been trained on some of those dates. Those forecasts are flagged
    ``in_sample``, because look-ahead bias makes them appear better than out-of-sample forecasts.
    """
    targets = settings.targets
    bundle = require_models(market.deliveries.sparkSession, model_dir, targets)
    panel = with_training_window(market.model_panel(targets), settings.window_years)
    unlogged_df = select(
        unlogged_rows(panel, log.read()),
        *AS_OF_COLUMNS,
        "features",
        in_sample=f"in_window AND date <= {literal(bundle.trained_through)}",
    )
    scored = forecast_next(bundle, unlogged_df, targets, details=["in_sample"])
    forecasts, counts = materialize_with_metrics(
        scored, in_sample="count_if(in_sample)"
    )
    if in_sample_count := counts["in_sample"]:
        logger.warning(
            "%d catch-up forecasts are for days the models were trained on",
            in_sample_count,
        )
    log_forecasts(log, forecasts, targets)
    return forecasts


def forecast_next(
    bundle: ModelBundle,
    as_of_df: DataFrame,
    targets: Targets = TARGETS,
    details: Sequence[str] = (),
) -> DataFrame:
    """Forecast returns, prices and prediction intervals per horizon for each complete as-of row."""
    return as_forecasts(predict(as_of_df, bundle), targets, details)


def log_forecasts(
    log: ForecastLog,
    forecasts: DataFrame,
    targets: Targets,
    now: datetime | None = None,
) -> None:
    """Log ``forecasts`` as a single run, timestamped with ``now`` (default: the current time)."""
    scores = as_scores(
        forecasts, literal(log.next_run_seq()), literal(now or utc_now()), targets
    )
    log.overwrite(pivot_scores_to_log(scores, targets))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
