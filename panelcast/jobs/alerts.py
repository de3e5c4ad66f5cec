"""Alerts for series whose next move is predicted with high confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.jobs.daily import RunSettings
from panelcast.market import Market
from panelcast.models.direction import ALERT_CONFIDENCE, direction_calls
from panelcast.operators.quality import filter_ready_series, summarize_series
from panelcast.operators.training_sets import with_training_window
from panelcast.sources.stored import GroupOverwriteTable
from panelcast.workspace import cached, materialize

ALERT_KEY = ["series_id", "as_of_date", "horizon"]


def run_alerts(
    market: Market,
    alert_path: str,
    settings: RunSettings,
    confidence: float = ALERT_CONFIDENCE,
) -> DataFrame:
    """Predict each ready series' direction and record high-confidence predictions as alerts."""
    panel = with_training_window(
        market.model_panel(settings.targets), settings.window_years
    )
    with cached(panel):
        training_df = panel.filter("in_window")
        latest_df = filter_ready_series(summarize_series(panel))
        predictions = materialize(
            direction_calls(
                training_df, latest_df, confidence, settings.targets, settings.boosting
            )
        )
    record_alerts(predictions, alert_path)
    return predictions


def record_alerts(predictions: DataFrame, alert_path: str) -> DataFrame:
    """Insert the ``up`` and ``down`` predictions into the alert table and return the new rows.

    Idempotent: only the first alert for each series, as-of date and horizon is recorded.
    """
    table = GroupOverwriteTable(predictions.sparkSession, alert_path, ALERT_KEY)
    alerts = predictions.filter("alert <> 'none'")
    if table.exists():
        alerts = alerts.join(table.read(), ALERT_KEY, "left_anti")
    return table.put(alerts)
