"""Queries that compute events, features and targets."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import literal
from panelcast.jobs.features import FeatureStore
from panelcast.operators import events, features
from panelcast.operators.alignment import fill_closes
from panelcast.operators.bars import get_bar_dates, get_current_closes
from panelcast.operators.relational import select
from panelcast.plans.inputs import (
    SNAPSHOT_RANGE,
    SNAPSHOT_DATE,
    load_raw_bars,
    load_market_data,
)
from panelcast.settings import EVENT_LIMIT, TARGETS, HistoryRange, Targets
from panelcast.sources.bucketed import publish_bucketed, read_bucketed
from panelcast.sources.tables import load_table
from panelcast.workspace import new_temp_path

LAST_REFRESH = datetime.combine(SNAPSHOT_DATE - timedelta(weeks=1), time.min)


def recent_events(
    spark: SparkSession, data_dir: str, limit: int = EVENT_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` earnings dates per series for ``er_flag``, in exchange local time."""
    return events.get_recent_events(
        load_table(spark, data_dir, "earnings_dates"), limit
    )


def event_proximity_flag(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Compute ``er_flag`` for every bar, with the matching earnings date and the offset in days."""
    bar_dates = get_bar_dates(load_raw_bars(spark, data_dir, history))
    flagged = events.with_event_proximity_flag(
        bar_dates, recent_events(spark, data_dir)
    )
    return select(flagged, "*", days_from_event="datediff(date, event_date)")


def rolling_return_stats(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Compute momentum and volatility features using only each series' own closes."""
    closes = fill_closes(get_current_closes(load_raw_bars(spark, data_dir, history)))
    return features.compute_rolling_return_stats(closes)


def forward_returns(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    targets: Targets = TARGETS,
) -> DataFrame:
    """Compute targets in long format, one row per bar and horizon with a known outcome.

    ``label_date`` is when the outcome was first observable. Splits must respect it to avoid leakage.
    """
    closes = fill_closes(get_current_closes(load_raw_bars(spark, data_dir, history)))
    return features.compute_forward_returns(closes, targets)


def build_features(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Build the feature table: one row per bar with its close, features and targets.

    Some features are null in each series' first 21 rows, and at least one target in its last five.
    """
    return features.build_feature_table(
        load_market_data(spark, data_dir, history).panel()
    )


def bucketed_features(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    store: str | None = None,
) -> DataFrame:
    """Build the :func:`build_features` table from bucketed bars to avoid shuffling them on each run.

    ``store`` is the path of previously published bars. If omitted, the bars in ``data_dir`` are
    published first.
    """
    market = load_market_data(spark, data_dir, history)
    if store is None:
        publish_bucketed(
            market.deliveries, store := new_temp_path(spark, "bucketed-bars")
        )
    return features.build_feature_table(
        market.backdrop.panel(read_bucketed(spark, store))
    )


def latest_features(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Return the latest feature row per series, the input to nightly inference.

    Only series that are ``complete`` and have a ``last_labelled_date`` get a forecast.
    """
    return features.select_latest_features(
        load_market_data(spark, data_dir, history).latest()
    )


def latest_labelled_row(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Return each series' latest labelled row, the most recent one available for training."""
    return features.get_latest_labelled_rows(
        load_market_data(spark, data_dir, history).panel()
    )


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    since: datetime = LAST_REFRESH,
    store: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored feature table with bars fetched at or after ``since``.

    An empty store is first initialised from the earlier bars. ``is_new`` marks the rows added by
    this batch, even when the batch is reapplied.
    """
    market = load_market_data(spark, data_dir, history)
    feature_store = FeatureStore(spark, store or new_temp_path(spark, "features"))
    if not feature_store.table.exists():
        initial_bars = market.deliveries.filter(f"fetched_at < {literal(since)}")
        feature_store.rebuild(replace(market, deliveries=initial_bars))
    new_bars = market.deliveries.filter(f"fetched_at >= {literal(since)}")
    batch_id = since.isoformat()
    refreshed = feature_store.refresh(market, new_bars, batch_id)
    return select(
        refreshed, "* EXCEPT (added_by)", is_new=f"added_by <=> {literal(batch_id)}"
    )
