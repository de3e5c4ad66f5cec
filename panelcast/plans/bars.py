"""Queries that clean, align and inspect the price feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import literal
from panelcast.jobs import features as feature_jobs
from panelcast.jobs import ingest
from panelcast.operators import alignment, bars, incidents, prices, quality
from panelcast.plans.inputs import SNAPSHOT_RANGE, load_raw_bars, load_market_data
from panelcast.settings import CONTEXT_SYMBOLS, HistoryRange
from panelcast.sources.tables import load_table
from panelcast.workspace import new_temp_path


def ingest_bars(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    series: Sequence[str] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Upsert the price feed into the bar table at ``store`` and return that table.

    The table is cleaned and deduplicated to one row per series and date for downstream readers.
    ``deliveries`` and ``bad_values`` count each bar's fetches and invalid values.
    """
    deliveries = load_table(spark, data_dir, "daily_bars")
    return ingest.ingest_bars(
        deliveries, store or new_temp_path(spark, "bars"), history, series
    )


def ingest_unadjusted_bars(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Adjust the as-traded feed to be comparable over time and write the result to ``store``.

    Without this, a split or a quote in cents would look like a huge return. ``unit_factor`` and
    ``adj_factor`` record the multipliers applied to each bar.
    """
    deliveries = load_table(spark, data_dir, "unadjusted_bars")
    return ingest.ingest_unadjusted_bars(
        deliveries, store or new_temp_path(spark, "adjusted-bars")
    )


def repair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the unit repairs made by :func:`ingest_unadjusted_bars`.

    Each row has the raw close, the two adjacent closes used to flag it, and the corrected prices.
    """
    return prices.repair_prices(
        bars.get_current_bars(load_table(spark, data_dir, "unadjusted_bars"))
    )


def last_close(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Return each series' latest date and close, the starting point for a forecast.

    A ``lag_weekdays`` above zero, or a ``close_date`` before ``as_of_date``, means that this
    starting point is stale.
    """
    closes = bars.get_current_closes(load_raw_bars(spark, data_dir, history))
    return bars.last_close(closes, expected_through=history.end - timedelta(days=1))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of the price feed, with one row per revision of an existing bar.

    Use it to trace why features or forecasts for a past date have changed.
    """
    return bars.find_bar_revisions(load_table(spark, data_dir, "daily_bars"))


def split_restatements(
    spark: SparkSession,
    data_dir: str,
    min_bars: int = incidents.MIN_RESTATED_BARS,
    tolerance: float = incidents.RESTATEMENT_TOLERANCE,
) -> DataFrame:
    """Detect fetches that rescaled a series' history, making its previously logged prices stale."""
    deliveries = load_table(spark, data_dir, "daily_bars")
    return incidents.detect_split_restatements(deliveries, min_bars, tolerance)


def trading_halts(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    min_bars: int = incidents.MIN_HALTED_BARS,
) -> DataFrame:
    """Detect periods of flat prices and zero volume, and report the return on reopening."""
    current_bars = bars.get_current_bars(load_raw_bars(spark, data_dir, history))
    return incidents.detect_trading_halts(current_bars, min_bars)


def scan_context(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Pivot the context feed to ``spy`` and ``vix`` per date, without filling gaps."""
    return alignment.scan_context(load_table(spark, data_dir, "context_bars"), history)


def align_to_calendar(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Return the ``spy`` and ``vix`` values used for each bar's features, with their source dates.

    A source date that differs from the bar's date indicates a filled value.
    """
    calendar = bars.get_bar_dates(load_raw_bars(spark, data_dir, history))
    return alignment.align_to_calendar(
        calendar, scan_context(spark, data_dir, history), history
    )


def fill_bar_gaps(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Report the values imputed in the base table, with one row per filled cell.

    Review rows whose ``direction`` is backward, since they introduce look-ahead bias.
    """
    return alignment.explain_fills(
        bars.get_current_bars(load_raw_bars(spark, data_dir, history))
    )


def build_base(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Build the base table for features: bars joined with ``spy`` and ``vix``, with gaps filled.

    Fails if there are no bars. Series that never have a close or context are reported and dropped.
    """
    return feature_jobs.build_base(load_market_data(spark, data_dir, history))


def calendar_gaps(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Find missing weekdays between consecutive bars of each series.

    Feature windows are row-based, so they treat a gap as a single day. If the market had no bar
    either, it was probably a holiday; otherwise the feed may be missing data.
    """
    calendar = bars.get_bar_dates(load_raw_bars(spark, data_dir, history))
    context = bars.scan_bars(load_table(spark, data_dir, "context_bars"), history)
    market = context.filter(f"symbol = {literal(CONTEXT_SYMBOLS['spy'])}")
    return quality.find_calendar_gaps(
        calendar, market.select("date").distinct(), history
    )
