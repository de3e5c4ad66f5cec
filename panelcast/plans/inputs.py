"""Helpers that load query inputs from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.market import MarketContext, Market
from panelcast.operators.bars import scan_bars
from panelcast.settings import HistoryRange
from panelcast.sources.forecast_log import ForecastLog
from panelcast.sources.tables import load_table, stream_table, table_path
from panelcast.workspace import new_temp_path

# Default run date for reading a data directory, fixed so that results are reproducible.
SNAPSHOT_DATE = date(2025, 7, 1)
SNAPSHOT_RANGE = HistoryRange.for_run(SNAPSHOT_DATE)


def load_raw_bars(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> DataFrame:
    """Load the raw price bars dated within ``history``."""
    return scan_bars(load_table(spark, data_dir, "daily_bars"), history)


def load_reference_data(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> MarketContext:
    """Load the market context and earnings feeds."""
    return MarketContext(
        load_table(spark, data_dir, "context_bars"),
        load_table(spark, data_dir, "earnings_dates"),
        history,
    )


def load_market_data(
    spark: SparkSession, data_dir: str, history: HistoryRange = SNAPSHOT_RANGE
) -> Market:
    """Load the price feed and its reference data."""
    raw_bars = load_table(spark, data_dir, "daily_bars")
    return Market(raw_bars, load_reference_data(spark, data_dir, history))


def stream_market_data(
    spark: SparkSession, data_dir: str, source_dir: str | None = None
) -> Market:
    """Stream bars from ``source_dir`` (default: the price feed), with static reference data."""
    bar_stream = stream_table(
        spark, "daily_bars", source_dir or table_path(data_dir, "daily_bars")
    )
    return Market(bar_stream, load_reference_data(spark, data_dir))


def open_forecast_log(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> ForecastLog:
    """Open the forecast log at ``log_path`` or a temporary path, seeded from the log in ``data_dir``."""
    seed = load_table(spark, data_dir, "forecast_log")
    return ForecastLog(spark, log_path or new_temp_path(spark, "forecast-log"), seed)
