"""Queries that write, import and export the forecast log, and backfill its actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.ingest import import_logs, merge_logs
from panelcast.operators import forecast_log, forecasts, log_text
from panelcast.plans.inputs import SNAPSHOT_RANGE, load_raw_bars, open_forecast_log
from panelcast.settings import HistoryRange
from panelcast.sources.log_csv import export_log, read_export
from panelcast.sources.stored import write_snapshot
from panelcast.sources.tables import load_table
from panelcast.workspace import new_temp_path


def forecast_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the pending scores into log rows, one per series, run and as-of date."""
    return forecasts.pivot_scores_to_log(load_table(spark, data_dir, "model_scores"))


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report of the pending scores with prices, one row per point or quantile forecast."""
    return forecasts.build_forecast_report(load_table(spark, data_dir, "model_scores"))


def upsert_forecast_log(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Upsert the pending scores into the stored log and return the log.

    If a date is already logged, the latest run takes precedence, so the operation is idempotent.
    """
    log = open_forecast_log(spark, data_dir, log_path)
    log.merge(forecast_log_rows(spark, data_dir))
    return log.read()


def compact_forecast_log(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write and return a snapshot of the append-only log with superseded rows removed.

    ``versions`` is the number of runs compacted into each remaining row.
    """
    compacted = forecast_log.compact_log(load_table(spark, data_dir, "forecast_log"))
    return write_snapshot(compacted, store or new_temp_path(spark, "compacted-log"))


def backfill_actuals(
    spark: SparkSession,
    data_dir: str,
    history: HistoryRange = SNAPSHOT_RANGE,
    log_path: str | None = None,
) -> DataFrame:
    """Backfill each forecast's actuals in the stored log and return the log.

    Feed values overwrite manually entered actuals. Target dates without a close are left unchanged.
    """
    log = open_forecast_log(spark, data_dir, log_path)
    log.settle(load_raw_bars(spark, data_dir, history))
    return log.read()


def export_log_csv(
    spark: SparkSession,
    data_dir: str,
    log_path: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Export the log to ``store`` as one CSV file per series and return the exported lines."""
    store = store or new_temp_path(spark, "log-export")
    export_log(open_forecast_log(spark, data_dir, log_path).read(), store)
    return log_text.parse_exported_lines(read_export(spark, store))


def import_log_csv(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Import legacy CSV logs into a typed table at ``store``, with each row's source file and line.

    Invalid lines are written to a report instead of failing the import.
    """
    lines = log_text.split_lines(load_table(spark, data_dir, "log_files"))
    return import_logs(lines, store or new_temp_path(spark, "imported-log"))


def merge_legacy_logs(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Merge legacy CSV logs into the stored log so that audits cover the full history.

    The latest forecast per series and date is kept. ``file_path`` is set on rows from a CSV file.
    """
    lines = log_text.split_lines(load_table(spark, data_dir, "log_files"))
    return merge_logs(lines, open_forecast_log(spark, data_dir, log_path))


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sanitized column names for the CSV log headers.

    ``collides`` marks names that become duplicates once unsafe characters are replaced.
    """
    return log_text.parse_header_names(load_table(spark, data_dir, "log_files"))
