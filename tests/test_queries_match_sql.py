"""Tests that each query with an exact result matches its DuckDB reference SQL."""

import pytest

from panelcast.plans import (
    bars,
    bars_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    log_audit,
    log_audit_sql,
    logs,
    logs_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    training_sets,
    training_sets_sql,
)
from tests.support import assert_same_rows, get_data_dir, run_sql

SQL_BY_QUERY = {
    bars.ingest_bars: bars_sql.INGESTED_BARS_SQL,
    bars.ingest_unadjusted_bars: bars_sql.ADJUSTED_BARS_SQL,
    bars.repair_prices: bars_sql.REPAIRED_PRICES_SQL,
    bars.last_close: bars_sql.LAST_CLOSE_SQL,
    bars.bar_revisions: bars_sql.BAR_REVISIONS_SQL,
    bars.split_restatements: bars_sql.SPLIT_RESTATEMENTS_SQL,
    bars.trading_halts: bars_sql.TRADING_HALTS_SQL,
    bars.scan_context: bars_sql.CONTEXT_SQL,
    bars.align_to_calendar: bars_sql.ALIGNED_CONTEXT_SQL,
    bars.fill_bar_gaps: bars_sql.FILLED_GAPS_SQL,
    bars.build_base: bars_sql.BASE_SQL,
    bars.calendar_gaps: bars_sql.CALENDAR_GAPS_SQL,
    features.recent_events: features_sql.RECENT_EVENTS_SQL,
    features.event_proximity_flag: features_sql.EVENT_PROXIMITY_SQL,
    features.rolling_return_stats: features_sql.ROLLING_RETURN_STATS_SQL,
    features.forward_returns: features_sql.FORWARD_RETURNS_SQL,
    features.build_features: features_sql.FEATURES_SQL,
    features.bucketed_features: features_sql.FEATURES_SQL,
    features.latest_features: features_sql.LATEST_FEATURES_SQL,
    features.latest_labelled_row: features_sql.LATEST_LABELLED_ROWS_SQL,
    features.refresh_features: features_sql.REFRESHED_FEATURES_SQL,
    quality.validate_series: quality_sql.SERIES_STATUS_SQL,
    quality.null_profile: quality_sql.NULL_PROFILE_SQL,
    training_sets.training_matrix: training_sets_sql.TRAINING_MATRIX_SQL,
    training_sets.training_window: training_sets_sql.TRAINING_WINDOW_SQL,
    training_sets.walk_forward_folds: training_sets_sql.WALK_FORWARD_FOLDS_SQL,
    training_sets.panel_folds: training_sets_sql.PANEL_FOLDS_SQL,
    evaluation.forecast_metrics: evaluation_sql.FORECAST_METRICS_SQL,
    evaluation.metrics_report: evaluation_sql.METRICS_REPORT_SQL,
    evaluation.fold_metrics: evaluation_sql.FOLD_METRICS_SQL,
    evaluation.quantile_calibration: evaluation_sql.QUANTILE_CALIBRATION_SQL,
    evaluation.metrics_near_earnings: evaluation_sql.METRICS_NEAR_EARNINGS_SQL,
    evaluation.series_skill_ranking: evaluation_sql.SKILL_RANKING_SQL,
    evaluation.baseline_walk_forward: evaluation_sql.BASELINE_METRICS_SQL,
    runs.resolve_run_requests: runs_sql.RESOLVED_REQUESTS_SQL,
    runs.requested_history: runs_sql.REQUESTED_HISTORY_SQL,
    runs.point_in_time_features: runs_sql.POINT_IN_TIME_FEATURES_SQL,
    runs.retrain_decision: runs_sql.RETRAIN_DECISIONS_SQL,
    runs.model_bundle_status: runs_sql.BUNDLE_STATUS_SQL,
    runs.weekly_retrain_schedule: runs_sql.WEEKLY_SCHEDULE_SQL,
    logs.forecast_log_rows: logs_sql.LOG_ROWS_SQL,
    logs.forecast_report: logs_sql.FORECAST_REPORT_SQL,
    logs.upsert_forecast_log: logs_sql.UPSERTED_LOG_SQL,
    logs.compact_forecast_log: logs_sql.COMPACTED_LOG_SQL,
    logs.backfill_actuals: logs_sql.LOG_WITH_ACTUALS_SQL,
    logs.import_log_csv: logs_sql.IMPORTED_LOG_SQL,
    logs.merge_legacy_logs: logs_sql.CONSOLIDATED_LOG_SQL,
    logs.sanitize_columns: logs_sql.HEADER_NAMES_SQL,
    log_audit.logged_forecast_accuracy: log_audit_sql.FORECAST_ACCURACY_SQL,
    log_audit.split_adjusted_actuals: log_audit_sql.SPLIT_ADJUSTED_ACTUALS_SQL,
    log_audit.target_date_mismatches: log_audit_sql.TARGET_DATE_MISMATCHES_SQL,
    log_audit.missing_forecast_days: log_audit_sql.MISSING_FORECAST_DAYS_SQL,
    log_audit.stale_forecasts: log_audit_sql.STALE_FORECASTS_SQL,
    log_audit.crossed_bands: log_audit_sql.CROSSED_BANDS_SQL,
    log_audit.recent_forecast_bands: log_audit_sql.RECENT_BANDS_SQL,
    log_audit.rerun_differences: log_audit_sql.RERUN_DIFFERENCES_SQL,
    log_audit.calibrate_bands: log_audit_sql.CALIBRATED_BANDS_SQL,
    log_audit.calibrated_coverage: log_audit_sql.CALIBRATED_COVERAGE_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_reference_sql_on_generated_data(spark, query):
    data_dir = get_data_dir("sf0.001")
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))
