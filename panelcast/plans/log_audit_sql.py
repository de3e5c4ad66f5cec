"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.log_audit`."""

from panelcast.plans.bars_sql import (
    BARS_IN_HISTORY_SQL,
    BAR_DATES_SQL,
    CURRENT_BARS_SQL,
    SERIES_ORDER,
    finite,
    usable,
)
from panelcast.plans.evaluation_sql import METRIC_EXPRS, IS_SCORABLE
from panelcast.plans.logs_sql import CURRENT_LOG_SQL

_LOG_BY_HORIZON_SQL = " UNION ALL ".join(
    f"""SELECT series_id, as_of_close_date, 't{n}' AS horizon, {n} AS steps, run_seq, last_close,
               pred_for_t{n} AS pred_for, pred_ret_t{n} AS pred, q_ret_t{n}_0_1 AS q10,
               q_ret_t{n}_0_5 AS q50, q_ret_t{n}_0_9 AS q90, pred_price_t{n} AS mid_price,
               q_price_t{n}_0_1 AS q10_price, q_price_t{n}_0_9 AS q90_price
        FROM ({CURRENT_LOG_SQL})"""
    for n in (1, 5)
)

FORECAST_OUTCOMES_SQL = f"""
SELECT f.*, b.close, ln(b.close / {usable("last_close")}) AS actual
FROM ({_LOG_BY_HORIZON_SQL}) f
LEFT JOIN ({BARS_IN_HISTORY_SQL}) b ON b.series_id = f.series_id AND b.date = pred_for
"""

FORECAST_ACCURACY_SQL = f"""
SELECT series_id, horizon, count(*) AS n, {METRIC_EXPRS}
FROM ({FORECAST_OUTCOMES_SQL}) WHERE {IS_SCORABLE} GROUP BY series_id, horizon
"""

SPLIT_ADJUSTED_ACTUALS_SQL = f"""
SELECT f.series_id, as_of_close_date, horizon, run_seq, pred_for, last_close,
       b.close AS as_of_close, f.close AS actual_close, ln(f.close / b.close) AS actual_ret,
       {finite("actual_ret")} - {finite("pred")} AS ret_error,
       b.close / {usable("last_close")} AS restatement
FROM ({FORECAST_OUTCOMES_SQL}) f
LEFT JOIN ({BARS_IN_HISTORY_SQL}) b ON b.series_id = f.series_id AND b.date = as_of_close_date
WHERE pred_for IS NOT NULL
"""

TARGET_DATE_MISMATCHES_SQL = f"""
SELECT series_id, as_of_close_date, horizon, pred_for, trading_date,
       (trading_date - pred_for)::INT AS shift_days,
       list_contains(traded, pred_for) AS target_has_bar
FROM (SELECT *, list_filter(traded, lambda d: d > as_of_close_date)[steps] AS trading_date
      FROM ({_LOG_BY_HORIZON_SQL})
      JOIN (SELECT series_id, list(date ORDER BY date) AS traded
            FROM ({BAR_DATES_SQL}) GROUP BY series_id) USING (series_id))
WHERE trading_date <> pred_for
"""

MISSING_FORECAST_DAYS_SQL = f"""
WITH missed AS (
    SELECT *, bar_no - row_number() OVER ({SERIES_ORDER}) AS stretch
    FROM (SELECT *, row_number() OVER ({SERIES_ORDER}) AS bar_no FROM ({BAR_DATES_SQL})) b
    WHERE EXISTS (FROM forecast_log l WHERE l.series_id = b.series_id AND as_of_close_date < date)
      AND NOT EXISTS (FROM forecast_log l
                      WHERE l.series_id = b.series_id AND as_of_close_date = date))
SELECT series_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS n_days
FROM missed GROUP BY series_id, stretch
"""

STALE_FORECASTS_SQL = f"""
SELECT * FROM (
    SELECT l.series_id, as_of_close_date, run_seq, last_close, close AS current_close, fetched_at,
           CASE WHEN date IS NULL THEN 'no_bar' WHEN close IS NULL THEN 'no_close'
                WHEN NOT isfinite(last_close) OR abs(last_close - close) > 1e-6 * close
                THEN 'revised' END AS reason
    FROM ({CURRENT_LOG_SQL}) l
    LEFT JOIN ({CURRENT_BARS_SQL}) b ON b.series_id = l.series_id AND date = as_of_close_date)
WHERE reason IS NOT NULL
"""

CROSSED_BANDS_SQL = f"""
SELECT series_id, as_of_close_date, horizon, pred AS ret, q10, q50, q90,
       q10 > q50 OR q50 > q90 AS crossed, q10 > q90 AS inverted,
       pred < q10 OR pred > q90 AS point_outside
FROM ({_LOG_BY_HORIZON_SQL})
WHERE isfinite(pred) AND isfinite(q10) AND isfinite(q50) AND isfinite(q90)
  AND (crossed OR inverted OR point_outside)
"""

RECENT_BANDS_SQL = f"""
SELECT series_id, as_of_close_date, horizon, display_name,
       row_number() OVER (PARTITION BY series_id, horizon ORDER BY as_of_close_date DESC)::INT
           AS recency,
       pred_for, {finite("mid_price")} AS price, {finite("q10_price")} AS low_price,
       {finite("q90_price")} AS high_price, close AS realised_close
FROM ({FORECAST_OUTCOMES_SQL}) JOIN watchlist USING (series_id) QUALIFY recency <= 20
"""

RERUN_DIFFERENCES_SQL = """
SELECT series_id, as_of_close_date, horizon, count(DISTINCT run_seq) AS runs,
       max(ret) - min(ret) AS ret_spread, count(DISTINCT sign(ret)) > 1 AS direction_changed,
       count(DISTINCT last_close) > 1 AS close_changed
FROM (SELECT *, unnest(['t1', 't5']) AS horizon, unnest([pred_ret_t1, pred_ret_t5]) AS ret
      FROM forecast_log)
WHERE isfinite(ret) GROUP BY series_id, as_of_close_date, horizon HAVING runs > 1
"""

CALIBRATED_BANDS_SQL = f"""
WITH misses AS (
    SELECT DISTINCT series_id, horizon, date, greatest(q10 - actual, actual - q90) AS miss,
           list_filter(list_transform(range(1, 8), lambda n: date + n::INT),
                       lambda d: isodow(d) < 6)[IF(horizon = 't1', 1, 5)] AS known_on
    FROM fold_predictions WHERE isfinite(actual) AND isfinite(q10) AND isfinite(q90)
),
margins AS (
    SELECT f.series_id, as_of_close_date, f.horizon, q10, q90, {usable("last_close")} AS close,
           count(miss) AS n, list(miss ORDER BY miss)[(4 * (count(miss) + 1) + 4) // 5] AS margin
    FROM ({_LOG_BY_HORIZON_SQL}) f
    LEFT JOIN misses m
        ON m.series_id = f.series_id AND m.horizon = f.horizon AND known_on <= as_of_close_date
    WHERE isfinite(q10) AND isfinite(q90)
    GROUP BY ALL
)
SELECT series_id, as_of_close_date, horizon, n, margin,
       q10 - coalesce(margin, 0) AS low_ret, q90 + coalesce(margin, 0) AS high_ret,
       close * exp(low_ret) AS low_price, close * exp(high_ret) AS high_price
FROM margins
"""

_BAND_METRICS = ", ".join(
    f"""avg((actual BETWEEN {low} AND {high})::DOUBLE) AS {prefix}_coverage,
        avg({high} - {low}) AS {prefix}_width,
        avg(0.1 * ({high} - {low}) + greatest({low} - actual, 0) + greatest(actual - {high}, 0)) / 2
            AS {prefix}_loss"""
    for prefix, low, high in [
        ("logged", "q10", "q90"),
        ("calibrated", "low_ret", "high_ret"),
    ]
)

CALIBRATED_COVERAGE_SQL = f"""
SELECT series_id, horizon, count(*) AS n, {_BAND_METRICS},
       calibrated_loss < logged_loss - 1e-12 AS pays
FROM ({CALIBRATED_BANDS_SQL})
JOIN ({FORECAST_OUTCOMES_SQL}) USING (series_id, as_of_close_date, horizon)
WHERE isfinite(margin) AND isfinite(actual)
GROUP BY series_id, horizon
"""
