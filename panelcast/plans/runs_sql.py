"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.runs`."""

from panelcast.plans.bars_sql import (
    BAR_DATES_SQL,
    CLEAN_VALUES,
    SERIES_ORDER,
    forward_backward_fill,
    usable,
)
from panelcast.plans.features_sql import FEATURE_LIST, build_features_sql
from panelcast.settings import FEATURES

_MODEL_FILES = sorted(
    [f"point_{horizon}" for horizon in ("t1", "t5")]
    + [
        f"quant_{horizon}_{level}"
        for horizon in ("t1", "t5")
        for level in (0.1, 0.5, 0.9)
    ]
)

_RESOLVED_SQL = """
WITH filled AS (
    SELECT request_id, series_id, run_at, end_date, run_at::DATE AS run_day,
           coalesce(start_date, DATE '2015-01-01') AS start_date,
           coalesce(end_policy, 'prev_bday') AS end_policy, coalesce(retrain, 'never') AS retrain,
           coalesce(window_years, 3) AS window_years, coalesce(cv, false) AS cv
    FROM run_requests)
SELECT request_id, series_id, run_at, start_date,
       coalesce(end_date, CASE end_policy
           WHEN 'prev_bday' THEN run_day - CASE isodow(run_day) WHEN 1 THEN 2 WHEN 7 THEN 1
                                                ELSE 0 END
           WHEN 'today_plus_1' THEN run_day + 1 END) AS history_end,
       end_policy, retrain, window_years,
       CASE WHEN window_years > 0 THEN window_years::BIGINT * 1461 // 4 END AS window_days, cv,
       CASE WHEN end_policy NOT IN ('prev_bday', 'today_plus_1') THEN 'bad_end_policy'
            WHEN retrain NOT IN ('never', 'weekly', 'always') THEN 'bad_retrain'
            WHEN start_date >= history_end THEN 'empty_range' ELSE 'ok' END AS status
FROM filled
"""

RESOLVED_REQUESTS_SQL = f"SELECT * EXCLUDE (run_at) FROM ({_RESOLVED_SQL})"

_VALID_REQUESTS_SQL = f"SELECT * FROM ({_RESOLVED_SQL}) WHERE status = 'ok'"

_POINT_IN_TIME_BARS_SQL = f"""
SELECT request_id, series_id, run_at, date, {CLEAN_VALUES}
FROM ({_VALID_REQUESTS_SQL}) JOIN daily_bars USING (series_id)
WHERE fetched_at <= run_at AND date >= start_date AND date < history_end
QUALIFY row_number() OVER (PARTITION BY request_id, date ORDER BY fetched_at DESC) = 1
"""

REQUESTED_HISTORY_SQL = f"""
SELECT request_id, series_id, count(date) AS n_bars, min(date) AS first_date,
       max(date) AS as_of_date, arg_max(close, date) FILTER (close IS NOT NULL) AS last_close
FROM ({_VALID_REQUESTS_SQL}) LEFT JOIN ({_POINT_IN_TIME_BARS_SQL}) USING (request_id, series_id)
GROUP BY request_id, series_id
"""


def _build_context_asof_join(column: str, symbol: str) -> str:
    return f"""ASOF LEFT JOIN (
    SELECT date AS quoted_on, fetched_at, {usable("close")} AS {column}
    FROM context_bars WHERE symbol = '{symbol}') {column}_feed
    ON {column}_feed.quoted_on = date AND {column}_feed.fetched_at <= run_at"""


_FILLED_INPUTS = ", ".join(
    f"{forward_backward_fill(column, 'request_id')} AS {column}"
    for column in ("high", "low", "close", "volume", "spy", "vix")
)

_POINT_IN_TIME_BASE_SQL = f"""
SELECT * FROM (
    SELECT request_id, series_id, date, {_FILLED_INPUTS}
    FROM ({_POINT_IN_TIME_BARS_SQL}) {_build_context_asof_join("spy", "MARKET")} {_build_context_asof_join("vix", "^VOLIDX")})
WHERE close IS NOT NULL AND spy IS NOT NULL AND vix IS NOT NULL
"""

POINT_IN_TIME_FEATURES_SQL = f"""
SELECT request_id, series_id, date AS as_of_date, close AS last_close, {FEATURE_LIST}
FROM ({build_features_sql(_POINT_IN_TIME_BASE_SQL, "request_id, series_id")})
QUALIFY date = max(date) OVER (PARTITION BY request_id)
"""

RETRAIN_DECISIONS_SQL = f"""
WITH files AS (
    SELECT request_id, size_bytes, trained_through
    FROM run_requests JOIN model_files USING (series_id)
    WHERE saved_at <= run_at AND file_name IN {tuple(_MODEL_FILES)}
    QUALIFY row_number() OVER (PARTITION BY request_id, file_name ORDER BY saved_at DESC) = 1),
bundles AS (
    SELECT request_id, max(trained_through) AS newest, true AS loads
    FROM files WHERE size_bytes > 0 GROUP BY request_id HAVING count(*) = 8)
SELECT request_id, series_id, as_of_date,
       CASE WHEN retrain = 'always' THEN 'always'
            WHEN retrain = 'weekly' AND isodow(as_of_date) = 1 THEN 'monday'
            WHEN loads THEN 'loaded' ELSE 'no_models' END AS reason,
       reason <> 'loaded' AS must_train,
       coalesce(reason = 'loaded' AND newest >= as_of_date, false) AS looks_ahead
FROM ({REQUESTED_HISTORY_SQL}) JOIN run_requests USING (request_id, series_id)
LEFT JOIN bundles USING (request_id) WHERE n_bars > 0
"""

BUNDLE_STATUS_SQL = f"""
WITH usable AS (
    SELECT * FROM (SELECT * FROM model_files QUALIFY row_number() OVER (
        PARTITION BY series_id, file_name ORDER BY saved_at DESC) = 1)
    WHERE size_bytes > 0),
expected AS (
    SELECT series_id, unnest({_MODEL_FILES}) AS file_name
    FROM (SELECT DISTINCT series_id FROM model_files))
SELECT series_id, count(saved_at)::INT AS usable_files, count(saved_at) = 8 AS loadable,
       coalesce(string_agg(file_name, ',' ORDER BY file_name) FILTER (saved_at IS NULL), '')
           AS missing_files,
       min(trained_through) AS trained_through, count(DISTINCT trained_through) > 1 AS mixed,
       count(saved_at) FILTER (feature_cols IS DISTINCT FROM {list(FEATURES)})::INT
           AS other_features
FROM expected LEFT JOIN usable USING (series_id, file_name) GROUP BY series_id
"""

WEEKLY_SCHEDULE_SQL = f"""
WITH days AS (SELECT *, row_number() OVER ({SERIES_ORDER}) AS bar_no FROM ({BAR_DATES_SQL})),
trainings AS (SELECT * FROM days WHERE bar_no = 27 OR (bar_no > 27 AND isodow(date) = 1))
SELECT d.series_id, t.date AS train_date, max(d.date) AS last_served,
       count(*)::INT AS days_served, (max(d.date) - t.date)::INT AS max_age_days
FROM days d ASOF JOIN trainings t ON d.series_id = t.series_id AND d.date >= t.date
GROUP BY d.series_id, t.date
"""
