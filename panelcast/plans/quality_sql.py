"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`panelcast.plans.quality`."""

from panelcast.plans.bars_sql import BARS_IN_HISTORY_SQL
from panelcast.plans.features_sql import (
    FEATURES_SQL,
    IS_LABELLED,
    MISSING_FEATURE_COUNT,
)

SERIES_STATUS_SQL = f"""
WITH delivered AS (
    SELECT series_id, count(*) AS bars, count(close) AS closes
    FROM ({BARS_IN_HISTORY_SQL}) GROUP BY series_id),
featured AS (
    SELECT series_id, count(*) FILTER ({IS_LABELLED}) AS labelled,
           arg_max({MISSING_FEATURE_COUNT}, date) AS missing_now
    FROM ({FEATURES_SQL}) GROUP BY series_id)
SELECT series_id, series_id IN (SELECT series_id FROM watchlist) AS listed,
       coalesce(bars, 0) AS n_bars, coalesce(labelled, 0) AS n_labelled,
       CASE WHEN bars IS NULL THEN 'no_bars' WHEN closes = 0 THEN 'no_close'
            WHEN labelled IS NULL THEN 'no_context' WHEN labelled = 0 THEN 'no_training_rows'
            WHEN missing_now > 0 THEN 'latest_incomplete' ELSE 'ok' END AS status
FROM (SELECT series_id FROM watchlist UNION SELECT series_id FROM daily_bars)
LEFT JOIN delivered USING (series_id) LEFT JOIN featured USING (series_id)
"""

NULL_PROFILE_SQL = f"""
SELECT series_id, column_group, count(*) AS n_rows, n_columns,
       count(*) FILTER (missing = n_columns) AS all_null_rows,
       count(*) FILTER (missing > 0) AS any_null_rows, sum(missing)::BIGINT AS null_cells
FROM (SELECT series_id, unnest(['features', 'targets']) AS column_group,
             unnest([25, 2]) AS n_columns,
             unnest([{MISSING_FEATURE_COUNT}, (t1 IS NULL)::INT + (t5 IS NULL)::INT]) AS missing
      FROM ({FEATURES_SQL}))
GROUP BY series_id, column_group, n_columns
"""
