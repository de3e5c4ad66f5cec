"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.training_sets`."""

from panelcast.plans.bars_sql import SERIES_ORDER
from panelcast.plans.features_sql import FEATURES_SQL, FEATURE_LIST, IS_LABELLED

LABELLED_ROWS_SQL = f"""
SELECT * FROM (SELECT *, lead(date, 5) OVER ({SERIES_ORDER}) AS label_date FROM ({FEATURES_SQL}))
WHERE {IS_LABELLED}
"""

TRAINING_MATRIX_SQL = f"""
SELECT series_id, date, unnest(['t1', 't5']) AS horizon, {FEATURE_LIST}, unnest([t1, t5]) AS label
FROM ({LABELLED_ROWS_SQL})
"""

TRAINING_WINDOW_SQL = f"""
SELECT series_id, date, max(date) OVER (PARTITION BY series_id) - 1095 AS cutoff,
       {FEATURE_LIST}, t1, t5
FROM ({LABELLED_ROWS_SQL}) QUALIFY date >= cutoff
"""

FOLDS_WITH_TARGETS_SQL = f"""
WITH numbered AS (
    SELECT series_id, date, t1, t5, row_number() OVER ({SERIES_ORDER}) - 1 AS row_no,
           count(*) OVER (PARTITION BY series_id) AS n
    FROM ({LABELLED_ROWS_SQL})),
per_fold AS (
    SELECT *, n - (5 - fold) * (n // 6) AS test_start
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM numbered WHERE n >= 6))
SELECT series_id, fold, date, row_no,
       CASE WHEN row_no >= test_start THEN 'test'
            WHEN test_start > 5 AND row_no >= test_start - 5 THEN 'embargo'
            ELSE 'train' END AS role, t1, t5
FROM per_fold WHERE row_no < test_start + n // 6
"""

WALK_FORWARD_FOLDS_SQL = f"SELECT * EXCLUDE (t1, t5) FROM ({FOLDS_WITH_TARGETS_SQL})"

PANEL_FOLDS_SQL = f"""
WITH numbered AS (
    SELECT series_id, date, label_date, dense_rank() OVER (ORDER BY date) - 1 AS day_no,
           count(DISTINCT date) OVER () AS n
    FROM ({LABELLED_ROWS_SQL})),
per_fold AS (
    SELECT *, n - (5 - fold) * (n // 6) AS s
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM numbered WHERE n >= 6)),
roles AS (
    SELECT *, CASE WHEN day_no >= s THEN 'test' WHEN s > 5 AND day_no >= s - 5 THEN 'embargoed'
        WHEN label_date >= min(if(day_no = s, date, NULL)) OVER (PARTITION BY fold) THEN 'purged'
        ELSE 'train' END AS part
    FROM per_fold WHERE day_no < s + n // 6)
SELECT fold, min(date) FILTER (part = 'test') AS test_start, max(date) AS test_end,
       count(*) FILTER (part = 'train') AS train_rows,
       count(*) FILTER (part = 'embargoed') AS embargoed_rows,
       count(*) FILTER (part = 'purged') AS purged_rows,
       count(*) FILTER (part = 'test') AS test_rows,
       count(DISTINCT series_id) FILTER (part = 'test') AS test_series
FROM roles GROUP BY fold
"""
