"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.evaluation`."""

from panelcast.plans.features_sql import near_event
from panelcast.plans.training_sets_sql import FOLDS_WITH_TARGETS_SQL

METRIC_EXPRS = """
sqrt(avg(pow(actual - pred, 2))) AS rmse, avg(abs(actual - pred)) AS mae,
avg((sign(actual) = sign(pred))::INT) AS direction_acc,
avg((actual BETWEEN q10 AND q90)::INT) AS coverage, avg(q90 - q10) AS int_width
"""

IS_SCORABLE = "isfinite(actual) AND isfinite(pred) AND isfinite(q10) AND isfinite(q90)"

_SCORABLE_SQL = f"SELECT DISTINCT * FROM fold_predictions WHERE {IS_SCORABLE}"

FORECAST_METRICS_SQL = f"""
SELECT series_id, horizon, count(*) AS n, {METRIC_EXPRS}
FROM ({_SCORABLE_SQL}) GROUP BY series_id, horizon
"""


def _format_percent(ratio_col: str) -> str:
    return (
        f"(floor(round({ratio_col} * n) * 10000 / n + 0.5) / 100)::DECIMAL(5, 2) || '%'"
    )


METRICS_REPORT_SQL = f"""
SELECT series_id, horizon,
       horizon || ': RMSE ' || rmse::DECIMAL(38, 6) || '  MAE ' || mae::DECIMAL(38, 6)
       || '  Dir ' || {_format_percent("direction_acc")} || '  Cov ' || {_format_percent("coverage")}
       || '  Width ' || int_width::DECIMAL(38, 6) AS line
FROM ({FORECAST_METRICS_SQL})
"""

FOLD_METRICS_SQL = f"""
SELECT horizon, fold_name, count(*) AS n, count(DISTINCT series_id) AS n_series, {METRIC_EXPRS}
FROM (SELECT *, unnest([fold::VARCHAR, 'all']) AS fold_name FROM ({_SCORABLE_SQL}))
GROUP BY horizon, fold_name
"""

QUANTILE_CALIBRATION_SQL = """
SELECT series_id, horizon, band, count(*) AS n, avg((actual <= edge)::INT) AS share_below,
       avg(greatest(q * (actual - edge), (1 - q) * (edge - actual))) AS pinball
FROM (SELECT *, unnest(['q10', 'q50', 'q90']) AS band, unnest([0.1, 0.5, 0.9]) AS q,
             unnest([q10, q50, q90]) AS edge
      FROM (SELECT DISTINCT * FROM fold_predictions))
WHERE isfinite(actual) AND isfinite(edge) GROUP BY series_id, horizon, band
"""

METRICS_NEAR_EARNINGS_SQL = f"""
SELECT horizon, er_flag, count(*) AS n, {METRIC_EXPRS}
FROM (SELECT *, {near_event("p")} AS er_flag FROM ({_SCORABLE_SQL}) p) GROUP BY horizon, er_flag
"""

SKILL_RANKING_SQL = f"""
SELECT *, 1 - rmse / zero_rmse AS skill,
       row_number() OVER (PARTITION BY horizon
                          ORDER BY round(1 - rmse / zero_rmse, 9) DESC, series_id) AS skill_rank
FROM (SELECT series_id, horizon, display_name, count(*) AS n,
             sqrt(avg(pow(actual - pred, 2))) AS rmse, sqrt(avg(pow(actual, 2))) AS zero_rmse
      FROM ({_SCORABLE_SQL}) JOIN watchlist USING (series_id) GROUP BY ALL)
WHERE zero_rmse > 0
"""

BASELINE_METRICS_SQL = f"""
WITH outcomes AS (
    SELECT series_id, fold, role, unnest(['t1', 't5']) AS horizon, unnest([t1, t5]) AS actual
    FROM ({FOLDS_WITH_TARGETS_SQL})),
constants AS (
    SELECT series_id, fold, horizon, if(abs(avg(actual)) <= 1e-12, 0, avg(actual)) AS pred,
           min(actual) FILTER (10 * place >= n) AS q10,
           min(actual) FILTER (10 * place >= 9 * n) AS q90
    FROM (SELECT *, row_number() OVER (w ORDER BY actual) AS place, count(*) OVER w AS n
          FROM outcomes WHERE role = 'train' WINDOW w AS (PARTITION BY series_id, fold, horizon))
    GROUP BY series_id, fold, horizon)
SELECT series_id, horizon, count(*) AS n, {METRIC_EXPRS}
FROM outcomes JOIN constants USING (series_id, fold, horizon)
WHERE role = 'test' GROUP BY series_id, horizon
"""
