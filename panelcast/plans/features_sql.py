"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.features`."""

from panelcast.plans.bars_sql import (
    BARS_IN_HISTORY_SQL,
    BAR_DATES_SQL,
    BASE_SQL,
    SERIES_ORDER,
    forward_backward_fill,
)
from panelcast.settings import FEATURES

FEATURE_LIST = ", ".join(f'"{name}"' for name in FEATURES)
MISSING_FEATURE_COUNT = (
    "(" + " + ".join(f'("{name}" IS NULL)::INT' for name in FEATURES) + ")"
)
IS_LABELLED = f"({MISSING_FEATURE_COUNT} = 0 AND t1 IS NOT NULL AND t5 IS NOT NULL)"


def _rolling(agg_func: str, column: str, window_size: int) -> str:
    window = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {window} = {window_size} THEN {agg_func}({column}) {window} END"


_RETURN_STATS = ", ".join(
    [
        "lag(ret, 1) OVER w AS ret_l1, lag(ret, 2) OVER w AS ret_l2",
        *(f"{_rolling('avg', 'ret', n)} AS r{n}" for n in (3, 5, 10, 21)),
        *(f"{_rolling('stddev_samp', 'ret', n)} AS vol{n}" for n in (5, 10, 21)),
    ]
)

RECENT_EVENTS_SQL = """
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY event_date DESC)::INT AS recency
FROM (SELECT DISTINCT series_id, timezone(coalesce(z.name, 'UTC'), event_ts)::DATE AS event_date
      FROM earnings_dates LEFT JOIN pg_timezone_names() z ON z.name = event_zone
      WHERE event_ts IS NOT NULL)
QUALIFY recency <= 60
"""


def near_event(alias: str) -> str:
    """Return a SQL expression that is 1 if a row of ``alias`` is within three days of an event."""
    return f"""(EXISTS (SELECT 1 FROM ({RECENT_EVENTS_SQL}) e
    WHERE e.series_id = {alias}.series_id AND abs(e.event_date - {alias}.date) <= 3))::INT"""


def build_features_sql(base_sql: str, keys: str = "series_id") -> str:
    """Build SQL that computes features and targets from the filled bars returned by ``base_sql``."""
    return f"""
SELECT {keys}, date, close, {_RETURN_STATS},
       volume / nullif({_rolling("avg", "volume", 10)}, 0) AS vol_ratio,
       close / {_rolling("avg", "close", 10)} AS ma10_ratio,
       (high - low) / close AS "range",
       spy_ret, {_rolling("avg", "spy_ret", 5)} AS spy_r5,
       {_rolling("avg", "spy_ret", 21)} AS spy_r21,
       {_rolling("stddev_samp", "spy_ret", 10)} AS spy_vol10,
       vix, vix_chg, {_rolling("stddev_samp", "vix_chg", 10)} AS vix_vol10,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
       sin(2 * pi() * (month(date) - 1) / 12) AS month_sin,
       cos(2 * pi() * (month(date) - 1) / 12) AS month_cos,
       (date = last_day(date))::INT AS m_end, {near_event("b")} AS er_flag,
       ln(lead(close, 1) OVER w / close) AS t1, ln(lead(close, 5) OVER w / close) AS t5
FROM (SELECT *, ln(close / lag(close) OVER v) AS ret, ln(spy / lag(spy) OVER v) AS spy_ret,
             vix / lag(vix) OVER v - 1 AS vix_chg
      FROM ({base_sql}) WINDOW v AS (PARTITION BY {keys} ORDER BY date)) b
WINDOW w AS (PARTITION BY {keys} ORDER BY date)
"""


FEATURES_SQL = build_features_sql(BASE_SQL)

REFRESHED_FEATURES_SQL = f"""
SELECT f.*, earlier.date IS NULL AS is_new
FROM ({FEATURES_SQL}) f
LEFT JOIN (WITH daily_bars AS (FROM main.daily_bars WHERE fetched_at < TIMESTAMP '2025-06-24')
           {BASE_SQL}) earlier ON earlier.series_id = f.series_id AND earlier.date = f.date
"""

LATEST_FEATURES_SQL = f"""
SELECT series_id, date AS as_of_date, close AS last_close, {FEATURE_LIST},
       {MISSING_FEATURE_COUNT} = 0 AS complete,
       max(if({IS_LABELLED}, date, NULL)) OVER (PARTITION BY series_id) AS last_labelled_date
FROM ({FEATURES_SQL}) QUALIFY date = max(date) OVER (PARTITION BY series_id)
"""

LATEST_LABELLED_ROWS_SQL = f"""
SELECT * FROM ({FEATURES_SQL}) WHERE {IS_LABELLED}
QUALIFY date = max(date) OVER (PARTITION BY series_id)
"""

EVENT_PROXIMITY_SQL = f"""
SELECT b.series_id, date, (event_date IS NOT NULL)::INT AS er_flag, event_date,
       (date - event_date)::INT AS days_from_event
FROM ({BAR_DATES_SQL}) b
LEFT JOIN ({RECENT_EVENTS_SQL}) e ON e.series_id = b.series_id AND abs(date - event_date) <= 3
QUALIFY row_number() OVER (PARTITION BY b.series_id, date
                           ORDER BY abs(date - event_date), event_date) = 1
"""

_FILLED_CLOSES_SQL = f"""
SELECT * FROM (SELECT series_id, date, {forward_backward_fill("close")} AS close FROM ({BARS_IN_HISTORY_SQL}))
WHERE close IS NOT NULL
"""

ROLLING_RETURN_STATS_SQL = f"""
SELECT series_id, date, ret, {_RETURN_STATS}
FROM (SELECT *, ln(close / lag(close) OVER ({SERIES_ORDER})) AS ret FROM ({_FILLED_CLOSES_SQL}))
WINDOW w AS ({SERIES_ORDER})
"""

FORWARD_RETURNS_SQL = " UNION ALL ".join(
    f"""(SELECT series_id, date, 't{n}' AS horizon, lead(date, {n}) OVER w AS label_date,
                ln(lead(close, {n}) OVER w / close) AS label
         FROM ({_FILLED_CLOSES_SQL}) WINDOW w AS ({SERIES_ORDER}) QUALIFY label_date IS NOT NULL)"""
    for n in (1, 5)
)
