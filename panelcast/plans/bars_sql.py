"""DuckDB reference implementations of the queries in :mod:`panelcast.plans.bars`."""

IN_HISTORY = "date BETWEEN DATE '2015-01-01' AND DATE '2025-06-30'"
SERIES_ORDER = "PARTITION BY series_id ORDER BY date"
_PRICES = ("open", "high", "low", "close")
_VALUES = (*_PRICES, "volume")


def finite(value: str) -> str:
    """Return SQL that evaluates to ``value`` if it is finite, otherwise null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def usable(price: str) -> str:
    """Return SQL that evaluates to ``price`` if it is finite and positive, otherwise null."""
    return f"CASE WHEN isfinite({price}) AND {price} > 0 THEN {price} END"


def forward_backward_fill(value: str, key: str = "series_id") -> str:
    """Return SQL that forward-fills ``value`` per ``key``, then backward-fills leading nulls."""
    window_prefix = (
        f"last_value({value} IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY date"
    )
    return f"coalesce({window_prefix}), {window_prefix} DESC))"


def latest_deliveries(table: str, key: str = "series_id") -> str:
    """Return a subquery that selects the latest delivery of each bar in ``table``."""
    return f"""(SELECT * FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {key}, date ORDER BY fetched_at DESC) = 1)"""


CLEAN_VALUES = ", ".join(
    [
        *(f"{usable(p)} AS {p}" for p in _PRICES),
        "CASE WHEN volume >= 0 THEN volume END AS volume",
    ]
)

CURRENT_BARS_SQL = f"""
SELECT series_id, date, {CLEAN_VALUES}, fetched_at FROM {latest_deliveries("daily_bars")}
"""

BARS_IN_HISTORY_SQL = f"SELECT * FROM ({CURRENT_BARS_SQL}) WHERE {IN_HISTORY}"

BAR_DATES_SQL = f"SELECT DISTINCT series_id, date FROM daily_bars WHERE {IN_HISTORY}"

INGESTED_BARS_SQL = f"""
SELECT clean.*, deliveries,
       {" + ".join(f"(given.{v} IS NOT NULL AND clean.{v} IS NULL)::INT" for v in _VALUES)}
           AS bad_values
FROM ({BARS_IN_HISTORY_SQL}) clean
JOIN {latest_deliveries("daily_bars")} given USING (series_id, date)
JOIN (SELECT series_id, date, count(DISTINCT fetched_at) AS deliveries
      FROM daily_bars GROUP BY ALL) USING (series_id, date)
"""

_UNIT_FACTORS = f"""
SELECT *, CASE
    WHEN close / prev_close BETWEEN 80 AND 120 AND close / next_close BETWEEN 80 AND 120 THEN 0.01
    WHEN prev_close / close BETWEEN 80 AND 120 AND next_close / close BETWEEN 80 AND 120 THEN 100
    ELSE 1 END::DOUBLE AS unit_factor
FROM (SELECT *, lag(close) OVER ({SERIES_ORDER}) AS prev_close,
             lead(close) OVER ({SERIES_ORDER}) AS next_close
      FROM (SELECT series_id, date, {CLEAN_VALUES}, {usable("adj_close")} AS adj_close
            FROM {latest_deliveries("unadjusted_bars")}))
"""

ADJUSTED_BARS_SQL = f"""
SELECT series_id, date, {", ".join(f"{p} * unit_factor * adj_factor AS {p}" for p in _PRICES)},
       volume, unit_factor, adj_factor
FROM (SELECT *, adj_close / close AS adj_factor FROM ({_UNIT_FACTORS}))
"""

REPAIRED_PRICES_SQL = f"""
SELECT series_id, date, u.close AS raw_close, prev_close, next_close, unit_factor,
       {", ".join(f"u.{p} * unit_factor AS {p}" for p in (*_PRICES, "adj_close"))}
FROM ({_UNIT_FACTORS}) u WHERE unit_factor <> 1
"""

LAST_CLOSE_SQL = f"""
SELECT *, len(list_filter(range(1, DATE '2025-07-01' - as_of_date),
                          lambda n: isodow(as_of_date + n::INT) <= 5))::INT AS lag_weekdays
FROM (SELECT series_id, max(date) AS as_of_date,
             arg_max(close, date) FILTER (close IS NOT NULL) AS last_close,
             max(date) FILTER (close IS NOT NULL) AS close_date
      FROM ({BARS_IN_HISTORY_SQL}) GROUP BY series_id)
"""

BAR_REVISIONS_SQL = f"""
SELECT series_id, date, fetched_at, lag(fetched_at) OVER w AS previous_fetched_at,
       {" + ".join(f"({v} IS DISTINCT FROM lag({v}) OVER w)::INT" for v in _VALUES)}
           AS changed_values,
       lag(close) OVER w AS old_close, close AS new_close,
       lead(fetched_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT series_id, date, fetched_at, {CLEAN_VALUES} FROM daily_bars)
WINDOW w AS (PARTITION BY series_id, date ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL AND changed_values > 0
"""

SPLIT_RESTATEMENTS_SQL = f"""
SELECT series_id, fetched_at, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
       median(ratio) AS factor
FROM (SELECT *, new_close / old_close AS ratio FROM ({BAR_REVISIONS_SQL}))
JOIN (SELECT series_id, min(date) AS series_start FROM daily_bars
      WHERE {usable("close")} IS NOT NULL GROUP BY series_id) USING (series_id)
WHERE new_close <> old_close GROUP BY series_id, fetched_at
HAVING n_bars >= if(first_date = min(series_start), 2, 10) AND factor NOT BETWEEN 0.99 AND 1.01
   AND quantile_cont(ratio, 0.9) <= 1.01 * quantile_cont(ratio, 0.1)
"""

TRADING_HALTS_SQL = f"""
WITH halted AS (
    SELECT series_id, date, row_number() OVER w AS bar_no, ln(lead(close) OVER w / close) AS ret
    FROM ({BARS_IN_HISTORY_SQL}) WHERE close IS NOT NULL AND volume IS NOT NULL
    WINDOW w AS ({SERIES_ORDER}) QUALIFY volume = 0 AND close = lag(close) OVER w)
SELECT series_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
       last(ret ORDER BY date) AS reopen_ret
FROM (SELECT *, bar_no - row_number() OVER ({SERIES_ORDER}) AS run FROM halted)
GROUP BY series_id, run HAVING n_bars >= 2
"""

CONTEXT_SQL = f"""
SELECT date, max({usable("close")}) FILTER (symbol = 'MARKET') AS spy,
       max({usable("close")}) FILTER (symbol = '^VOLIDX') AS vix
FROM {latest_deliveries("context_bars", "symbol")}
WHERE {IN_HISTORY} AND symbol IN ('MARKET', '^VOLIDX') GROUP BY date
"""

ALIGNED_CONTEXT_SQL = f"""
SELECT series_id, date,
       {forward_backward_fill("c.spy")} AS spy, {forward_backward_fill("if(c.spy IS NULL, NULL, date)")} AS spy_date,
       {forward_backward_fill("c.vix")} AS vix, {forward_backward_fill("if(c.vix IS NULL, NULL, date)")} AS vix_date
FROM ({BAR_DATES_SQL}) LEFT JOIN ({CONTEXT_SQL}) c USING (date)
"""

FILLED_GAPS_SQL = f"""
WITH cells AS (
    SELECT series_id, date, unnest({list(_VALUES)}) AS field,
           unnest([open, high, low, close, volume::DOUBLE]) AS given
    FROM ({BARS_IN_HISTORY_SQL})),
filled AS (
    SELECT *, {forward_backward_fill("given", "series_id, field")} AS filled_value,
           {forward_backward_fill("if(given IS NULL, NULL, date)", "series_id, field")} AS source_date
    FROM cells)
SELECT series_id, date, field,
       CASE WHEN source_date < date THEN 'forward' WHEN source_date > date THEN 'backward'
            ELSE 'none' END AS direction, filled_value, source_date
FROM filled WHERE given IS NULL
"""

BASE_SQL = f"""
SELECT * FROM (
    SELECT series_id, date, {", ".join(f"{forward_backward_fill(v)} AS {v}" for v in (*_VALUES, "spy", "vix"))}
    FROM ({BARS_IN_HISTORY_SQL}) LEFT JOIN ({CONTEXT_SQL}) USING (date))
WHERE close IS NOT NULL AND spy IS NOT NULL AND vix IS NOT NULL
"""

CALENDAR_GAPS_SQL = f"""
WITH steps AS (
    SELECT series_id, date AS date_before, lead(date) OVER ({SERIES_ORDER}) AS date_after
    FROM ({BAR_DATES_SQL})),
skipped AS (
    SELECT *, date_before + unnest(range(1, date_after - date_before))::INT AS missed FROM steps)
SELECT series_id, date_before, date_after, count(*)::INT AS missing_weekdays,
       count(*) FILTER (missed IN (SELECT date FROM context_bars WHERE symbol = 'MARKET'))::INT
           AS missing_market_days
FROM skipped WHERE isodow(missed) <= 5 GROUP BY series_id, date_before, date_after
"""
