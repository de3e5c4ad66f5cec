"""DuckDB SQL equivalents of the queries in :mod:`panelcast.plans.logs`."""

from panelcast.functions.text import sanitize_name
from panelcast.plans.bars_sql import BARS_IN_HISTORY_SQL, finite, usable
from panelcast.schemas import log_csv_schema


def build_latest_forecasts_sql(log: str, tiebreaker: str = "run_seq DESC") -> str:
    """Build SQL for the latest ``log`` row per series and as-of date, using ``tiebreaker`` on ties."""
    return f"""SELECT * FROM {log} QUALIFY row_number() OVER (
    PARTITION BY series_id, as_of_close_date ORDER BY date_generated DESC, {tiebreaker}) = 1"""


CURRENT_LOG_SQL = build_latest_forecasts_sql("forecast_log")

COMPACTED_LOG_SQL = f"""
SELECT * FROM ({CURRENT_LOG_SQL})
JOIN (SELECT series_id, as_of_close_date, count(DISTINCT run_seq) AS versions
      FROM forecast_log GROUP BY ALL) USING (series_id, as_of_close_date)
"""


def _horizon_columns(horizon: str, steps: int) -> str:
    weekday_offsets = f"list_filter(range(1, 15), lambda n: isodow({horizon}.as_of_date + n::INT) <= 5)"
    return_exprs = {f"pred_{{}}_{horizon}": f"{horizon}.ret"} | {
        f"q_{{}}_{horizon}_0_{decile}": f"list_filter({horizon}.bands, lambda b: b.q = 0.{decile})[1].ret"
        for decile in (1, 5, 9)
    }
    columns = [
        f"{horizon}.as_of_date + {weekday_offsets}[{steps}]::INT AS pred_for_{horizon}"
    ]
    for template, ret in return_exprs.items():
        price = f"coalesce(t1.last_close, t5.last_close) * exp({finite(ret)})"
        columns += [
            f"{finite(ret)} AS {template.format('ret')}",
            f"{price} AS {template.format('price')}",
        ]
    return ", ".join(
        [
            *columns,
            *(
                f"NULL::DOUBLE AS actual_{field}_{horizon}"
                for field in ("close", "ret")
            ),
        ]
    )


LOG_ROWS_SQL = f"""
SELECT series_id, run_seq, coalesce(t1.scored_at, t5.scored_at) AS date_generated,
       as_of_date AS as_of_close_date, coalesce(t1.last_close, t5.last_close) AS last_close,
       {_horizon_columns("t1", 1)}, {_horizon_columns("t5", 5)}
FROM (SELECT DISTINCT * FROM model_scores WHERE horizon = 't1') t1
FULL JOIN (SELECT DISTINCT * FROM model_scores WHERE horizon = 't5') t5
USING (series_id, run_seq, as_of_date)
"""

_EXISTING_AND_NEW_SQL = f"""(SELECT *, false AS is_new FROM forecast_log
UNION ALL BY NAME SELECT *, true AS is_new FROM ({LOG_ROWS_SQL}))"""

UPSERTED_LOG_SQL = f"""
SELECT * EXCLUDE (is_new) FROM ({build_latest_forecasts_sql(_EXISTING_AND_NEW_SQL, "run_seq DESC, is_new DESC")})
"""

FORECAST_REPORT_SQL = f"""
WITH scores AS (SELECT DISTINCT * FROM model_scores),
entries AS (
    SELECT *, 0 AS entry_no, NULL::DOUBLE AS q, ret AS given FROM scores
    UNION ALL
    SELECT *, generate_subscripts(bands, 1), unnest(bands).q, unnest(bands).ret FROM scores)
SELECT series_id, run_seq, as_of_date, horizon, entry_no::INT AS entry_no, q,
       round({finite("e.last_close")}, 2) AS last_close, round({finite("given")}, 6) + 0.0 AS ret,
       round({finite("e.last_close")} * exp({finite("given")}), 2) AS price
FROM entries e
"""


def _actual_columns(horizon: str) -> str:
    return f"""coalesce({horizon}.close, actual_close_{horizon}) AS actual_close_{horizon},
    if({horizon}.close IS NULL, actual_ret_{horizon}, ln({horizon}.close / {usable("last_close")}))
        AS actual_ret_{horizon}"""


LOG_WITH_ACTUALS_SQL = f"""
WITH bars AS ({BARS_IN_HISTORY_SQL})
SELECT l.* REPLACE ({_actual_columns("t1")}, {_actual_columns("t5")})
FROM ({CURRENT_LOG_SQL}) l
LEFT JOIN bars t1 ON t1.series_id = l.series_id AND t1.date = pred_for_t1
LEFT JOIN bars t5 ON t5.series_id = l.series_id AND t5.date = pred_for_t5
"""

_FILE_LINES_SQL = """
SELECT *, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
       string_split(lines[1], ',') AS head
FROM log_files
"""

HEADER_NAMES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY file_path, clean_name) > 1 AS collides
FROM (SELECT *, regexp_replace(raw_name, '[^A-Za-z0-9_]', '_', 'g') AS clean_name
      FROM (SELECT file_path, generate_subscripts(head, 1)::INT AS column_no,
                   unnest(head) AS raw_name
            FROM ({_FILE_LINES_SQL}) WHERE lines[1] <> ''))
"""

_TYPE_PATTERNS = {
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP_NTZ": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}


def _extract_field(name: str) -> str:
    return f"nullif(fields[list_position(head, '{name}')], '')"


def _cast_field(name: str, dtype: str) -> str:
    value = finite(f"try_cast({_extract_field(name)} AS {dtype.removesuffix('_NTZ')})")
    return f"CASE WHEN regexp_full_match({_extract_field(name)}, '{_TYPE_PATTERNS[dtype]}') THEN {value} END"


_CSV_COLUMNS = log_csv_schema()
_TYPED_COLUMNS = ", ".join(
    f"{_cast_field(c, dtype)} AS {sanitize_name(c)}"
    for c, dtype in _CSV_COLUMNS.items()
)

IMPORTED_LOG_SQL = f"""
WITH split_lines AS (
    SELECT file_path, generate_subscripts(lines, 1)::INT AS line_no, series_id, head,
           string_split(unnest(lines), ',') AS fields
    FROM ({_FILE_LINES_SQL})),
typed AS (
    SELECT *, {_TYPED_COLUMNS}
    FROM split_lines WHERE line_no > 1 AND len(fields) = len(head))
SELECT * EXCLUDE (head, fields) FROM typed
WHERE date_generated IS NOT NULL AND as_of_close_date IS NOT NULL
  AND {" AND ".join(f"({_extract_field(c)} IS NULL OR {sanitize_name(c)} IS NOT NULL)" for c in _CSV_COLUMNS)}
"""

_STORED_AND_IMPORTED_SQL = (
    f"(FROM forecast_log UNION ALL BY NAME FROM ({IMPORTED_LOG_SQL}))"
)
_STORED_FIRST_ORDER = "run_seq DESC NULLS LAST, file_path DESC, line_no DESC"

CONSOLIDATED_LOG_SQL = f"""
SELECT * EXCLUDE (line_no) FROM ({build_latest_forecasts_sql(_STORED_AND_IMPORTED_SQL, _STORED_FIRST_ORDER)})
"""
