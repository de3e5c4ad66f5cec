"""Declared schemas of the input tables. ``TIMESTAMP_NTZ`` columns hold UTC."""

from __future__ import annotations

from collections.abc import Mapping

from panelcast.functions.expressions import quoted
from panelcast.functions.text import sanitize_name
from panelcast.settings import TARGETS, Targets

# Column name -> Spark SQL type, in column order.
Schema = Mapping[str, str]

_PRICE_COLUMNS = dict.fromkeys(("open", "high", "low", "close"), "DOUBLE")
_RAW_BAR_COLUMNS = {
    "date": "DATE",
    **_PRICE_COLUMNS,
    "volume": "BIGINT",
    "fetched_at": "TIMESTAMP_NTZ",
}

DAILY_BARS: Schema = {"series_id": "STRING", **_RAW_BAR_COLUMNS}
UNADJUSTED_BARS: Schema = {**DAILY_BARS, "adj_close": "DOUBLE"}
CONTEXT_BARS: Schema = {"symbol": "STRING", **_RAW_BAR_COLUMNS}
EARNINGS_DATES: Schema = {
    "series_id": "STRING",
    "event_ts": "TIMESTAMP",
    "event_zone": "STRING",
}
WATCHLIST: Schema = {"series_id": "STRING", "display_name": "STRING"}
LOG_FILES: Schema = {"file_path": "STRING", "series_id": "STRING", "content": "STRING"}

RUN_REQUESTS: Schema = {
    "request_id": "BIGINT",
    "series_id": "STRING",
    "run_at": "TIMESTAMP_NTZ",
    "start_date": "DATE",
    "end_date": "DATE",
    "end_policy": "STRING",
    "retrain": "STRING",
    "window_years": "INT",
    "cv": "BOOLEAN",
}

MODEL_FILES: Schema = {
    "series_id": "STRING",
    "file_name": "STRING",
    "saved_at": "TIMESTAMP_NTZ",
    "size_bytes": "BIGINT",
    "trained_through": "DATE",
    "feature_cols": "ARRAY<STRING>",
}

MODEL_SCORES: Schema = {
    "series_id": "STRING",
    "run_seq": "BIGINT",
    "scored_at": "TIMESTAMP_NTZ",
    "as_of_date": "DATE",
    "last_close": "DOUBLE",
    "horizon": "STRING",
    "ret": "DOUBLE",
    "bands": "ARRAY<STRUCT<q: DOUBLE, ret: DOUBLE>>",
}

FOLD_PREDICTIONS: Schema = {
    "series_id": "STRING",
    "date": "DATE",
    "horizon": "STRING",
    "fold": "INT",
    **dict.fromkeys(("actual", "pred", *TARGETS.bands), "DOUBLE"),
}


def log_csv_schema(targets: Targets = TARGETS) -> Schema:
    """Return the forecast log's CSV schema, with column names such as ``q_ret_t1_0.1``."""
    schema = {
        "date_generated": "TIMESTAMP_NTZ",
        "as_of_close_date": "DATE",
        "last_close": "DOUBLE",
    }
    measures = ("ret", "price")
    for horizon in targets.horizons:
        numeric_columns = [
            *(f"pred_{measure}_{horizon}" for measure in measures),
            *(
                f"q_{measure}_{horizon}_{level}"
                for level in targets.quantiles
                for measure in measures
            ),
            f"actual_close_{horizon}",
            f"actual_ret_{horizon}",
        ]
        schema |= {
            f"pred_for_{horizon}": "DATE",
            **dict.fromkeys(numeric_columns, "DOUBLE"),
        }
    return schema


def log_schema(targets: Targets = TARGETS) -> Schema:
    """Return the stored log's schema: ``series_id``, ``run_seq``, then the sanitized CSV columns."""
    sanitized_schema = {
        sanitize_name(name): data_type
        for name, data_type in log_csv_schema(targets).items()
    }
    return {"series_id": "STRING", "run_seq": "BIGINT", **sanitized_schema}


def log_column(measure: str, horizon: str, level: float | None = None) -> str:
    """Return the stored log's column name for the ``ret`` or ``price`` of a point or quantile forecast."""
    if level is None:
        return f"pred_{measure}_{horizon}"
    return f"q_{measure}_{horizon}_{sanitize_name(str(level))}"


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


TABLES: Mapping[str, Schema] = {
    "daily_bars": DAILY_BARS,
    "unadjusted_bars": UNADJUSTED_BARS,
    "context_bars": CONTEXT_BARS,
    "earnings_dates": EARNINGS_DATES,
    "watchlist": WATCHLIST,
    "run_requests": RUN_REQUESTS,
    "model_files": MODEL_FILES,
    "model_scores": MODEL_SCORES,
    "forecast_log": log_schema(),
    "log_files": LOG_FILES,
    "fold_predictions": FOLD_PREDICTIONS,
}
