"""Merge forecast log rows and join them to realised closes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.functions.expressions import explode_horizons, quoted
from panelcast.functions.numeric import finite_or_null, log_ratio, valid_price_or_null
from panelcast.operators.relational import (
    add_columns,
    keep_latest,
    replace_columns,
    select,
    union_all,
)
from panelcast.schemas import log_column, log_schema
from panelcast.settings import TARGETS, Targets

LOG_KEY = ["series_id", "as_of_close_date"]
RUN_ORDER = ["date_generated", "run_seq"]


def keep_last_forecast(log: DataFrame) -> DataFrame:
    """Return the *current log*: the latest run's entire row for each series and as-of date."""
    return keep_latest(log, LOG_KEY, RUN_ORDER)


def compact_log(log: DataFrame) -> DataFrame:
    """Return the current log with ``versions``, the number of distinct runs per key."""
    return keep_latest(log, LOG_KEY, RUN_ORDER, versions="count(DISTINCT run_seq)")


def append_forecasts(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union ``log`` and ``new_rows`` by column name, adding an ``is_new`` flag."""
    return union_all(
        [add_columns(log, is_new="false"), add_columns(new_rows, is_new="true")]
    )


def merge_legacy_rows(
    log: DataFrame, imported: DataFrame, targets: Targets = TARGETS
) -> DataFrame:
    """Merge stored rows with rows from CSV files, keeping the latest per series and as-of date.

    Ties go to the stored row, then to the later file and line. ``file_path`` records the source
    of the selected row.
    """
    candidates = union_all(
        [add_columns(log, is_stored="true"), add_columns(imported, is_stored="false")]
    )
    order_cols = ["date_generated", "is_stored", "run_seq", "file_path", "line_no"]
    latest = keep_latest(candidates, LOG_KEY, order_cols)
    return select(latest, *map(quoted, log_schema(targets)), "file_path")


def unpivot_log_by_horizon(log: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """Unpivot log rows to one row per horizon, using the forecast column names."""
    columns = {"pred_for": "pred_for_{horizon}"}
    columns |= {kind: log_column(kind, "{horizon}") for kind in ("ret", "price")}
    for band, level in targets.bands.items():
        columns[band] = log_column("ret", "{horizon}", level)
        columns[f"{band}_price"] = log_column("price", "{horizon}", level)
    unpivot_expr = explode_horizons(targets.horizons, **columns)
    return select(log, *LOG_KEY, *RUN_ORDER, "last_close", unpivot_expr)


def realised_return(close_col: str) -> str:
    """Build the log return expression from the run's ``last_close`` to ``close_col``."""
    return log_ratio(close_col, valid_price_or_null("last_close"))


def with_realised_close(
    df: DataFrame, closes: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add the series' close on ``date_col`` as ``output_col``, with no fallback to nearby dates."""
    realised = select(closes, "series_id", **{date_col: "date", output_col: "close"})
    return df.join(realised, ["series_id", date_col], "left")


def backfill_actuals(
    log: DataFrame,
    closes: DataFrame,
    targets: Targets = TARGETS,
    changed_only: bool = False,
) -> DataFrame:
    """Update a current log's actuals where the target date has a close; preserve the rest."""
    settled, actual_exprs = log, {}
    for horizon in targets.horizons:
        close_col = f"_close_{horizon}"
        settled = with_realised_close(settled, closes, f"pred_for_{horizon}", close_col)
        actual_exprs[f"actual_close_{horizon}"] = (
            f"coalesce({close_col}, actual_close_{horizon})"
        )
        actual_exprs[f"actual_ret_{horizon}"] = (
            f"IF({close_col} IS NULL, actual_ret_{horizon}, {realised_return(close_col)})"
        )
    if changed_only:
        change_conditions = (
            f"{expr} IS DISTINCT FROM {name}" for name, expr in actual_exprs.items()
        )
        settled = settled.filter(" OR ".join(change_conditions))
    return select(replace_columns(settled, **actual_exprs), *map(quoted, log.columns))


def settle_forecasts(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Keep :func:`unpivot_log_by_horizon` rows with a realised close, adding actuals and error."""
    joined = with_realised_close(forecasts, closes, "pred_for", "actual_close")
    settled = add_columns(
        joined.filter("actual_close IS NOT NULL"),
        actual_ret=realised_return("actual_close"),
    )
    return add_columns(
        settled, ret_error=f"{finite_or_null('actual_ret')} - {finite_or_null('ret')}"
    )
