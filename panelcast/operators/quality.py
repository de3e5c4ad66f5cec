"""Data quality checks that explain why series cannot be forecast and why rows are dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.errors import UnreadySeriesError
from panelcast.functions.dates import is_weekday, weekdays_between
from panelcast.functions.expressions import count_true, case_when, literal, inline_rows
from panelcast.functions.windows import lead_value
from panelcast.operators.alignment import join_context
from panelcast.operators.features import AS_OF_COLUMNS
from panelcast.operators.relational import add_columns, aggregate, select, union_all
from panelcast.operators.training_sets import assemble_features
from panelcast.settings import HistoryRange

# Aggregate expression that derives a series' status from its rows in the panel.
_STATUS = case_when(
    {
        "no_close": "bool_or(is_newest AND left_out = 'no_close')",
        "no_context": "bool_or(is_newest AND left_out = 'no_context')",
        "no_training_rows": "NOT bool_or(labelled)",
        "latest_incomplete": "bool_or(is_newest AND NOT complete)",
    },
    "ok",
)


def summarize_series(
    panel: DataFrame, by: Sequence[str] = ("series_id",), /, **measures: str
) -> DataFrame:
    """Aggregate a model panel to one row per series: ``status``, latest values and ``measures``.

    Rows with the status ``ok`` are ready for scoring.
    """
    latest_columns = {
        "as_of_date": "date",
        "last_close": "close",
        "features": "features",
    }
    # Spark uses a sort-based aggregate here, so null out older rows' features to shrink the sort.
    masked_columns = {
        f"_{name}": f"IF(is_newest, {column}, NULL)"
        for name, column in latest_columns.items()
    }
    latest_exprs = {
        name: f"first(_{name}) FILTER (WHERE is_newest)" for name in latest_columns
    }
    return aggregate(
        add_columns(panel, **masked_columns),
        by,
        status=_STATUS,
        **measures,
        **latest_exprs,
    )


def summarize_latest_rows(latest: DataFrame) -> DataFrame:
    """Build the series summary from the latest rows, including ``n_bars`` and ``train_rows``."""
    failure_conditions = {
        "no_training_rows": "last_labelled_date IS NULL",
        "latest_incomplete": "NOT complete",
    }
    status = f"coalesce(left_out, {case_when(failure_conditions, 'ok')})"
    assembled = assemble_features(latest)
    return select(
        assembled, *AS_OF_COLUMNS, "features", "n_bars", "train_rows", status=status
    )


def filter_ready_series(summary: DataFrame) -> DataFrame:
    """Filter the output of :func:`summarize_series` to the series that can be forecast."""
    return summary.filter("status = 'ok'")


def with_missing_series(summary: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each ``expected`` series' ``status``, or ``no_bars`` if it is not in ``summary``."""
    joined = expected.select("series_id").distinct().join(summary, "series_id", "left")
    return select(joined, "series_id", status="coalesce(status, 'no_bars')")


def get_skipped_series(summary: DataFrame) -> DataFrame:
    """Return the series that cannot be forecast, each with its ``reason``."""
    return select(summary.filter("status <> 'ok'"), "series_id", reason="status")


def validate_series(
    panel: DataFrame, deliveries: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return a status for every series that appears in ``watchlist`` or ``deliveries``."""
    statuses = aggregate(
        panel,
        ["series_id"],
        n_bars="count(*)",
        n_labelled="count_if(labelled)",
        status=_STATUS,
    )
    series_ids = union_all(
        [
            select(watchlist, "series_id", listed="true"),
            select(deliveries, "series_id", listed="false"),
        ]
    )
    all_series = aggregate(series_ids, ["series_id"], listed="bool_or(listed)")
    return select(
        all_series.join(statuses, "series_id", "left"),
        "series_id",
        "listed",
        n_bars="coalesce(n_bars, 0)",
        n_labelled="coalesce(n_labelled, 0)",
        status="coalesce(status, 'no_bars')",
    )


def require_all_ready(statuses: DataFrame) -> None:
    """Raise ``UnreadySeriesError`` with a count per status unless every series is ``ok``."""
    failures = aggregate(
        get_skipped_series(statuses), ["reason"], n="count(*)"
    ).collect()
    if failures:
        counts = ", ".join(f"{row.n} {row.reason}" for row in sorted(failures))
        raise UnreadySeriesError(f"some series cannot be forecast: {counts}")


def profile_nulls(
    df: DataFrame,
    column_groups: Mapping[str, Sequence[str]],
    by: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Count null cells and rows with nulls per ``by`` key and named column group."""
    null_counts = {
        name: count_true(f"{c} IS NULL" for c in group)
        for name, group in column_groups.items()
    }
    measures, rows = {"n_rows": "count(*)"}, []
    for name, group in column_groups.items():
        metrics = {
            "all_null_rows": f"count_if({name} = {len(group)})",
            "any_null_rows": f"count_if({name} > 0)",
            "null_cells": f"coalesce(sum({name}), 0)",
        }
        measures |= {f"{name}_{metric}": expr for metric, expr in metrics.items()}
        group_fields = {
            "column_group": literal(name),
            "n_rows": "n_rows",
            "n_columns": str(len(group)),
        }
        rows.append(group_fields | {metric: f"{name}_{metric}" for metric in metrics})
    return select(
        aggregate(select(df, *by, **null_counts), by, **measures),
        *by,
        inline_rows(rows),
    )


def find_calendar_gaps(
    calendar: DataFrame, market_days: DataFrame, history: HistoryRange
) -> DataFrame:
    """Find gaps between consecutive bar dates and count their missing weekdays and market days.

    ``market_days`` holds the distinct dates within ``history`` on which the market has a bar.
    """
    date_pairs = select(
        calendar, "series_id", date_before="date", date_after=lead_value("date")
    )
    gaps = date_pairs.filter(
        f"{weekdays_between('date_before', 'date_sub(date_after, 1)')} > 0"
    )
    gap_dates_expr = (
        "explode(sequence(date_add(date_before, 1), date_sub(date_after, 1)))"
    )
    missing_dates = add_columns(gaps, date=gap_dates_expr).filter(is_weekday("date"))
    return aggregate(
        join_context(
            missing_dates, add_columns(market_days, market_open="true"), history
        ),
        ["series_id", "date_before", "date_after"],
        missing_weekdays="INT(count(*))",
        missing_market_days="INT(count(market_open))",
    )
