"""Align market context to each series' calendar and fill missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.functions.expressions import case_when, literal, is_in, inline_rows
from panelcast.functions.windows import SERIES_KEY, first_non_null, latest_value
from panelcast.operators.bars import BAR_KEY, BAR_VALUES, clean_values, scan_bars
from panelcast.operators.relational import (
    MAX_BROADCAST_KEYS,
    add_columns,
    aggregate,
    broadcast_if_small,
    replace_columns,
    select,
)
from panelcast.settings import CONTEXT_SYMBOLS, HistoryRange

CONTEXT_VALUES = tuple(CONTEXT_SYMBOLS)
BASE_VALUES = (*BAR_VALUES, *CONTEXT_VALUES)

# Reason for excluding a series. After filling, a column is null in all of a series' rows or none.
EXCLUSION_REASON = case_when(
    {"no_close": "close IS NULL", "no_context": "spy IS NULL OR vix IS NULL"}
)


def scan_context(
    deliveries: DataFrame,
    history: HistoryRange,
    symbols: Mapping[str, str] = CONTEXT_SYMBOLS,
) -> DataFrame:
    """Pivot to one row per date, with a column for each context symbol's latest fetched close."""
    context_bars = scan_bars(deliveries, history).filter(
        is_in("symbol", symbols.values())
    )
    latest_closes = {
        name: f"max_by(close, fetched_at) FILTER (WHERE symbol = {literal(symbol)})"
        for name, symbol in symbols.items()
    }
    return aggregate(clean_values(context_bars), ["date"], **latest_closes)


def join_context(df: DataFrame, context: DataFrame, history: HistoryRange) -> DataFrame:
    """Left-join ``context``, which has at most one row per day of ``history``, on the date.

    The length of the history bounds the context size for the broadcast decision. If the history is
    open-ended, the context rows are counted instead.
    """
    max_rows = history.days if history.days <= MAX_BROADCAST_KEYS else context.count()
    return df.join(broadcast_if_small(context, max_rows), "date", "left")


def forward_fill(
    df: DataFrame, columns: Sequence[str], by: str = SERIES_KEY
) -> DataFrame:
    """Replace each null with the last non-null value, with unbounded lookback."""
    return replace_columns(df, **{name: latest_value(name, by) for name in columns})


def fill_gaps(
    df: DataFrame, columns: Sequence[str], by: str = SERIES_KEY, backfill: bool = True
) -> DataFrame:
    """Forward-fill nulls, then backward-fill if ``backfill`` is set, using a single sort."""
    if not backfill:
        return forward_fill(df, columns, by)
    return replace_columns(
        df, **{name: _forward_backward_fill(name, by) for name in columns}
    )


def _forward_backward_fill(expr: str, by: str = SERIES_KEY) -> str:
    return f"coalesce({latest_value(expr, by)}, {first_non_null(expr, by)})"


def date_if_present(column: str) -> str:
    """Build a SQL expression for the row's date, or null where ``column`` is null."""
    return f"IF({column} IS NULL, NULL, date)"


def _fill_with_source_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill ``columns`` and add ``<name>_date`` after each, the date its value was observed."""
    fill_exprs = {}
    for name in columns:
        fill_exprs[name] = _forward_backward_fill(name)
        fill_exprs[f"{name}_date"] = _forward_backward_fill(date_if_present(name))
    return select(df, *BAR_KEY, **fill_exprs)


def align_to_calendar(
    calendar: DataFrame, context: DataFrame, history: HistoryRange
) -> DataFrame:
    """Align the context to each series' bar dates, including the source date of each value.

    This is deliberately not an as-of join: a context quote on a day when the series has no bar,
    such as a spurious Saturday quote, is dropped before filling and is never carried forward.
    """
    return _fill_with_source_dates(
        join_context(calendar, context, history), CONTEXT_VALUES
    )


def explain_fills(bars: DataFrame) -> DataFrame:
    """Return one row per missing bar value, with its fill value, source date and fill direction."""
    filled = _fill_with_source_dates(bars, BAR_VALUES)
    with_gaps = filled.filter(
        " OR ".join(f"{n}_date IS DISTINCT FROM date" for n in BAR_VALUES)
    )
    unpivot_expr = inline_rows(
        {
            "field": literal(n),
            "filled_value": f"DOUBLE({n})",
            "source_date": f"{n}_date",
        }
        for n in BAR_VALUES
    )
    gaps = select(with_gaps, *BAR_KEY, unpivot_expr).filter(
        "source_date IS DISTINCT FROM date"
    )
    directions = {"forward": "source_date < date", "backward": "source_date > date"}
    with_direction = add_columns(gaps, direction=case_when(directions, "none"))
    return select(
        with_direction, *BAR_KEY, "field", "direction", "filled_value", "source_date"
    )


def fill_closes(closes: DataFrame) -> DataFrame:
    """Fill missing closes and drop series that have no close at all."""
    return fill_gaps(closes, ["close"]).filter("close IS NOT NULL")


def build_base_table(bars: DataFrame) -> DataFrame:
    """Fill missing bar and context values, dropping series with no close or no context."""
    filled = fill_gaps(bars, BASE_VALUES)
    return select(filled.filter(f"{EXCLUSION_REASON} IS NULL"), *BAR_KEY, *BASE_VALUES)


def find_excluded_series(bars: DataFrame) -> DataFrame:
    """Return the series that :func:`build_base_table` excludes, each with its ``reason``."""
    max_values = aggregate(
        bars, [SERIES_KEY], **{n: f"max({n})" for n in ("close", *CONTEXT_VALUES)}
    )
    return select(max_values, SERIES_KEY, reason=EXCLUSION_REASON).filter(
        "reason IS NOT NULL"
    )
