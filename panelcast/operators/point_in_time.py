"""Point-in-time reconstruction of past runs, using only the deliveries available at run time.

A run's result nearly always depends only on its latest few bars, and an as-of join per series and
date finds the version of each bar that was current at the time. Fills have an unbounded lookback,
however. A run whose latest bars cannot resolve a fill is not *conclusive*, and is recomputed over
its full history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.functions.expressions import literal, is_in
from panelcast.functions.windows import UNBOUNDED_FRAME, over
from panelcast.operators.alignment import date_if_present
from panelcast.operators.arrivals import (
    RUN_KEY,
    build_arrival_calendars,
    with_visible_dates,
)
from panelcast.operators.as_of import as_of_join
from panelcast.operators.bars import BAR_KEY, DELIVERY_KEY, deduplicate_deliveries
from panelcast.operators.features import (
    AS_OF_COLUMNS,
    FEATURE_INPUTS,
    SERIES_INPUTS,
    build_latest_feature_rows,
)
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    broadcast_if_small,
    filter_by_keys,
    replace_columns,
    select,
)
from panelcast.settings import (
    CONTEXT_SYMBOLS,
    FEATURES,
    FEATURE_SPAN_BARS,
    LOOKBACK_BUFFER_BARS,
)
from panelcast.workspace import materialize


def summarize_request_history(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the visible bar count, first and last date, and last close per valid request."""

    def summarize_runs(runs: DataFrame) -> DataFrame:
        return aggregate(
            _with_bar_values(_explode_dates(runs), runs, deliveries, ["close"]),
            [*RUN_KEY, "n_bars", "first_date"],
            as_of_date="max(date)",
            last_close=f"max_by(close, {date_if_present('close')})",
            conclusive=f"bool_or({_is_lookback_complete('close')})",
        )

    summaries = _replay_requests(
        requests, build_arrival_calendars(deliveries, ["close"]), 1, summarize_runs
    )
    return (
        select(requests, *RUN_KEY)
        .join(summaries, RUN_KEY, "left")
        .fillna({"n_bars": 0})
    )


def build_point_in_time_features(
    requests: DataFrame,
    deliveries: DataFrame,
    context_bars: DataFrame,
    events: DataFrame,
    symbols: Mapping[str, str] = CONTEXT_SYMBOLS,
) -> DataFrame:
    """Build the latest feature row for each valid request from the data available at run time."""
    # The oldest bar that the features read has to be filled from itself or from an earlier bar.
    covers_feature_span = f"(age >= {FEATURE_SPAN_BARS - 1} OR date = first_date)"
    conclusive = " AND ".join(
        over(
            f"bool_or({covers_feature_span} AND {_is_lookback_complete(name)})",
            UNBOUNDED_FRAME,
            "request_id",
        )
        for name in FEATURE_INPUTS
    )

    def build_run_features(runs: DataFrame) -> DataFrame:
        bars = _with_context_closes(_explode_dates(runs), context_bars, symbols)
        bars = _with_bar_values(bars, runs, deliveries, SERIES_INPUTS)
        latest = build_latest_feature_rows(
            add_columns(bars, conclusive=conclusive), events, "request_id"
        )
        return select(
            latest, "request_id", *AS_OF_COLUMNS, *FEATURES, "left_out", "conclusive"
        )

    rows = _replay_requests(
        requests,
        build_arrival_calendars(deliveries, SERIES_INPUTS),
        FEATURE_SPAN_BARS,
        build_run_features,
    )
    return rows.filter("left_out IS NULL").drop("left_out")


def get_point_in_time_bars(
    requests: DataFrame,
    deliveries: DataFrame,
    context_bars: DataFrame,
    symbols: Mapping[str, str] = CONTEXT_SYMBOLS,
    label_bars: int | None = None,
) -> DataFrame:
    """Return the bars and context visible to each valid request, without filling gaps.

    If ``label_bars``, the length of the longest target, is given, each history is truncated to the
    request's training window and the preceding warm-up, each with a buffer of extra bars. ``whole``
    is true if no bars were dropped.
    """
    runs = with_visible_dates(
        requests, build_arrival_calendars(deliveries), carried=["window_days"]
    )
    if label_bars is not None:
        is_before_window = f"datediff(get(dates, {label_bars + LOOKBACK_BUFFER_BARS}), day) > window_days"
        window_bar_count = (
            f"size(dates) - size(filter(dates, day -> {is_before_window}))"
        )
        truncated_dates = f"slice(dates, 1, {window_bar_count} + {FEATURE_SPAN_BARS + LOOKBACK_BUFFER_BARS})"
        runs = replace_columns(runs, dates=truncated_dates)
    runs = materialize(
        select(runs, *RUN_KEY, "run_at", "dates", whole="size(dates) = n_bars")
    )
    bars = _with_context_closes(_explode_dates(runs), context_bars, symbols)
    visible_bars = _with_bar_values(bars, runs, deliveries, SERIES_INPUTS)
    return select(visible_bars, *RUN_KEY, "date", *FEATURE_INPUTS, "whole")


def _is_lookback_complete(column: str) -> str:
    """Build a predicate: ``column`` is non-null on this bar, or no earlier bar can have a value."""
    no_earlier_value = f"date = first_date OR coalesce(date <= first_{column}, true)"
    return f"({column} IS NOT NULL OR {no_earlier_value})"


def _replay_requests(
    requests: DataFrame,
    calendars: DataFrame,
    lookback_bars: int,
    compute_results: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replay each run over its latest dates, falling back to its full history if inconclusive."""
    calendars = materialize(calendars)

    def replay(request_batch: DataFrame, limit: int | None) -> DataFrame:
        return compute_results(
            materialize(with_visible_dates(request_batch, calendars, limit))
        )

    results = materialize(replay(requests, lookback_bars + LOOKBACK_BUFFER_BARS))
    inconclusive_ids = results.filter("NOT conclusive").select("request_id")
    if count := inconclusive_ids.count():
        recomputed = replay(filter_by_keys(requests, inconclusive_ids, count), None)
        results = results.filter("conclusive").unionByName(recomputed)
    return results.drop("conclusive")


def _explode_dates(runs: DataFrame) -> DataFrame:
    return select(runs, "* EXCEPT (dates)", "posexplode(dates) AS (age, date)")


def _with_bar_values(
    bars: DataFrame,
    runs: DataFrame,
    deliveries: DataFrame,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``value_columns`` to each run's bars, with their values as of ``run_at``."""
    min_dates = aggregate(runs, ["series_id"], oldest="min(element_at(dates, -1))")
    series_deliveries = deliveries.join(
        broadcast_if_small(min_dates, min_dates.count()), "series_id"
    )
    versions = select(
        deduplicate_deliveries(series_deliveries.filter("date >= oldest")),
        *DELIVERY_KEY,
        bar=f"struct({', '.join(value_columns)})",
    )
    joined = as_of_join(bars, versions, BAR_KEY, "run_at", "fetched_at", "request_id")
    return select(joined, "* EXCEPT (bar)", "bar.*")


def _with_context_closes(
    bars: DataFrame, context_bars: DataFrame, symbols: Mapping[str, str]
) -> DataFrame:
    """Add each symbol's close on the bar's date as of ``run_at``, and ``first_<name>``."""
    quotes = select(
        deduplicate_deliveries(
            context_bars.filter(is_in("symbol", symbols.values())), "symbol"
        ),
        "date",
        "fetched_at",
        **{
            name: f"IF(symbol = {literal(s)}, struct(close), NULL)"
            for name, s in symbols.items()
        },
    )
    closes = {name: f"{name}.close" for name in symbols}
    first_date_exprs = {
        f"first_{name}": f"min({date_if_present(close)})"
        for name, close in closes.items()
    }
    first_dates = select(quotes, count="count(*)", **first_date_exprs).first().asDict()
    count = first_dates.pop("count")
    return replace_columns(
        as_of_join(bars, quotes, ["date"], "run_at", "fetched_at", "request_id", count),
        **closes,
        **{name: f"DATE({literal(day)})" for name, day in first_dates.items()},
    )
