"""Point-in-time visibility: determine which bars had arrived by the time of each run.

A hot series has both many runs and many deliveries, so the two are never joined directly. Its
deliveries are first aggregated into a *calendar*: one row with each date's first arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.expressions import struct_of
from panelcast.operators.alignment import date_if_present
from panelcast.operators.bars import BAR_KEY, clean_values
from panelcast.operators.relational import aggregate, salted_join, select

RUN_KEY = ["request_id", "series_id"]

PAGE_BARS = 64
RUNS_PER_SALT = 1_000

_PAGE_FIELDS = {
    "dates": "part.date",
    "arrivals": "part.arrived",
    "oldest": "array_min(part.date)",
    "newest": "array_max(part.date)",
    "begun": "array_min(part.arrived)",
    "finished": "array_max(part.arrived)",
}

# Most pages are either fully visible to a run or fully hidden. Only the rest are scanned per bar.
_PAGE_FULLY_VISIBLE = "page.finished <= run_at AND page.oldest >= start_date AND page.newest < history_end"
_PAGE_NOT_VISIBLE = (
    "page.begun > run_at OR page.newest < start_date OR page.oldest >= history_end"
)
_VISIBLE_DATES = """filter(page.dates, (day, n) ->
    page.arrivals[n] <= run_at AND day >= start_date AND day < history_end)"""
_VISIBLE_COUNT = f"""CASE WHEN {_PAGE_FULLY_VISIBLE} THEN size(page.dates) WHEN {_PAGE_NOT_VISIBLE} THEN 0
    ELSE size({_VISIBLE_DATES}) END"""
_OLDEST_VISIBLE = f"""CASE WHEN {_PAGE_FULLY_VISIBLE} THEN page.oldest WHEN {_PAGE_NOT_VISIBLE} THEN NULL
    ELSE array_min({_VISIBLE_DATES}) END"""


def build_arrival_calendars(
    deliveries: DataFrame, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect each series' dates and first arrival times into ``pages``, newest date first.

    ``first_<column>`` is the earliest date for which any delivery had a value in that column.
    """
    arrivals = aggregate(
        clean_values(deliveries),
        BAR_KEY,
        arrived="min(fetched_at)",
        **{name: f"max({name})" for name in value_cols},
    )
    calendars = aggregate(
        arrivals,
        ["series_id"],
        bars="sort_array(collect_list(struct(date, arrived)), false)",
        **{f"first_{name}": f"min({date_if_present(name)})" for name in value_cols},
    )
    chunks = f"transform(sequence(1, size(bars), {PAGE_BARS}), n -> slice(bars, n, {PAGE_BARS}))"
    pages = f"transform({chunks}, part -> {struct_of(_PAGE_FIELDS)})"
    return select(calendars, "* EXCEPT (bars)", pages=pages)


def with_visible_dates(
    requests: DataFrame,
    calendars: DataFrame,
    limit: int | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return valid requests with visible bars, adding ``n_bars``, ``first_date`` and ``dates``.

    Dates are sorted newest first. If ``limit`` is set, pages are scanned only until it is reached.
    The request columns in ``carried`` are passed through.
    """
    runs = select(requests, *RUN_KEY, *carried, "run_at", "start_date", "history_end")
    if limit is None:
        visible = f"IF({_PAGE_FULLY_VISIBLE}, page.dates, {_VISIBLE_DATES})"
        dates = f"flatten(transform(pages, page -> {visible}))"
    else:
        merge_expr = f"IF(size(found) >= {limit} OR {_PAGE_NOT_VISIBLE}, found, concat(found, {_VISIBLE_DATES}))"
        collected_dates = (
            f"aggregate(pages, array()::ARRAY<DATE>, (found, page) -> {merge_expr})"
        )
        dates = f"slice({collected_dates}, 1, {limit})"
    return select(
        salted_join(runs, calendars, "series_id", "request_id", RUNS_PER_SALT),
        "* EXCEPT (pages, start_date, history_end)",
        n_bars=f"aggregate(pages, 0L, (bars, page) -> bars + {_VISIBLE_COUNT})",
        first_date=f"array_min(transform(pages, page -> {_OLDEST_VISIBLE}))",
        # Drop empty arrays with explode, because a row filter would evaluate each array twice.
        dates=f"explode(filter(array({dates}), listed -> size(listed) > 0))",
    )


def get_as_of_dates(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the latest visible bar date for each valid request that has one."""
    runs = with_visible_dates(requests, build_arrival_calendars(deliveries), limit=1)
    return select(runs, *RUN_KEY, as_of_date="dates[0]")
