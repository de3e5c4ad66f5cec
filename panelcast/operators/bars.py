"""Clean and deduplicate raw price deliveries into bars.

A *delivery* is one downloaded row, identified by series, date and fetch time. A *bar* is identified
by series and date, and may be delivered any number of times. All consumers first reduce deliveries
by bar key, which limits skew by distributing a frequently fetched series across its dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelcast.errors import NoBarsError
from panelcast.functions.dates import weekdays_between, within
from panelcast.functions.expressions import count_true, literal, is_in
from panelcast.functions.numeric import valid_price_or_null, valid_volume_or_null
from panelcast.operators.as_of import with_previous
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    keep_latest,
    replace_columns,
    select,
)
from panelcast.settings import HistoryRange

BAR_KEY = ["series_id", "date"]
DELIVERY_KEY = [*BAR_KEY, "fetched_at"]
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

_CLEAN_VALUE_EXPRS = {
    **{name: valid_price_or_null(name) for name in (*PRICES, "adj_close")},
    "volume": valid_volume_or_null("volume"),
}


def scan_bars(
    deliveries: DataFrame,
    history: HistoryRange,
    series_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Filter deliveries to the ``history`` date range and, optionally, to ``series_ids``."""
    in_range = deliveries.filter(within(history))
    return (
        in_range
        if series_ids is None
        else in_range.filter(is_in("series_id", series_ids))
    )


def require_bars(deliveries: DataFrame) -> DataFrame:
    """Return ``deliveries``, or raise ``NoBarsError`` if empty. Stops reading at the first row."""
    if deliveries.isEmpty():
        raise NoBarsError("there are no bars for the requested series and dates")
    return deliveries


def project_ohlcv(bars: DataFrame) -> DataFrame:
    """Select the bar key and the OHLCV columns."""
    return select(bars, *BAR_KEY, *BAR_VALUES)


def clean_values(bars: DataFrame) -> DataFrame:
    """Replace non-finite or non-positive prices and negative volumes with null."""
    return replace_columns(
        bars,
        **{c: _CLEAN_VALUE_EXPRS[c] for c in bars.columns if c in _CLEAN_VALUE_EXPRS},
    )


def deduplicate_deliveries(deliveries: DataFrame, key: str = "series_id") -> DataFrame:
    """Drop duplicate deliveries caused by download retries and clean the values."""
    return clean_values(deliveries.dropDuplicates([key, "date", "fetched_at"]))


def get_current_bars(deliveries: DataFrame) -> DataFrame:
    """Return each bar's latest delivery, cleaned, even if an earlier one had more valid values."""
    return clean_values(keep_latest(deliveries, BAR_KEY, ["fetched_at"]))


def get_current_closes(deliveries: DataFrame) -> DataFrame:
    """Return each bar's current close, or null if it is invalid."""
    closes = get_current_bars(select(deliveries, *DELIVERY_KEY, "close"))
    return select(closes, *BAR_KEY, "close")


def get_bar_dates(deliveries: DataFrame) -> DataFrame:
    """Return each series' trading calendar: its distinct bar dates, including invalid bars."""
    return select(deliveries, *BAR_KEY).distinct()


def audit_bars(
    deliveries: DataFrame, keys: Sequence[str] = tuple(BAR_KEY)
) -> DataFrame:
    """Return current bars with counts of their ``deliveries`` and nulled ``bad_values``.

    The input must be deduplicated but not yet cleaned. ``keys`` may include extra columns derived
    from the series and date, such as a partition column of the input.
    """
    latest = keep_latest(deliveries, keys, ["fetched_at"], deliveries="count(*)")
    invalid_flags = (
        f"{name} IS NOT NULL AND {_CLEAN_VALUE_EXPRS[name]} IS NULL"
        for name in BAR_VALUES
    )
    return clean_values(add_columns(latest, bad_values=count_true(invalid_flags)))


def last_close(closes: DataFrame, expected_through: date) -> DataFrame:
    """Return each series' latest date, latest valid close and lag in weekdays."""
    valid_close_date = "IF(close IS NULL, NULL, date)"
    return aggregate(
        closes,
        ["series_id"],
        as_of_date="max(date)",
        last_close=f"max_by(close, {valid_close_date})",
        close_date=f"max({valid_close_date})",
        lag_weekdays=weekdays_between("max(date)", literal(expected_through)),
    )


def find_bar_revisions(deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose cleaned values differ from the same bar's previous delivery."""
    lagged = with_previous(
        deduplicate_deliveries(deliveries),
        BAR_KEY,
        "fetched_at",
        ["fetched_at", *BAR_VALUES],
    )
    revisions = select(
        lagged.filter("previous IS NOT NULL"),
        *DELIVERY_KEY,
        previous_fetched_at="previous.fetched_at",
        changed_values=count_true(
            f"{c} IS DISTINCT FROM previous.{c}" for c in BAR_VALUES
        ),
        old_close="previous.close",
        new_close="close",
        is_current="is_last",
    )
    return revisions.filter("changed_values > 0")
