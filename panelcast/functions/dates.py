"""Date arithmetic expressions. All are independent of the session time zone and ignore holidays."""

from __future__ import annotations

from collections.abc import Iterable

from panelcast.functions.expressions import literal, literals
from panelcast.settings import HistoryRange

_SECONDS_PER_DAY = 86_400


def within(history: HistoryRange, day: str = "date") -> str:
    """Check whether ``day`` is in ``history``. Supports Parquet predicate pushdown."""
    return f"({day} >= {literal(history.start)} AND {day} < {literal(history.end)})"


def is_monday(day: str) -> str:
    """Check whether ``day`` is a Monday."""
    return f"(weekday({day}) = 0)"


def is_weekday(day: str) -> str:
    """Check whether ``day`` falls on Monday through Friday."""
    return f"(weekday({day}) < 5)"


def week_start(day: str) -> str:
    """Return the Monday on or before ``day``."""
    return f"date_sub({day}, weekday({day}))"


def hour_index(timestamp: str) -> str:
    """Return a chronologically increasing hourly bucket index for a ``TIMESTAMP_NTZ`` value."""
    return f"(({timestamp} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '1' HOUR)"


def add_business_days(day: str, num_days: int) -> str:
    """Add ``num_days`` business days to ``day``, moving backward if ``num_days`` is negative.

    A weekend date counts as the previous Friday when moving forward, otherwise as the next Monday.
    """
    position = f"(least(weekday({day}), {4 if num_days > 0 else 5}) + {num_days})"
    offset = f"floor({position} / 5) * 7 + pmod({position}, 5)"
    return f"date_add({week_start(day)}, CAST({offset} AS INT))"


def weekdays_between(start: str, end: str) -> str:
    """Count the weekdays from ``start`` (exclusive) to ``end`` (inclusive)."""
    weeks = f"datediff({week_start(end)}, {week_start(start)}) DIV 7"
    weekday_offset = f"least(weekday({end}), 4) - least(weekday({start}), 4)"
    return f"CAST({weeks} * 5 + {weekday_offset} AS INT)"


def history_end(today: str, policy: str, end: str) -> str:
    """Compute the end date of :meth:`HistoryRange.for_run` in SQL; null for an unknown policy."""
    last_date_by_policy = (
        f"CASE {policy} WHEN 'prev_bday' THEN {add_business_days(today, -1)}"
        f" WHEN 'today_plus_1' THEN {today} END"
    )
    return f"coalesce({end}, date_add({last_date_by_policy}, 1))"


def encode_weekday_cyclical(day: str) -> tuple[str, str]:
    """Return the sine and cosine encoding of the day of the week, starting on Monday."""
    return _encode_cyclical(f"weekday({day})", 7)


def encode_month_cyclical(day: str) -> tuple[str, str]:
    """Return the sine and cosine encoding of the month, starting in January."""
    return _encode_cyclical(f"(month({day}) - 1)", 12)


def _encode_cyclical(position: str, period: int) -> tuple[str, str]:
    angle = f"2 * pi() * {position} / {period}"
    return f"sin({angle})", f"cos({angle})"


def month_end_flag(day: str) -> str:
    """Return 1 on the last calendar day of a month, otherwise 0."""
    return f"CAST({day} = last_day({day}) AS INT)"


def local_event_date(timestamp: str, zone: str, known_zones: Iterable[str]) -> str:
    """Return the local date of ``timestamp`` in ``zone``, using UTC for unknown time zones."""
    resolved_zone = f"IF({zone} IN ({literals(known_zones)}), {zone}, 'UTC')"
    local_seconds = f"unix_seconds(from_utc_timestamp({timestamp}, {resolved_zone}))"
    return (
        f"date_from_unix_date(CAST(floor({local_seconds} / {_SECONDS_PER_DAY}) AS INT))"
    )
