"""Edge case and property tests for alignment, events, features and folds."""

from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from panelcast.jobs.features import build_base
from panelcast.operators import alignment, events, features
from panelcast.plans.features import forward_returns, refresh_features
from panelcast.plans.inputs import SNAPSHOT_RANGE
from panelcast.plans.quality import validate_series
from tests.odd_tables import bars
from tests.support import make_df, table, values

BAR_KEY_SCHEMA = "series_id STRING, date DATE"


def test_off_calendar_context_is_not_forward_filled(spark):
    calendar_df = make_df(
        spark, BAR_KEY_SCHEMA, [("S", date(2025, 1, day)) for day in (2, 3, 6, 7)]
    )
    quotes = [
        (date(2025, 1, day), spy, None) for day, spy in ((3, 10), (4, 99), (7, 12))
    ]
    context_df = make_df(spark, "date DATE, spy DOUBLE, vix DOUBLE", quotes)
    aligned_df = alignment.align_to_calendar(calendar_df, context_df, SNAPSHOT_RANGE)
    assert values(aligned_df, "spy", order_by="date") == [10, 10, 10, 12]


def test_event_dates_are_localized_only_for_iana_time_zones(spark):
    event_ts = datetime(2025, 10, 23, 1, tzinfo=timezone.utc)
    expected = {"America/New_York": 22, "EST": 22, "Asia/Tokyo": 23}
    expected |= dict.fromkeys(["PST", "-05:00", "america/new_york", ""], 23)
    rows = [
        {"series_id": zone, "event_ts": event_ts, "event_zone": zone}
        for zone in expected
    ]
    events_df = events.get_recent_events(table(spark, "earnings_dates", rows))
    assert dict(values(events_df, "series_id", "day(event_date)")) == expected


def test_overlapping_events_flag_each_date_once_with_nearest_event(spark):
    calendar_df = make_df(
        spark,
        BAR_KEY_SCHEMA,
        [("S", date(2025, 10, d)) for d in (18, 19, 23, 24, 27, 28)],
    )
    events_df = make_df(
        spark,
        "series_id STRING, event_date DATE",
        [("S", date(2025, 10, d)) for d in (22, 24)],
    )
    flagged_df = events.with_event_proximity_flag(calendar_df, events_df)
    assert values(flagged_df, "day(event_date)", order_by="date") == [
        None,
        22,
        22,
        24,
        24,
        None,
    ]
