"""Tests for expression builders against pandas, the standard library and hand-computed values."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from panelcast.functions import dates, numeric, text, windows
from panelcast.functions.expressions import literal
from panelcast.settings import END_POLICIES, HistoryRange, Targets, window_days
from tests.support import make_df, values

DAYS = [date(2025, 10, 25) + timedelta(days=n) for n in range(14)]


@pytest.fixture(scope="module")
def days(spark):
    return make_df(spark, "date DATE", [(day,) for day in DAYS])


def make_series_df(spark, numbers):
    rows = [("S", DAYS[0] + timedelta(days=n), x) for n, x in enumerate(numbers)]
    return make_df(spark, "series_id STRING, date DATE, x DOUBLE", reversed(rows))


def collect_floats(df, *expressions):
    return np.array(values(df, *expressions, order_by="date"), dtype=float).T


def test_literals_round_trip(spark):
    constants = (
        "it's \\ ${spark.master} é",
        0.1,
        -3,
        True,
        None,
        DAYS[0],
        datetime(2025, 1, 2, 3),
    )
    assert values(spark.range(1), *map(literal, constants)) == [constants]


def test_business_days_match_pandas(days):
    offsets = range(-7, 8)
    expected = [
        tuple((day + pd.offsets.BDay(n)).date() for n in offsets) for day in DAYS
    ]
    expressions = (dates.add_business_days("date", n) for n in offsets)
    assert values(days, *expressions, order_by="date") == expected


def test_weekdays_between_matches_numpy(days):
    end_dates = [DAYS[-1] + timedelta(days=n) for n in range(8)]
    expected = [
        tuple(
            int(np.busday_count(day + timedelta(1), end + timedelta(1)))
            for end in end_dates
        )
        for day in DAYS
    ]
    expressions = (dates.weekdays_between("date", literal(end)) for end in end_dates)
    assert values(days, *expressions, order_by="date") == expected


@pytest.mark.parametrize("policy", END_POLICIES)
def test_history_end_expression_matches_history_range(days, policy):
    expected = [HistoryRange.for_run(day, end_policy=policy).end for day in DAYS]
    end_expr = dates.history_end("date", literal(policy), "NULL")
    assert values(days, end_expr, order_by="date") == expected


def test_monday_history_range_ends_after_friday_unless_overridden():
    monday = date(2025, 11, 3)
    assert HistoryRange.for_run(monday).end == date(2025, 11, 1)
    assert HistoryRange.for_run(monday, end_policy="today_plus_1").end == date(
        2025, 11, 4
    )
    assert (
        HistoryRange.for_run(monday, end=DAYS[0], end_policy="today_plus_1").end
        == DAYS[0]
    )
    with pytest.raises(ValueError, match="end policy"):
        HistoryRange.for_run(monday, end_policy="tomorrow")


def test_training_window_lengths():
    assert [window_days(years) for years in (3, 4, 0, -1, None)] == [
        1095,
        1461,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "settings",
    [{"steps": ()}, {"steps": (0,)}, {"quantiles": (0.9, 0.1)}, {"quantiles": (1.0,)}],
)
def test_invalid_targets_are_rejected(settings):
    with pytest.raises(ValueError):
        Targets(**settings)


def test_month_end_flag_uses_last_calendar_day(spark):
    fridays_df = make_df(
        spark, "date DATE", [(date(2025, 5, 30),), (date(2025, 10, 31),)]
    )
    assert values(fridays_df, dates.month_end_flag("date"), order_by="date") == [0, 1]


def test_invalid_prices_become_null(spark):
    prices_df = make_series_df(
        spark, [1.5, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    )
    assert (
        values(prices_df, numeric.valid_price_or_null("x"), order_by="date")
        == [1.5] + [None] * 6
    )


def test_window_expressions_match_pandas(spark):
    numbers = [100, 110, 99, 99, None, 108.9, 120, 90, 95, 97, 91]
    x = pd.Series(numbers, dtype=float)
    expected = {
        windows.log_return("x"): np.log(x).diff(),
        windows.pct_change("x"): x.diff() / x.shift(),
        windows.forward_return("x", 5): -np.log(x).diff(-5),
        windows.rolling_mean("x", 3): x.rolling(3).mean(),
        windows.rolling_volatility("x", 3): x.rolling(3).std(),
        windows.ratio_to_rolling_mean("x", 4): x / x.rolling(4).mean(),
    }
    actual = collect_floats(make_series_df(spark, numbers), *expected)
    np.testing.assert_allclose(actual, list(expected.values()), atol=1e-12)


@pytest.mark.parametrize(
    "prices",
    [
        [100, 110, 99, 99, 108.9, 120, 90, 90, 90, 90, 90, 90, 90],
        [2.0**n for n in range(13)],
        [3.0**-n for n in range(13)],
        [100 * 1.01**n for n in range(13)],
        [1e4 + 1e-3 * (n % 3) for n in range(13)],
    ],
    ids=["mixed", "doubling", "shrinking", "steady", "tiny moves"],
)
def test_optimized_return_stats_match_generic_rolling_stats(spark, prices):
    returns_df = make_series_df(spark, prices).selectExpr(
        "*", f"{windows.log_return('x')} AS ret"
    )
    optimized = windows.mean_log_return("x", 5), windows.return_volatility(
        "x", "ret", 5
    )
    generic = windows.rolling_mean("ret", 5), windows.rolling_volatility("ret", 5)
    np.testing.assert_allclose(
        collect_floats(returns_df, *optimized),
        collect_floats(returns_df, *generic),
        atol=3e-9,
    )


def test_ratio_to_rolling_mean_is_null_when_mean_is_zero(spark):
    ratio = windows.ratio_to_rolling_mean("x", 2)
    assert values(make_series_df(spark, [0, 0, 4]), ratio, order_by="date") == [
        None,
        None,
        2,
    ]


def test_number_formats(spark):
    formats = {
        text.format_percentage("17", "32"): "53.13%",
        text.format_percentage("0", "3"): "0.00%",
        text.format_percentage("3", "3"): "100.00%",
        text.format_fixed_point(literal(-1e-9), 6): "0.000000",
        text.format_fixed_point(literal(-0.0078125), 6): "-0.007813",
        text.format_fixed_point(literal(1.5e10), 2): "15000000000.00",
    }
    assert values(spark.range(1), *formats) == [tuple(formats.values())]
