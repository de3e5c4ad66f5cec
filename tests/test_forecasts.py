"""Tests for scores, log rows and point-in-time history against hand-computed values."""

import math
from datetime import date

import pytest

from panelcast.operators import point_in_time, relational
from panelcast.operators.forecasts import pivot_scores_to_log, build_forecast_report
from panelcast.operators.requests import get_valid_requests
from tests.odd_tables import LAST_DAY, bars, nightly_fetch_time, last_weekdays
from tests.support import table, values

SATURDAY = date(2025, 11, 1)

SCORE = {
    "series_id": "S",
    "run_seq": 1,
    "scored_at": nightly_fetch_time(SATURDAY),
    "as_of_date": SATURDAY,
    "last_close": 10.125,
    "horizon": "t5",
    "ret": math.log(2),
    "bands": [
        {"q": 0.9, "ret": 0.0},
        {"q": 0.1, "ret": math.log(4)},
        {"q": 0.9, "ret": math.nan},
    ],
}


def test_log_row_converts_returns_to_prices_and_preserves_crossed_bands(spark):
    row = pivot_scores_to_log(table(spark, "model_scores", [SCORE, SCORE])).first()
    prices = (row.pred_price_t5, row.q_price_t5_0_1, row.q_price_t5_0_9)
    assert prices == pytest.approx((20.25, 40.5, 10.125))
    assert row.pred_for_t5 == date(2025, 11, 7)
    assert (row.pred_for_t1, row.q_ret_t5_0_5, row.actual_close_t5) == (
        None,
        None,
        None,
    )


def test_report_rounds_half_away_from_zero(spark):
    report_df = build_forecast_report(table(spark, "model_scores", [SCORE]))
    assert values(report_df, "q", "ret", "price", order_by="entry_no") == [
        (None, 0.693147, 20.25),
        (0.9, 0.0, 10.13),
        (0.1, 1.386294, 40.5),
        (0.9, None, None),
    ]


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_request_history_uses_point_in_time_closes_regardless_of_age(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    original = bars("S", last_weekdays(150), [float(n) for n in range(1, 151)])
    retractions = [
        {**row, "close": None, "fetched_at": nightly_fetch_time(LAST_DAY, 2)}
        for row in original[3:]
    ]
    requests = [
        {
            "request_id": request_id,
            "series_id": "S",
            "run_at": nightly_fetch_time(LAST_DAY, offset_days),
        }
        for request_id, offset_days in enumerate((-400, 1, 2))
    ]
    history_df = point_in_time.summarize_request_history(
        get_valid_requests(table(spark, "run_requests", requests)),
        table(spark, "daily_bars", original + retractions),
    )
    expected = [(0, None), (150, 150.0), (150, 3.0)]
    assert values(history_df, "n_bars", "last_close", order_by="request_id") == expected
