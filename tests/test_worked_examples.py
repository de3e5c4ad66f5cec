"""Tests that compare query results on small synthetic datasets with hand-computed values."""

import math
from datetime import date, datetime

import pytest
from panelcast.plans import bars, features, log_audit
from tests import odd_tables
from tests.odd_tables import LAST_DAY, nightly_fetch_time, last_weekdays
from tests.support import values


@pytest.fixture
def folder(tmp_path):
    """Provide a function that writes the given input tables and returns their data directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            odd_tables.write_table(tmp_path, name, rows)
        return str(tmp_path)

    return write_tables


def make_june_bars(series_id, days, closes=None, **columns):
    """Build bars for the given days of June 2025; ``columns`` maps names to per-bar values."""
    rows = odd_tables.bars(series_id, [date(2025, 6, day) for day in days], closes)
    return [
        {**row, **{name: col_values[i] for name, col_values in columns.items()}}
        for i, row in enumerate(rows)
    ]


def make_refetched_rows(rows, factor):
    fetched_at = nightly_fetch_time(LAST_DAY)
    return [
        {**row, "close": row["close"] * factor, "fetched_at": fetched_at}
        for row in rows
    ]


def make_log_row(run_seq, day, last_close, **columns):
    base_row = {
        "series_id": "S",
        "run_seq": run_seq,
        "date_generated": datetime(2025, 6, 20, run_seq),
    }
    return {
        **base_row,
        "as_of_close_date": date(2025, 6, day),
        "last_close": last_close,
        **columns,
    }


def test_split_restatements_detects_five_bar_split_and_ignores_corrections(
    spark, folder
):
    split_bars = make_june_bars("SPLIT", range(2, 7))
    corrected_bars = make_june_bars("CORRECTED", range(2, 7))
    rows = [
        *split_bars,
        *make_refetched_rows(split_bars, 0.25),
        *corrected_bars,
        *make_refetched_rows(corrected_bars[2:], 1.1),
    ]
    result_df = bars.split_restatements(spark, folder(daily_bars=rows))
    columns = ("series_id", "n_bars", "day(first_date)", "day(last_date)", "factor")
    assert values(result_df, *columns) == [("SPLIT", 5, 2, 6, 0.25)]
    assert bars.split_restatements(spark, folder(), min_bars=3).count() == 2


def test_trading_halts_ignores_missing_bars(spark, folder):
    halted_bars = make_june_bars(
        "HALTED", range(2, 8), [5, 5, 5, 5, 5, 10], volume=[9, 0, None, 0, 0, 9]
    )
    null_volume_bars = make_june_bars(
        "DARK", range(2, 7), [5, 5, 5, 5, 5], volume=[9, 0, None, None, None]
    )
    result_df = bars.trading_halts(
        spark, folder(daily_bars=halted_bars + null_volume_bars)
    )
    columns = ("series_id", "day(first_date)", "day(last_date)", "n_bars", "reopen_ret")
    assert values(result_df, *columns) == [("HALTED", 3, 6, 3, math.log(2))]


def test_repair_prices_fixes_only_isolated_unit_errors(spark, folder):
    rows = make_june_bars(
        "S", range(1, 12), [10, 1000, 10, 10, 0.1, 10, 1000, 1000, 10, 500, 10]
    )
    result_df = bars.repair_prices(spark, folder(unadjusted_bars=rows))
    assert values(result_df, "day(date)", "round(close, 9)") == [(2, 10), (5, 10)]


def test_calendar_gaps_counts_missing_weekdays_and_market_days(spark, folder):
    series_bars = make_june_bars("S", [5, 6, 9, 13, 24])
    market_bars = make_june_bars("MARKET", [10, 11, 14])
    result_df = bars.calendar_gaps(
        spark, folder(daily_bars=series_bars, context_bars=market_bars)
    )
    columns = (
        "day(date_before)",
        "day(date_after)",
        "missing_weekdays",
        "missing_market_days",
    )
    assert values(result_df, *columns) == [(9, 13, 3, 2), (13, 24, 6, 0)]


def test_latest_labelled_row_is_five_bars_before_last_bar(spark, folder):
    days = last_weekdays(30)
    context_bars = [*odd_tables.bars("MARKET", days), *odd_tables.bars("^VOLIDX", days)]
    rows = odd_tables.bars("S", days, [2.0**n for n in range(30)]) + odd_tables.bars(
        "T", days[4:]
    )
    result_df = features.latest_labelled_row(
        spark, folder(daily_bars=rows, context_bars=context_bars)
    )
    ((*row, r21, t5),) = values(result_df, "series_id", "date", "close", "r21", "t5")
    assert row == ["S", date(2025, 6, 23), 2.0**24]
    assert (r21, t5) == pytest.approx((math.log(2), math.log(32)))


def test_split_after_forecast_is_not_counted_as_loss(spark, folder):
    log_rows = [
        make_log_row(1, 2, 100.0, pred_for_t1=date(2025, 6, 3), pred_ret_t1=0.25)
    ]
    tables = {
        "forecast_log": log_rows,
        "daily_bars": make_june_bars("S", [2, 3], [25, 50]),
    }
    result_df = log_audit.split_adjusted_actuals(spark, folder(**tables))
    columns = ("horizon", "actual_ret", "ret_error", "restatement")
    assert values(result_df, *columns) == [
        ("t1", math.log(2), math.log(2) - 0.25, 0.25)
    ]


def test_rerun_differences_ignores_duplicate_rows(spark, folder):
    first_run = make_log_row(1, 2, 10.0, pred_ret_t1=0.5)
    second_run = make_log_row(2, 2, 11.0, pred_ret_t1=-0.25)
    log_rows = [
        first_run,
        first_run,
        second_run,
        *[make_log_row(3, 3, 10.0, pred_ret_t1=0.5)] * 2,
    ]
    result_df = log_audit.rerun_differences(spark, folder(forecast_log=log_rows))
    assert values(result_df, *result_df.columns) == [
        ("S", date(2025, 6, 2), "t1", 2, 0.75, True, True)
    ]


def test_calibration_helps_only_when_undercoverage_persists(spark, folder):
    # Every prediction interval is +/-1%, and every historical return exceeded its upper bound by 2%.
    actual_returns = {"WILD": 0.025, "CALM": 0.0, "NEW": 0.0}
    history_days = {"NEW": 3}
    as_of = date(2025, 6, 23)
    target_date = date(2025, 6, 24)
    forecast = {
        "run_seq": 1,
        "date_generated": nightly_fetch_time(as_of),
        "as_of_close_date": as_of,
    }
    forecast |= {"last_close": 100.0, "pred_for_t1": target_date}
    forecast |= {"q_ret_t1_0_1": -0.01, "q_ret_t1_0_9": 0.01}
    missed_prediction = {
        "horizon": "t1",
        "fold": 0,
        "actual": 0.03,
        "q10": -0.01,
        "q90": 0.01,
    }
    data_dir = folder(
        forecast_log=[
            {"series_id": series_id, **forecast} for series_id in actual_returns
        ],
        daily_bars=[
            make_june_bars(series_id, [24], [100 * math.exp(ret)])[0]
            for series_id, ret in actual_returns.items()
        ],
        fold_predictions=[
            {
                "series_id": series_id,
                "date": date(2025, 6, 2 + day),
                **missed_prediction,
            }
            for series_id in actual_returns
            for day in range(history_days.get(series_id, 4))
        ],
    )
    calm_row, wild_row = (
        log_audit.calibrated_coverage(spark, data_dir).orderBy("series_id").collect()
    )
    assert calm_row[2:] == pytest.approx((1, 1, 0.02, 0.001, 1, 0.06, 0.003, False))
    assert wild_row[2:] == pytest.approx((1, 0, 0.02, 0.0085, 1, 0.06, 0.003, True))
