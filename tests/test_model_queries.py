"""Tests for model training queries: SQL parity of exact outputs, and out-of-sample accuracy."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import previews
from panelcast.plans.evaluation_sql import BASELINE_METRICS_SQL
from panelcast.plans.features_sql import (
    FEATURES_SQL,
    LATEST_FEATURES_SQL,
    MISSING_FEATURE_COUNT,
)
from panelcast.plans.training_sets_sql import (
    LABELLED_ROWS_SQL,
    PANEL_FOLDS_SQL,
    TRAINING_WINDOW_SQL,
)
from panelcast.settings import TARGETS
from tests.support import get_data_dir, run_sql, to_pandas

SPLIT = date(2025, 1, 1)
HORIZONS = list(TARGETS.horizons)


def sql(statement):
    return to_pandas(run_sql(get_data_dir("sf0.01"), statement))


@pytest.fixture
def run(spark):
    return lambda query: to_pandas(query(spark, get_data_dir("sf0.01")))


@pytest.fixture(scope="module")
def labelled():
    return sql(LABELLED_ROWS_SQL)


@pytest.fixture(scope="module")
def training(labelled):
    return labelled[labelled["label_date"] < SPLIT]


@pytest.fixture(scope="module")
def window():
    return sql(TRAINING_WINDOW_SQL)


@pytest.fixture(scope="module")
def ready():
    return sql(
        f"FROM ({LATEST_FEATURES_SQL}) WHERE complete AND last_labelled_date IS NOT NULL"
    )


def pinball_loss(actual, pred, level):
    return np.mean(np.maximum(level * (actual - pred), (level - 1) * (actual - pred)))


def best_constant_loss(labels, model):
    if model == "point":
        return labels.var(ddof=0)
    level = TARGETS.bands[model]
    return pinball_loss(
        labels, np.quantile(labels, level, method="inverted_cdf"), level
    )


def keys(df, *columns):
    return sorted(df[list(columns)].itertuples(index=False, name=None))


def assert_actuals(predictions, labels):
    """Assert ``predictions`` has each row of ``labels`` once per horizon, with its true target."""
    key_cols = ["series_id", "date", "horizon"]
    expected = labels.melt(key_cols[:2], HORIZONS, "horizon", "actual").sort_values(
        key_cols
    )
    assert keys(predictions, *key_cols) == keys(expected, *key_cols)
    np.testing.assert_allclose(
        predictions.sort_values(key_cols)["actual"], expected["actual"], atol=1e-12
    )


def assert_as_of_matches(result, expected):
    as_of_cols = ("series_id", "as_of_date", "last_close")
    assert keys(result, *as_of_cols) == sorted(keys(expected, *as_of_cols) * 2)


def assert_valid_forecasts(result):
    for ret_col, price_col in [
        ("ret", "price"),
        *((band, f"{band}_price") for band in TARGETS.bands),
    ]:
        assert np.isfinite(result[ret_col]).all()
        np.testing.assert_allclose(
            result[price_col], result["last_close"] * np.exp(result[ret_col])
        )
    width = (result["q90"] - result["q10"]).groupby(result["horizon"]).mean()
    assert result["ret"].between(result["q10"], result["q90"]).mean() > 0.9
    assert width["t5"] > width["t1"] > 0


def test_point_models_beat_mean_baseline_without_leakage(run, labelled, training):
    result = run(previews.fit_point_model)
    assert_actuals(result, labelled[labelled["date"] >= SPLIT])
    for horizon, group in result.groupby("horizon"):
        mse, baseline_mse = (
            ((group["actual"] - group[c]) ** 2).mean() for c in ("pred", "baseline")
        )
        np.testing.assert_allclose(group["baseline"], training[horizon].mean())
        assert 0.5 * baseline_mse < mse < 0.95 * baseline_mse


def test_quantile_models_are_calibrated_and_beat_constant_baseline(run, training):
    for horizon, group in run(previews.fit_quantile_models).groupby("horizon"):
        for band, level in TARGETS.bands.items():
            baseline_loss = pinball_loss(
                group["actual"], training[horizon].quantile(level), level
            )
            assert (group["actual"] <= group[band]).mean() == pytest.approx(
                level, abs=0.05
            )
            assert (
                pinball_loss(group["actual"], group[band], level) < 0.97 * baseline_loss
            )


def test_direction_probabilities_beat_base_rate(run, training):
    for horizon, group in run(previews.direction_probability).groupby("horizon"):
        brier, baseline_brier = (
            ((group[c] - group["went_up"]) ** 2).mean() for c in ("p_up", "base_rate")
        )
        np.testing.assert_allclose(group["base_rate"], (training[horizon] > 0).mean())
        assert group["p_up"].between(0, 1).all()
        assert brier < 0.95 * baseline_brier


def test_bundle_beats_constant_baselines_and_round_trips(run, window):
    result = run(previews.train_model_bundle)
    assert len(result) == 8
    for row in result.itertuples():
        assert (row.train_rows, row.trained_through) == (
            len(window),
            window["date"].max(),
        )
        baseline_loss = pytest.approx(
            best_constant_loss(window[row.horizon], row.model)
        )
        assert row.reloaded_loss == row.train_loss < row.constant_loss == baseline_loss


def test_feature_importance_ranks_all_features_per_model(run):
    result = run(previews.feature_importance)
    for _, group in result.groupby(["horizon", "model"]):
        assert sorted(group["gain_rank"]) == list(range(1, 26))
        assert (group["splits"] > 0).equals(group["gain"] > 0)
    assert len(result) == 200


def test_loss_decreases_over_boosting_rounds(run, training):
    for model, group in (
        run(previews.boosting_loss_curve).sort_values("round_no").groupby("model")
    ):
        baseline_loss = best_constant_loss(training["t1"], model)
        assert list(group["round_no"]) == list(range(21))
        np.testing.assert_allclose(group["constant_loss"], baseline_loss)
        assert group["train_loss"].iloc[0] == pytest.approx(baseline_loss, rel=1e-3)
        assert group["train_loss"].is_monotonic_decreasing
        assert group["test_loss"].iloc[-1] < group["test_loss"].iloc[0]


def test_pooled_and_per_series_models_use_same_test_set(run, labelled, training):
    result = run(previews.pooled_versus_per_series)
    age = training.groupby("series_id")["date"].transform("max") - training["date"]
    train_df = training[age <= timedelta(1095)]
    test_df = labelled[labelled["date"] >= SPLIT]
    assert len(result) == 2 * test_df["series_id"].nunique()
    for row in result.itertuples():
        y_train, y_test = (
            df.loc[df.series_id == row.series_id, row.horizon]
            for df in (train_df, test_df)
        )
        baseline_rmse = np.sqrt(((y_test - y_train.mean()) ** 2).mean())
        assert (row.train_rows, row.test_rows) == (len(y_train), len(y_test))
        assert row.baseline_rmse == pytest.approx(baseline_rmse, nan_ok=True)
        assert len(y_train) >= 40 or row.own_rmse == pytest.approx(
            baseline_rmse, nan_ok=True
        )
        assert row.winner == ("own" if row.own_rmse < row.pooled_rmse else "pooled")
    for _, group in result.dropna().groupby("horizon"):
        weighted_sums = (
            group.filter(regex="rmse|pinball").mul(group["test_rows"], axis=0).sum()
        )
        ratios = weighted_sums / weighted_sums["baseline_rmse"]
        assert 0.7 < ratios["pooled_rmse"] < 1 and 0.7 < ratios["own_rmse"] < 1.1
        assert ratios[["pooled_pinball", "own_pinball"]].between(0.15, 0.45).all()


def test_training_windows_are_compared_on_same_test_set(run, labelled, training):
    result = run(previews.compare_training_windows)
    test_df = labelled[labelled["date"] >= SPLIT]
    age = training.groupby("series_id")["date"].transform("max") - training["date"]
    for row in result.itertuples():
        train_df = (
            training[age <= timedelta(365 * row.window_years)]
            if row.window_years
            else training
        )
        baseline_rmse = np.sqrt(
            ((test_df[row.horizon] - train_df[row.horizon].mean()) ** 2).mean()
        )
        assert (row.train_rows, row.test_rows) == (len(train_df), len(test_df))
        assert row.rmse < row.baseline_rmse == pytest.approx(baseline_rmse)
    assert len(result) == 6
    assert result["is_best"].equals(result.groupby("horizon")["rmse"].rank() == 1)


def test_out_of_fold_predictions_cover_test_folds(run, labelled):
    result = run(previews.out_of_fold_predictions)
    folds = sql(PANEL_FOLDS_SQL)
    assert_actuals(result, labelled[labelled["date"] >= folds["test_start"].min()])
    joined_df = result.merge(folds, on="fold")
    assert (
        joined_df["date"].between(joined_df["test_start"], joined_df["test_end"]).all()
    )
    for _, group in result.groupby("horizon"):
        assert 0.58 < (np.sign(group["pred"]) == np.sign(group["actual"])).mean() < 0.8
        assert 0.7 < group["actual"].between(group["q10"], group["q90"]).mean() < 0.9


def test_per_series_cv_falls_back_to_constant_baseline_for_short_series(run):
    result = run(previews.per_series_evaluate_cv)
    baseline = sql(BASELINE_METRICS_SQL)
    joined_df = result.merge(
        baseline, on=["series_id", "horizon", "n"], suffixes=("", "_constant")
    )
    short_series_df = joined_df[joined_df["n"] <= 35]
    assert len(result) == len(baseline) == len(joined_df) > len(short_series_df) > 0
    np.testing.assert_allclose(
        short_series_df[["rmse", "mae"]],
        short_series_df[["rmse_constant", "mae_constant"]],
    )
    for _, group in result.groupby("horizon"):
        assert 0.55 < np.average(group["direction_acc"], weights=group["n"]) < 0.8


def test_weekly_backtest_retrains_each_monday(run):
    result = run(previews.weekly_retrain_backtest)
    date_filter = "date BETWEEN '2025-06-02' AND '2025-06-29'"
    assert_actuals(
        result,
        sql(
            f"FROM ({FEATURES_SQL}) WHERE {MISSING_FEATURE_COUNT} = 0 AND {date_filter}"
        ),
    )
    assert list(result["model_date"]) == [
        day - timedelta(day.weekday()) for day in result["date"]
    ]
    for _, group in result.dropna().groupby("horizon"):
        assert group["pred"].corr(group["actual"]) > 0.1
        assert 0.6 < group["actual"].between(group["q10"], group["q90"]).mean() < 0.95


def test_daily_forecast_covers_all_eligible_series(run, ready, window):
    result = run(previews.daily_forecast)
    assert_as_of_matches(result, ready)
    assert_valid_forecasts(result)
    row_counts = window["series_id"].value_counts()
    for row in result.itertuples():
        offset = pd.offsets.BDay(TARGETS.horizons[row.horizon])
        assert row.pred_for == (row.as_of_date + offset).date()
        assert row.train_rows == row_counts[row.series_id]


def test_inference_uses_last_weeks_models(run, ready, labelled):
    result = run(previews.daily_inference)
    train_df = labelled[labelled["label_date"] <= date(2025, 6, 23)]
    assert_as_of_matches(result, ready)
    assert_valid_forecasts(result)
    assert set(keys(result, "retrained", "trained_through")) == {
        (False, train_df["date"].max())
    }


def test_evaluation_before_retraining_beats_zero_baseline(run):
    result = run(previews.evaluate_retrain_forecast)
    assert sorted(result["horizon"]) == HORIZONS
    for row in result.itertuples():
        assert row.mae <= row.rmse < row.zero_rmse
        assert 0.58 < row.direction_acc < 0.8 and 0.7 < row.coverage < 0.9


def test_replay_forecasts_as_of_past_date_and_includes_actuals(run):
    result = run(previews.replay_forecast).rename(columns={"as_of_date": "date"})
    assert result["date"].max() < date(2025, 6, 2)
    assert_valid_forecasts(result)
    assert_actuals(
        result, sql(FEATURES_SQL).merge(result[["series_id", "date"]].drop_duplicates())
    )


def test_research_forecast_includes_evaluation_metrics(run, ready, labelled):
    result = run(previews.research_forecast)
    test_df = labelled[labelled["date"] >= sql(PANEL_FOLDS_SQL)["test_start"].min()]
    assert_as_of_matches(result, ready)
    assert_valid_forecasts(result)
    row_counts = test_df["series_id"].value_counts()
    assert list(result["n"]) == [
        row_counts.get(series_id, 0) for series_id in result["series_id"]
    ]
    assert (
        0.58 < (result["direction_acc"] * result["n"]).sum() / result["n"].sum() < 0.8
    )


def test_per_series_forecast_trains_separate_models(run, ready, window):
    result = run(previews.per_series_forecast)
    label_means = window.groupby("series_id")[HORIZONS].mean()
    differs_from_mean = (result["ret"] - result["mean_label"]).abs() > 1e-12
    assert_as_of_matches(result, ready)
    assert_valid_forecasts(result)
    for row in result.itertuples():
        assert row.mean_label == pytest.approx(
            label_means.loc[row.series_id, row.horizon]
        )
    assert (
        differs_from_mean[result["train_rows"] >= 200].all()
        and not differs_from_mean[result["train_rows"] < 40].any()
    )


def test_catch_up_backfills_exactly_the_missing_dates(run, window):
    missing_df = sql(f"""FROM ({FEATURES_SQL}) f WHERE {MISSING_FEATURE_COUNT} = 0 AND (
        SELECT min(as_of_close_date) < f.date AND NOT bool_or(as_of_close_date = f.date)
        FROM forecast_log l WHERE l.series_id = f.series_id)""")
    train_keys = set(keys(window, "series_id", "date"))
    result = run(previews.catch_up_forecasts)
    expected = [
        (*key, key in train_keys) for key in keys(missing_df, "series_id", "date")
    ]
    assert keys(result, "series_id", "as_of_date", "in_sample") == sorted(expected * 2)
    assert_valid_forecasts(result)


def test_alerts_match_probability_thresholds(run, ready):
    result = run(previews.direction_alerts)
    expected = np.select(
        [result["p_up"] >= 0.7, result["p_up"] <= 0.3], ["up", "down"], "none"
    )
    assert_as_of_matches(result, ready)
    assert list(result["alert"]) == list(expected)
    assert set(expected) == {"up", "down", "none"}
