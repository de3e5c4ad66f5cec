"""Tests for the forecasting jobs: retraining, logging and error handling."""

import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from panelcast.jobs import daily
from panelcast.jobs.alerts import record_alerts
from panelcast.models.params import BoostingParams
from panelcast.sources.forecast_log import ForecastLog
from tests.support import make_df, values

SETTINGS = daily.RunSettings(
    boosting=BoostingParams(rounds=1, learning_rate=0.5, max_leaves=2)
)
MONDAY = date(2025, 6, 23)
TUESDAY = date(2025, 6, 24)
RUN_AT = datetime(2025, 7, 1, 18, 5)


@pytest.fixture
def log(spark, tmp_path):
    return ForecastLog(spark, str(tmp_path / "log"))


@pytest.fixture
def model_dir(tmp_path):
    return str(tmp_path / "models")


def test_alerts_are_deduplicated_across_runs(spark, tmp_path):
    def record_and_get_alerted_series(**alerts):
        rows = [(series_id, MONDAY, "t1", alert) for series_id, alert in alerts.items()]
        schema = "series_id STRING, as_of_date DATE, horizon STRING, alert STRING"
        return values(
            record_alerts(make_df(spark, schema, rows), str(tmp_path)), "series_id"
        )

    assert record_and_get_alerted_series(A="up", B="none") == ["A"]
    assert record_and_get_alerted_series(A="down", B="down") == ["B"]
