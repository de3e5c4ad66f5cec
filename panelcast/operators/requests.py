"""Resolve and validate run requests, which hold the parameters of each nightly job run."""

from pyspark.sql import DataFrame

from panelcast import settings
from panelcast.functions.dates import history_end
from panelcast.functions.expressions import case_when, literal, literals
from panelcast.operators.relational import add_columns, replace_columns

_DEFAULTS = {
    "start_date": settings.HISTORY_START,
    "end_policy": settings.DEFAULT_END_POLICY,
    "retrain": settings.DEFAULT_RETRAIN_POLICY,
    "window_years": settings.WINDOW_YEARS,
    "cv": False,
}


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply the defaults and add ``history_end``, ``window_days`` and a ``status``.

    Policy names must match exactly; typos are reported in ``status`` rather than corrected.
    """
    with_defaults = replace_columns(
        requests,
        **{name: f"coalesce({name}, {literal(v)})" for name, v in _DEFAULTS.items()},
    )
    days = f"floor({literal(settings.DAYS_PER_YEAR)} * window_years)"
    resolved = add_columns(
        with_defaults,
        history_end=history_end("date(run_at)", "end_policy", "end_date"),
        window_days=f"IF(window_years > 0, {days}, NULL)",
    )
    failure_conditions = {
        "bad_end_policy": f"end_policy NOT IN ({literals(settings.END_POLICIES)})",
        "bad_retrain": f"retrain NOT IN ({literals(settings.RETRAIN_POLICIES)})",
        "empty_range": "start_date >= history_end",
    }
    return add_columns(resolved, status=case_when(failure_conditions, "ok"))


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the resolved requests that pass validation."""
    return resolve_requests(requests).filter("status = 'ok'").drop("status")
