"""Profile feeds, features and errors. Memory use per group is bounded regardless of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.functions.dates import week_start
from panelcast.functions.expressions import literal, literals, struct_of
from panelcast.functions.numeric import is_finite, valid_price_or_null
from panelcast.operators.bars import DELIVERY_KEY
from panelcast.operators.relational import add_columns, aggregate, select
from panelcast.settings import FEATURES, TARGETS, Targets

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Distinct counts are exact up to 2 ** 14 and have a standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14

_ERROR_LEVELS = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
_FEATURE_LEVELS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _approx_quantiles(expr: str, levels: Mapping[str, float]) -> str:
    return f"percentile_approx({expr}, array({literals(levels.values())}), {QUANTILE_ACCURACY})"


def _expand_quantile_columns(df: DataFrame, levels: Mapping[str, float]) -> DataFrame:
    """Replace the array ``estimates`` with one column per level."""
    columns = {name: f"estimates[{index}]" for index, name in enumerate(levels)}
    return select(df, "* EXCEPT (estimates)", **columns)


def compute_return_bands(labels: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """Compute model-free bands per series and horizon from the quantiles of all past returns."""
    stats = aggregate(
        labels,
        ["series_id", "horizon"],
        n="count(*)",
        estimates=_approx_quantiles("label", targets.bands),
    )
    return _expand_quantile_columns(stats, targets.bands)


def compute_error_percentiles(predictions: DataFrame) -> DataFrame:
    """Compute the median, tail percentiles and maximum of absolute error per horizon and month."""
    errors = select(
        predictions.filter(is_finite("actual", "pred")),
        "horizon",
        month_start="trunc(date, 'month')",
        error="abs(actual - pred)",
    )
    stats = aggregate(
        errors,
        ["horizon", "month_start"],
        n="count(*)",
        max_error="max(error)",
        estimates=_approx_quantiles("error", _ERROR_LEVELS),
    )
    return _expand_quantile_columns(stats, _ERROR_LEVELS)


def compute_feature_quantiles(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Summarize each feature's distribution per calendar year, unpivoting after aggregation."""
    profiles = (
        struct_of(
            {
                "feature": literal(name),
                "calendar_year": "year",
                "n": f"count({name})",
                "min_value": f"DOUBLE(min({name}))",
                "max_value": f"DOUBLE(max({name}))",
                "estimates": _approx_quantiles(f"DOUBLE({name})", _FEATURE_LEVELS),
            }
        )
        for name in features
    )
    yearly = aggregate(
        add_columns(df, year="year(date)"),
        ["year"],
        profiles=f"array({', '.join(profiles)})",
    )
    return _expand_quantile_columns(
        select(yearly, "inline(profiles)").filter("n > 0"), _FEATURE_LEVELS
    )


def compute_feed_coverage(deliveries: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct series and bar counts per fetch week."""

    def approx_distinct_count(*columns: str) -> str:
        sketch = (
            f"theta_sketch_agg(xxhash64({', '.join(columns)}), {DISTINCT_SKETCH_BITS})"
        )
        return f"theta_sketch_estimate({sketch})"

    return aggregate(
        add_columns(deliveries, week_start=week_start("date(fetched_at)")),
        ["week_start"],
        n_rows="count(*)",
        approx_series=approx_distinct_count("series_id"),
        approx_bars=approx_distinct_count("series_id", "date"),
    )


def extract_delivery_metadata(deliveries: DataFrame) -> DataFrame:
    """Extract the per-delivery metadata required by :func:`compute_feed_lag`."""
    bad_close = f"{valid_price_or_null('close')} IS NULL"
    return select(
        deliveries, *DELIVERY_KEY, fetch_day="date(fetched_at)", bad_close=bad_close
    )


def compute_feed_lag(delivery_metadata: DataFrame) -> DataFrame:
    """Summarize distinct deliveries per fetch day: their count, lag and invalid closes."""
    lag = "datediff(fetch_day, date)"
    return aggregate(
        delivery_metadata,
        ["fetch_day"],
        deliveries="count(*)",
        same_day=f"count_if({lag} <= 0)",
        over_week=f"count_if({lag} > 7)",
        bad_closes="count_if(bad_close)",
        newest_date="max(date)",
        max_lag_days=f"max({lag})",
    )
