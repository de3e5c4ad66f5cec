"""Calibrate prediction intervals using historical forecast errors.

Applies conformalized quantile regression (Romano, Patterson and Candès, 2019) per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.functions.expressions import literal, is_in
from panelcast.functions.metrics import interval_coverage, interval_loss, interval_width
from panelcast.functions.numeric import is_finite, return_to_price, valid_price_or_null
from panelcast.operators.evaluation import SERIES_HORIZON_KEY
from panelcast.operators.forecast_log import (
    LOG_KEY,
    unpivot_log_by_horizon,
    settle_forecasts,
)
from panelcast.operators.forecasts import target_date
from panelcast.operators.ranking import quantile_rank
from panelcast.operators.relational import add_columns, aggregate, select
from panelcast.settings import TARGETS, Targets

# Floating-point tolerance for comparing losses.
_EPSILON = 1e-12


def calibrate_bands(
    log: DataFrame, predictions: DataFrame, targets: Targets = TARGETS
) -> DataFrame:
    """Widen each finite interval in a current ``log`` by its ``margin``, or narrow it if negative.

    The conformity score (``miss``) is the distance of an actual outside its out-of-fold interval
    in ``predictions``, and is negative inside it. The margin is the conformal quantile, at the
    nominal coverage, of the ``n`` scores for the same series and horizon with a target date on or
    before the as-of date. With too few scores, the margin is null and the interval is unchanged.
    """
    close = valid_price_or_null("last_close")
    price_exprs = {
        f"{side}_price": return_to_price(close, f"{side}_ret")
        for side in ("low", "high")
    }
    calibrated = _with_margins(log, predictions, targets)
    return select(
        calibrated,
        *LOG_KEY,
        "horizon",
        "n",
        "margin",
        "low_ret",
        "high_ret",
        **price_exprs,
    )


def compute_calibrated_coverage(
    log: DataFrame,
    predictions: DataFrame,
    closes: DataFrame,
    targets: Targets = TARGETS,
) -> DataFrame:
    """Compare the ``logged`` and ``calibrated`` intervals per series and horizon.

    Both are evaluated on the same ``n`` forecasts: those with a margin and a finite actual in
    ``closes``. Widening an interval can only raise coverage, so ``pays`` is true only where
    calibration lowers the pinball ``loss`` of the bounds.
    """
    settled = settle_forecasts(_with_margins(log, predictions, targets), closes)
    levels = tuple(literal(targets.bands[name]) for name in targets.interval)
    agg_exprs = {}
    for variant, bounds in {
        "logged": targets.interval,
        "calibrated": ("low_ret", "high_ret"),
    }.items():
        agg_exprs[f"{variant}_coverage"] = interval_coverage("actual_ret", *bounds)
        agg_exprs[f"{variant}_width"] = interval_width(*bounds)
        agg_exprs[f"{variant}_loss"] = interval_loss("actual_ret", *bounds, levels)
    scorable = settled.filter(is_finite("actual_ret", "margin"))
    comparison = aggregate(scorable, SERIES_HORIZON_KEY, n="count(*)", **agg_exprs)
    return add_columns(
        comparison, pays=f"calibrated_loss < logged_loss - {literal(_EPSILON)}"
    )


def _with_margins(
    log: DataFrame, predictions: DataFrame, targets: Targets
) -> DataFrame:
    """Return finite intervals by horizon, with ``n``, ``margin``, ``low_ret`` and ``high_ret``.

    Both sides have at most one row per series, horizon and day before the join, so each array of
    conformity scores is bounded by the number of dates. The array is sorted once, and filtered
    only for forecasts made before all of its scores were known.
    """
    low, high = targets.interval
    is_valid = (
        f"{is_finite('actual', low, high)} AND {is_in('horizon', targets.horizons)}"
    )
    conformity_scores = aggregate(
        predictions.filter(is_valid).withColumnRenamed("date", "as_of_date"),
        [*SERIES_HORIZON_KEY, "as_of_date"],
        miss=f"max(greatest({low} - actual, actual - {high}))",
    )
    score_arrays = aggregate(
        add_columns(conformity_scores, known_on=target_date(targets)),
        SERIES_HORIZON_KEY,
        misses="sort_array(collect_list(struct(miss, known_on)))",
        all_known_on="max(known_on)",
    )
    bands = unpivot_log_by_horizon(log, targets).filter(is_finite(low, high))
    known_scores_expr = "filter(misses, each -> each.known_on <= as_of_close_date)"
    calibration_sets = add_columns(
        bands.join(score_arrays, list(SERIES_HORIZON_KEY), "left"),
        known=f"IF(all_known_on <= as_of_close_date, misses, {known_scores_expr})",
    )
    coverage = round(targets.bands[high] - targets.bands[low], 12)
    rank = quantile_rank(coverage, "array_size(known) + 1")
    margins = add_columns(calibration_sets, margin=f"get(known, INT({rank}) - 1).miss")
    return select(
        margins,
        *bands.columns,
        n="BIGINT(coalesce(array_size(known), 0))",
        margin="margin",
        low_ret=f"{low} - coalesce(margin, 0)",
        high_ret=f"{high} + coalesce(margin, 0)",
    )
