"""Evaluate predictions against actuals.

*Predictions* have the columns ``horizon``, ``actual``, ``pred`` and one per band. Metrics are
always pooled over rows, never averages of averages. Crossed quantiles are scored as is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions import metrics
from panelcast.functions.expressions import (
    explode_horizons,
    literal,
    alias_columns,
    inline_rows,
)
from panelcast.functions.numeric import is_finite
from panelcast.functions.text import format_fixed_point, format_percentage
from panelcast.operators.ranking import quantile_rank, with_rank
from panelcast.operators.relational import add_columns, aggregate, select, union_all
from panelcast.settings import TARGETS, Targets

SERIES_HORIZON_KEY = ("series_id", "horizon")

# Mean returns within this tolerance of zero are rounding noise, so their sign is meaningless.
_NEGLIGIBLE_MEAN = 1e-12


def pool_fold_predictions(folds: Iterable[DataFrame]) -> DataFrame:
    """Union out-of-fold predictions and deduplicate by series, date and horizon."""
    return union_all(folds).dropDuplicates(["series_id", "date", "horizon"])


def filter_scorable(predictions: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """Keep rows whose actual, point forecast and interval bounds are all finite."""
    return predictions.filter(is_finite("actual", "pred", *targets.interval))


def _metric_exprs(targets: Targets) -> dict[str, str]:
    return {
        "rmse": metrics.rmse("actual", "pred"),
        "mae": metrics.mae("actual", "pred"),
        "direction_acc": metrics.direction_accuracy("actual", "pred"),
        "coverage": metrics.interval_coverage("actual", *targets.interval),
        "int_width": metrics.interval_width(*targets.interval),
    }


def compute_forecast_metrics(
    predictions: DataFrame,
    by: Sequence[str] = SERIES_HORIZON_KEY,
    targets: Targets = TARGETS,
    with_zero_rmse: bool = False,
) -> DataFrame:
    """Compute ``n``, the five metrics and optionally the no-change baseline RMSE per group."""
    baseline_exprs = (
        {"zero_rmse": metrics.rmse("actual", "0")} if with_zero_rmse else {}
    )
    return aggregate(
        filter_scorable(predictions, targets),
        by,
        n="count(*)",
        **baseline_exprs,
        **_metric_exprs(targets),
    )


def pool_metrics(partial_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up :func:`compute_forecast_metrics` results from disjoint subsets of each group."""
    weighted_means = {
        m: f"sum(n * {m}) / sum(n)"
        for m in ("mae", "direction_acc", "coverage", "int_width")
    }
    return aggregate(
        partial_metrics,
        by,
        n="sum(n)",
        rmse="sqrt(sum(n * rmse * rmse) / sum(n))",
        **weighted_means,
    )


def build_metrics_report(
    predictions: DataFrame,
    by: Sequence[str] = SERIES_HORIZON_KEY,
    targets: Targets = TARGETS,
) -> DataFrame:
    """Format each group's five metrics as a report ``line``. ``by`` must include the horizon."""
    return aggregate(
        filter_scorable(predictions, targets), by, line=_report_line(targets)
    )


def build_evaluation_summary(
    predictions: DataFrame, by: Sequence[str], targets: Targets = TARGETS
) -> DataFrame:
    """Combine :func:`compute_forecast_metrics`, ``zero_rmse`` and :func:`build_metrics_report`."""
    agg_exprs = {"zero_rmse": metrics.rmse("actual", "0"), **_metric_exprs(targets)}
    scorable = filter_scorable(predictions, targets)
    return aggregate(
        scorable, by, n="count(*)", **agg_exprs, line=_report_line(targets)
    )


def _report_line(targets: Targets) -> str:
    exprs = _metric_exprs(targets)
    correct_direction_count = f"count_if({metrics.same_direction('actual', 'pred')})"
    covered_count = f"count_if({metrics.in_interval('actual', *targets.interval)})"
    fields = {
        "RMSE": format_fixed_point(exprs["rmse"], 6),
        "MAE": format_fixed_point(exprs["mae"], 6),
        "Dir": format_percentage(correct_direction_count, "count(*)"),
        "Cov": format_percentage(covered_count, "count(*)"),
        "Width": format_fixed_point(exprs["int_width"], 6),
    }
    template = "%s: " + "  ".join(f"{label} %s" for label in fields)
    return f"format_string({literal(template)}, horizon, {', '.join(fields.values())})"


def compute_fold_metrics(
    predictions: DataFrame, targets: Targets = TARGETS
) -> DataFrame:
    """Compute metrics across series per horizon and fold, plus an ``all`` rollup per horizon."""
    agg_exprs = {
        "n": "count(*)",
        "n_series": "count(DISTINCT series_id)",
        **_metric_exprs(targets),
    }
    grouping_sets = [["horizon", "fold"], ["horizon"]]
    grouped = filter_scorable(predictions, targets).groupingSets(
        grouping_sets, "horizon", "fold"
    )
    fold_name = "IF(grouping(fold) = 1, 'all', STRING(fold))"
    return grouped.agg(
        *map(expr, alias_columns({"fold_name": fold_name, **agg_exprs}))
    ).drop("fold")


def compute_quantile_calibration(
    predictions: DataFrame,
    by: Sequence[str] = SERIES_HORIZON_KEY,
    targets: Targets = TARGETS,
) -> DataFrame:
    """Compute the share of actuals at or below each band and its mean pinball loss, per group."""
    unpivot_expr = inline_rows(
        {"band": literal(name), "level": literal(level), "value": name}
        for name, level in targets.bands.items()
    )
    return aggregate(
        select(predictions, *by, "actual", unpivot_expr).filter(
            is_finite("actual", "value")
        ),
        [*by, "band"],
        n="count(*)",
        share_below=metrics.fraction_where("actual <= value"),
        pinball=f"avg({metrics.pinball_loss('actual', 'value', 'level')})",
    )


def rank_series_by_skill(
    predictions: DataFrame, watchlist: DataFrame, targets: Targets = TARGETS
) -> DataFrame:
    """Rank watchlist series per horizon by RMSE skill score against a no-change baseline."""
    series_metrics = compute_forecast_metrics(
        predictions, SERIES_HORIZON_KEY, targets, with_zero_rmse=True
    )
    skill_scores = select(
        series_metrics.filter("zero_rmse > 0").join(watchlist, "series_id"),
        *SERIES_HORIZON_KEY,
        "display_name",
        "n",
        "rmse",
        "zero_rmse",
        skill="1 - rmse / zero_rmse",
    )
    # Round so that floating-point summation order does not break ties between series.
    with_sort_key = add_columns(skill_scores, _deficit="-round(skill, 9)")
    ranked = with_rank(with_sort_key, "horizon", ["_deficit", "series_id"])
    return select(ranked, *skill_scores.columns, skill_rank="rank")


def predict_constant_baseline(
    folds: DataFrame, targets: Targets = TARGETS
) -> DataFrame:
    """Predict each fold's test rows with the mean and quantiles of its training targets.

    ``folds`` are defined per series, so each collected array is bounded by the number of dates.
    """
    agg_exprs = {}
    for horizon in targets.horizons:
        train_target = f"IF(role = 'train', {horizon}, NULL)"
        agg_exprs[f"mean_{horizon}"] = f"avg({train_target})"
        agg_exprs[f"seen_{horizon}"] = f"sort_array(collect_list({train_target}))"
        agg_exprs[f"tested_{horizon}"] = (
            f"collect_list(IF(role = 'test', {horizon}, NULL))"
        )
    quantiles = {
        name: f"seen_{{horizon}}[{quantile_rank(level, 'size(seen_{horizon})')} - 1]"
        for name, level in targets.bands.items()
    }
    unpivot_expr = explode_horizons(
        targets.horizons,
        tested="tested_{horizon}",
        pred=f"IF(abs(mean_{{horizon}}) <= {literal(_NEGLIGIBLE_MEAN)}, 0, mean_{{horizon}})",
        **quantiles,
    )
    fitted = select(
        aggregate(folds, ["series_id", "fold"], **agg_exprs), "series_id", unpivot_expr
    )
    return select(fitted, "* EXCEPT (tested)", actual="explode(tested)")
