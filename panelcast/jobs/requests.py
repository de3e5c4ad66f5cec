"""Process a table of run requests in one job, with the same results as running each separately.

A request covers one series, so its history is bounded by the calendar and a single task can train
its models in memory. Requests with identical training rows, typically from the same day, share one fit.

Each request has its own copy of its history, so the combined data is many times the panel's size.
Requests are therefore processed in batches, and only the results of each batch are retained.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame

from panelcast.functions.expressions import literal, literals, rows_checksum
from panelcast.functions.windows import UNBOUNDED_FRAME, lag_value, over
from panelcast.market import Market
from panelcast.models.params import PRODUCTION, BoostingParams
from panelcast.models.per_series import (
    cross_validate_per_series,
    predict_per_series,
    train_per_series,
)
from panelcast.operators.arrivals import RUN_KEY, RUNS_PER_SALT
from panelcast.operators.evaluation import build_evaluation_summary
from panelcast.operators.features import build_feature_panel
from panelcast.operators.forecasts import (
    as_forecasts,
    as_scores,
    forecast_columns,
    pivot_scores_to_log,
)
from panelcast.operators.point_in_time import get_point_in_time_bars
from panelcast.operators.quality import filter_ready_series, summarize_series
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    keep_latest,
    filter_by_keys,
    salted_join,
    select,
    repartition_by_keys,
    union_all,
)
from panelcast.operators.requests import resolve_requests
from panelcast.operators.training_sets import assemble_features
from panelcast.session import release_unused_resources
from panelcast.settings import FEATURE_SPAN_BARS, TARGETS, Targets
from panelcast.sources.forecast_log import ForecastLog
from panelcast.sources.model_store import SeriesModels
from panelcast.workspace import cached, materialize, materialize_with_metrics

# Batch size per core, which bounds the disk space each core needs.
REQUESTS_PER_CORE = 1_500

_REQUEST_KEY = "request_id"
_DETAIL_COLUMNS = ("train_rows", "mean_label")

# Spark estimates model size from the training rows, and might broadcast models without this hint.
_MODEL_JOIN_HINT = "shuffle_hash"


def run_requests(
    requests: DataFrame,
    market: Market,
    model_dir: str,
    log: ForecastLog,
    params: BoostingParams = PRODUCTION,
    targets: Targets = TARGETS,
) -> DataFrame:
    """Return the ``status`` per request and horizon, with the forecast and evaluation if ``ok``.

    Each request has its own dates and training window, uses only data delivered by its start time,
    and always trains. The models from each series' latest successful request overwrite that
    series' saved models. All forecasts are logged with their request's id and timestamp, so the
    latest takes precedence.
    """
    resolved = resolve_requests(requests)
    valid = resolved.filter("status = 'ok'").drop("status")
    outputs = [
        _run_request_batch(*batch, params, targets)
        for batch in _iter_request_batches(valid, market)
    ]
    summary, results, models = map(union_all, zip(*outputs))
    latest_models = models.join(
        _get_latest_runs(models).select(*RUN_KEY).hint(_MODEL_JOIN_HINT),
        RUN_KEY,
        "semi",
    )
    SeriesModels(requests.sparkSession, model_dir).save(
        latest_models.drop(_REQUEST_KEY, "run_at")
    )
    log.merge(
        pivot_scores_to_log(
            as_scores(results, _REQUEST_KEY, "run_at", targets), targets
        )
    )

    horizons = f"explode(array({literals(targets.horizons)}))"
    statuses = select(
        resolved.join(
            select(summary, _REQUEST_KEY, found="status"), _REQUEST_KEY, "left"
        ),
        _REQUEST_KEY,
        horizon=horizons,
        series_id="series_id",
        status="IF(status = 'ok', coalesce(found, 'no_bars'), status)",
    )
    cv_columns = {"n": "n", "zero_rmse": "zero_rmse", "cv_line": "line"}
    return select(
        statuses.join(results.drop("series_id"), [_REQUEST_KEY, "horizon"], "left"),
        *statuses.columns,
        *forecast_columns(targets, _DETAIL_COLUMNS)[2:],
        **{name: f"IF(cv, {column}, NULL)" for name, column in cv_columns.items()},
    )


def _iter_request_batches(
    requests: DataFrame, market: Market
) -> Iterator[tuple[DataFrame, Market]]:
    """Yield evenly sized batches of ``requests``, each with ``market`` filtered to its series.

    Range partitioning by series and time mostly keeps requests that can share a fit in one batch.
    """
    spark = requests.sparkSession
    batch_size = REQUESTS_PER_CORE * spark.sparkContext.defaultParallelism
    if (num_batches := math.ceil(requests.count() / batch_size)) <= 1:
        yield requests, market
        return
    partitioned = requests.repartitionByRange(
        num_batches, "series_id", "run_at", _REQUEST_KEY
    )
    with_batch_id = materialize(add_columns(partitioned, _wave="spark_partition_id()"))
    for batch_id in range(num_batches):
        batch = repartition_by_keys(
            with_batch_id.filter(f"_wave = {batch_id}").drop("_wave"), _REQUEST_KEY
        )
        batch, metrics = materialize_with_metrics(batch, count="count(*)")
        deliveries = filter_by_keys(
            market.deliveries, batch.select("series_id"), metrics["count"]
        )
        yield batch, replace(market, deliveries=deliveries)
        release_unused_resources(spark)


def _run_request_batch(
    requests: DataFrame, market: Market, params: BoostingParams, targets: Targets
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run a batch of valid requests and return summaries, results and each series' latest models."""
    with ExitStack() as cache_stack:
        training_rows, summary = _build_training_data(
            requests, market, targets, cache_stack
        )
        ready = filter_ready_series(summary).join(
            requests.select(_REQUEST_KEY, "run_at", "cv"), _REQUEST_KEY
        )
        ready = _with_fingerprints(ready, (params, targets))
        models, metrics = _fit_distinct_models(training_rows, ready, params, targets)

    results = materialize(_score_requests(ready, models, metrics, targets))
    latest_runs = add_columns(
        _get_latest_runs(ready, "fit"), trained_on="date(run_at)"
    ).hint(_MODEL_JOIN_HINT)
    return summary, results, materialize(latest_runs.join(models, "fit").drop("fit"))


def _get_latest_runs(runs: DataFrame, *extra_columns: str) -> DataFrame:
    return keep_latest(
        runs.select(*RUN_KEY, "run_at", *extra_columns),
        ["series_id"],
        ["run_at", _REQUEST_KEY],
    )


def _build_training_data(
    requests: DataFrame, market: Market, targets: Targets, cache_stack: ExitStack
) -> tuple[DataFrame, DataFrame]:
    """Return all training rows, and a summary per request with a ``digest`` of its rows.

    The first pass reads only each request's training window and warm-up period. Fills have
    unbounded lookback and trading halts shift the window, so the few requests left inconclusive
    are recomputed from their full history.
    """
    hash_columns = ["date", "features", *targets.horizons]
    checksums = ", ".join(
        rows_checksum([str(seed), *hash_columns], "in_window") for seed in (1, 2)
    )
    aggregations = {
        "digest": f"concat_ws(':', {checksums})",
        "conclusive": "bool_and(conclusive)",
    }
    training_dfs, summaries = [], []
    for label_bars in (max(targets.steps), None):
        panel = cache_stack.enter_context(
            cached(_build_request_panel(requests, market, targets, label_bars))
        )
        summary, counts = materialize_with_metrics(
            summarize_series(panel, RUN_KEY, **aggregations),
            open="count_if(NOT conclusive)",
        )
        training_dfs.append(panel.filter("in_window AND conclusive"))
        summaries.append(summary.filter("conclusive"))
        if not counts["open"]:
            break
        requests = filter_by_keys(
            requests,
            summary.filter("NOT conclusive").select(_REQUEST_KEY),
            counts["open"],
        )
    return union_all(training_dfs), union_all(summaries)


def _build_request_panel(
    requests: DataFrame, market: Market, targets: Targets, label_bars: int | None
) -> DataFrame:
    """Build each request's feature panel, keeping the latest row and the ``in_window`` rows.

    Rows are ``conclusive`` if the full history was read, or if every input had a value before the
    warm-up period of the window's first row.
    """
    backdrop = market.backdrop
    context = (backdrop.context_bars, backdrop.symbols)
    bars = get_point_in_time_bars(requests, market.deliveries, *context, label_bars)
    panel = build_feature_panel(
        bars, backdrop.events, targets, backdrop.backfill, _REQUEST_KEY, ["whole"]
    )
    age_days = f"datediff({over('max(IF(labelled, date, NULL))', UNBOUNDED_FRAME, _REQUEST_KEY)}, date)"
    with_age_flags = add_columns(
        panel.join(requests.select(_REQUEST_KEY, "window_days"), _REQUEST_KEY),
        too_old=f"coalesce({age_days} > window_days, false)",
        warmed_up=f"{lag_value('date', FEATURE_SPAN_BARS - 2, _REQUEST_KEY)} >= known_from",
    )
    with_window_flags = add_columns(
        with_age_flags,
        in_window="labelled AND NOT too_old",
        conclusive=over(
            "bool_or(whole OR too_old AND warmed_up IS TRUE)",
            UNBOUNDED_FRAME,
            _REQUEST_KEY,
        ),
    )
    required_rows = with_window_flags.filter("in_window OR is_newest")
    temp_columns = ("known_from", "label_date", "whole", "too_old", "warmed_up")
    return assemble_features(required_rows.drop(*temp_columns))


def _with_fingerprints(requests: DataFrame, settings: object) -> DataFrame:
    """Add hash columns ``fit`` (training rows, ``settings``) and ``task`` (``fit``, as-of row)."""
    fit_hash = (
        f"sha2(to_json(struct(series_id, digest, {literal(repr(settings))})), 256)"
    )
    task_hash = "sha2(to_json(struct(fit, as_of_date, last_close, features)), 256)"
    return add_columns(add_columns(requests, fit=fit_hash), task=task_hash)


def _fit_distinct_models(
    training_rows: DataFrame,
    requests: DataFrame,
    params: BoostingParams,
    targets: Targets,
) -> tuple[DataFrame, DataFrame]:
    """Train once per ``fit`` on its first request's rows; return models and any requested CV metrics."""
    fits = materialize(
        aggregate(
            requests,
            ["fit"],
            **{_REQUEST_KEY: f"min({_REQUEST_KEY})"},
            cv="bool_or(cv)",
        )
    )
    training = training_rows.join(fits.drop("fit"), _REQUEST_KEY)
    fit_keys = fits.drop("cv").hint(_MODEL_JOIN_HINT)
    models = train_per_series(training, targets, params, _REQUEST_KEY)
    interval_targets = targets.interval_only()
    cv_results = cross_validate_per_series(
        training.filter("cv"), interval_targets, params, by=_REQUEST_KEY
    )
    metrics = build_evaluation_summary(cv_results, [_REQUEST_KEY, "horizon"], targets)
    return tuple(
        materialize(df.join(fit_keys, _REQUEST_KEY).drop(_REQUEST_KEY))
        for df in (models, metrics)
    )


def _score_requests(
    requests: DataFrame, models: DataFrame, metrics: DataFrame, targets: Targets
) -> DataFrame:
    """Score each distinct ``task`` once and join the results to every request that shares it."""
    as_of_rows = requests.select(
        "task", "fit", "series_id", "as_of_date", "last_close", "features"
    )
    predictions = predict_per_series(
        as_of_rows.distinct(), models, targets, "fit", ["task", "train_rows"]
    )
    forecasts = as_forecasts(predictions, targets, ["task", "fit", *_DETAIL_COLUMNS])
    with_metrics = forecasts.join(metrics, ["fit", "horizon"], "left")
    task_results = aggregate(
        with_metrics, ["task"], rows="collect_list(struct(* EXCEPT (task, fit)))"
    )
    request_tasks = requests.select(_REQUEST_KEY, "run_at", "cv", "task")
    joined = salted_join(
        request_tasks, task_results, "task", _REQUEST_KEY, RUNS_PER_SALT
    )
    return select(joined, _REQUEST_KEY, "run_at", "cv", "inline(rows)")
