"""Batch scoring with trained models. Scoring is a narrow transformation: it never shuffles."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from panelcast.functions.expressions import literal, is_in, inline_rows
from panelcast.models.bundle import (
    ModelBundle,
    to_column_matrix,
    quantile_levels,
    unpack_features,
)
from panelcast.models.params import POINT, Objective
from panelcast.models.trees import predict_round
from panelcast.operators.relational import aggregate, select


def prediction_column(objective: Objective) -> str:
    """Return the output column: ``pred`` for a point model, the band name for a quantile model."""
    return "pred" if objective.name == POINT else objective.name


def predict(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return one row per input row and ``horizon``, with a prediction column for each model.

    The input must have complete ``features``. If it also has target columns, ``actual`` is added.
    """
    return predict_cohorts(df, {0: bundle}, "0", bundle.objectives)


def predict_cohorts(
    df: DataFrame,
    bundles: Mapping[int, ModelBundle],
    cohort_expr: str,
    objectives: Sequence[Objective],
) -> DataFrame:
    """Score like :func:`predict`, using ``cohort_expr`` to select the bundle for each row.

    Rows whose cohort has no bundle are dropped.
    """

    @arrow_udf("array<double>")
    def apply_models(keys: pa.Array, features: pa.Array) -> pa.Array:
        predictions = np.empty((len(keys), len(objectives)))
        for key in keys.unique().to_pylist():
            mask = keys.to_numpy() == key
            predictions[mask] = (
                bundles[key].predict(unpack_features(features.filter(mask))).T
            )
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * len(objectives)
        return pa.ListArray.from_arrays(offsets, predictions.ravel())

    matched = df.filter(is_in(cohort_expr, bundles))
    scored = matched.withColumn(
        "_predicted", apply_models(expr(cohort_expr), "features")
    )

    by_horizon: dict[str, dict[str, str]] = {}
    for index, objective in enumerate(objectives):
        fields = by_horizon.setdefault(
            objective.horizon, {"horizon": literal(objective.horizon)}
        )
        if objective.horizon in df.columns:
            fields["actual"] = objective.horizon
        fields[prediction_column(objective)] = f"_predicted[{index}]"
    return select(scored, "* EXCEPT (_predicted)", inline_rows(by_horizon.values()))


def compute_staged_losses(
    df: DataFrame, bundle: ModelBundle, subsets: Mapping[str, str]
) -> DataFrame:
    """Compute each model's mean loss after ``round_no`` trees, with one column per named subset.

    All stages are computed in one pass: each task sums the losses of its rows after every tree.
    """
    levels = quantile_levels(bundle.objectives)[:, None]
    targets = [objective.horizon for objective in bundle.objectives]
    stages = [(n, o) for n in range(len(bundle.boosted) + 1) for o in bundle.objectives]

    def compute_loss(error: np.ndarray) -> np.ndarray:
        return error * np.where(np.isnan(levels), error, levels - (error < 0))

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in subsets:
                subset = batch.filter(batch[name])
                features = unpack_features(subset["features"])
                error = to_column_matrix(subset, targets) - bundle.start[:, None]
                loss_sums = [compute_loss(error).sum(axis=1)]
                for trees in bundle.boosted:
                    error -= predict_round(trees, features)
                    loss_sums.append(compute_loss(error).sum(axis=1))
                yield pa.record_batch(
                    {
                        "horizon": [objective.horizon for _, objective in stages],
                        "model": [objective.name for _, objective in stages],
                        "round_no": pa.array(
                            [round_no for round_no, _ in stages], pa.int32()
                        ),
                        "subset": [name] * len(stages),
                        "n": [subset.num_rows] * len(stages),
                        "loss": np.concatenate(loss_sums),
                    }
                )

    partial_sums = select(
        df, "features", *dict.fromkeys(targets), **subsets
    ).mapInArrow(
        sum_losses,
        "horizon STRING, model STRING, round_no INT, subset STRING, n BIGINT, loss DOUBLE",
    )
    filters = {name: f"FILTER (WHERE subset = {literal(name)})" for name in subsets}
    means = {
        name: f"try_divide(sum(loss) {clause}, sum(n) {clause})"
        for name, clause in filters.items()
    }
    return aggregate(partial_sums, ["horizon", "model", "round_no"], **means)
