"""Boosting models that are pooled over all series.

The training rows are binned once. Every row then takes part in every tree; nothing is sampled, and
no step depends on how the rows are partitioned. All models of several cohorts advance in the same
jobs, so five folds of eight models take as many jobs as a single model. Small cohorts need no job
per level of a tree, and so stay out of the passes of large ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from panelcast.errors import NoTrainingRowsError
from panelcast.functions.numeric import is_finite
from panelcast.models.bundle import ModelBundle
from panelcast.models.cohorts import Cohort, count_cohorts, profile_cohorts
from panelcast.models.growth import BoostingRound
from panelcast.models.params import (
    PRODUCTION,
    BoostingParams,
    Objective,
    get_horizons,
    build_objectives,
)
from panelcast.models.progress import CheckpointStore
from panelcast.models.residuals import (
    ModelParallelRows,
    ModelKey,
    DataParallelRows,
    build_binned_blocks,
)
from panelcast.operators.relational import select
from panelcast.settings import FEATURES, TARGETS, Targets

# Up to this size, 29 MB once it is binned, a cohort is copied to each of its models' tasks.
MAX_COPIED_ROWS = 1_000_000

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000

# Every cohort keeps its own binned copy of its rows, so only so many are fitted together.
COHORTS_AT_ONCE = 8

# The key of the cohort that takes every row.
ALL_ROWS = -1


def train_models(
    rows: DataFrame,
    targets: Targets = TARGETS,
    params: BoostingParams = PRODUCTION,
    progress: CheckpointStore | None = None,
    release: Callable[[], object] | None = None,
) -> ModelBundle:
    """Fit a point model and all quantile models per horizon, and fail if there are no ``rows``.

    ``release`` is called before the first tree, when a cache of the ``rows`` is no longer needed.
    """
    everything = {ALL_ROWS: "true"}
    objectives = build_objectives(targets)
    bundles = _fit_cohorts_jointly(
        rows, everything, objectives, params, progress, release
    )
    return require_fitted(bundles.get(ALL_ROWS))


def require_fitted(bundle: ModelBundle | None) -> ModelBundle:
    """Return ``bundle``, or fail if its cohort had no rows to fit one on."""
    if bundle is None:
        raise NoTrainingRowsError(
            "no row has all features and targets; is the history too short?"
        )
    return bundle


def fit_cohorts(
    rows: DataFrame,
    conditions: Mapping[int, str],
    objectives: Sequence[Objective],
    params: BoostingParams = PRODUCTION,
    progress: CheckpointStore | None = None,
) -> dict[int, ModelBundle]:
    """Fit one bundle per condition on the rows that meet it, unless there are none.

    ``rows`` needs ``date``, ``features`` and the objectives' targets. It is read several times,
    so it should be cached. Not even a bundle's bin edges depend on rows outside its cohort.

    With ``progress``, a fit of the same rows and settings that stopped earlier is taken up after
    its last stored tree, and ends with the bundles that it would have reached without the stop.
    """
    keys, bundles = list(conditions), {}
    for first in range(0, len(keys), COHORTS_AT_ONCE):
        group = {key: conditions[key] for key in keys[first : first + COHORTS_AT_ONCE]}
        bundles |= _fit_cohorts_jointly(rows, group, objectives, params, progress)
    return bundles


def _fit_cohorts_jointly(
    rows: DataFrame,
    conditions: Mapping[int, str],
    objectives: Sequence[Objective],
    params: BoostingParams,
    progress: CheckpointStore | None,
    release: Callable[[], object] | None = None,
) -> dict[int, ModelBundle]:
    labels = get_horizons(objectives)
    flags = {key: f"_cohort_{index}" for index, key in enumerate(conditions)}
    membership = {
        flags[key]: f"coalesce(({condition}) AND {is_finite(*labels)}, false)"
        for key, condition in conditions.items()
    }
    rows = select(rows, "date", "features", *labels, **membership).filter(
        " OR ".join(membership)
    )
    facts = count_cohorts(rows, flags, labels)
    if not facts:
        return {}

    tasks = _task_count(rows, sum(fact.n for fact in facts.values()))
    rows = rows.drop("date").coalesce(tasks)
    cohorts = profile_cohorts(rows, tasks, flags, facts, objectives, params.max_bins)
    contents = {key: (fact.n, fact.digest) for key, fact in facts.items()}
    identity = (contents, FEATURES, tuple(objectives), params)

    def levels(keys: Iterable[int]) -> dict[ModelKey, float | None]:
        return {
            (key, n): each.level for key in keys for n, each in enumerate(objectives)
        }

    groups: list[ModelParallelRows | DataParallelRows] = []
    with ExitStack() as caches:
        if small := {
            key: own
            for key, own in cohorts.items()
            if own.train_rows <= MAX_COPIED_ROWS
        }:
            groups.append(
                ModelParallelRows(
                    build_binned_blocks(rows, small, objectives), levels(small), params
                )
            )
        if large := {key: own for key, own in cohorts.items() if key not in small}:
            blocks = build_binned_blocks(rows, large, objectives)
            sizes = {key: own.train_rows for key, own in large.items()}
            groups.append(DataParallelRows(blocks, tasks, sizes, levels(large), params))
            caches.callback(groups[-1].close)
        if release:
            release()
        boosted = _boost(groups, params.rounds, progress, identity)
    return {
        key: _build_bundle(key, cohort, objectives, boosted)
        for key, cohort in cohorts.items()
    }


def _task_count(rows: DataFrame, row_count: int) -> int:
    """One wave of tasks per job, less if they would be very small, whole waves if very large."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    fewest, most = (
        math.ceil(row_count / n) for n in (MAX_ROWS_PER_TASK, MIN_ROWS_PER_TASK)
    )
    return (
        cores * math.ceil(fewest / cores)
        if fewest > cores
        else max(fewest, min(cores, most))
    )


def _boost(
    groups: Sequence[ModelParallelRows | DataParallelRows],
    rounds: int,
    progress: CheckpointStore | None,
    identity: object,
) -> list[BoostingRound]:
    """The trees of all rounds: those that ``progress`` has for this ``identity``, then new ones."""

    def grow(stretch: range) -> list[BoostingRound]:
        by_round = zip(*(rows.boost(stretch) for rows in groups))
        return [
            {key: tree for trees in parts for key, tree in trees.items()}
            for parts in by_round
        ]

    if progress is None:
        return grow(range(rounds))
    boosted = progress.resume(identity)
    for trees in boosted:
        for rows in groups:
            rows.subtract(trees)
    for stretch in progress.stretches(len(boosted), rounds):
        grown = grow(stretch)
        progress.save(stretch, grown, rounds)
        boosted += grown
    return boosted


def _build_bundle(
    key: int,
    cohort: Cohort,
    objectives: Sequence[Objective],
    boosted: Sequence[BoostingRound],
) -> ModelBundle:
    """One cohort's models, freed from its bins and units."""
    scales = [
        (unit, each.level) for unit, each in zip(cohort.unit.tolist(), objectives)
    ]
    finished = [
        [
            trees[key, n].unbinned(cohort.edges).scaled(*scale)
            for n, scale in enumerate(scales)
        ]
        for trees in boosted
    ]
    facts = (cohort.train_rows, cohort.trained_through, cohort.start)
    return ModelBundle(tuple(objectives), FEATURES, *facts, finished)
