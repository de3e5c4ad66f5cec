"""Tests for distributed model training, scoring and storage, using synthetic data."""

import re
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from panelcast.errors import FitPausedError, NoTrainingRowsError
from panelcast.models import branches, cohorts, pooled, residuals, totals
from panelcast.models.params import BoostingParams, build_objectives
from panelcast.models.progress import CheckpointStore
from panelcast.models.scoring import predict
from panelcast.settings import FEATURES, Targets
from panelcast.sources.stored import write_snapshot
from tests.support import to_pandas, values
from tests.test_trees import depth

NEXT_DAY_TARGETS = Targets(steps=(1,))
OBJECTIVES = build_objectives(NEXT_DAY_TARGETS)
PARAMS = BoostingParams(rounds=6, learning_rate=0.5, max_leaves=4, feature_share=1)
SMALL_PARAMS = replace(PARAMS, rounds=3, max_leaves=2)


def generate_synthetic_data(num_rows, seed):
    """Generate rows skewed to series A. Feature 0's sign sets the mean, feature 1's the variance."""
    rng = np.random.default_rng(seed)
    x = rng.uniform(-1, 1, (num_rows, len(FEATURES)))
    label = 0.02 * np.sign(x[:, 0]) + rng.normal(0, np.where(x[:, 1] < 0, 0.005, 0.02))
    series_ids = ["TINY"] * 12 + rng.choice(
        ["A", "A", "B", "C"], num_rows - 12
    ).tolist()
    dates = [date(2010, 1, 1) + timedelta(days=n) for n in range(num_rows)]
    return pa.table(
        {"series_id": series_ids, "date": dates, "features": x.tolist(), "t1": label}
    )


TRAINING = generate_synthetic_data(4000, seed=0)
UNSEEN = generate_synthetic_data(2000, seed=1)
UNSEEN_COLUMNS = np.array(UNSEEN["features"].to_pylist()).T


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("planted"))
    return write_snapshot(spark.createDataFrame(TRAINING), path)


@pytest.fixture(scope="module")
def bundle(rows):
    return pooled.train_models(rows, NEXT_DAY_TARGETS, PARAMS)


def assert_same_models(actual, expected):
    assert actual.predict(UNSEEN_COLUMNS) == pytest.approx(
        expected.predict(UNSEEN_COLUMNS), abs=1e-9
    )


def test_models_recover_mean_and_variance(spark, bundle):
    scored = to_pandas(predict(spark.createDataFrame(UNSEEN), bundle))
    is_low_variance = scored["features"].str[1] < 0
    width = scored["q90"] - scored["q10"]
    assert ((scored["actual"] - scored["pred"]) ** 2).mean() < 0.42 * scored[
        "actual"
    ].var()
    assert width[~is_low_variance].mean() > 2 * width[is_low_variance].mean()
    for band, level in NEXT_DAY_TARGETS.bands.items():
        assert (scored["actual"] <= scored[band]).mean() == pytest.approx(
            level, abs=0.04
        )


def test_partitioning_merging_and_checkpoints_do_not_change_models(rows, monkeypatch):
    expected = pooled.train_models(rows, NEXT_DAY_TARGETS, SMALL_PARAMS)
    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 0)
    monkeypatch.setattr(pooled, "MAX_ROWS_PER_TASK", 900)
    monkeypatch.setattr(totals, "FAN_IN", 2)
    monkeypatch.setattr(residuals, "TREES_PER_REFRESH", 1)
    monkeypatch.setattr(residuals, "REFRESHES_PER_CHECKPOINT", 2)
    assert_same_models(
        pooled.train_models(rows.repartition(5), NEXT_DAY_TARGETS, SMALL_PARAMS),
        expected,
    )


def test_training_recovers_from_cache_eviction(spark, rows, monkeypatch):
    def clear_cache_and_aggregate(*args):
        spark.catalog.clearCache()
        return totals.total_by_key(*args)

    expected = pooled.train_models(rows, NEXT_DAY_TARGETS, SMALL_PARAMS)
    monkeypatch.setattr(residuals, "TREES_PER_REFRESH", 1)
    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 0)
    monkeypatch.setattr(residuals, "total_by_key", clear_cache_and_aggregate)
    assert_same_models(
        pooled.train_models(rows, NEXT_DAY_TARGETS, SMALL_PARAMS), expected
    )


def get_round_attempts(checkpoint_store):
    return values(
        checkpoint_store.trees().where("model_no = 0"), "attempt", order_by="round_no"
    )


@pytest.mark.parametrize(("at_once", "copied_rows"), [(1, 4000), (8, 4000), (8, 2000)])
def test_cohorts_are_trained_independently(rows, monkeypatch, at_once, copied_rows):
    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", copied_rows)
    monkeypatch.setattr(pooled, "COHORTS_AT_ONCE", at_once)
    date_filter = "date < DATE '2013-01-01'"
    bundles = pooled.fit_cohorts(
        rows, {7: date_filter, 8: "true", 9: "false"}, OBJECTIVES, SMALL_PARAMS
    )
    assert {key: b.train_rows for key, b in bundles.items()} == {7: 1096, 8: 4000}
    assert bundles[7].trained_through == date(2012, 12, 31)
    assert_same_models(
        bundles[7],
        pooled.train_models(rows.where(date_filter), NEXT_DAY_TARGETS, SMALL_PARAMS),
    )


@pytest.mark.parametrize("factor", [1e-4, 1e-12, 1e6])
def test_predictions_scale_with_labels(rows, bundle, factor):
    scaled_df = rows.withColumn("t1", rows["t1"] * factor)
    scaled_bundle = pooled.train_models(
        scaled_df, NEXT_DAY_TARGETS, replace(PARAMS, rounds=2)
    )
    expected = replace(bundle, boosted=bundle.boosted[:2]).predict(UNSEEN_COLUMNS)
    np.testing.assert_allclose(
        scaled_bundle.predict(UNSEEN_COLUMNS) / factor, expected, atol=1e-8
    )


def test_near_constant_features_have_distinct_bin_edges(rows):
    near_constant_df = rows.selectExpr(
        "date", "t1", "transform(features, x -> 1 + x / 1e4) AS features"
    )
    flagged_df = near_constant_df.selectExpr("*", "true AS member")
    flag_cols = {0: "member"}
    stats = cohorts.count_cohorts(flagged_df, flag_cols, ["t1"])
    edges = cohorts.profile_cohorts(
        flagged_df, 1, flag_cols, stats, OBJECTIVES, max_bins=64
    )[0].edges
    assert (np.diff(edges) > 0).all()


def test_training_raises_on_empty_input(rows):
    with pytest.raises(NoTrainingRowsError):
        pooled.train_models(rows.where("t1 > 1"), NEXT_DAY_TARGETS, SMALL_PARAMS)


@pytest.fixture
def sent(rows, monkeypatch):
    """Capture the input blocks of each aggregation pass in a distributed fit."""
    captured, map_in_arrow = [], type(rows).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        if "bins" in df.columns and schema is totals._PARTIAL_SCHEMA:
            captured.append(df.toArrow())
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    return captured


def test_quantile_splits_use_only_residual_signs(rows, sent, monkeypatch):
    quantile_objectives = build_objectives(NEXT_DAY_TARGETS, point=False)
    expected = pooled.fit_cohorts(rows, {0: "true"}, quantile_objectives, SMALL_PARAMS)[
        0
    ]
    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 0)
    assert (
        pooled.fit_cohorts(rows, {0: "true"}, quantile_objectives, SMALL_PARAMS)[
            0
        ].boosted
        == expected.boosted
    )
    extra_bytes_per_row = [
        blocks.nbytes // len(TRAINING) - len(FEATURES) for blocks in sent
    ]
    assert (
        extra_bytes_per_row == [0, 4 * len(quantile_objectives)] * SMALL_PARAMS.rounds
    )


def test_point_models_train_without_quantile_objectives(rows, monkeypatch):
    expected = pooled.fit_cohorts(rows, {0: "true"}, OBJECTIVES[:1], SMALL_PARAMS)[0]
    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 0)
    assert_same_models(
        pooled.fit_cohorts(rows, {0: "true"}, OBJECTIVES[:1], SMALL_PARAMS)[0], expected
    )


def test_deeper_passes_skip_cohorts_with_completed_trees(rows, sent, monkeypatch):
    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 0)
    conditions = {1: "date < DATE '2010-01-31'", 2: "true"}
    pooled.fit_cohorts(
        rows, conditions, OBJECTIVES, replace(PARAMS, rounds=1, max_leaves=3)
    )
    assert [set(blocks["cohort"].to_pylist()) for blocks in sent] == [
        {1, 2},
        {2},
        {1, 2},
    ]


def test_residual_udf_output_excludes_bins(rows, monkeypatch, capsys):
    def explain_and_aggregate(blocks, *args):
        blocks.explain()
        return totals.total_by_key(blocks, *args)

    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 0)
    monkeypatch.setattr(residuals, "total_by_key", explain_and_aggregate)
    pooled.fit_cohorts(
        rows, {0: "true"}, OBJECTIVES[:1], replace(SMALL_PARAMS, rounds=2)
    )
    udf_outputs = re.findall(r"repack\(.*?\)(.*)", capsys.readouterr().out)
    assert udf_outputs and not any(
        re.search("bins|repack", columns) for columns in udf_outputs
    )


def test_small_cohorts_skip_distributed_passes_and_resume_with_large_cohorts(
    spark, rows, sent, tmp_path, monkeypatch
):
    conditions = {1: "date < DATE '2013-01-01'", 2: "true"}
    fit_args = (rows, conditions, OBJECTIVES, replace(SMALL_PARAMS, rounds=2))
    expected = pooled.fit_cohorts(*fit_args)
    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 2000)
    with pytest.raises(FitPausedError):
        pooled.fit_cohorts(*fit_args, CheckpointStore(spark, str(tmp_path), pause_at=1))
    resumed = pooled.fit_cohorts(*fit_args, CheckpointStore(spark, str(tmp_path)))
    assert {cohort for blocks in sent for cohort in blocks["cohort"].to_pylist()} == {2}
    for key in conditions:
        assert_same_models(resumed[key], expected[key])


def test_pass_over_all_cohorts_has_no_filter_in_plan(rows, monkeypatch, capsys):
    def explain_and_aggregate(blocks, tasks, aggregation):
        blocks.where(aggregation.rows).explain()
        return totals.total_by_key(blocks, tasks, aggregation)

    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 0)
    monkeypatch.setattr(residuals, "total_by_key", explain_and_aggregate)
    pooled.train_models(rows, NEXT_DAY_TARGETS, replace(SMALL_PARAMS, rounds=1))
    plans = capsys.readouterr().out
    assert "InMemoryTableScan" in plans and "Filter" not in plans


@pytest.fixture
def dealt(monkeypatch):
    """Capture the branches assigned to tasks in each round of a distributed fit."""
    captured = []

    def capture_branches(*args):
        captured.append(args[-2])
        branches.exhaust_apart(*args)

    monkeypatch.setattr(residuals, "exhaust_apart", capture_branches)
    return captured


def test_deep_trees_need_fewer_passes_than_their_depth(rows, sent, monkeypatch):
    fit_args = (rows, {0: "true"}, OBJECTIVES, BoostingParams(rounds=1))
    (expected_trees,) = pooled.fit_cohorts(*fit_args)[0].boosted
    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 0)
    assert pooled.fit_cohorts(*fit_args)[0].boosted == [expected_trees]
    assert len(sent) < max(map(depth, expected_trees))


@pytest.mark.parametrize("max_depth", [None, 9])
def test_assigns_only_small_branches_to_tasks_without_changing_trees(
    rows, dealt, monkeypatch, max_depth
):
    conditions = {1: "date < DATE '2013-01-01'", 2: "true"}
    params = BoostingParams(rounds=2, max_depth=max_depth)
    expected = pooled.fit_cohorts(rows, conditions, OBJECTIVES, params)
    monkeypatch.setattr(pooled, "MAX_COPIED_ROWS", 0)
    monkeypatch.setattr(pooled, "MIN_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(branches, "MAX_BRANCH_ROWS", 1800)
    distributed = pooled.fit_cohorts(
        rows.repartition(3), conditions, OBJECTIVES, params
    )
    assert all(distributed[key].boosted == expected[key].boosted for key in conditions)
    assert dealt and all(
        branch.node.rows <= 1800
        for round_branches in dealt
        for branch in round_branches
    )


def test_branch_assignment_bounds_rows_per_task():
    sizes = [branches.MAX_BRANCH_ROWS // n for n in (1, 2, 3)] * 20
    assert (
        np.bincount(branches._assign_branches_to_tasks(sizes, 2), sizes).max()
        <= 3 * branches.MAX_BRANCH_ROWS
    )
