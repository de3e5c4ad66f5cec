"""Tests for sketch estimates against exact aggregates, and metrics against hand-computed values."""

import numpy as np
import pytest

from panelcast.operators import evaluation, profiles
from panelcast.plans import quality
from panelcast.plans.features_sql import FEATURES_SQL, FORWARD_RETURNS_SQL
from panelcast.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_df,
    run_sql,
    to_pandas,
    values,
)


def assert_quantiles(estimates, exact, group_cols, levels, **exact_aggs):
    """Assert each estimate's rank among the group's exact ``x`` values is within 1% of its level."""
    estimates = to_pandas(estimates).set_index(group_cols)
    groups = to_pandas(exact).groupby(group_cols)["x"]
    assert len(estimates) == groups.ngroups
    for key, x in groups:
        row, n = estimates.loc[key], len(x)
        assert row["n"] == n
        assert np.all(np.diff(row[list(levels)]) >= 0)
        for name, level in levels.items():
            assert (x < row[name] - 1e-8).sum() <= (level + 0.01) * n + 1
            assert (x <= row[name] + 1e-8).sum() >= (level - 0.01) * n - 1
        for name, agg_func in exact_aggs.items():
            assert row[name] == pytest.approx(agg_func(x), abs=1e-8)


def test_feed_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    data_dir = get_data_dir("sf0.1")
    statement = """
        SELECT date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS n_rows,
               count(DISTINCT series_id) AS series, count(DISTINCT (series_id, date)) AS bars
        FROM daily_bars GROUP BY 1 ORDER BY 1"""
    exact = to_pandas(run_sql(data_dir, statement))
    coverage_df = quality.approx_feed_coverage(spark, data_dir)
    estimates = to_pandas(coverage_df).sort_values("week_start", ignore_index=True)

    assert exact["bars"].max() > 2**profiles.DISTINCT_SKETCH_BITS
    assert estimates[["week_start", "n_rows"]].equals(exact[["week_start", "n_rows"]])
    np.testing.assert_allclose(
        estimates.iloc[:, 2:], exact[["series", "bars"]], rtol=0.05
    )

    raw_bars_df = load_table(spark, data_dir, "daily_bars")
    duplicated_coverage_df = profiles.compute_feed_coverage(
        raw_bars_df.union(raw_bars_df).repartition(3)
    )
    assert_same_rows(duplicated_coverage_df.drop("n_rows"), coverage_df.drop("n_rows"))


def test_metrics_report_handles_zero_return_band_boundary_and_crossed_band(spark):
    rows = [
        ("t1", 0.02, 0.01, -0.01, 0.02),
        ("t1", -0.01, 0.01, 0.0, 0.02),
        ("t1", 0.0, 0.0, -0.02, 0.02),
        ("t1", 0.03, 0.05, 0.03, 0.01),
    ]
    schema = "horizon STRING, actual DOUBLE, pred DOUBLE, q10 DOUBLE, q90 DOUBLE"
    report_df = evaluation.build_metrics_report(
        make_df(spark, schema, rows), by=["horizon"]
    )
    expected = "t1: RMSE 0.015000  MAE 0.012500  Dir 75.00%  Cov 50.00%  Width 0.017500"
    assert values(report_df, "line") == [expected]
