"""Tests for the generic relational operators against brute-force results on skewed data."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from panelcast.operators import relational
from panelcast.operators.as_of import as_of_join, with_previous
from panelcast.operators.ranking import compute_exact_quantiles, with_rank
from tests.support import make_df, values


def generate_timestamps(rng, count):
    """Sample distinct timestamps over ten hours, on a 5-minute grid so that samples overlap."""
    return [
        datetime(2025, 1, 1) + timedelta(minutes=5 * n)
        for n in rng.sample(range(120), count)
    ]


@pytest.mark.parametrize("order_by", [["version"], ["version", "note"]])
def test_keep_latest_returns_entire_latest_row_per_key(spark, order_by):
    rows = [
        ("a", 1, 1.0, "old"),
        ("a", 2, None, "new"),
        ("a", 2, None, "new"),
        ("b", 1, 3.0, None),
    ]
    versions_df = make_df(
        spark, "key STRING, version INT, `price 0.1` DOUBLE, note STRING", rows
    )
    latest_df = relational.keep_latest(versions_df, ["key"], order_by, n="count(*)")
    assert sorted(map(tuple, latest_df.collect())) == [(*rows[1], 3), (*rows[3], 1)]


@pytest.mark.parametrize("change_count", [None, 62])
def test_as_of_join_matches_brute_force(spark, change_count):
    rng = random.Random(0)
    changes = [
        (
            key,
            ts,
            rng.choice([None, rng.random()]),
            rng.choice([None] * 9 + [rng.random()]),
        )
        for key, count in (("hot", 60), ("cold", 2))
        for ts in sorted(generate_timestamps(rng, count))
    ]
    lookups = [
        (key, ts)
        for key in ("hot", "cold", "unknown")
        for ts in generate_timestamps(rng, 40)
    ]
    probes = [(row_id, *lookup) for row_id, lookup in enumerate(lookups)]

    def get_value_as_of(key, ts, col_index):
        history = [
            c[col_index]
            for c in changes
            if c[0] == key and c[1] <= ts and c[col_index] is not None
        ]
        return history[-1] if history else None

    joined_df = as_of_join(
        make_df(spark, "id INT, key STRING, asked TIMESTAMP_NTZ", probes),
        make_df(
            spark, "key STRING, changed TIMESTAMP_NTZ, a DOUBLE, b DOUBLE", changes
        ),
        ["key"],
        "asked",
        "changed",
        "id",
        change_count,
    )
    expected = [
        (row_id, get_value_as_of(key, ts, 2), get_value_as_of(key, ts, 3))
        for row_id, key, ts in probes
    ]
    assert values(joined_df, "id", "a", "b") == expected


def test_previous_rows_are_found_within_and_across_hours(spark):
    rows = [
        ("k", n, ts)
        for n, ts in enumerate(sorted(generate_timestamps(random.Random(1), 40)))
    ]
    versions_df = make_df(spark, "key STRING, n INT, t TIMESTAMP_NTZ", rows)
    lagged_df = with_previous(versions_df, ["key"], "t", ["n"])
    expected = [(n, n - 1 if n else None, n == 39) for n in range(40)]
    assert values(lagged_df, "n", "previous.n", "is_last") == expected


@pytest.mark.parametrize("max_broadcast", [1, 10])
def test_salted_join_returns_each_matched_row_once(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", max_broadcast)
    keys = ["hot"] * 90 + ["warm"] * 25 + ["cold", "unknown"]
    lookup_df = make_df(
        spark, "key STRING, name STRING", {(key, key.upper()) for key in keys[:-1]}
    )
    skewed_df = make_df(spark, "id INT, key STRING", enumerate(keys))
    joined_df = relational.salted_join(
        skewed_df, lookup_df, "key", "id", rows_per_salt=10
    )
    assert values(joined_df, "id", "name") == [
        (n, key.upper()) for n, key in enumerate(keys[:-1])
    ]


def test_ranks_are_correct_with_many_ties(spark):
    rng = random.Random(2)
    rows = [
        ("big" if n < 200 else "small", n, max(0, rng.gauss(0, 1))) for n in range(203)
    ]
    df = make_df(spark, "part STRING, id INT, x DOUBLE", rows)
    big, small = (
        sorted((x, n) for g, n, x in rows if g == partition)
        for partition in ("big", "small")
    )

    expected = [
        (n, rank)
        for partition in (big, small)
        for rank, (_, n) in enumerate(partition, start=1)
    ]
    assert values(with_rank(df, "part", ["x", "id"]), "id", "rank") == sorted(expected)


@pytest.mark.parametrize("count", [1, 3, 30, 200_000])
def test_exact_quantiles_match_full_sort_with_many_ties(spark, count):
    df = spark.range(0, count, 1, 4).selectExpr("IF(id % 3 = 1, 0, hash(id) / 7) AS x")
    sorted_values = np.sort(df.toArrow()["x"])
    expected = {
        ("x", decile / 10): sorted_values[(count * decile - 1) // 10]
        for decile in (1, 5, 9)
    }
    assert compute_exact_quantiles(df, expected) == expected
