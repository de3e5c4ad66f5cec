"""Tests for multi-index hashing and nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from panelcast.llm.hamming import MultiIndex
from panelcast.llm.neighbours import (
    NeighbourSearch,
    SearchSettings,
    nearest_neighbours,
    route_to_shards,
)
from tests.support import make_df, values

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple[int, int, int]]:
    """Return the top-k ``(query, rank, neighbour)`` by inner product, using row indices as IDs."""
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k].tolist()
    return [
        (q, rank, n)
        for q, neighbours in zip(query_ids, top_k)
        for rank, n in enumerate(neighbours, 1)
    ]


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({(q, n) for q, _, n in actual} & {(q, n) for q, _, n in expected}) / len(
        expected
    )


def iter_probed_shards(
    index: MultiIndex, corpus_codes: np.ndarray, query_codes: np.ndarray, radius: int
):
    """Yield each non-empty probed shard with the indices of its corpus rows and queries."""
    corpus_shards = index.shards(corpus_codes, index.home_radius)
    query_shards = index.shards(query_codes, radius)
    for shard in np.intersect1d(corpus_shards, query_shards).tolist():
        yield shard, *(
            np.flatnonzero((shards == shard).any(axis=1))
            for shards in (corpus_shards, query_shards)
        )


def generate_clustered_vectors(n_rows: int, cluster_size: int = 10) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    points = rng.normal(size=(n_rows // cluster_size, 64)).repeat(cluster_size, axis=0)
    points += 0.15 * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(("tables", "leading"), [(8, 0), (8, 3), (11, 2), (16, 8)])
@pytest.mark.parametrize("radius", [0, 3, 7, 8, 21, 50, 128])
def test_probing_retrieves_exactly_the_codes_within_the_radius(radius, tables, leading):
    rng = np.random.default_rng(radius)
    centre = rng.random(128) < 0.5
    corpus_bits = centre ^ (
        rng.random((3000, 128)).argsort(axis=1) < rng.integers(0, 60, (3000, 1))
    )
    query_bits = np.vstack([centre, corpus_bits[:4]])
    corpus_codes, query_codes = (
        np.packbits(bits, axis=1).view(np.uint64) for bits in (corpus_bits, query_bits)
    )
    index = MultiIndex(128, tables, leading)
    actual = []
    for shard, corpus_idx, query_idx in iter_probed_shards(
        index, corpus_codes, query_codes, radius
    ):
        for query, row in index.within(
            shard, corpus_codes[corpus_idx], query_codes[query_idx], radius
        ):
            actual += np.column_stack([query_idx[query], corpus_idx[row]]).tolist()
    assert (
        sorted(actual)
        == np.argwhere(
            (query_bits[:, None] ^ corpus_bits).sum(axis=2) <= radius
        ).tolist()
    )


def test_search_cost_scales_subquadratically_on_clustered_vectors(spark):
    def measure_cost(n_rows: int) -> tuple[int, int]:
        vectors = generate_clustered_vectors(n_rows)
        settings = SearchSettings(shard_bytes=1 << 19)
        corpus_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
        search = NeighbourSearch.prepare(
            corpus_df, corpus_df.filter("vec_id % 20 = 0"), 5, settings
        )
        index = search.index(radius := search.calibrate()[0])
        actual = values(
            search.best_within(search.asked, radius), "query_id", "rank", "vec_id"
        )
        assert recall(actual, brute_force_knn(vectors, range(0, n_rows, 20), 5)) >= 0.9

        code_rows = (
            values(df, "vec_id", "code") for df in (search.stored, search.asked)
        )
        corpus_codes, query_codes = (
            np.array([code for _, code in rows]).view(np.uint64) for rows in code_rows
        )
        n_comparisons = sum(
            len(hits)
            for shard, corpus_idx, query_idx in iter_probed_shards(
                index, corpus_codes, query_codes, radius
            )
            for hits, _ in index.probe(
                shard, corpus_codes[corpus_idx], query_codes[query_idx], radius
            )
        )
        return (
            n_comparisons,
            n_rows * index.tables
            + route_to_shards(search.asked, radius, index).count(),
        )

    (base_comparisons, base_shuffled), (scaled_comparisons, scaled_shuffled) = (
        measure_cost(4_000),
        measure_cost(16_000),
    )
    assert (
        scaled_comparisons < 5 * base_comparisons
        and scaled_shuffled < 5 * base_shuffled
    )
    assert scaled_comparisons < 0.05 * 16_000 * 800


def test_finds_neighbours_below_calibrated_score_threshold(spark):
    vectors = generate_clustered_vectors(1_000)
    vectors[::200] = np.random.default_rng(0).normal(size=(5, 64)) / 80
    corpus_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    queries_df = corpus_df.filter("vec_id % 10 = 0")
    settings = SearchSettings(radius=100, sample_queries=3)
    assert (
        NeighbourSearch.prepare(corpus_df, queries_df, 5, settings).calibrate()[1] > 0.9
    )
    actual = values(
        nearest_neighbours(corpus_df, queries_df, 5, settings),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == brute_force_knn(vectors, range(0, 1_000, 10), 5)


def test_handles_skew_from_duplicate_vectors_and_hot_bucket(spark):
    vectors = generate_clustered_vectors(1_500)
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] * np.linspace(1, 1.001, 500)[:, None]
    corpus_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    settings = SearchSettings(recall=1, shard_bytes=1 << 16)
    neighbours_df = nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id % 10 = 0"), 5, settings
    )
    actual = values(neighbours_df, "query_id", "rank", "vec_id")
    scores = np.einsum("qj,nj->qn", vectors[::10], vectors)
    scores[np.arange(150), np.arange(0, 1_500, 10)] = -np.inf
    assert [row[2] for row in actual] == np.argsort(-scores, kind="stable")[
        :, :5
    ].ravel().tolist()


@pytest.mark.parametrize(
    ("settings", "least_recall"),
    [
        (SearchSettings(sample_rows=500), 0.9),
        (SearchSettings(bits=64, radius=64, shard_bytes=1 << 17), 1),
        (SearchSettings(radius=0), 0.1),
    ],
)
def test_recall_on_unnormalised_vectors(spark, settings, least_recall):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 24)) + 0.5) * rng.lognormal(0, 0.4, (3000, 1))
    corpus_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id % 10 = 0"), 10, settings
    )
    rows = values(neighbours_df, "query_id", "rank", "vec_id", "score")
    expected = brute_force_knn(vectors, range(0, 3000, 10), 10)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert recall([row[:3] for row in rows], expected) >= least_recall
    inner_products = [
        vectors[query] @ vectors[neighbour] for query, _, neighbour, _ in rows
    ]
    assert [row[3] for row in rows] == pytest.approx(inner_products)


def test_handles_ties_invalid_vectors_duplicate_rows_and_column_name_collisions(spark):
    valid_rows = [(0, [1, 0]), (5, [2, 1]), (4, [2, 1]), (4, [2, 1]), (3, [-1])]
    valid_rows += [(2, [0, 7]), (2, [0, 3])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    corpus_df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS vector", "2 AS rank", "3 AS shard"
    )
    neighbours_df = nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id % 10 = 0"), 20
    )
    expected = [(0, 1, 4, 2.0), (0, 2, 5, 2.0), (0, 3, 2, 0.0), (0, 4, 3, -1.0)]
    assert values(neighbours_df, *neighbours_df.columns) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    corpus_df = make_df(spark, SCHEMA, rows)
    assert nearest_neighbours(corpus_df, corpus_df, 5).collect() == []
