"""Approximate nearest neighbours by inner product, with multi-index hashing.

The hash tables of the index are partitioned by key prefix. A query is routed only to the shards it
probes, where a task retrieves every code within a Hamming radius and reranks the candidates by
exact inner product. Candidates below a minimum score are dropped before the shuffle, so a query
yields few rows however many shards it probes. Queries with too few results are retried without a
minimum score.

Cost grows with the radius. When neighbours are much closer than other vectors, a query probes a
few buckets in a few shards. When vector directions are uniformly distributed, it probes most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from panelcast.llm import arrays
from panelcast.llm.frames import settle
from panelcast.llm.hamming import BinaryEncoder, MultiIndex, hamming_weights
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    broadcast_if_small,
    empty_table,
    select,
    shuffle_partitions,
    repartition_by_keys,
    union_all,
)
from panelcast.workspace import materialize_with_metrics

_RESULT_TYPES = {
    "query_id": "BIGINT",
    "rank": "INT",
    "vec_id": "BIGINT",
    "score": "DOUBLE",
}
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"

# Smaller shards would increase parallelism, but each needs a copy of the queries that probe it.
_MIN_SHARD_ROWS = 16_384

# Bits added to the radius when retrying queries with too few results. Doubles on each retry.
_INITIAL_RADIUS_STEP = 8
_NO_MIN_SCORE = -np.inf


@dataclass(frozen=True)
class SearchSettings:
    """Index configuration and tuning parameters.

    The encoder's rotation is fitted on at most ``sample_rows`` vectors. Unless ``radius`` is set,
    up to ``sample_queries`` queries are searched by brute force to find the smallest radius that
    reaches the target ``recall``, so denser data gets a smaller radius. A radius of ``bits`` makes
    the search exact. A task holds about ``shard_bytes`` each of vectors and queries.
    """

    bits: int = 128
    recall: float = 0.97
    radius: int | None = None
    sample_rows: int = 8192
    sample_queries: int = 256
    shard_bytes: int = 32 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits < 64 or self.bits % 64:
            raise ValueError("the number of bits must be a positive multiple of 64")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, ties go to the smaller id, and the score is the inner product in double precision.
    Queries with fewer than ``k`` results are retried with a larger radius.

    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded. The result is empty if there are no vectors or no queries.
    """
    search = NeighbourSearch.prepare(vectors, queries, k, settings)
    if search is None:
        return empty_table(vectors.sparkSession, _RESULT_TYPES)
    radius, min_score = search.calibrate()
    pending = search.asked
    step = _INITIAL_RADIUS_STEP
    results = []
    while radius < settings.bits:
        top_k = settle(search.best_within(pending, radius, min_score))
        completed_ids = select(top_k.filter(f"rank = {k}"), vec_id="query_id")
        pending, metrics = materialize_with_metrics(
            pending.join(completed_ids, "vec_id", "anti"), count="count(*)"
        )
        if not metrics["count"]:
            return union_all([*results, top_k])
        results.append(
            top_k.join(select(pending, query_id="vec_id"), "query_id", "anti")
        )
        radius = radius + step
        step = 2 * step
        min_score = _NO_MIN_SCORE
    return union_all([*results, search.best_within(pending, settings.bits)])


@dataclass(frozen=True)
class NeighbourSearch:
    """A search over encoded corpus vectors (``stored``) and queries (``asked``).

    Both have ``vec_id``, ``vector`` and ``code`` columns. ``rows`` is the corpus row count.
    """

    stored: DataFrame
    asked: DataFrame
    rows: int
    width: int
    k: int
    settings: SearchSettings

    @classmethod
    def prepare(
        cls, vectors: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
    ) -> NeighbourSearch | None:
        """Fit the encoder and encode both inputs. Return None if either is empty or ``k < 1``."""
        # Ties go to the smaller id, so duplicates beyond the first k + 1 can never be returned.
        duplicate_rank = (
            "row_number() OVER (PARTITION BY xxhash64(vector), vector ORDER BY vec_id)"
        )
        candidates = (
            add_columns(_prepare_vectors(vectors), nth=duplicate_rank)
            .filter(f"nth <= {k + 1}")
            .drop("nth")
        )
        norm = "aggregate(vector, 0D, (total, x) -> hypot(total, x))"
        metric_exprs = {
            "rows": "count(*)",
            "width": "max(size(vector))",
            "scale": f"max({norm})",
        }
        corpus_df, corpus_stats = materialize_with_metrics(candidates, **metric_exprs)
        query_df, query_stats = materialize_with_metrics(
            _prepare_vectors(queries), **metric_exprs
        )
        if not corpus_stats["rows"] or not query_stats["rows"] or k < 1:
            return None
        width = max(corpus_stats["width"], query_stats["width"])
        sample = _vectors_to_matrix(
            _sample_by_hash(corpus_df, corpus_stats["rows"], settings.sample_rows)[
                "vector"
            ],
            width,
        )
        encoder = BinaryEncoder.fit(
            sample, corpus_stats["scale"], settings.bits, settings.seed
        )
        encoded = (
            _with_binary_codes(corpus_df, encoder.stored, width),
            _with_binary_codes(query_df, encoder.queries, width),
        )
        return cls(*map(settle, encoded), corpus_stats["rows"], width, k, settings)

    @property
    def capacity(self) -> int:
        """Target number of rows per task, applied separately to vectors and queries."""
        return max(self.settings.shard_bytes // (8 * self.width), 1)

    def index(self, radius: int) -> MultiIndex:
        """Return the lowest-cost layout of hash tables and shards for ``radius``."""
        shard_rows = max(self.rows // shuffle_partitions(self.stored), _MIN_SHARD_ROWS)
        return MultiIndex.cheapest(
            self.settings.bits, self.rows, radius, min(shard_rows, self.capacity)
        )

    def calibrate(self) -> tuple[int, float]:
        """Return the initial radius and a minimum score safely below all sampled k-th scores."""
        settings = self.settings
        width = self.width
        k = self.k
        if self.rows <= k:
            return settings.bits, _NO_MIN_SCORE
        sample = _EncodedVectors(
            _sample_by_hash(self.asked, self.asked.count(), settings.sample_queries),
            width,
        )

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches, "vector"):
                yield _exact_neighbours(_EncodedVectors(batch, width), sample, k)

        ground_truth = _select_top_k(
            self.stored.mapInArrow(search_exact, f"{_CANDIDATE_SCHEMA}, apart int"), k
        ).toArrow()
        radius = int(
            np.quantile(ground_truth["apart"], settings.recall, method="higher")
        )
        lowest, median = np.quantile(
            ground_truth["score"].filter(ground_truth["rank"].to_numpy() == k), [0, 0.5]
        )
        min_score = lowest - (median - lowest) / 2
        return (radius if settings.radius is None else settings.radius), min_score

    def best_within(
        self, queries: DataFrame, radius: int, min_score: float = _NO_MIN_SCORE
    ) -> DataFrame:
        """Return each query's top ``k`` matches within ``radius`` scoring at least ``min_score``.

        ``min_score`` assumes a unit-norm query and is scaled by each query's norm. Skewed shards
        are split by id hash: their vectors into ``parts`` and their queries into ``blocks``.
        """
        index = self.index(radius)
        width = self.width
        k = self.k
        sides = {"parts": (self.stored, index.home_radius), "blocks": (queries, radius)}
        n_splits_expr = f"ceil(count(*) / {self.capacity})"
        corpus_splits, query_splits = (
            aggregate(
                route_to_shards(df.select("code"), probe_radius, index),
                ["shard"],
                **{name: n_splits_expr},
            )
            for name, (df, probe_radius) in sides.items()
        )
        shard_splits, metrics = materialize_with_metrics(
            corpus_splits.join(query_splits, "shard"), count="count(*)"
        )
        shard_splits = broadcast_if_small(shard_splits, metrics["count"])

        def group_by_tile(side: str) -> GroupedData:
            salts = {
                f"in_{name}": f"explode(sequence(0L, {name} - 1))" for name in sides
            }
            salts[f"in_{side}"] = f"pmod(xxhash64(vec_id), {side})"
            salted = add_columns(
                route_to_shards(*sides[side], index).join(shard_splits, "shard"),
                **salts,
            )
            return repartition_by_keys(salted.drop(*sides), "shard", *salts).groupBy(
                "shard", *salts
            )

        def search_tile(corpus_table: pa.Table, query_table: pa.Table) -> pa.Table:
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if corpus_table and query_table:
                corpus = _EncodedVectors(corpus_table, width)
                tile_queries = _EncodedVectors(query_table, width)
                hits = index.within(
                    corpus_table["shard"][0].as_py(),
                    corpus.codes,
                    tile_queries.codes,
                    radius,
                )
                results += (
                    _rerank(corpus, tile_queries, *pairs, k, min_score)
                    for pairs in hits
                )
            return pa.table(
                list(map(np.concatenate, zip(*results))),
                ["query_id", "vec_id", "score"],
            )

        candidates = (
            group_by_tile("parts")
            .cogroup(group_by_tile("blocks"))
            .applyInArrow(search_tile, _CANDIDATE_SCHEMA)
        )
        return _select_top_k(candidates, k).select(*_RESULT_TYPES)


def route_to_shards(rows: DataFrame, radius: int, index: MultiIndex) -> DataFrame:
    """Replicate each row once per ``shard`` of ``index`` that its code probes."""
    chunk_size = max(arrays.SLICE_ITEMS // index.fan_out(radius), 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                shards = index.shards(_codes_to_matrix(chunk["code"]), radius)
                yield chunk.append_column("shards", _matrix_to_list_column(shards))

    routed = rows.mapInArrow(route, f"{rows.schema.toDDL()}, shards array<long>")
    return select(routed, *rows.columns, shard="explode(shards)")


class _EncodedVectors:
    """The ids, vectors and binary codes of an Arrow batch as NumPy arrays."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.matrix = _vectors_to_matrix(rows["vector"], width)
        self.codes = _codes_to_matrix(rows["code"])

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.hypot.reduce(self.matrix, axis=1, initial=0)


def _rerank(
    corpus: _EncodedVectors,
    queries: _EncodedVectors,
    query_idx: np.ndarray,
    rows: np.ndarray,
    k: int,
    min_score: float,
) -> tuple[np.ndarray, ...]:
    """Score candidate pairs and return each query's top ``k`` as query ids, vector ids, scores."""
    not_self = queries.ids[query_idx] != corpus.ids[rows]
    query_idx, rows = query_idx[not_self], rows[not_self]
    scores = np.empty(len(rows))
    chunk_size = max(arrays.SLICE_ITEMS // corpus.matrix.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        # Row-wise dot products give identical vectors identical scores; a matrix product may not.
        operands = queries.matrix.take(query_idx[chunk], axis=0), corpus.matrix.take(
            rows[chunk], axis=0
        )
        scores[chunk] = np.einsum("ij,ij->i", *operands)
    eligible = np.flatnonzero(~(scores < min_score * queries.lengths[query_idx]))
    order = eligible[
        np.lexsort((corpus.ids[rows[eligible]], -scores[eligible], query_idx[eligible]))
    ]
    top_k = order[
        arrays.concat_ranges(0, np.diff(arrays.run_offsets(query_idx[order]))) < k
    ]
    return queries.ids[query_idx[top_k]], corpus.ids[rows[top_k]], scores[top_k]


def _exact_neighbours(
    corpus: _EncodedVectors, queries: _EncodedVectors, k: int
) -> pa.RecordBatch:
    """Return at least the top ``k`` rows per normalized query, with Hamming distance ``apart``."""
    scores = queries.matrix / queries.lengths[:, None] @ corpus.matrix.T
    n_candidates = min(k + 1, len(corpus.ids))
    rows = np.argpartition(-scores, n_candidates - 1, axis=1)[:, :n_candidates]
    query_idx, candidate_idx = np.nonzero(corpus.ids[rows] != queries.ids[:, None])
    rows = rows[query_idx, candidate_idx]
    distances = hamming_weights(queries.codes[query_idx] ^ corpus.codes[rows])
    columns = [
        queries.ids[query_idx],
        corpus.ids[rows],
        scores[query_idx, rows],
        distances,
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "apart"])


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return add_columns(candidates, rank=rank).filter(f"rank <= {k}")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. Floats are only upcast later, inside tasks."""
    element_type = (
        "FLOAT" if dict(vectors.dtypes)["embedding"] == "array<float>" else "DOUBLE"
    )
    typed = select(
        vectors,
        vec_id="BIGINT(vec_id)",
        vector=f"CAST(embedding AS ARRAY<{element_type}>)",
    )
    is_finite = "forall(vector, x -> abs(x) < DOUBLE('inf'))"
    valid = typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return aggregate(valid, ["vec_id"], vector="max(vector)")


def _with_binary_codes(
    rows: DataFrame, encode: Callable[[np.ndarray], np.ndarray], width: int
) -> DataFrame:
    @arrow_udf("array<long>")
    def binary_code(vectors: pa.Array) -> pa.Array:
        return _matrix_to_list_column(
            encode(_vectors_to_matrix(vectors, width)).view(np.int64)
        )

    return rows.withColumn("code", binary_code("vector"))


def _sample_by_hash(rows: DataFrame, row_count: int, limit: int) -> pa.Table:
    """Collect a deterministic sample of at most ``limit`` rows, selected by id hash."""
    sampled = rows.filter(
        f"pmod(xxhash64(vec_id, 1), {max(row_count // (2 * limit), 1)}) = 0"
    )
    return sampled.orderBy(xxhash64("vec_id", lit(2)), "vec_id").limit(limit).toArrow()


def _vectors_to_matrix(vectors: arrays.ArrowColumn, width: int) -> np.ndarray:
    values, lengths = arrays.flatten_list(vectors)
    if (lengths == width).all():
        return values.reshape(-1, width).astype(np.float64, copy=False)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _codes_to_matrix(column: arrays.ArrowColumn) -> np.ndarray:
    return arrays.flatten_list(column)[0].view(np.uint64).reshape(len(column), -1)


def _matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    return arrays.list_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
