"""Learned binary codes for vectors, and a multi-index for Hamming radius search.

The rotation is learned by iterative quantization (Gong and Lazebnik, 2011), and the index follows
Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from panelcast.llm import arrays

_ROTATION_STEPS = 25

# The minimum key length, and the maximum number of key bits beyond those needed to index all rows.
_MIN_KEY_BITS, _MAX_SPARE_KEY_BITS = 8, 5

# The cost of verifying one candidate, measured in probes.
_PROBES_PER_HIT = 8

# Query batches are sized so that their worst-case probe and hit counts stay within this limit.
_PROBE_BATCH_SIZE = 1 << 18

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as binary codes, so that large inner products give small Hamming distances.

    Stored vectors are divided by ``scale``, the maximum norm, and lifted onto the unit sphere with
    an extra coordinate that is zero for queries. Ranking by angle then matches the inner product.
    """

    scale: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, scale: float, bits: int, seed: int
    ) -> BinaryEncoder:
        """Fit PCA on the sample, then learn a rotation that minimises the quantization error."""
        points = _lift_to_unit_sphere(sample / scale)
        centre = points.mean(axis=0)
        points -= centre
        axes = np.linalg.eigh(points.T @ points)[1][:, -bits:]
        points = points @ axes
        rotation = _orthonormalise(
            np.random.default_rng(seed).normal(size=(axes.shape[1], bits))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _orthonormalise(points.T @ np.sign(points @ rotation))
        return cls(scale, centre, axes @ rotation)

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """Encode stored vectors as rows of 64-bit words."""
        return self._code(_lift_to_unit_sphere(vectors / self.scale))

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Encode query vectors. They are normalised first, so their magnitude has no effect."""
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return self._code(
            _lift_to_unit_sphere(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            )
        )

    def _code(self, points: np.ndarray) -> np.ndarray:
        return np.packbits((points - self.centre) @ self.rotation > 0, axis=1).view(
            np.uint64
        )


def hamming_weights(codes: np.ndarray) -> np.ndarray:
    """Count the set bits in each code. For ``a ^ b``, this is the Hamming distance."""
    word_popcounts = np.bitwise_count(codes).T
    return sum(word_popcounts[1:], word_popcounts[0].astype(np.int32))


@dataclass(frozen=True)
class MultiIndex:
    """An index that splits codes into substrings, each the key of one of ``tables`` hash tables.

    The first ``leading`` bits of a key select its *shard*, and the rest its bucket in that shard.
    A code is stored in one shard per table. A query only needs the shards that its probes fall in.
    """

    bits: int
    tables: int
    leading: int

    @classmethod
    def cheapest(
        cls, bits: int, n_rows: int, radius: int, rows_per_shard: int
    ) -> MultiIndex:
        """Pick the lowest-cost layout. Longer keys need more probes, but hit fewer rows."""
        shard_bits = ((n_rows - 1) // rows_per_shard).bit_length()
        max_tables = bits // _MIN_KEY_BITS
        min_tables = min(
            math.ceil(bits / (n_rows.bit_length() + _MAX_SPARE_KEY_BITS)), max_tables
        )
        layouts = (
            cls(bits, n, min(shard_bits, bits // n))
            for n in range(min_tables, max_tables + 1)
        )
        return min(layouts, key=lambda layout: layout._query_cost(n_rows, radius))

    @property
    def home_radius(self) -> int:
        """The radius at which a code probes only the buckets that it would be stored in."""
        return self.tables - 1

    def reach(self, table: int, radius: int) -> int:
        """Return the maximum Hamming distance between a query's key and its probes in ``table``.

        With ``radius = q * tables + r``, a code that differs in more than ``q`` bits in each of the
        first ``r + 1`` substrings, and in ``q`` or more in the others, lies outside the radius.
        """
        quotient, remainder = divmod(radius, self.tables)
        return quotient - (table > remainder)

    def fan_out(self, radius: int) -> int:
        """Return the number of shards that one query probes."""
        return sum(
            len(_hamming_ball(self.leading, self.reach(t, radius)))
            for t in range(self.tables)
        )

    def shards(self, codes: np.ndarray, radius: int) -> np.ndarray:
        """Return the ids of the shards to probe, one row per code."""
        home_shards = (
            t << self.leading | self._keys(codes, t)[0] for t in range(self.tables)
        )
        flip_masks = (
            _hamming_ball(self.leading, self.reach(t, radius))
            for t in range(self.tables)
        )
        return np.hstack(
            [home[:, None] ^ masks for home, masks in zip(home_shards, flip_masks)]
        )

    def probe(
        self, shard: int, stored_codes: np.ndarray, query_codes: np.ndarray, radius: int
    ) -> Pairs:
        """Yield the query and stored indices of a shard's candidate pairs, in query batches."""
        table, shard_prefix = divmod(shard, 1 << self.leading)
        bucket_bits = len(self._substrings[table]) - self.leading
        buckets = self._keys(stored_codes, table)[1]
        bucket_sizes = np.bincount(buckets, minlength=1 << bucket_bits)
        offsets = arrays.lengths_to_offsets(bucket_sizes)
        rows_by_bucket = np.argsort(buckets)

        query_prefixes, query_buckets = self._keys(query_codes, table)
        bucket_radii = self.reach(table, radius) - np.bitwise_count(
            query_prefixes ^ shard_prefix
        ).astype(np.int64)
        for bucket_radius in np.unique(bucket_radii).tolist():
            flip_masks = _hamming_ball(bucket_bits, bucket_radius)
            query_indices = np.flatnonzero(bucket_radii == bucket_radius)
            batch_size = max(
                _PROBE_BATCH_SIZE // max(len(flip_masks), len(stored_codes), 1), 1
            )
            for start in range(0, len(query_indices), batch_size):
                batch = query_indices[start : start + batch_size]
                probes = query_buckets[batch, None] ^ flip_masks
                hit_counts = bucket_sizes.take(probes)
                hits = np.flatnonzero(hit_counts > 0)
                positions = arrays.concat_ranges(
                    offsets.take(probes.take(hits)), hit_counts.take(hits)
                )
                yield batch.repeat(hit_counts.sum(axis=1)), rows_by_bucket.take(
                    positions
                )

    def within(
        self, shard: int, stored_codes: np.ndarray, query_codes: np.ndarray, radius: int
    ) -> Pairs:
        """Yield the pairs within ``radius``. Each pair is emitted exactly once across all shards."""
        for query_indices, stored_indices in self.probe(
            shard, stored_codes, query_codes, radius
        ):
            diff_bits = query_codes.take(query_indices, axis=0) ^ stored_codes.take(
                stored_indices, axis=0
            )
            matches = np.flatnonzero(hamming_weights(diff_bits) <= radius)
            for earlier_table in range(shard >> self.leading):
                key_distances = hamming_weights(
                    diff_bits.take(matches, axis=0) & self._masks[earlier_table]
                )
                matches = matches[key_distances > self.reach(earlier_table, radius)]
            yield query_indices[matches], stored_indices[matches]

    def _query_cost(self, n_rows: int, radius: int) -> float:
        """Estimate the cost of one query's probes and hits, assuming ``n_rows`` random codes."""
        return sum(
            math.comb(len(key), distance)
            * (1 + _PROBES_PER_HIT * n_rows / 2 ** len(key))
            for table, key in enumerate(self._substrings)
            for distance in range(self.reach(table, radius) + 1)
        )

    @cached_property
    def _substrings(self) -> list[np.ndarray]:
        return np.array_split(np.arange(self.bits), self.tables)

    @cached_property
    def _masks(self) -> np.ndarray:
        bit_masks = [
            np.isin(np.arange(self.bits), positions) for positions in self._substrings
        ]
        return np.packbits(bit_masks, axis=1).view(np.uint64)

    def _keys(self, codes: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Split each code's key in ``table`` into its shard prefix and its bucket."""
        positions = self._substrings[table]
        key_bits = np.unpackbits(codes.view(np.uint8), axis=1)[:, positions]
        return np.divmod(
            key_bits @ (1 << np.arange(len(positions))),
            1 << len(positions) - self.leading,
        )


def _hamming_ball(bits: int, radius: int) -> np.ndarray:
    """Return all bit masks of width ``bits`` with at most ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) <= radius)


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
    )


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
