"""Partition documents into shards of a few megabytes and count keys across all shards.

A corpus has one shingle or window per word, far too many to shuffle as rows with their positions.
Instead, each shard emits each distinct key once, as four bytes in an array, and gets back the keys
that occur more than once. It then rescans its own text to recover their positions. Even a hot key
is therefore shuffled at most once per shard. The shard ID is stored in the ``shelf`` column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.functions.expressions import literal, quoted
from panelcast.llm import arrays
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    select,
    shuffle_partitions,
    union_all,
)

SHARD_BYTES = 4 << 20

# Per-row overhead excluding text, and the maximum factor by which shards shrink to use all cores.
_ROW_BYTES = 64
_MAX_COMPRESSION_RATIO = 32

_BUCKET_KEYS_SCHEMA = (
    "shelf long, bucket long, indexed array<int>, probing array<int>, "
    "repeated array<int>, repeats array<long>"
)
_COUNT_SCHEMA = (
    "shelf long, bucket long, buckets long, keys array<int>, totals array<long>"
)

# Maps a shard's documents and side inputs to (hash per key occurrence, mask of indexed ones).
KeyExtractor = Callable[..., tuple[np.ndarray, np.ndarray | None]]


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus of ``docs``, hash-partitioned by ``doc_id`` into ``count`` shards.

    Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are deduplicated, keeping
    the one with the lexicographically greatest text.
    """

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardedCorpus:
        """Estimate the size of ``docs`` and plan shards that average at most ``shard_bytes``."""
        size_expr = f"coalesce(sum(octet_length(text)), 0) + {_ROW_BYTES} * count(*)"
        full_shards = aggregate(docs, [], size=size_expr).first().size / shard_bytes
        parallelism = min(
            shuffle_partitions(docs), full_shards * _MAX_COMPRESSION_RATIO
        )
        return cls(
            docs.filter("doc_id IS NOT NULL"),
            math.ceil(max(full_shards, parallelism, 1)),
        )

    def read(
        self,
        task: Callable[..., pa.Table],
        schema: str | StructType,
        carry: Sequence[str] = (),
        **notes: DataFrame,
    ) -> DataFrame:
        """Apply ``task(docs, **notes)`` to each shard and return the combined rows.

        ``docs`` is sorted by ID and has ``shelf``, ``doc_id``, binary ``text`` and the ``carry``
        columns. Each DataFrame in ``notes`` is a side input whose rows are routed to shards by
        their ``shelf`` column if there is one, and by ``doc_id`` otherwise.
        """
        shard_id = f"pmod(xxhash64(BIGINT(doc_id)), {self.count})"
        columns = {
            "shelf": shard_id,
            "doc_id": "BIGINT(doc_id)",
            "text": "BINARY(text)",
        }
        if carry:
            columns["carried"] = f"struct({', '.join(map(quoted, carry))})"
        shards = select(self.docs, **columns).groupBy("shelf")
        input_names = list(notes)

        def run_task(docs: pa.Table) -> pa.Table:
            return task(_deduplicate_by_id(docs))

        def run_cogrouped_task(docs: pa.Table, rows: pa.Table) -> pa.Table:
            shard_inputs = {
                name: rows.filter(pc.equal(rows["topic"], name)) for name in input_names
            }
            return task(_deduplicate_by_id(docs), **shard_inputs)

        if not notes:
            return shards.applyInArrow(run_task, schema)
        side_inputs = union_all(
            add_columns(
                df,
                topic=literal(name),
                to="shelf" if "shelf" in df.columns else shard_id,
            )
            for name, df in notes.items()
        )
        return shards.cogroup(side_inputs.groupBy("to")).applyInArrow(
            run_cogrouped_task, schema
        )

    def count_keys(self, extract_keys: KeyExtractor, **notes: DataFrame) -> DataFrame:
        """Count the keys that occur at least twice and are indexed at least once.

        The result is a side input for :func:`lookup_key_counts`. ``extract_keys`` may return
        ``None`` as its mask to index every occurrence.
        """
        n_buckets = self.count

        def emit_keys(docs: pa.Table, **notes: pa.Table) -> pa.Table:
            partials = _group_keys_by_bucket(*extract_keys(docs, **notes), n_buckets)
            return partials.append_column(
                "shelf", pa.repeat(docs["shelf"][0], partials.num_rows)
            )

        def merge_counts(partials: pa.Table) -> pa.Table:
            counts = _count_shared_keys(partials)
            return counts.append_column(
                "buckets", pa.repeat(n_buckets, counts.num_rows)
            )

        shard_keys = self.read(emit_keys, _BUCKET_KEYS_SCHEMA, **notes)
        return shard_keys.groupBy("bucket").applyInArrow(merge_counts, _COUNT_SCHEMA)


def lookup_key_counts(hashes: np.ndarray, counts: pa.Table) -> np.ndarray:
    """Return each key's corpus-wide count, or 0 if it occurs only once or is never indexed.

    Keys are counted by truncated hash, so collisions can inflate a count. Counts are never
    underestimated and are consistent across shards.
    """
    if not counts.num_rows:
        return np.zeros(len(hashes), dtype=np.int64)
    low_bits, lengths = arrays.flatten_list(counts["keys"])
    counted_keys = np.repeat(
        counts["bucket"].to_numpy(), lengths
    ) << 32 | low_bits.view(np.uint32)
    indices = arrays.index_in(
        _truncate_hashes(hashes, counts["buckets"][0].as_py()), counted_keys
    )
    return np.append(arrays.flatten_list(counts["totals"])[0], 0)[indices]


def _deduplicate_by_id(docs: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        docs, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    return docs.take(order[arrays.run_offsets(docs["doc_id"].to_numpy()[order])[:-1]])


def _truncate_hashes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack a bucket ID above the low 32 bits of each hash.

    The bucket count scales with the number of keys, so the collision rate does not grow.
    """
    bucket = (hashes >> np.uint64(32)) * np.uint64(n_buckets) & ~np.uint64(0xFFFFFFFF)
    return (bucket | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)


def _group_keys_by_bucket(
    hashes: np.ndarray, indexed: np.ndarray | None, n_buckets: int
) -> pa.Table:
    """Group a shard's distinct keys by bucket, counting extra occurrences of ``repeated`` keys."""
    occurrences = _truncate_hashes(hashes, n_buckets)
    keys, counts = np.unique(occurrences, return_counts=True)
    is_indexed = np.full(len(keys), indexed is None)
    if indexed is not None:
        is_indexed[np.searchsorted(keys, np.sort(occurrences[indexed]))] = True
    bucket_offsets = arrays.run_offsets(keys >> 32)
    low_bits = keys.astype(np.int32)

    def collect_by_bucket(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        return arrays.list_column(
            values[mask], arrays.lengths_to_offsets(mask)[bucket_offsets]
        )

    return pa.table(
        {
            "bucket": keys[bucket_offsets[:-1]] >> 32,
            "indexed": collect_by_bucket(low_bits, is_indexed),
            "probing": collect_by_bucket(low_bits, ~is_indexed),
            "repeated": collect_by_bucket(low_bits, counts > 1),
            "repeats": collect_by_bucket(counts - 1, counts > 1),
        }
    )


def _count_shared_keys(partials: pa.Table) -> pa.Table:
    """Merge one bucket's partial counts and return each shard's duplicate keys and their totals."""
    lists = [
        arrays.flatten_list(partials[name])
        for name in ("indexed", "probing", "repeated")
    ]
    n_indexed, n_distinct = np.cumsum([len(values) for values, _ in lists[:2]])
    keys = np.concatenate([values for values, _ in lists])
    key_ids = arrays.factorize(keys)
    counts = np.append(np.ones(n_distinct), arrays.flatten_list(partials["repeats"])[0])
    totals = np.bincount(key_ids, counts).astype(np.int64)
    # IDs are assigned in order of first appearance, so indexed keys have the lowest IDs.
    totals[key_ids[:n_indexed].max(initial=-1) + 1 :] = 0

    row_idx = np.concatenate(
        [arrays.parent_indices(lengths) for _, lengths in lists[:2]]
    )
    shared_idx = np.flatnonzero(totals[key_ids[:n_distinct]] > 1)
    shared_idx = shared_idx[np.argsort(row_idx[shared_idx], kind="stable")]
    row_offsets = arrays.run_offsets(row_idx[shared_idx])
    return (
        partials.select(["shelf", "bucket"])
        .take(row_idx[shared_idx][row_offsets[:-1]])
        .append_column("keys", arrays.list_column(keys[shared_idx], row_offsets))
        .append_column(
            "totals", arrays.list_column(totals[key_ids[shared_idx]], row_offsets)
        )
    )
