"""Exact substring deduplication of a corpus, using a sharded suffix array.

Only the first ``length`` bytes of a suffix, its *window*, determine whether it is a duplicate. The
suffix array therefore needs no global sort: any partitioning that co-locates equal windows works.
Windows are partitioned by their *anchor* (minimizer), the substring with the smallest hash.
Consecutive windows usually share an anchor and are shuffled together as one *segment*.

1. Count the anchors. A window with a unique anchor cannot be a duplicate and is not shuffled.
2. Shuffle the remaining segments by anchor, sort each shard's suffixes with the difference-cover
   algorithm, and compare adjacent prefixes.
3. A skewed anchor is salted across several shards, which can separate equal windows. Its remaining
   windows go through both steps again, this time keyed by a hash of the full window.

Hashes only select candidates. Every removal is verified by comparing the bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm import arrays
from panelcast.llm.excerpts import (
    EXCERPT_SCHEMA,
    SpanByteRanges,
    Excerpts,
    Spans,
    remove_spans,
    find_repeats,
)
from panelcast.llm.frames import settle
from panelcast.llm.shelves import SHARD_BYTES, ShardedCorpus, lookup_key_counts
from panelcast.llm.suffix_array import find_repeated_starts

MIN_LENGTH = 200
SHARD_SEGMENTS = 1024

# Hash texts in chunks of this many windows so that the working set fits in the CPU cache.
_CHUNK_BYTES = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MIN_LENGTH,
    carry: Sequence[str] = (),
    shard_segments: int = SHARD_SEGMENTS,
    shelf_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, and overlapping ones count. Returns one row
    per document: ``doc_id``, the ``carry`` columns, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` and the ``kept`` bytes, which may be cut inside a UTF-8 character. The shard sizes
    ``shard_segments`` and ``shelf_bytes`` never affect the result.

    Null text is treated as empty, and texts are never truncated. Rows with a null ``doc_id`` are
    dropped, and rows that share one are deduplicated to their maximum text. Columns not in
    ``carry`` are ignored, and result columns overwrite ``carry`` columns of the same name.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    corpus = ShardedCorpus.of(docs, shelf_bytes)
    build_segments = partial(_Segments, length=length, shard_segments=shard_segments)
    find_duplicates = partial(
        find_repeats,
        compare=partial(_find_repeated_spans, length=length),
        keep_first=False,
        rows_at_once=SHARD_SEGMENTS,
    )

    def emit_segments(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        return build_segments(docs).with_shared_anchors(anchors)

    def get_skewed_window_keys(
        docs: pa.Table, anchors: pa.Table, repeats: pa.Table
    ) -> tuple:
        return build_segments(docs).crowded_keys(anchors, Spans.of(repeats).merged())

    def emit_windows(docs: pa.Table, anchors: pa.Table, windows: pa.Table) -> pa.Table:
        return build_segments(docs).shared_crowded_windows(anchors, windows)

    anchors = settle(
        corpus.count_keys(lambda docs: (build_segments(docs).anchors, None))
    )
    repeats = find_duplicates(
        corpus.read(emit_segments, EXCERPT_SCHEMA, anchors=anchors)
    )
    if not anchors.filter(f"array_max(totals) > {shard_segments}").isEmpty():
        repeats = settle(repeats)
        windows = corpus.count_keys(
            get_skewed_window_keys, anchors=anchors, repeats=repeats
        )
        candidates = corpus.read(
            emit_windows, EXCERPT_SCHEMA, anchors=anchors, windows=windows
        )
        repeats = repeats.union(find_duplicates(candidates))
    output_cols = {
        "n_bytes": "size",
        "n_removed": "n_removed",
        "spans": "spans",
        "kept": "kept",
    }
    return remove_spans(corpus, repeats, _to_byte_ranges, carry, **output_cols)


class _RollingHash:
    """Polynomial rolling hash over ``size``-byte windows, for inputs of up to ``limit`` bytes."""

    def __init__(self, size: int, limit: int) -> None:
        self._size = size
        self._powers = np.cumprod(
            np.full(limit, _HASH_BASE, dtype=np.uint64)
        ) * np.uint64(_HASH_BASE)
        self._inverses = np.cumprod(
            np.full(limit, pow(_HASH_BASE, -1, 1 << 64), dtype=np.uint64)
        )

    def __call__(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        window_sums = prefix_sums[self._size :] - prefix_sums[: -self._size]
        return window_sums * self._inverses[: len(window_sums)]


class _Segments:
    """A corpus shard's windows, grouped into runs ``[_first, _stop)`` that share an anchor."""

    def __init__(self, docs: pa.Table, length: int, shard_segments: int) -> None:
        self._length = length
        self._shard_segments = shard_segments
        self._doc_ids = docs["doc_id"].to_numpy()
        self._data, self._offsets = arrays.flatten_binary(docs["text"])
        changes, anchors = self._anchor_changes()

        # Split the runs at document boundaries and where windows start to cross them.
        ends = self._offsets[1:]
        boundaries = np.sort(
            np.concatenate([changes, ends, np.maximum(ends - length + 1, 0)])
        )
        first, stop = boundaries[:-1], boundaries[1:]
        text_end = ends.take(arrays.parent_index_at(self._offsets, first), mode="clip")
        is_valid = (first < stop) & (first + length <= text_end)
        self._first = first[is_valid]
        self._stop = stop[is_valid]
        self.anchors = arrays.mix64(
            anchors[arrays.parent_index_at(changes, self._first)]
        )

    def with_shared_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        """Return the segments whose anchor occurs more than once, keyed by salted anchor."""
        totals = lookup_key_counts(self.anchors, anchor_counts)
        first = self._first[totals > 0]
        stop = self._stop[totals > 0]
        counts = totals[totals > 0]
        n_shards = (-(-counts // self._shard_segments)).astype(np.uint64)
        salts = (
            arrays.mix64(self._doc_ids[arrays.parent_index_at(self._offsets, first)])
            % n_shards
        )
        return self._excerpts(self.anchors[totals > 0] + salts, first, stop)

    def crowded_keys(
        self, anchor_counts: pa.Table, removed: Spans
    ) -> tuple[np.ndarray, ...]:
        """Return window hashes for skewed anchors, and a mask of those not fully ``removed``."""
        starts, hashes = self._crowded_windows(anchor_counts)
        base = self._offsets[np.searchsorted(self._doc_ids, removed.doc_id)]
        span_ends = np.append(base + removed.end, 0)[
            arrays.parent_index_at(base + removed.start, starts)
        ]
        return hashes, span_ends < starts + self._length

    def shared_crowded_windows(
        self, anchor_counts: pa.Table, window_counts: pa.Table
    ) -> pa.Table:
        """Return the windows of skewed anchors that may duplicate a window not yet removed."""
        starts, hashes = self._crowded_windows(anchor_counts)
        is_shared = lookup_key_counts(hashes, window_counts) > 0
        return self._excerpts(
            hashes[is_shared], starts[is_shared], starts[is_shared] + 1
        )

    def _anchor_changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and new hash of each anchor change, ignoring document boundaries."""
        size = max(self._length // 3, 1)
        n_candidates = self._length - size + 1
        hasher = _RollingHash(size, _CHUNK_BYTES + self._length)
        changes = [np.empty(0, dtype=np.int64)]
        anchors = [np.empty(0, dtype=np.uint64)]
        for chunk_start in range(0, len(self._data) - self._length + 1, _CHUNK_BYTES):
            hashes = hasher(
                self._data[chunk_start : chunk_start + _CHUNK_BYTES + self._length - 1]
            )
            minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
            width = 1
            while step := min(width, n_candidates - width):
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            run_starts = arrays.run_offsets(minima)[:-1]
            changes.append(chunk_start + run_starts)
            anchors.append(hashes[minima[run_starts] & _POSITION_MASK])
        return np.concatenate(changes), np.concatenate(anchors)

    def _crowded_windows(
        self, anchor_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        is_skewed = (
            lookup_key_counts(self.anchors, anchor_counts) > self._shard_segments
        )
        starts = arrays.concat_ranges(
            self._first[is_skewed], (self._stop - self._first)[is_skewed]
        )
        hashes = np.empty(len(starts), dtype=np.uint64)
        hasher = _RollingHash(self._length, _CHUNK_BYTES + self._length)
        boundaries = arrays.run_offsets(starts // _CHUNK_BYTES)
        for chunk in map(slice, boundaries, boundaries[1:]):
            first, last = starts[chunk][[0, -1]]
            hashes[chunk] = hasher(self._data[first : last + self._length])[
                starts[chunk] - first
            ]
        return starts, arrays.mix64(hashes)

    def _excerpts(
        self, keys: np.ndarray, first: np.ndarray, stop: np.ndarray
    ) -> pa.Table:
        row = arrays.parent_index_at(self._offsets, first)
        end = stop + self._length - 1
        spans = Spans(
            self._doc_ids[row], first - self._offsets[row], end - self._offsets[row]
        )
        excerpts = Excerpts(spans, keys, np.zeros_like(first), self._data, first, end)
        return excerpts.to_send(keep_first=False)


def _find_repeated_spans(segments: pa.Table, length: int) -> Spans:
    """Find runs of duplicate windows. ``segments`` must hold all rows for each of its keys."""
    key_counts = np.diff(arrays.run_offsets(segments["key"].to_numpy()))
    segments = segments.filter(np.repeat(key_counts > 1, key_counts))
    data, offsets = arrays.flatten_binary(segments["data"])
    eligible = np.zeros(len(data), dtype=bool)
    eligible[arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    repeated = find_repeated_starts(data, eligible, length) if len(data) else eligible

    runs = arrays.run_offsets(repeated, arrays.parent_indices(np.diff(offsets)))
    first = runs[:-1][repeated[runs[:-1]]]
    stop = runs[1:][repeated[runs[:-1]]]
    row = arrays.parent_index_at(offsets, first)
    doc_id, start, _ = Spans.of(segments).take(row)
    return Spans(
        doc_id, start + first - offsets[row], start + stop - offsets[row] + length - 1
    )


def _to_byte_ranges(
    data: np.ndarray,
    offsets: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> SpanByteRanges:
    return SpanByteRanges(np.diff(offsets), offsets[row] + start, offsets[row] + end)
