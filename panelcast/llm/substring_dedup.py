"""Exact substring deduplication of a corpus using fixed-block anchors.

Each text is split into blocks of half a window, so every window contains a full block regardless of
where it starts. A later copy of the window contains the same words at an unknown alignment.

1. Index the hashes of these non-overlapping blocks.
2. Probe the index with the block-sized word n-gram at every position of every text.
3. Group the hits by block, along with their context, and extend them word by word to the left and
   right. A hit is a duplicate where it matches an earlier hit for a full window.
4. Merge overlapping extensions into maximal duplicate spans and remove them.

All hits of a block are extended together by refining equivalence classes of their contexts, which
avoids pairwise comparison. Hashes only select candidates; every removal is verified against the
actual words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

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
from panelcast.llm.words import Words, hash_ngrams

WINDOW = 20
HOT_KEY_HITS = 8192


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    carry: Sequence[str] = (),
    crowded_hits: int = HOT_KEY_HITS,
    shelf_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same text.
    Words are compared exactly, ignoring the whitespace between them. Returns one row per document
    with ``doc_id``, the ``carry`` columns, ``n_words``, ``n_removed``, the maximal removed
    ``spans`` as word offsets, and the remaining ``text`` with its original whitespace. The hot key
    threshold ``crowded_hits`` and the shard size ``shelf_bytes`` do not affect the result.

    Null text becomes empty, and texts of any length are searched in full. Rows with a null
    ``doc_id`` are dropped, and rows that share one are deduplicated, keeping the lexicographically
    greatest text. Other columns are ignored unless listed in ``carry``, and output columns
    overwrite ``carry`` columns of the same name.
    """
    if window < 2:
        raise ValueError("the window must hold at least two words")
    corpus = ShardedCorpus.of(docs, shelf_bytes)
    anchors = _Anchors(window, crowded_hits)
    index = settle(corpus.count_keys(anchors.blocks_and_probes))
    hits = corpus.read(anchors.hits, EXCERPT_SCHEMA, index=index)
    repeats = settle(
        find_repeats(hits, anchors.extend, keep_first=True, rows_at_once=HOT_KEY_HITS)
    )
    counts = {"n_words": "size", "n_removed": "n_removed"}
    return remove_spans(
        corpus,
        repeats,
        _to_byte_ranges,
        carry,
        **counts,
        spans="spans",
        text="STRING(kept)",
    )


@dataclass(frozen=True)
class _Anchors:
    window: int
    crowded_hits: int

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a full block."""
        return (self.window + 1) // 2

    def blocks_and_probes(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every block-sized n-gram and a mask marking the fixed blocks."""
        words = Words.of(*arrays.flatten_binary(docs["text"]))
        positions, remaining = words.places()
        starts = self._probe_starts(positions, remaining)
        return (
            hash_ngrams(words.hashes(), starts, self.block),
            positions[starts] % self.block == 0,
        )

    def hits(self, docs: pa.Table, index: pa.Table) -> pa.Table:
        """Return an excerpt for each probe that matches an indexed block.

        An excerpt covers all windows in which the probe could be the first block. A hot block has
        too many hits for one task, so they are emitted as individual windows instead, keyed by the
        hash of the full window.
        """
        words = Words.of(*arrays.flatten_binary(docs["text"]))
        (positions, remaining), hashes = words.places(), words.hashes()
        starts = self._probe_starts(positions, remaining)
        keys = hash_ngrams(hashes, starts, self.block)
        totals = lookup_key_counts(keys, index)
        starts = starts[totals > 0]
        keys = keys[totals > 0]
        totals = totals[totals > 0]
        prefix_len = np.minimum(positions[starts], self.block - 1)
        first = starts - prefix_len
        end = starts + np.minimum(remaining[starts], self.window)

        is_hot = totals > self.crowded_hits
        n_windows = np.maximum(end - first - self.window + 1, 0)
        hot_starts = np.unique(arrays.concat_ranges(first[is_hot], n_windows[is_hot]))
        is_regular = ~is_hot & (n_windows > 0)
        keys = np.concatenate(
            [keys[is_regular], hash_ngrams(hashes, hot_starts, self.window)]
        )
        prefix_len = np.concatenate([prefix_len[is_regular], np.zeros_like(hot_starts)])
        first = np.concatenate([first[is_regular], hot_starts])
        end = np.concatenate([end[is_regular], hot_starts + self.window])

        doc_ids = docs["doc_id"].to_numpy()[
            arrays.parent_index_at(words.offsets, first)
        ]
        spans = Spans(doc_ids, positions[first], positions[first] + end - first)
        data, byte_offsets = words.spaced()
        excerpts = Excerpts(
            spans, keys, prefix_len, data, byte_offsets[first], byte_offsets[end]
        )
        return excerpts.to_send(keep_first=True)

    def extend(self, hits: pa.Table) -> Spans:
        """Return the span over which each hit matches earlier hits.

        ``hits`` must contain all hits for each block that it includes.
        """
        words = Words.of(*arrays.flatten_binary(hits["data"]))
        codes = words.values.indices.to_numpy()
        vocab_size = len(words.values.dictionary)
        prefix_len = hits["lead"].to_numpy()
        rows = np.arange(hits.num_rows)

        def refine_classes(classes: np.ndarray, offset: int) -> np.ndarray:
            """Split classes by the word at ``offset`` from the block start.

            Out-of-bounds positions never match each other or any word.
            """
            word_idx = words.offsets[:-1] + prefix_len + offset
            in_bounds = (word_idx >= words.offsets[:-1]) & (
                word_idx < words.offsets[1:]
            )
            word_codes = np.where(
                in_bounds, codes.take(word_idx, mode="clip"), vocab_size + rows
            )
            return arrays.factorize(classes << 32 | word_codes)

        key_classes = arrays.factorize(hits["key"].to_numpy())
        right_classes = list(
            accumulate(range(self.window), refine_classes, initial=key_classes)
        )
        left_classes = accumulate(
            range(-1, -self.block, -1), refine_classes, initial=key_classes
        )
        left = np.zeros_like(rows)
        right = np.zeros_like(rows)
        for n_left, left_ids in enumerate(left_classes):
            class_ids = arrays.factorize(
                left_ids << 32 | right_classes[self.window - n_left]
            )
            is_duplicate = np.append(
                False, class_ids[1:] <= np.maximum.accumulate(class_ids)[:-1]
            )
            left[is_duplicate] = n_left
            right[is_duplicate] = np.maximum(right[is_duplicate], self.window - n_left)
        doc_id, start, _ = Spans.of(hits)
        return Spans(
            doc_id, start + prefix_len - left, start + prefix_len + right
        ).take(right > 0)

    def _probe_starts(self, positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            (remaining >= self.block) & (positions + remaining >= self.window)
        )


def _to_byte_ranges(
    data: np.ndarray,
    offsets: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> SpanByteRanges:
    """Convert word spans to byte ranges.

    Each range includes its trailing whitespace, and also its leading whitespace if it ends a text.
    """
    words = Words.of(data, offsets)
    first = words.offsets[row] + start
    stop = words.offsets[row] + end
    at_end = stop == words.offsets[row + 1]
    prev_word_end = np.where(start > 0, words.ends[first - 1], offsets[row])
    byte_start = np.where(at_end, prev_word_end, words.starts[first])
    byte_end = np.where(at_end, offsets[row + 1], words.starts[stop - at_end])
    return SpanByteRanges(np.diff(words.offsets), byte_start, byte_end)
