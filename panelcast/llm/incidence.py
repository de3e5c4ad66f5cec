"""The sparse document-by-shingle incidence matrix, one row per document."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm import arrays
from panelcast.llm.shelves import ShardedCorpus, lookup_key_counts
from panelcast.llm.words import Words, hash_ngrams

_ROW_SCHEMA = "doc_id long, size long, digest binary, columns array<long>, n_leading long, commonness double"


def build_incidence_matrix(
    corpus: ShardedCorpus, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's matrix row, with the ``size`` and ``digest`` of its shingle set.

    ``columns`` holds the hashes of shingles shared with another document, rarest first; unshared
    shingles cannot contribute to an overlap. Two rows that meet ``threshold`` must share one of
    their first ``n_leading`` columns, since too few remain after those (prefix filtering).
    ``columns`` is empty for rows with too few shared shingles for their size, and for later
    duplicates of a set in the same shard. ``commonness`` is the mean log frequency of the shingles,
    which is highest at the centre of a near-duplicate cluster.
    """

    def extract_shingle_keys(docs: pa.Table) -> tuple[np.ndarray, None]:
        return _ShingleSets(docs, shingle_words).hashes, None

    def build_rows(docs: pa.Table, counts: pa.Table) -> pa.Table:
        shingle_sets = _ShingleSets(docs, shingle_words)
        frequency = lookup_key_counts(shingle_sets.hashes, counts)
        shared_indices = np.flatnonzero(frequency)
        n_shared = np.bincount(
            shingle_sets.owner[shared_indices], minlength=docs.num_rows
        )
        min_overlap = -(
            -shingle_sets.sizes * threshold.numerator // threshold.denominator
        )
        n_columns = np.where(n_shared >= min_overlap, n_shared, 0)
        shared_indices = shared_indices[
            n_columns[shingle_sets.owner[shared_indices]] > 0
        ]
        doc_indices = shingle_sets.owner[shared_indices]
        frequency = frequency[shared_indices]
        columns = shingle_sets.hashes[shared_indices][
            np.lexsort((frequency, doc_indices))
        ].view(np.int64)
        log_frequency_sums = np.bincount(doc_indices, np.log(frequency), docs.num_rows)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "size": shingle_sets.sizes,
                "digest": shingle_sets.digests,
                "columns": arrays.list_column(
                    columns, arrays.lengths_to_offsets(n_columns)
                ),
                "n_leading": np.clip(n_columns - min_overlap + 1, 0, n_columns),
                "commonness": log_frequency_sums / np.maximum(shingle_sets.sizes, 1),
            }
        )

    return corpus.read(
        build_rows, _ROW_SCHEMA, counts=corpus.count_keys(extract_shingle_keys)
    )


class _ShingleSets:
    """The size and digest of each document's shingle set, and each distinct set's sorted hashes."""

    def __init__(self, docs: pa.Table, shingle_words: int) -> None:
        hashes, counts = _shingle_hashes(docs, shingle_words)
        offsets = arrays.lengths_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        doc_indices = arrays.parent_indices(counts)
        distinct_indices = arrays.run_offsets(doc_indices, hashes)[:-1]
        hashes = hashes[distinct_indices]
        doc_indices = doc_indices[distinct_indices]
        self.sizes = np.bincount(doc_indices, minlength=docs.num_rows)

        hash_sums = np.zeros((docs.num_rows, 2), dtype=np.uint64)
        np.add.at(hash_sums[:, 0], doc_indices, hashes)
        np.add.at(hash_sums[:, 1], doc_indices, arrays.mix64(hashes))
        self.digests = arrays.binary_column(
            hash_sums.ravel(), 2 * np.arange(docs.num_rows + 1)
        )
        is_first = arrays.index_in(self.digests, self.digests) == np.arange(
            docs.num_rows
        )
        self.hashes = hashes[is_first[doc_indices]]
        self.owner = doc_indices[is_first[doc_indices]]


def _shingle_hashes(
    docs: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the shingle count per document.

    A non-blank text with fewer than ``shingle_words`` words forms a single shingle.
    """
    data, offsets = arrays.flatten_binary(docs["text"])
    words = Words.of(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    word_hashes = words.hashes()
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    hashes = np.empty(len(starts), dtype=np.uint64)
    for width in np.unique(widths):
        width_mask = np.repeat(widths == width, counts)
        hashes[width_mask] = hash_ngrams(word_hashes, starts[width_mask], width)
    return hashes, counts
