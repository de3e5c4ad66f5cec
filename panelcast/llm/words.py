"""Tokenize a batch of texts into words by splitting on ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from panelcast.llm import arrays

_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """A tokenized batch: each word's byte range, the per-text word offsets and the word values."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    values: pa.DictionaryArray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Tokenize the texts delimited by ``offsets`` in ``data``."""
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = arrays.binary_column(
            data[in_word], arrays.lengths_to_offsets(ends - starts)
        )
        return cls(
            starts, ends, np.searchsorted(starts, offsets), values.dictionary_encode()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_hashes = map(
            xxh3_64_intdigest, self.values.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64)[self.values.indices.to_numpy()]

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in its text and the number of words left, including itself."""
        counts = np.diff(self.offsets)
        positions = arrays.concat_ranges(0, counts)
        return positions, np.repeat(counts, counts) - positions

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by a space, and their offsets in it."""
        lengths = self.ends - self.starts
        data, _ = arrays.flatten_binary(self.values.dictionary_decode())
        return np.insert(data, np.cumsum(lengths), 0x20), arrays.lengths_to_offsets(
            lengths + 1
        )


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a 64-bit hash of the word n-gram beginning at each index in ``starts``."""
    ngram_hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _NGRAM_HASH_BASE
        ngram_hashes += word_hashes[offset:][starts]
    return arrays.mix64(ngram_hashes)
