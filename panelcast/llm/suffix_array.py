"""Suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.llm import arrays


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. ``symbols`` must be non-negative."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols.astype(np.int64) + 1, [0, 0, 0]])
    return _merge_nonsample_suffixes(text, size, _sort_sample_suffixes(text, size))


def find_repeated_starts(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of ``eligible`` positions whose first ``length`` bytes match another's.

    Suffixes with a common prefix are adjacent in the suffix array, so only neighbours are compared.
    """
    order = suffix_array(data)
    order = order[eligible[order]]
    prefixes = sliding_window_view(data, length)
    pairs = np.flatnonzero(
        data[order[:-1] + length - 1] == data[order[1:] + length - 1]
    )
    pairs = pairs[(prefixes[order[pairs]] == prefixes[order[pairs + 1]]).all(axis=1)]
    is_repeated = np.zeros(len(data), dtype=bool)
    is_repeated[order[pairs]] = is_repeated[order[pairs + 1]] = True
    return is_repeated


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort suffixes at positions 1 and 2 modulo 3 by triples, recursing on ranks to break ties."""
    # An empty suffix acts as a sentinel that separates the first residue class from the second.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _encode_pairs(
        _encode_pairs(text[sample], text[sample + 1]), text[sample + 2]
    )
    order = np.argsort(triples)
    run_offsets = arrays.run_offsets(triples[order])
    if len(run_offsets) <= len(sample):
        ranks = np.empty_like(sample)
        ranks[order] = arrays.parent_indices(np.diff(run_offsets))
        order = suffix_array(ranks)
    sorted_sample = sample[order]
    return sorted_sample[sorted_sample < size]


def _merge_nonsample_suffixes(
    text: np.ndarray, size: int, sample: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them into the sorted ``sample``.

    For any two suffixes, skipping one or two symbols reaches sample suffixes of known rank.
    """
    rank = np.zeros_like(text)
    rank[sample] = np.arange(1, len(sample) + 1)
    one_symbol_keys = _encode_pairs(text[:size], rank[1 : size + 1])
    two_symbol_keys = _encode_pairs(
        _encode_pairs(text[:size], text[1 : size + 1]), rank[2 : size + 2]
    )
    nonsample = 3 * np.argsort(one_symbol_keys[::3])

    is_mod1 = sample % 3 == 1
    positions = np.arange(len(nonsample))
    positions += np.searchsorted(
        one_symbol_keys[sample[is_mod1]], one_symbol_keys[nonsample]
    )
    positions += np.searchsorted(
        two_symbol_keys[sample[~is_mod1]], two_symbol_keys[nonsample]
    )
    merged = np.full(size, -1)
    merged[positions] = nonsample
    merged[merged < 0] = sample
    return merged


def _encode_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Encode ``(major, minor)`` pairs as integers that preserve their sort order."""
    radix = int(minor.max()) + 1
    if (int(major.max()) + 1) * radix > np.iinfo(np.int64).max:
        major = np.unique(major, return_inverse=True)[1]
    return major * radix + minor
