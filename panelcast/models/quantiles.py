"""Quantiles from histograms that merge exactly, so results are independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_SIGN_BIT = np.uint64(1 << 63)


def quantile_ranks(levels: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    """Return the lowest zero-based rank whose cumulative fraction reaches each quantile level."""
    return np.maximum(np.ceil(np.round(levels * count, 9)).astype(np.int64) - 1, 0)


class RadixSelect:
    """Multi-pass radix selection of the values at the given ``ranks`` of a column.

    Doubles sort like integers once the sign is handled. Each pass narrows every rank by counting
    the next digit of the values that match its prefix so far. ``digit_widths`` gives the bits per
    pass; the result is exact if they total 64. Selection stops early once no rank has more than
    ``tolerance`` candidates left.
    """

    def __init__(
        self, ranks: np.ndarray, digit_widths: Sequence[int], tolerance: int = 0
    ) -> None:
        self._ranks = ranks.copy()
        self._digits = list(digit_widths)
        self._slack = tolerance
        self._found = np.zeros(len(ranks), np.uint64)
        self._open_bits = 64

    @property
    def done(self) -> bool:
        """Whether no further pass is needed."""
        return not self._digits

    @property
    def values(self) -> np.ndarray:
        """The largest value that matches each rank's resolved bit prefix."""
        keys = self._found << np.uint64(self._open_bits) | np.uint64(
            (1 << self._open_bits) - 1
        )
        return np.where(keys >= _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(np.float64)

    def count(self, values: np.ndarray) -> np.ndarray:
        """Return this pass's histogram for a batch of ``values``; empty if none match a prefix."""
        bits = (values + 0.0).view(np.int64)
        keys = bits.view(np.uint64) ^ ((bits >> 63).view(np.uint64) | _SIGN_BIT)
        width = self._digits[0]
        prefixes = np.unique(self._found)
        digits = keys >> np.uint64(self._open_bits - width)
        key_prefixes = digits >> np.uint64(width)
        indices = prefixes.searchsorted(key_prefixes)
        matches = np.flatnonzero(prefixes.take(indices, mode="clip") == key_prefixes)
        buckets = (
            indices[matches] << width
            | digits[matches].view(np.int64) & (1 << width) - 1
        )
        return np.bincount(
            buckets, minlength=len(prefixes) << width if len(matches) else 0
        )

    def narrow(self, counts: np.ndarray) -> None:
        """Finish a pass by extending each prefix, given the merged histogram of all rows."""
        width = self._digits.pop(0)
        histograms = counts.reshape(-1, 1 << width)[
            np.unique(self._found, return_inverse=True)[1]
        ]
        below_rank = histograms.cumsum(axis=1) <= self._ranks[:, None]
        self._ranks -= (histograms * below_rank).sum(axis=1)
        self._found = self._found << np.uint64(width) | below_rank.sum(axis=1).astype(
            np.uint64
        )
        self._open_bits -= width
        if (
            histograms[np.arange(len(histograms)), below_rank.sum(axis=1)].max()
            <= self._slack
        ):
            self._digits = []


class LogGrid(NamedTuple):
    """A fixed, signed, logarithmic grid with ``2 ** bits`` buckets per power of two.

    Histograms on a fixed grid merge exactly, so their quantiles do not depend on how the rows were
    partitioned. Quantiles are rounded toward zero, with a relative error below ``2 ** -bits``.
    """

    bits: int
    min_exponent: int
    max_exponent: int

    @property
    def zero(self) -> int:
        return (self.max_exponent - self.min_exponent) << self.bits

    @property
    def size(self) -> int:
        return 2 * self.zero + 1

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bucket index. A float's leading bits encode its log bucket."""
        leading_bits = np.abs(values).astype(np.float64).view(np.int64) >> (
            52 - self.bits
        )
        offsets = np.clip(
            leading_bits - ((1023 + self.min_exponent) << self.bits), 0, self.zero
        )
        return self.zero + np.where(values < 0, -offsets, offsets)

    def count(self, values: np.ndarray) -> np.ndarray:
        """Count the ``values`` in each bucket."""
        return np.bincount(self.cells(values), minlength=self.size)

    def values(self, buckets: np.ndarray) -> np.ndarray:
        """Return the boundary closest to zero for each bucket."""
        offsets = buckets - self.zero
        exponent, fraction = np.divmod(np.abs(offsets), 1 << self.bits)
        magnitude = np.ldexp(
            1 + fraction / (1 << self.bits), exponent + self.min_exponent
        )
        return np.sign(offsets) * magnitude

    def quantile(self, counts: np.ndarray, levels: np.ndarray | float) -> np.ndarray:
        """Compute quantiles from histograms along the last axis. Empty histograms give zero."""
        cumulative = counts.cumsum(axis=-1)
        total = cumulative[..., -1]
        buckets = (cumulative <= quantile_ranks(levels, total)[..., None]).sum(axis=-1)
        return self.values(buckets) * (total > 0)
