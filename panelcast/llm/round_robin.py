"""Closed-form deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1996).

In every cycle, each queue is credited its quantum (its share of one window) and emits as many whole
tokens as its credit allows. The remaining fraction is its deficit, which carries over. The emitted
tokens form a single ordered stream that is split into windows.

Credit grows linearly until a queue is exhausted and its share is redistributed. The state of all
queues at any cycle can therefore be computed from a table with one row per such *phase*, so a task
can resume the schedule anywhere with exactly the same deficits as a single sequential pass.

A queue may represent a group of queues with a *nested* schedule of one token per cycle. The nested
schedule determines how many tokens each member contributes to each visit and window, within which
each member's tokens are laid out contiguously.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelcast.llm import arrays

# Credit is fixed-point with this many fractional bits, so all tasks round identically.
CREDIT_BITS = 16


class Pieces(NamedTuple):
    """Document slices: document index, offset in the document, length and stream position."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray

    def cut_at_multiples(self, window: int) -> Pieces:
        """Split the pieces so that none crosses a window boundary."""
        end = self.position + self.length
        n_windows = (end - 1) // window - self.position // window + 1
        piece_idx = arrays.parent_indices(n_windows)
        window_start = arrays.concat_ranges(self.position // window, n_windows) * window
        position = np.maximum(self.position[piece_idx], window_start)
        length = np.minimum(end[piece_idx], window_start + window) - position
        start = self.start[piece_idx] + position - self.position[piece_idx]
        return Pieces(self.document[piece_idx], start, length, position)


def compute_quanta(weights: np.ndarray, window: int) -> np.ndarray:
    """Return each queue's credit per cycle, dividing ``window`` in proportion to ``weights``."""
    return np.ceil(weights / weights.sum() * (window << CREDIT_BITS)).astype(np.int64)


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Token totals per queue, plus the first cycle, starting credit and quanta of each phase."""

    totals: np.ndarray
    first_cycle: np.ndarray
    credit: np.ndarray
    quantum: np.ndarray

    @classmethod
    def plan(
        cls, totals: np.ndarray, weights: np.ndarray, window: int
    ) -> RoundRobinSchedule:
        """Build a schedule that drains queues of ``totals`` tokens in proportion to ``weights``."""
        phases = []
        cycle = 0
        credit = np.zeros_like(totals)
        required_credit = totals << CREDIT_BITS
        while (is_active := credit < required_credit).any():
            quantum = compute_quanta(np.where(is_active, weights, 0), window)
            phases.append((cycle, credit, quantum))
            n_cycles = (
                -((credit - required_credit)[is_active] // quantum[is_active])
            ).min()
            cycle = cycle + n_cycles
            credit = credit + n_cycles * quantum
        return cls(
            totals, *(np.array([phase[i] for phase in phases]) for i in range(3))
        )

    def served(self, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each of ``cycles``."""
        phase = arrays.parent_index_at(self.first_cycle, cycles)
        elapsed = (cycles - self.first_cycle[phase])[:, None]
        credit = self.credit[phase] + elapsed * self.quantum[phase]
        return np.minimum(credit >> CREDIT_BITS, self.totals)

    def cycle_of(self, queue: int, offsets: np.ndarray) -> np.ndarray:
        """Return the cycles in which ``queue`` emits the tokens at the zero-based ``offsets``."""
        threshold = ((offsets + 1) << CREDIT_BITS) - 1
        phase = arrays.parent_index_at(self.credit[:, queue], threshold)
        elapsed = (threshold - self.credit[phase, queue]) // self.quantum[phase, queue]
        return self.first_cycle[phase] + elapsed

    def first_served(self, counts: np.ndarray) -> np.ndarray:
        """Return how many of the stream's first ``counts`` tokens come from each queue.

        Assumes a schedule of one token per cycle.
        """
        total_credit = self.credit.sum(axis=1)
        target_credit = counts << CREDIT_BITS
        phase = arrays.parent_index_at(total_credit, target_credit)
        elapsed = (target_credit - total_credit[phase]) // self.quantum.sum(axis=1)[
            phase
        ]
        cycles = self.first_cycle[phase] + elapsed
        # Each deficit is under one token, so the estimate is low by at most one cycle per queue.
        for step in 1 << np.arange(len(self.totals).bit_length())[::-1]:
            cycles += step * (self.served(cycles + step).sum(axis=1) <= counts)
        before = self.served(cycles)
        after = self.served(cycles + 1)
        partial = np.minimum(
            (after - before).cumsum(axis=1), (counts - before.sum(axis=1))[:, None]
        )
        return before + np.diff(partial, axis=1, prepend=0)

    def place(
        self,
        queue: int,
        starts: np.ndarray,
        lengths: np.ndarray,
        window: int,
        path: SchedulePath = (),
    ) -> Pieces:
        """Map documents to pieces of the output stream, split at window boundaries.

        ``starts`` holds the documents' token offsets in ``queue``, or in the nested member queue
        identified by ``path``.
        """
        visits = self._visits(queue, *self._cycles(queue, starts, lengths, path))
        doc_idx, low, length, position = visits.cut_at_multiples(window)
        high = low + length
        for schedule, member in path:
            before = schedule.first_served(low)
            after = schedule.first_served(high)
            position += (after - before)[:, :member].sum(axis=1)
            low, high = before[:, member], after[:, member]
        piece_start = np.maximum(low, starts[doc_idx])
        length = np.minimum(high, (starts + lengths)[doc_idx]) - piece_start
        pieces = (
            doc_idx,
            piece_start - starts[doc_idx],
            length,
            position + piece_start - low,
        )
        return Pieces(*(column[length > 0] for column in pieces))

    def _visits(self, queue: int, doc_idx: np.ndarray, cycles: np.ndarray) -> Pieces:
        """Return the range ``queue`` emits in each of ``cycles``, with queue-relative starts."""
        before = self.served(cycles)
        after = self.served(cycles + 1)
        position = after[:, :queue].sum(axis=1) + before[:, queue:].sum(axis=1)
        return Pieces(
            doc_idx, before[:, queue], after[:, queue] - before[:, queue], position
        )

    def _cycles(
        self, queue: int, starts: np.ndarray, lengths: np.ndarray, path: SchedulePath
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (document, cycle) pairs where the cycle may emit the document's tokens."""

        def get_cycles(offsets: np.ndarray) -> np.ndarray:
            for schedule, member in reversed(path):
                visits = schedule._visits(
                    member, offsets, schedule.cycle_of(member, offsets)
                )
                offsets = visits.position + offsets - visits.start
            return self.cycle_of(queue, offsets)

        share = math.prod(
            nested.totals[member] / nested.totals.sum() for nested, member in path
        )
        if self.quantum[0, queue] * share >= 1 << CREDIT_BITS:
            first = get_cycles(starts)
            n_visits = get_cycles(starts + lengths - 1) - first + 1
            return arrays.parent_indices(n_visits), arrays.concat_ranges(
                first, n_visits
            )
        # With a quantum below one token, most cycles emit nothing, so enumerate tokens instead.
        doc_idx = arrays.parent_indices(lengths)
        cycles = get_cycles(arrays.concat_ranges(starts, lengths))
        first = arrays.run_offsets(doc_idx, cycles)[:-1]
        return doc_idx[first], cycles[first]


SchedulePath = Sequence[tuple[RoundRobinSchedule, int]]
