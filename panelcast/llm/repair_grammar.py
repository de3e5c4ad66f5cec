"""Minimum-cost repair of a role sequence using weighted CYK parsing.

The role initials of a valid conversation match ``(s?(ua)+)?``. The grammar, in Chomsky normal form,
has a nonterminal ``XY`` for all sequences that lead from state ``X`` to state ``Y``, where a state
is the start ``^``, the end ``$``, or the initial of the last role. Its rules are ``XY -> Y`` for a
valid transition and ``XZ -> XY YZ``, and its start symbol is ``^$``. Edits are modelled as extra
terminal rules with a cost (Aho and Peterson, 1972).

A *cell* covers a span of rows and maps each nonterminal to the minimum ``(cost, edits)`` that
derives the span. The *edit script* lists operations by initial: Keep, Rerole, Delete and Insert.
Insertions are folded into the next terminal, and the end of a conversation is also a terminal.
As a result, no edit script for a span is a prefix of another, so the minimum script for the whole
sequence is a concatenation of minimum scripts for its subspans.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

KEEP_COST = 0
REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3

VALID_ROLE_PAIRS = ("su", "ua", "au")
START_SYMBOL = "^$"

# Each row is encoded as its role's initial, or OTHER. Truncated rows use upper case.
INITIALS = "sua"
OTHER = "o"
UNUSABLE = "x"
END = "$"

# Number of input cells per chart. Each chart's top cell becomes one input to the next level.
# The binary rules are associative, so spans crossing a chart boundary cannot lower the cost.
CHART_WIDTH = 8

_STATES = "^sua"
_TRANSITIONS = ("^s", "^u", *VALID_ROLE_PAIRS, "^$", "a$")
_SYMBOLS = {*_TRANSITIONS, "^^", "^a", "ss", "sa", "s$", "uu", "u$", "aa"}
_RULES = sorted((a[0] + b[1], a, b) for a in _SYMBOLS for b in _SYMBOLS if a[1] == b[0])
_DIALOGUE_TRANSITIONS = [step for step in _TRANSITIONS if step[1] in "ua"]

_MAX_CACHED_SPANS = 50_000

Cell = dict[str, tuple[int, str]]


class RepairParser:
    """CYK parser that caches cells by token sequence. Create one per task to reuse the cache."""

    def __init__(self) -> None:
        closure = _insertion_closure()
        roles = INITIALS + OTHER
        tokens = roles + roles.upper() + UNUSABLE + END
        self._terminals = {
            token: _combine([(closure, _terminal_rules(token))]) for token in tokens
        }
        self._chart = dict(self._terminals)

    def parse(self, tokens: str) -> Cell:
        """Parse a non-empty string of ``tokens`` and return its cell."""
        if len(self._chart) > _MAX_CACHED_SPANS:
            self._chart = dict(self._terminals)
        return parse_cells(
            [_fill_chart(self._chart, block) for block in _blocks(tokens)]
        )


def parse_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans into one cell for the combined span."""
    while len(cells) > 1:
        charts = [
            {chr(i): cell for i, cell in enumerate(block)} for block in _blocks(cells)
        ]
        cells = [_fill_chart(chart, "".join(chart)) for chart in charts]
    return cells[0]


def _fill_chart(chart: dict[str, Cell], tokens: str) -> Cell:
    """Add all spans of ``tokens`` to ``chart``, shortest first, and return the top cell."""
    for length in range(2, len(tokens) + 1):
        for start in range(len(tokens) - length + 1):
            if (span := tokens[start : start + length]) not in chart:
                chart[span] = _combine(
                    (chart[span[:k]], chart[span[k:]]) for k in range(1, length)
                )
    return chart[tokens]


def _combine(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    """Apply the binary rules to all ``splits`` and keep the cheapest derivation per symbol."""
    cell: Cell = {}
    for left, right in splits:
        for symbol, left_sym, right_sym in _RULES:
            if left_sym in left and right_sym in right:
                (left_cost, left_ops), (right_cost, right_ops) = (
                    left[left_sym],
                    right[right_sym],
                )
                candidate = left_cost + right_cost, left_ops + right_ops
                if symbol not in cell or candidate < cell[symbol]:
                    cell[symbol] = candidate
    return cell


def _insertion_closure() -> Cell:
    """Return the cell for the empty span, whose derivations use only insertions."""
    cell = {state * 2: (0, "") for state in _STATES}
    cell |= dict.fromkeys(_DIALOGUE_TRANSITIONS, (INSERT_COST, "I"))
    while (expanded := _combine([(cell, cell)])) != cell:
        cell = expanded
    return cell


def _terminal_rules(token: str) -> Cell:
    """Return the terminal rules that derive ``token``."""
    cell = {} if token == END else {state * 2: (DELETE_COST, "D") for state in _STATES}
    truncation_cost = TRUNCATED_COST * token.isupper()
    if token not in (END, UNUSABLE):
        cell |= dict.fromkeys(
            _DIALOGUE_TRANSITIONS, (REROLE_COST + truncation_cost, "R")
        )
    keep_derivation = KEEP_COST + truncation_cost, "" if token == END else "K"
    return cell | {
        step: keep_derivation for step in _TRANSITIONS if step[1] == token.lower()
    }


def _blocks(items: Sequence) -> list[Sequence]:
    return [
        items[start : start + CHART_WIDTH]
        for start in range(0, len(items), CHART_WIDTH)
    ]
