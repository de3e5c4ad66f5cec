"""Fuzzy matching of words against an entire lexicon, within a bounded edit distance."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

MAX_EDITS = 2

# The automaton's state cache is cleared once it exceeds this size.
_MAX_STATES = 100_000

# The trie nodes reachable from the input read so far, each with its minimum edit count.
_State = frozenset[tuple[int, int]]

# The trie root, and the wildcard node that consumes any suffix after a stem.
_ROOT, _ANY_ENDING = 0, 1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance at which ``term`` is still recognizable."""
    return (len(term) >= 5) + (len(term) >= 8)


class FuzzyTrie:
    """The intersection of a trie of terms with their Levenshtein automata.

    A position in the product automaton is a trie node and an edit count. The automaton is
    determinized lazily as words are read. Once the cache is warm, matching costs one lookup per
    character and usually exits after a few characters, regardless of lexicon size.

    ``terms`` maps each term to its maximum edit distance. Each of the ``stems`` may be followed by
    any suffix, which counts as one edit and matches the empty term. Long stems allow one more edit.
    """

    def __init__(self, terms: Mapping[str, int], stems: Iterable[str] = ()) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        self._budget = {_ROOT: 0, _ANY_ENDING: MAX_EDITS}
        self._ends = {
            self._insert(term, edits): (term, edits) for term, edits in terms.items()
        }
        self._ends[_ANY_ENDING] = "", MAX_EDITS
        # Positions that accept any next character, mapped to the resulting edit count.
        self._open_ended = {
            (_ANY_ENDING, edits): edits for edits in range(MAX_EDITS + 1)
        }
        for stem in stems:
            stem_edits = min(allowed_edits(stem), MAX_EDITS - 1)
            self._open_ended |= {
                (self._insert(stem, stem_edits), n): n + 1
                for n in range(stem_edits + 1)
            }
        self._start = self._closure([(_ROOT, 0)])
        self._moves: dict[_State, dict[str, _State]] = {}
        self._known: dict[_State, _State] = {}

    def matches(self, word: str) -> list[tuple[int, str]]:
        """Return ``(distance, term)`` for each match within the term's limit, nearest first."""
        if len(self._moves) > _MAX_STATES:
            self._moves, self._known = {}, {}
        state = self._start
        for char in word:
            transitions = self._moves.get(state) or self._moves.setdefault(state, {})
            if char not in transitions:
                next_state = self._step(state, char)
                transitions[char] = self._known.setdefault(next_state, next_state)
            if not (state := transitions[char]):
                return []
        candidates = (
            (edits, *self._ends[node]) for node, edits in state if node in self._ends
        )
        return sorted(
            (edits, term) for edits, term, max_edits in candidates if edits <= max_edits
        )

    def _insert(self, term: str, max_edits: int) -> int:
        node = _ROOT
        self._budget[node] = max(self._budget[node], max_edits)
        for char in term:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
            node = self._children[node][char]
            self._budget[node] = max(self._budget.get(node, 0), max_edits)
        return node

    def _step(self, state: _State, char: str) -> _State:
        """Return the state after consuming ``char`` as an insertion, match or substitution."""
        positions = [(node, edits + 1) for node, edits in state]
        for node, edits in state:
            positions += [
                (child, edits + (label != char))
                for label, child in self._children[node].items()
            ]
        positions += [
            (_ANY_ENDING, self._open_ended[pos])
            for pos in state
            if pos in self._open_ended
        ]
        return self._closure(positions)

    def _closure(self, positions: list[tuple[int, int]]) -> _State:
        """Add the positions reachable by deletions, and prune those over the edit budget."""
        min_edits: dict[int, int] = {}
        while positions:
            node, edits = positions.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                positions += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        return frozenset(min_edits.items())
