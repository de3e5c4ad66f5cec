"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

Texts = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_true_runs(mask: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open index range of each maximal run of true values."""
    runs = (
        list(run)
        for is_true, run in groupby(range(len(mask)), mask.__getitem__)
        if is_true
    )
    return [(run[0], run[-1] + 1) for run in runs]


def mark_repeated_bytes(texts: Texts, length: int) -> dict[int, list[bool]]:
    """Return per-document masks of the bytes covered by any repeated ``length``-byte substring."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    masks = {doc_id: [False] * len(data) for doc_id, data in encoded.items()}
    for doc_id, data in encoded.items():
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                masks[doc_id][start : start + length] = [True] * length
    return masks


def mark_repeated_words(texts: Texts, ngram_size: int) -> dict[int, list[bool]]:
    """Return per-document masks of the words covered by a previously seen n-gram."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        masks[doc_id] = [False] * len(words)
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                masks[doc_id][start : start + ngram_size] = [True] * ngram_size
            seen.add(ngram)
    return masks


def jaccard_rows(
    texts: Texts, shingle_size: int, threshold: str
) -> list[tuple[int, int, int, int]]:
    """Return each document's ID, shingle count, and similarity-graph component and degree."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        >= Fraction(threshold) * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component = components(shingles, edges)
    degree = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(doc_shingles), component[doc_id], degree[doc_id])
        for doc_id, doc_shingles in shingles.items()
    ]


def components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def quality_signals(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_min_cost_repair(
    rows: list[tuple[str, str | None]],
) -> tuple[int, str, list[str | None]]:
    """Run Dijkstra over (role, defect) rows; return the min cost, edit script and role per edit."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, position, state, roles = heapq.heappop(heap)
        if position == len(rows) and state in ("", "a"):
            return cost, edits, list(roles)
        if (position, state) in visited:
            continue
        visited.add((position, state))
        candidates = [(3, "I", 0, role) for role in ("user", "assistant")]
        if position < len(rows):
            original_role, defect = rows[position]
            candidates.append((4, "D", 1, None))
            if defect not in ("blank", "duplicate"):
                penalty = 3 * (defect == "truncated")
                candidates.append((penalty, "K", 1, original_role))
                candidates += [
                    (3 + penalty, "R", 1, role) for role in ("user", "assistant")
                ]
        for edit_cost, edit, step, role in candidates:
            if role is None or role and role[0] in transitions[state]:
                next_state = state if role is None else role[0]
                entry = (
                    cost + edit_cost,
                    edits + edit,
                    position + step,
                    next_state,
                    (*roles, role),
                )
                heapq.heappush(heap, entry)


def conversation_report(turns: list[tuple]) -> tuple:
    """Validate and repair a conversation given as (turn, role, text) rows.

    Returns the counts of missing turns, each defect and invalid role transitions, followed by the
    repair cost, the edit script and the digest of the repaired conversation.
    """
    filled = [(turn, *(" " if v is None else v for v in rest)) for turn, *rest in turns]
    rows = sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in seen}
        checks["truncated"] = last_char not in ".!?"
        defects.append(
            next((defect for defect, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    cost, edits, roles = find_min_cost_repair(
        [(row[1], defect) for row, defect in zip(rows, defects)]
    )
    texts = iter(row[2] for row in rows)
    repaired = [
        (role, "" if edit == "I" else next(texts)) for edit, role in zip(edits, roles)
    ]
    transcript = "\n".join(
        f"{role}:{text}" for role, text in repaired if role is not None
    )
    turn_numbers = {row[0] for row in rows} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in zip(rows, rows[1:])
        ),
        cost,
        edits,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )


def spelling_groups(
    occurrences: list[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Group spelling variants by enumerating every single-character edit.

    Returns (word, correction, root, count, neighbour count, correction's count) tuples.
    """
    counts = {
        w: c
        for w, c in Counter(occurrences).items()
        if len(w) >= min_length and c >= min_count
    }
    vocabulary = set(counts)
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    corrections = {}
    for word in counts:
        splits = [
            (word[:i], word[j:]) for i in range(len(word) + 1) for j in (i, i + 1)
        ]
        neighbours[word] = (
            {a + letter + b for a, b in splits for letter in alphabet} - {word}
        ) & vocabulary
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        if best and counts[best] >= 2 * counts[word]:
            corrections[word] = best

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w in counts
    )
