"""Tests for deficit round-robin scheduling and sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.packing import FAN_OUT, assemble_sequences, pack_documents
from panelcast.llm.round_robin import CREDIT_BITS, RoundRobinSchedule, compute_quanta
from panelcast.session import temporary_setting
from tests.llm.support import EDGE_CASE_TEXTS, generate_words
from tests.llm.test_bpe import TOKENIZER_FILE, both
from tests.support import make_df, values

SCHEMA = "doc_id long, text string, source string"
WINDOW = 64


def schedule_sequentially(
    totals: np.ndarray, weights: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the ``(queue, token)`` stream produced by sequential deficit round-robin."""
    stream = []
    served = np.zeros_like(totals)
    deficit = np.zeros_like(totals)
    while (served < totals).any():
        deficit += compute_quanta(np.where(served < totals, weights, 0), window)
        for queue, total in enumerate(totals):
            while deficit[queue] >> CREDIT_BITS and served[queue] < total:
                stream.append((queue, served[queue]))
                served[queue] += 1
                deficit[queue] -= 1 << CREDIT_BITS
    return stream


def schedule_in_groups(
    groups: list[np.ndarray], window: int
) -> list[tuple[int, int, int]]:
    """Return the two-level ``(group, member, token)`` stream, sorted by member per visit and window."""
    sizes = np.array(list(map(sum, groups)))
    inner_streams = [
        iter(schedule_sequentially(totals, totals, 1)) for totals in groups
    ]
    stream = []
    served = np.zeros_like(sizes)
    deficit = np.zeros_like(sizes)
    while (served < sizes).any():
        deficit += compute_quanta(np.where(served < sizes, sizes, 0), window)
        for group, size in enumerate(sizes):
            while quota := min(deficit[group] >> CREDIT_BITS, size - served[group]):
                n_tokens = min(quota, window - len(stream) % window)
                stream += sorted(
                    (group, *next(inner_streams[group])) for _ in range(n_tokens)
                )
                served[group] += n_tokens
                deficit[group] -= n_tokens << CREDIT_BITS
    return stream


def generate_corpus(sources: list[str | None], count: int) -> list[tuple]:
    rng = random.Random(0)
    texts = (" ".join(generate_words(rng, rng.randint(0, 40))) for _ in range(count))
    return [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]


def ids_of(piece) -> list[int]:
    return np.frombuffer(piece.ids, "<u4").tolist()


def assert_packing_complete(pieces, rows, window):
    """Assert that every input token is packed exactly once and that positions have no gaps."""
    reference_encode = both(TOKENIZER_FILE)[1]
    expected = Counter(
        (doc_id, source, *token)
        for doc_id, text, source in rows
        for token in enumerate([*reference_encode(text or ""), 0])
    )
    actual = (
        (p.doc_id, p.source, *token)
        for p in pieces
        for token in enumerate(ids_of(p), p.start)
    )
    assert Counter(actual) == expected
    assert all(0 < p.length == len(ids_of(p)) <= window - p.offset for p in pieces)
    positions = (
        p.sequence_id * window + p.offset + n for p in pieces for n in range(p.length)
    )
    assert sorted(positions) == list(range(expected.total()))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 30), max_size=4), st.floats(0.01, 1)),
        max_size=5,
    ),
    st.integers(1, 20),
)
def test_closed_form_matches_sequential_schedule(queues, window):
    totals = np.array([sum(lengths) for lengths, _ in queues], dtype=np.int64)
    weights = np.array([weight for _, weight in queues])
    schedule = RoundRobinSchedule.plan(totals, weights, window)
    stream = {}
    for queue in np.flatnonzero(totals):
        lengths = np.array(queues[queue][0])
        starts = np.cumsum(lengths) - lengths
        pieces = schedule.place(queue, starts, lengths, window)
        for doc_idx, start, length, position in zip(*pieces):
            stream |= {
                position + n: (queue, starts[doc_idx] + start + n)
                for n in range(length)
            }
    assert stream == dict(enumerate(schedule_sequentially(totals, weights, window)))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 60), min_size=1, max_size=8), min_size=1, max_size=3
    ),
    st.integers(1, 40),
)
def test_closed_form_matches_sequential_schedule_within_groups(member_totals, window):
    groups = list(map(np.array, member_totals))
    sizes = np.array(list(map(sum, member_totals)))
    outer_schedule = RoundRobinSchedule.plan(sizes, sizes, window)
    stream = {}
    for group, totals in enumerate(groups):
        inner_schedule = RoundRobinSchedule.plan(totals, totals, 1)
        for member, total in enumerate(totals):
            pieces = outer_schedule.place(
                group,
                np.array([0]),
                np.array([total]),
                window,
                [(inner_schedule, member)],
            )
            for _, start, length, position in zip(*pieces):
                stream |= {
                    position + n: (group, member, start + n) for n in range(length)
                }
    assert stream == dict(enumerate(schedule_in_groups(groups, window)))


@pytest.mark.parametrize("weights", [None, {"b": 0.5, "c": 0.2}])
def test_sequences_match_target_mixture(spark, weights):
    rows = generate_corpus(["a"] * 6 + ["b"] * 3 + ["c"], 300)
    docs_df = make_df(spark, SCHEMA, rows)
    pieces = pack_documents(docs_df, both(TOKENIZER_FILE)[0], WINDOW, weights).collect()
    assert_packing_complete(pieces, rows, WINDOW)

    totals = Counter()
    tokens_per_sequence = defaultdict(Counter)
    for piece in pieces:
        totals[piece.source] += piece.length
        tokens_per_sequence[piece.source][piece.sequence_id] += piece.length
    shares = (
        {"a": 0.3, **weights}
        if weights
        else {s: n / totals.total() for s, n in totals.items()}
    )
    n_mixed_sequences = (
        int(min(totals[source] / share for source, share in shares.items())) // WINDOW
    )
    for source, share in shares.items():
        errors = np.array(
            [
                tokens_per_sequence[source][n] - share * WINDOW
                for n in range(n_mixed_sequences - 1)
            ]
        )
        assert len(errors) > 100
        assert np.abs(errors).max() <= 3
        assert np.abs(errors.cumsum()).max() <= 3


def test_500_sources_match_sequential_schedule_and_target_mixture(spark):
    sources = [f"host{i:03}" for i in range(500)]
    rows = [(n, text, sources[n % 500]) for n, text, _ in generate_corpus([None], 700)]
    pieces = pack_documents(
        make_df(spark, SCHEMA, rows), both(TOKENIZER_FILE)[0]
    ).collect()
    assert_packing_complete(pieces, rows, 1024)
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    stream = np.repeat(
        [int(p.source[4:]) for p in sorted_pieces], [p.length for p in sorted_pieces]
    )

    stream = np.bincount(stream).argsort(kind="stable").argsort()[stream]
    totals = np.bincount(stream)
    groups = np.split(totals, range(FAN_OUT, 500, FAN_OUT))
    expected = schedule_in_groups(groups, 1024)
    assert stream.tolist() == [
        group * FAN_OUT + member for group, member, _ in expected
    ]
    for source, total in enumerate(totals):
        cumulative_errors = np.cumsum((stream == source) - total / len(stream))[
            1023::1024
        ]
        assert np.abs(np.diff(cumulative_errors)).max() <= 3
        assert np.abs(cumulative_errors).max() <= 1024 * total / len(stream) + 2


def test_edge_case_packing_is_complete_and_independent_of_partitioning(spark):
    rows = generate_corpus([None, "", "it's", "d", "e"], 40)
    rows += [(n, text, "d") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], (None, "no id", "e"), (99, "long " * 30_000, "e")]
    docs_df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS ids", "2 AS queue", "3 AS start"
    )
    vocabulary = both(TOKENIZER_FILE)[0]
    pieces = pack_documents(docs_df, vocabulary, fan_out=2).collect()
    assert_packing_complete(pieces, rows, 1024)
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "19"):
        repartitioned_pieces = pack_documents(
            docs_df.repartition(3), vocabulary, fan_out=2
        ).collect()
    assert Counter(repartitioned_pieces) == Counter(pieces)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_df(spark, SCHEMA, []), both(TOKENIZER_FILE)[0]).collect()
        == []
    )


def test_pads_short_sequences_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (n, offset, len(ids), np.array(ids, "<u4").tobytes())
        for n, offset, ids in pieces
    ]
    pieces_df = make_df(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    sequences_df = assemble_sequences(pieces_df, window=8, pad_id=9)
    assert values(sequences_df, "n_tokens", "offsets") == [(3, [0, 2]), (4, [0])]
    assert sorted(map(ids_of, sequences_df.collect())) == [
        [1, 2, 3, 4],
        [5, 6, 7, 9, 9, 9, 9, 9],
    ]
