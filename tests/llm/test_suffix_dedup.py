"""Tests for suffix array construction and byte-level substring deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.suffix_array import suffix_array
from panelcast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.support import (
    index_by_doc_id,
    make_documents_df,
    generate_overlapping_texts,
    generate_words,
)


def assert_matches_brute_force(spark, texts, length, **kwargs):
    actual = index_by_doc_id(
        remove_repeated_bytes(make_documents_df(spark, texts), length, **kwargs)
    )
    expected = brute_force.mark_repeated_bytes(texts, length)
    assert actual.keys() == expected.keys()
    assert any(any(mask) and not all(mask) for mask in expected.values())
    for doc_id, mask in expected.items():
        row, data = actual[doc_id], (texts[doc_id] or "").encode()
        assert list(map(tuple, row.spans)) == brute_force.find_true_runs(mask)
        assert (row.n_bytes, row.n_removed) == (len(data), sum(mask))
        assert row.kept == bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


@given(
    st.lists(st.integers(0, 2), max_size=80)
    | st.lists(st.integers(0, 2**30), max_size=30)
)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, dtype=np.int64)).tolist() == expected


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (200, {}),
        (30, {"shelf_bytes": 4000}),
        (30, {"shard_segments": 1, "shelf_bytes": 9000}),
    ],
)
def test_deduplication_matches_brute_force(spark, length, sizes):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(length), length, **sizes
    )


@pytest.mark.parametrize("length", [1, 2, 11])
def test_handles_anchor_skew_from_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = {n: "".join(rng.choices("ab", k=rng.randint(0, 60))) for n in range(40)} | {
        40: "abz"
    }
    assert_matches_brute_force(spark, texts, length, shard_segments=4)


def test_finds_duplicate_at_end_of_long_text(spark):
    text = " ".join(generate_words(random.Random(0), 40_000))
    texts = {1: text + text[1000:1200], 2: text[-150:], 3: text[32_700:33_000]}
    assert_matches_brute_force(spark, texts, 200)


def test_matches_do_not_cross_document_boundaries(spark):
    texts = {1: "abcde", 2: "fghij", 3: "abcdefghij", 4: "0123456789-0123456789"}
    assert_matches_brute_force(spark, texts, 10)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (None, "abcdef"),
        (2, "uvwxyz"),
        (2, "abcdef"),
        (2, None),
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "7 AS shelf", "8 AS kept", "9 AS `a.b`"
    )
    actual = index_by_doc_id(
        remove_repeated_bytes(docs, 4, carry=["shelf", "kept", "a.b"])
    )
    summary = {
        doc_id: (row.shelf, row["a.b"], row.kept) for doc_id, row in actual.items()
    }
    assert summary == {1: (7, 9, b"abcdef"), 2: (7, 9, b"uvwxyz")}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, {})).collect() == []
