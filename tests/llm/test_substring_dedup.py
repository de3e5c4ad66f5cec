"""Tests for word-level substring deduplication."""

import random

import pytest

from panelcast.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.brute_force import split_words
from tests.llm.support import (
    index_by_doc_id,
    make_documents_df,
    generate_overlapping_texts,
    generate_words,
)


def assert_matches_brute_force(spark, texts, window, **kwargs):
    actual = index_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, texts), window, **kwargs)
    )
    expected = brute_force.mark_repeated_words(texts, window)
    assert actual.keys() == expected.keys()
    assert any(any(mask) and not all(mask) for mask in expected.values())
    for doc_id, mask in expected.items():
        row, words = actual[doc_id], split_words(texts[doc_id])
        assert list(map(tuple, row.spans)) == brute_force.find_true_runs(mask)
        assert (row.n_words, row.n_removed) == (len(words), sum(mask))
        assert split_words(row.text) == [
            word for word, removed in zip(words, mask) if not removed
        ]
        assert any(mask) or row.text == (texts[doc_id] or "")


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (20, {}),
        (7, {"shelf_bytes": 4000}),
        (20, {"crowded_hits": 2, "shelf_bytes": 9000}),
    ],
)
def test_deduplication_matches_brute_force(spark, window, sizes):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(window), window, **sizes
    )


@pytest.mark.parametrize(("window", "crowded_hits"), [(2, 100), (9, 10_000), (10, 30)])
def test_handles_dense_matches_from_two_word_vocabulary(spark, window, crowded_hits):
    rng = random.Random(window)
    texts = {n: " ".join(rng.choices("ab", k=rng.randint(0, 50))) for n in range(40)}
    assert_matches_brute_force(
        spark, texts, window, crowded_hits=crowded_hits, shelf_bytes=2000
    )


def test_finds_minimum_length_duplicate_at_every_alignment_in_long_text(spark):
    words = generate_words(random.Random(0), 60_000)
    starts = range(59_000, 59_000 + 41 * 20, 41)
    texts = {
        i: " ".join([str(i), *words[i : i + 20 - n // 10]])
        for n, i in enumerate(starts)
    }
    assert_matches_brute_force(spark, {0: " ".join(words), **texts}, 20)


def test_preserves_whitespace_of_remaining_words(spark):
    texts = {
        1: "a b c",
        2: " x\ny a\tb  c z\n",
        3: "w\n\na b c\n",
        4: "a b c\nv",
        5: " a b c ",
    }
    actual = index_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, texts), 3)
    )
    assert [actual[doc_id].text for doc_id in texts] == [
        "a b c",
        " x\ny z\n",
        "w",
        "v",
        "",
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "x y"), (2, "x y a b"), (2, None)]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "7 AS size", "8 AS n_words", "9 AS topic"
    )
    actual = index_by_doc_id(remove_repeated_passages(docs, 2, carry=docs.columns))
    summary = {
        doc_id: (row.size, row.n_words, row.text) for doc_id, row in actual.items()
    }
    assert summary == {1: (7, 3, "a b c"), 2: (7, 4, "x y")}


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_preserves_row_count_for_empty_input_and_null_text(spark, texts):
    actual = remove_repeated_passages(make_documents_df(spark, texts)).collect()
    assert [(row.n_words, row.text) for row in actual] == [(0, "")] * len(texts)
