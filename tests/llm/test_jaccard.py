"""Tests for the Jaccard similarity join, overlap matrix product and connected components."""

import random

import numpy as np
import pytest

from panelcast.llm.components import connected_components
from panelcast.llm.jaccard import jaccard_join
from panelcast.llm.overlaps import overlap_counts
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import make_df


def generate_near_duplicates(seed: int) -> dict:
    """Generate edited copies of texts that form chains of pairs near the similarity threshold."""
    rng = random.Random(seed)
    word_lists = [generate_words(rng, rng.choice([2, 5, 30, 90])) for _ in range(12)]
    for _ in range(160):
        words = list(rng.choice(word_lists))
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 2)] = generate_words(
                rng, rng.randint(0, 2)
            )
        word_lists.append(words)
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts += ["ONE", "É", "é", "a b " * 9, "b a " * 4]
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts))


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_overlap_counts_combine_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    density = np.repeat([0.01, 0.5], [3000, 2500])
    left, right = (rng.random((n_rows, len(density))) < density for n_rows in (70, 50))
    actual = overlap_counts(
        left.nonzero()[1], left.sum(1), right.nonzero()[1], right.sum(1)
    )
    assert (actual == left.astype(int) @ right.T).all()


@pytest.mark.parametrize(
    ("words", "threshold", "count_links", "sizes"),
    [
        (4, "0.85", False, {}),
        (5, "0.8", True, {"block_rows": 4, "shelf_bytes": 9000}),
        (2, "0.6", False, {"block_rows": 4, "shelf_bytes": 9000}),
    ],
)
def test_jaccard_join_matches_brute_force(spark, words, threshold, count_links, sizes):
    texts = generate_near_duplicates(words)
    joined_df = jaccard_join(
        make_documents_df(spark, texts), words, float(threshold), count_links, **sizes
    )
    expected = brute_force.jaccard_rows(texts, words, threshold)
    assert collect_sorted_rows(joined_df) == [
        row[: 3 + count_links] for row in expected
    ]


def test_handles_ties_long_texts_duplicate_rows_and_column_name_collisions(spark):
    short_doc = generate_words(random.Random(1), 20)
    long_doc = generate_words(random.Random(2), 50_000)
    word_lists = [
        short_doc,
        short_doc[:17],
        short_doc[4:],
        long_doc,
        long_doc[:-1],
        long_doc[:30_000],
    ]
    texts = dict(enumerate(map(" ".join, word_lists)))
    rows = [*texts.items(), (1, texts[1]), (2, None), (None, texts[2])]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS component_id", "2 AS size", "3 AS shelf"
    )
    actual = collect_sorted_rows(jaccard_join(docs_df, 1, 0.85))
    assert actual == brute_force.jaccard_rows(texts, 1, "0.85")
    assert [row[2] for row in actual] == [0, 0, 2, 3, 3, 5]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, {}), count_links=False).collect() == []


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199)), (7, 7)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_df(spark, "a long, b long", edges), "a", "b"
    ).collect()
    assert dict(actual) == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }
