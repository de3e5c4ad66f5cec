"""Tests for spelling variant grouping against brute force. All words are synthetic."""

import itertools
import random

import pytest

from panelcast.llm import spelling
from tests.llm.brute_force import edit_distance, spelling_groups
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import make_df, values


def collect_spelling_groups(spark, words: list[str | None], **options) -> list[tuple]:
    occurrences_df = make_df(spark, "word string", zip(words)).selectExpr(
        "*", "1 AS n", "2 AS size"
    )
    return sorted(
        map(tuple, spelling.group_spellings(occurrences_df, **options).collect())
    )


def generate_dense_vocabulary() -> list[str]:
    """Generate small-alphabet words with many anagrams, runs and ties. A third share a prefix."""
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abé😀", [4, 3, 2, 1], k=rng.randint(3, 8)))
        for _ in range(1_500)
    ]
    suffixes = (
        suffix
        for length in (2, 3, 4)
        for suffix in itertools.product("abcde", repeat=length)
    )
    words += ["common" + "".join(suffix) for suffix in suffixes]
    words += [f"wide{chr(0x4E00 + n)}" for n in range(150)]
    return [
        word for word in words for _ in range(rng.choice([1, 3, 3, 4, 6, 13, 30, 70]))
    ]


@pytest.mark.parametrize("max_block_words", [5_000, 40])
def test_groups_match_brute_force_regardless_of_block_splitting(spark, max_block_words):
    words = generate_dense_vocabulary()
    expected = spelling_groups(words)
    assert (
        collect_spelling_groups(spark, words, max_block_words=max_block_words)
        == expected
    )
    assert sum(parent not in (None, root) for _, parent, root, *_ in expected) > 50
    assert all(
        parent is None or edit_distance(word, parent) == 1
        for word, parent, *_ in expected
    )


def test_shared_prefix_does_not_produce_oversized_blocks(spark):
    word_counts = [
        ("prefixed" + "".join(suffix), 3)
        for suffix in itertools.product("abcdef", repeat=4)
    ]
    blocks_df = spelling._blocks(
        make_df(spark, "word string, n long", word_counts), 5, 100
    )
    assert max(values(blocks_df.groupBy("block").count(), "count")) <= 100


def test_handles_chains_ties_anagrams_and_very_long_words(spark):
    chain = ["b" * n + "a" * (9 - n) for n in range(10)]
    long_word = "xy" * 20_000
    counts = {word: 3 << n for n, word in enumerate(chain)}
    counts |= {"stone": 3, "stoné": 6, "stonz": 6, "notes": 50, "rare!": 2, "four": 9}
    counts |= {long_word: 3, long_word + "x": 6, long_word[::-1]: 4}
    actual = collect_spelling_groups(
        spark, [None] * 5 + [word for word, n in counts.items() for _ in range(n)]
    )
    assert {row[2] for row in actual if row[0] in chain} == {chain[-1]}
    assert [row for row in actual if row[0] not in chain] == [
        ("notes", None, "notes", 50, 0, None),
        ("stone", "stonz", "stonz", 3, 2, 6),
        ("stonz", None, "stonz", 6, 2, None),
        ("stoné", None, "stoné", 6, 2, None),
        (long_word, long_word + "x", long_word + "x", 3, 1, 6),
        (long_word + "x", None, long_word + "x", 6, 2, None),
        (long_word[::-1], None, long_word[::-1], 4, 1, None),
    ]


def test_extract_words_lowercases_only_ascii_letters(spark):
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS[:3]), *[(None, "ÉTÉ don't A×B 4u жук")] * 2]
    )
    assert values(spelling.extract_words(docs_df), "word") == sorted(
        ["ÉtÉ", "don", "t", "a×b", "u"] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_spelling_groups(spark, []) == []
