"""Group spelling variants in a vocabulary under their more frequent forms.

Two words at edit distance 1 differ in length by at most one and share either the first or the
second half of the shorter word. These lengths and halves serve as blocking keys, and
:mod:`~panelcast.llm.gram_blocks` searches each block. An oversized block is split again by halving
the range where its words may differ. This loses no pairs and prevents task skew from common
prefixes or suffixes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from panelcast.functions.expressions import literal, inline_rows
from panelcast.llm import arrays
from panelcast.llm.frames import salted_join, settle
from panelcast.llm.gram_blocks import BLOCK_KEY, near_words
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    broadcast_if_small,
    select,
    repartition_by_keys,
    union_all,
)
from panelcast.workspace import materialize_with_metrics

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
MAX_BLOCK_WORDS = 2_048

_WORDS_PER_BATCH = 20_000


def extract_words(docs: DataFrame) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each run of Latin-1 letters, lowercasing A to Z.

    Texts are read in full. Null text yields no words, and duplicate rows yield duplicate words.
    """
    case_mapping = (
        f"{literal(string.ascii_uppercase)}, {literal(string.ascii_lowercase)}"
    )
    words_expr = f"regexp_extract_all(translate(text, {case_mapping}), {literal(WORD_PATTERN)}, 0)"
    return select(docs, "doc_id", word=f"explode({words_expr})")


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    max_block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Map each word to its dominant spelling.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` is its count, and ``n_near`` is the number of words that differ by one
    inserted, deleted or substituted code point. The most frequent of these (the first in code point
    order on a tie) is the word's ``form`` if its count ``form_n`` is at least ``dominance`` times
    ``n``; otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if
    it has no form. ``max_block_words`` does not affect the result.

    Every row is counted, including duplicates. Null words and other columns are ignored, there is
    no maximum word length, and empty input gives empty output.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError(
            "words need a letter, and a form must be more frequent than its variant"
        )
    words = select(occurrences, word="make_valid_utf8(word)").filter(
        f"length(word) >= {min_length}"
    )
    vocabulary = settle(
        aggregate(words, ["word"], n="count(*)").filter(f"n >= {min_count}")
    )
    neighbours = aggregate(
        _find_near_words_by_block(_blocks(vocabulary, min_length, max_block_words)),
        ["word"],
        n_near="sum(n_near)",
        best="min(struct(-best_n AS rank, best AS word, best_n AS n))",
    )
    is_dominant = f"best.n >= {literal(dominance)} * n"
    forms = select(
        vocabulary.join(neighbours, "word", "left"),
        "word",
        "n",
        n_near="coalesce(n_near, 0)",
        form=f"IF({is_dominant}, best.word, NULL)",
        form_n=f"IF({is_dominant}, best.n, NULL)",
    )
    forms = settle(forms)
    with_roots = forms.join(_roots(forms.filter("form IS NOT NULL")), "word", "left")
    return select(
        with_roots,
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "n_near",
        "form_n",
    )


def _blocks(vocabulary: DataFrame, min_length: int, max_words: int) -> DataFrame:
    """Return one row per word and block, splitting blocks larger than ``max_words``.

    A block with only one varying position is not split, as the alphabet bounds its size.
    """
    sized = add_columns(
        vocabulary, size="explode(array(length(word) - 1, length(word)))"
    )
    pending = add_columns(sized.filter(f"size >= {min_length}"), low="0", high="size")
    done = []
    midpoint = "INT((low + high) DIV 2)"
    halves = inline_rows(
        [{"low": "low", "high": midpoint}, {"low": midpoint, "high": "high"}]
    )
    block_hash = "xxhash64(size, low, high, left(word, low), right(word, size - high))"
    while True:
        entries = add_columns(
            select(pending, "word", "n", "size", halves), block=block_hash
        )
        sizes = aggregate(entries.filter("high - low > 1"), ["block"], words="count(*)")
        oversized, metrics = materialize_with_metrics(
            sizes.filter(f"words > {max_words}"), count="count(*)"
        )
        if not metrics["count"]:
            return union_all([*done, entries])
        oversized = broadcast_if_small(oversized.drop("words"), metrics["count"])
        done.append(entries.join(oversized, "block", "left_anti"))
        pending = settle(entries.join(oversized, "block", "left_semi"))


def _find_near_words_by_block(entries: DataFrame) -> DataFrame:
    """Run :func:`near_words` on each block, sorted by descending count and then by word."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = arrays.GroupBuffer("block", _WORDS_PER_BATCH)
        for batch in batches:
            yield from map(near_words, buffer.add(batch))
        yield from map(near_words, buffer.rest)

    counted = add_columns(
        repartition_by_keys(entries, "block"),
        words="count(*) OVER (PARTITION BY block)",
    )
    ordered = counted.filter("words > 1").sortWithinPartitions(
        *BLOCK_KEY, desc("n"), "word"
    )
    return ordered.mapInArrow(
        search_partition, "word string, n_near long, best string, best_n long"
    )


def _roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts grow geometrically along a chain of forms, so this converges in a few iterations.
    """
    links = select(variants, "word", root="form")
    while True:
        joined = salted_join(
            links, select(links, further="root", root="word"), "root", "word", "left"
        )
        materialized, metrics = materialize_with_metrics(joined, moved="count(further)")
        links = select(materialized, "word", root="coalesce(further, root)")
        if not metrics["moved"]:
            return links
