"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.llm.brute_force import Texts
from tests.support import make_df

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "nul\x00byte and spaces",
    "é" * 301,
    "😀 " * 90,
]


def make_documents_df(spark: SparkSession, texts: Texts | list[tuple]) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame from a mapping, or from rows to allow duplicates."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return make_df(spark, "doc_id long, text string", rows)


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words. Duplicates are rare."""
    alphabet = "abcdefghijklmnoprstuvwé"
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_overlapping_texts(seed: int, count: int = 60) -> Texts:
    """Generate texts mixing random words with spans copied from earlier texts, plus edge cases."""
    rng, documents = random.Random(seed), []
    for _ in range(count):
        words = generate_words(rng, rng.choice([0, 5, 25, 90]))
        for _ in range(rng.randint(0, 3)):
            source = rng.choice([*documents, words])
            start = rng.randint(0, len(source))
            words += source[start : start + rng.randint(1, 70)] + generate_words(
                rng, rng.randint(0, 2)
            )
        documents.append(
            rng.choice(documents) if documents and rng.random() < 0.1 else words
        )
    texts = [
        rng.choice([" ", " ", " ", " ", "\n", "\t  "]).join(words)
        for words in documents
    ]
    texts += [*EDGE_CASE_TEXTS, texts[7], "ab " * 150, "x" * 450]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect ``df`` into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
