"""Tests for content-defined chunking and digest-based containment. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import arrays
from panelcast.llm.chunking import GEAR, Chunker
from panelcast.llm.fingerprints import (
    format_fingerprint,
    compare_documents,
    fingerprint_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_overlapping_texts,
    get_executed_plan,
    generate_words,
)
from tests.support import make_df, values

TEXT, OTHER = (" ".join(generate_words(random.Random(seed), 2_000)) for seed in (1, 2))


def chunk_sequentially(data: bytes, chunker: Chunker = Chunker()) -> list[bytes]:
    """Chunk the data in one sequential pass, resetting the rolling hash at each boundary."""
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        length = end - start
        threshold = chunker.thresholds[length >= chunker.normal]
        is_boundary = length >= chunker.shortest and rolling_hash < threshold
        if is_boundary or length == chunker.longest or end == len(data):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def compute_containment(text: str | None, other_text: str | None) -> float:
    chunks, other_chunks = (
        set(chunk_sequentially((t or "").encode())) for t in (text, other_text)
    )
    return (
        sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
        if chunks
        else float(not other_chunks)
    )


def collect_containment(spark, texts: dict, pairs: list[tuple]) -> list[tuple]:
    fingerprints_df = fingerprint_documents(make_documents_df(spark, texts))
    containment_df = compare_documents(
        fingerprints_df, make_df(spark, "doc_id long, other_id long", pairs)
    )
    return values(containment_df, "doc_id", "other_id", "contained", "contains")


@settings(deadline=None)
@given(st.lists(st.binary(max_size=900) | st.integers(0, 900).map(bytes)))
def test_batch_chunking_matches_sequential_chunking(texts):
    texts = [*texts, TEXT.encode()[: 40 * len(texts)]]
    for chunker in (Chunker(), Chunker(128)):
        actual = chunker.split(*arrays.flatten_binary(pa.array(texts, pa.binary())))
        assert list(map(list, actual)) == [
            chunk_sequentially(text, chunker) for text in texts
        ]


def test_normalisation_keeps_chunk_lengths_near_target():
    lengths = np.array(list(map(len, chunk_sequentially(TEXT.encode())[:-1])))
    assert lengths.min() >= 16 and 64 < lengths.mean() < 80 and lengths.std() < 30


def test_containment_matches_brute_force(spark):
    texts = generate_overlapping_texts(5, count=50)
    pairs = sorted((doc_id, other_id) for doc_id in texts for other_id in texts)
    expected = {
        (doc_id, other_id): compute_containment(texts[doc_id], texts[other_id])
        for doc_id, other_id in pairs
    }
    assert collect_containment(spark, texts, pairs) == [
        (*p, expected[p], expected[p[::-1]]) for p in pairs
    ]
    assert sum(0 < containment < 1 for containment in expected.values()) > 20


def test_shifts_and_edits_only_affect_nearby_chunks(spark):
    half = len(TEXT) // 2
    variants = [f"é {TEXT}", f"{TEXT[:half]}x{TEXT[half:]}", TEXT[half:] + TEXT[:half]]
    texts = dict(enumerate([TEXT, *variants, OTHER + TEXT, OTHER]))
    *edited, quoted, unrelated = collect_containment(
        spark, texts, [(0, n) for n in (1, 2, 3, 4, 5, 9, None)]
    )
    assert min(containment for row in edited for containment in row[2:]) > 0.95
    assert quoted[2] > 0.97 and quoted[3] == pytest.approx(0.5, abs=0.03)
    assert unrelated == (0, 5, 0, 0)


def test_fingerprints_edge_case_rows_without_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, TEXT * 100)] * 2]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS fingerprint", "2 AS other"
    )
    fingerprints_df = fingerprint_documents(docs_df)
    assert "Exchange" not in get_executed_plan(fingerprints_df)
    actual = values(
        fingerprints_df, "doc_id", format_fingerprint("fingerprint"), "other"
    )
    assert actual[0] == actual[1] and actual[2:4] == [
        (0, "cdc64:", 2),
        (1, "cdc64:", 2),
    ]
    assert len({fingerprint for _, fingerprint, _ in actual}) == len(EDGE_CASE_TEXTS)
    assert len(actual[0][1]) == 6 + 16 * len(
        set(chunk_sequentially((TEXT * 3).encode()))
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_containment(spark, {}, []) == []
