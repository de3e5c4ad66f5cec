"""Test BPE pre-tokenization, encoding and decoding against reference tokenizer libraries."""

import base64
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import arrays, bpe
from panelcast.llm.pretokens import SPLIT_PATTERN, character_classes, pretoken_offsets
from panelcast.llm.queries import RANKS_FILE, TOKENIZER_FILE, tokenizer_path
from panelcast.llm.vocabulary import load_ranks, load_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import make_df, values

FRAGMENTS = [
    *" \n\t\r  \x85\x1c'stdm1²é世😀!",
    "  ",
    "'ll",
    "'re",
    "ve",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
)


@cache
def both(name: str):
    """Load our vocabulary and the reference library's encoder from the same tokenizer file."""
    path = tokenizer_path(name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return (
            load_tokenizer(path),
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        )
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return load_ranks(path), encoding.encode_ordinary


def assert_round_trip(spark, rows, *sizes):
    vocabulary, reference_encode = both(RANKS_FILE)
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS ids", "2 AS data", "3 AS chunk"
    )
    actual = bpe.encode(docs_df, vocabulary, *sizes, round_trip=True).collect()
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken", TOKENIZER_FILE]
)
@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_batch_encoding_matches_reference(name, texts):
    vocabulary, reference_encode = both(name)
    data, offsets = arrays.flatten_binary(pa.array(texts, pa.string()))
    ids = vocabulary.encode(
        data, pretoken_offsets(data, offsets, character_classes()), offsets
    )
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("sizes", [(25, 25), (61, 30), (200, 64)])
def test_chunk_boundaries_do_not_affect_encoding(spark, sizes):
    rng = random.Random(sizes[0])
    texts = ["".join(rng.choices(FRAGMENTS, k=length)) for length in range(0, 400, 5)]
    long_pretoken_texts = [
        "a" * 700,
        " " * 500 + "x",
        "x" + " " * 300,
        "世界" * 200 + " 12" * 99,
    ]
    assert_round_trip(
        spark, list(enumerate([*texts, *long_pretoken_texts, *EDGE_CASE_TEXTS])), *sizes
    )


def test_round_trips_long_documents_with_duplicate_or_null_ids(spark):
    long_text = "It's a long, long story. " * 20_000
    assert_round_trip(
        spark,
        [
            (1, long_text),
            (1, long_text),
            (1, long_text + "!"),
            (None, long_text),
            (None, "short"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_round_trip(spark, [])


def test_decode_returns_raw_bytes(spark):
    vocabulary, reference_encode = both(RANKS_FILE)
    df = make_df(
        spark,
        "ids array<int>, decoded int",
        [(reference_encode("😀")[:1], 1), (None, 2)],
    )
    assert values(bpe.decode(df, vocabulary), "decoded") == [b"", b"\xf0\x9f\x98"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(tokenizer_path("word_bpe_49k.json"))
