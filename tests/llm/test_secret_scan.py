"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SecretScanner,
    scan_secrets,
    window_entropies,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, get_executed_plan
from tests.support import values

HEX = "9f3b7a1c5e8d2046bb17c9e0a4f6d385"
UUID = "123e4567-e89b-12d3-a456-426614174000"
RANDOM_TOKEN = "q7Zk2Lw9Xv4Rb8Nc1Tj6Hy3Md5Gs0PfAe"


@given(st.text("abcd", min_size=6, max_size=60), st.integers(1, 6))
def test_incremental_entropy_matches_full_recomputation(text, window):
    counts = (
        Counter(text[start : start + window]) for start in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in c.values()) for c in counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 Token = "{HEX}"', [("assign", 2, 43, 11), ("hex", 11, 43, 11)]),
        ("'API_KEY': 'abc.defg'", [("assign", 1, 20, 12)]),
        ("passwd=short12", []),
        ("token=secret=12345678", [("assign", 0, 21, 6)]),
        ("token=secret: 12345678", []),
        ("paſſword=12345678", []),
        ("AKIA0000EXAMPLE1 AKIA0000EXAMPLE", [("access", 0, 16, 0)]),
        ("0" * 32 + " " + "0" * 31, [("hex", 0, 32, 0)]),
        (HEX.upper(), [("entropy", 0, 32, 0)]),
        (f"see {RANDOM_TOKEN}.", [("entropy", 4, 37, 4)]),
        ("123e4567-e89b-12d3-a456-426614174000", []),
        (f"sha512-{RANDOM_TOKEN}", []),
        ("src/main/QuickBrownFoxJumpsOverLazyDog_v2", []),
        ("Bundeswaldschutzverordnungskomplex", []),
    ],
)
def test_scan_returns_expected_findings(text, expected):
    assert SecretScanner().scan(text) == expected


def test_detects_high_entropy_span_in_long_low_entropy_candidate():
    ((kind, start, end, _),) = SecretScanner().scan(
        "A1" * 5000 + RANDOM_TOKEN + "A1" * 5000
    )
    assert kind == "entropy"
    assert 9980 < start <= 10_000 and 10_033 <= end < 10_053


def test_detects_nearly_all_random_keys_unless_allowlisted():
    rng = random.Random(0)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(300)]
    assert sum(bool(SecretScanner().scan(key)) for key in keys) >= 294
    assert not any(map(SecretScanner(allow_list=(".{40}",)).scan, keys))


@pytest.mark.parametrize("prefix", ["key_", "sk-", "/example/", f"{UUID}/"])
def test_detects_keys_after_prefix_or_allowlisted_text(prefix):
    rng = random.Random(1)
    for encode, size in ((base64.b16encode, 20), (base64.b64encode, 30)):
        keys = (encode(rng.randbytes(size)).decode() for _ in range(300))
        findings = [SecretScanner().scan(prefix + key) for key in keys]
        assert (
            sum(
                any(span.end >= len(prefix) + 32 for span in spans)
                for spans in findings
            )
            >= 294
        )


def brute_force_scan(text: str) -> list[tuple[str, int, int]]:
    """Return all secret spans, recomputing entropy per window and flagging each character."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 8]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        spans += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]

    high_entropy_mask = [False] * len(text)
    for candidate in re.finditer("[A-Za-z0-9+/_-]{20,}={0,2}", text):
        allowed_matches = (
            m for pattern in ALLOW_LIST for m in re.finditer(pattern, candidate[0])
        )
        allowed_positions = {
            position for match in allowed_matches for position in range(*match.span())
        }
        masked_text = "".join(
            " " if n in allowed_positions else c for n, c in enumerate(candidate[0])
        )
        for pattern, alphabet_size, min_entropy_ratio in CHARACTER_CLASSES:
            for run in re.finditer(pattern, masked_text):
                window, run_start = (
                    min(32, len(run[0])),
                    candidate.start() + run.start(),
                )
                if window < 20 or any(
                    re.fullmatch(allowed_pattern, run[0])
                    for allowed_pattern in ALLOW_LIST
                ):
                    continue
                for start in range(run_start, run_start + len(run[0]) - window + 1):
                    probabilities = [
                        n / window
                        for n in Counter(text[start : start + window]).values()
                    ]
                    entropy = -sum(p * math.log2(p) for p in probabilities)
                    if entropy >= min_entropy_ratio * math.log2(
                        min(alphabet_size, window)
                    ):
                        high_entropy_mask[start : start + window] = [True] * window
    matched_positions = {
        position for _, start, end in spans for position in range(start, end)
    }
    high_entropy_runs = re.finditer(
        "1+", "".join("01"[flag] for flag in high_entropy_mask)
    )
    spans += [
        ("entropy", *m.span())
        for m in high_entropy_runs
        if not matched_positions >= set(range(*m.span()))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_brute_force():
    rng, kind_counts = random.Random(2), Counter()
    parts = [
        HEX,
        HEX.upper(),
        RANDOM_TOKEN,
        RANDOM_TOKEN[:12],
        UUID,
        "AKIA",
        "Token = '",
        "api_key:",
    ]
    parts += ["example", "sha256-", "word", "LongWords", "2024", *"  //__-é"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=8))
        assert [span[:3] for span in SecretScanner().scan(text)] == brute_force_scan(
            text
        ), text
        kind_counts.update(span[0] for span in brute_force_scan(text))
    assert len(kind_counts) == 4 and min(kind_counts.values()) > 3


def test_redacts_edge_case_rows_without_shuffle(spark):
    long_text = "word " * 200_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f'{long_text}token: "{HEX}.x" and {RANDOM_TOKEN}')] * 2,
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS secrets", "2 AS redacted", "3 AS spans"
    )
    scanned_df = scan_secrets(docs_df)
    clean_texts = values(
        scanned_df.filter("size(secrets) = 0"), "redacted", order_by="doc_id"
    )
    redacted_rows = values(
        scanned_df.filter("size(secrets) > 0"), "secrets.kind", "redacted", "spans"
    )
    assert clean_texts == EDGE_CASE_TEXTS
    expected = (
        ["assign", "hex", "entropy"],
        f'{long_text}token: "[SECRET]" and [SECRET]',
        3,
    )
    assert redacted_rows == [expected] * 2
    assert "Exchange" not in get_executed_plan(scanned_df)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents_df(spark, {})).collect() == []
