"""Detect credentials in text using fixed regex patterns and sliding-window entropy."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8

# Maps each kind to (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*PATTERNS, "entropy")

# Each entry is (regex for a run, alphabet size, entropy ratio). A window is flagged when its
# entropy reaches that fraction of the maximum possible entropy.
CHARACTER_CLASSES = (
    (r"[0-9a-f]+", 16, 0.75),
    (r"[0-9A-F]+", 16, 0.75),
    (r"[0-9a-z]+", 36, 0.80),
    (r"[0-9A-Z]+=*", 36, 0.80),
    (r"\S+", 64, 0.84),
)

# Known false positives within a candidate: numbers and dates, UUIDs, integrity hashes of
# published files, placeholders, and identifiers or paths made of words.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"^sha(?:1|256|384|512)-.*",
    r"(?<![^\W_])[^\W_]*(?i:example|placeholder|changeme|abcdefgh|01234567|xxxxxx)[^\W_]*",
    r"^(?:[A-Za-z][a-z]{2,}(?![a-z])|[A-Z]{2,}(?![^\W_])|[a-z]{0,2}[0-9]{0,4}(?:[+/_-]|$))+$",
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)
_RESULT_TYPE = "spans array<struct<kind: string, start: long, end: long, value_start: long>>, redacted string"


class Span(NamedTuple):
    """Location of a detected secret, as code point offsets with an exclusive end.

    The secret value begins at ``value_start``, which in an assignment comes after the key name.
    """

    kind: str
    start: int
    end: int
    value_start: int


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits, of each sliding window of ``window`` characters.

    The entropy is ``log2(n) - sum(c * log2(c)) / n`` over the character counts ``c``, so advancing
    the window only updates two terms.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    counts = Counter(text[:window])
    total = sum(terms[count] for count in counts.values())
    yield math.log2(window) - total / window
    for outgoing, incoming in zip(text, text[window:]):
        for character, delta in ((outgoing, -1), (incoming, 1)):
            total += terms[counts[character] + delta] - terms[counts[character]]
            counts[character] += delta
        yield math.log2(window) - total / window


@dataclass(frozen=True)
class SecretScanner:
    """Configurable secret detector based on patterns and entropy.

    Candidates for the entropy test are runs of at least ``min_length`` base64 characters. Each
    character class's runs within a candidate are scanned separately, so a prefix cannot mask a key.
    The regular expressions in ``allow_list`` suppress only the part of a candidate that they match,
    and never suppress a fixed-pattern match.
    """

    min_length: int = 20
    window: int = 32
    allow_list: tuple[str, ...] = ALLOW_LIST

    @property
    def candidate(self) -> str:
        return rf"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"

    def worth_scanning(self, texts: pa.Array) -> np.ndarray:
        """Return the indices of texts that contain a pattern match or an entropy candidate."""
        prefilter = "|".join(
            [self.candidate, *(pattern for pattern, _ in PATTERNS.values())]
        )
        return np.flatnonzero(
            pc.match_substring_regex(texts, prefilter).fill_null(False)
        )

    def scan(self, text: str) -> list[Span]:
        """Return all findings in ``text``, sorted by start offset and then by kind."""
        spans = [
            Span(kind, *match.span(), match.start(1))
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        is_matched = np.zeros(len(text), dtype=bool)
        for span in spans:
            is_matched[span.start : span.end] = True
        for match in re.finditer(self.candidate, text):
            entropy_spans = self._random_stretches(match[0], match.start())
            spans += [
                span
                for span in entropy_spans
                if not is_matched[span.start : span.end].all()
            ]
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def _random_stretches(self, candidate: str, offset: int) -> list[Span]:
        """Merge overlapping or adjacent high-entropy windows of ``candidate`` into spans."""
        spans: list[Span] = []
        for start, end in sorted(self._random_windows(candidate, offset)):
            if spans and start <= spans[-1].end:
                start = spans[-1].start
                end = max(end, spans.pop().end)
            spans.append(Span("entropy", start, end, start))
        return spans

    def _random_windows(self, candidate: str, offset: int) -> Iterator[tuple[int, int]]:
        for allow_pattern in self.allow_list:
            candidate = re.sub(
                allow_pattern, lambda match: " " * len(match[0]), candidate
            )
        for pattern, alphabet_size, entropy_ratio in CHARACTER_CLASSES:
            for run in re.finditer(pattern, candidate):
                if len(run[0]) < self.min_length or self._allows(run[0]):
                    continue
                window = min(self.window, len(run[0]))
                threshold = entropy_ratio * math.log2(min(alphabet_size, window))
                entropies = enumerate(
                    window_entropies(run[0], window), offset + run.start()
                )
                yield from (
                    (i, i + window) for i, entropy in entropies if entropy >= threshold
                )

    def _allows(self, run: str) -> bool:
        return any(
            re.fullmatch(allow_pattern, run) for allow_pattern in self.allow_list
        )


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Add the columns ``secrets`` (a list of :class:`Span`) and ``redacted`` (the masked text).

    The span for an assignment such as ``token = "..."`` includes the key name, but only the value
    is redacted. Overlapping values are replaced by a single ``placeholder``.

    Rows are scanned independently, in linear time and without a shuffle, so duplicate rows are
    preserved. Null text has no secrets and stays null. Other columns pass through, but existing
    ``secrets`` and ``redacted`` columns are overwritten.
    """

    @arrow_udf(_RESULT_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in scanner.worth_scanning(texts):
            text = texts[row].as_py()
            if spans := scanner.scan(text):
                findings[row], redacted[row] = spans, _redact(text, spans, placeholder)
        fields = [
            pa.array(findings, pa.list_(_SPAN_TYPE)),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["spans", "redacted"])

    return docs.withColumn("secrets", scan(make_valid_utf8("text"))).withColumns(
        {
            "secrets": col("secrets.spans"),
            "redacted": coalesce("secrets.redacted", "text"),
        }
    )
