"""Document fingerprints that survive shifts, and how much of one document another contains.

A *fingerprint* is the sorted set of a text's content-defined chunks. Each is one 64-bit number: 48
bits of its digest, then its length in bytes. Texts are only needed to make fingerprints; comparing
these takes built-in functions alone.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest

from panelcast.functions.expressions import literal, quoted
from panelcast.llm import arrays
from panelcast.llm.chunking import Chunker
from panelcast.llm.frames import salted_join
from panelcast.operators.relational import aggregate, select

_LENGTH_MASK = (1 << 16) - 1


def fingerprint(text: Column, chunker: Chunker = Chunker()) -> Column:
    """The fingerprint of the bytes of ``text``. That of a null or empty text has no chunks."""

    @arrow_udf("array<long>")
    def chunk_digests(texts: pa.Array) -> pa.Array:
        parts = (
            arrays.flatten_binary(texts[rows]) for rows in arrays.iter_slices(texts)
        )
        sets = [
            _digest_set(chunks) for part in parts for chunks in chunker.split(*part)
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    return chunk_digests(text.cast("binary"))


def _digest_set(chunks: Iterable[bytes]) -> np.ndarray:
    entries = {
        xxh3_64_intdigest(chunk) & ~_LENGTH_MASK | len(chunk) for chunk in chunks
    }
    return np.sort(np.fromiter(entries, np.uint64, len(entries)).view(np.int64))


def containment_ratio(own: str, other: str) -> str:
    """SQL for the share of the fingerprint ``own``, by chunk length, that ``other`` has too.

    An empty text is contained in an empty one, and has nothing in common with any other.
    """

    def weight(chunks: str) -> str:
        return f"aggregate({chunks}, 0L, (total, chunk) -> total + (chunk & {_LENGTH_MASK}))"

    share = f"try_divide({weight(f'array_intersect({own}, {other})')}, {weight(own)})"
    return f"coalesce({share}, DOUBLE(size({other}) = 0))"


def format_fingerprint(chunks: str, chunker: Chunker = Chunker()) -> str:
    """SQL that spells out a fingerprint: its scheme, then 16 hex digits per chunk."""
    digits = f"array_join(transform({chunks}, chunk -> lpad(hex(chunk), 16, '0')), '')"
    return f"{literal(f'cdc{chunker.normal}:')} || lower({digits})"


def fingerprint_documents(
    docs: DataFrame, chunker: Chunker = Chunker(), /, **texts: str
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, or those of other columns given as ``result="column"``.

    Every row is fingerprinted on its own, without a shuffle and in time linear in its length, so
    repeated rows stay repeated and equal texts get equal fingerprints. A null text is empty. Other
    columns pass through, except that the results replace columns of their names.
    """
    texts = texts or {"fingerprint": "text"}
    return docs.withColumns(
        {n: fingerprint(col(quoted(t)), chunker) for n, t in texts.items()}
    )


def compare_documents(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """For ``pairs`` of ``doc_id`` and ``other_id``: the shares ``contained`` and ``contains``.

    ``fingerprints`` has ``doc_id`` and ``fingerprint``; of several for one id the greatest counts.
    A document may be in any number of pairs. Repeated pairs stay repeated, those with a null or
    unknown id are left out, and other columns are ignored.
    """
    known = aggregate(fingerprints, ["doc_id"], own="max(fingerprint)")
    others = select(known, other_id="doc_id", other="own")
    halves = salted_join(
        pairs.select("doc_id", "other_id"), known, "doc_id", "other_id"
    )
    both = salted_join(halves, others, "other_id", "doc_id")
    shares = {
        "contained": containment_ratio("own", "other"),
        "contains": containment_ratio("other", "own"),
    }
    return select(both, "doc_id", "other_id", **shares)
