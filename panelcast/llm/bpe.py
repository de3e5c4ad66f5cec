"""Byte-level BPE encoding and decoding of a corpus, in overlapping chunks.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk starts at
an arbitrary byte, so its first pre-token boundaries may be wrong, but it agrees with the previous
chunk from their first shared boundary (the ``seam``) onwards. Chunks are stitched at that boundary,
and their pre-tokens are then encoded in parallel. Single-chunk texts are encoded without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from panelcast.llm import arrays
from panelcast.llm.pretokens import CONTEXT_BYTES, character_classes, pretoken_offsets
from panelcast.llm.vocabulary import Vocabulary
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    select,
    repartition_by_keys,
)

CHUNK_BYTES = 64 << 10
OVERLAP_BYTES = 256

# Identifies the text a chunk belongs to, even when different texts share a doc_id.
_TEXT_KEY = ("doc_id", "digest", "copies")

Batches = Iterator[pa.RecordBatch]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row. The result is independent of chunk size.

    ``round_trip`` adds the same column as :func:`decode`, without a second Python worker per task.

    Null text is treated as empty. Every row is returned, including duplicates and rows with a
    null ``doc_id``. Other columns are ignored.
    """
    if not 2 * CONTEXT_BYTES < overlap_bytes <= chunk_bytes:
        raise ValueError(
            f"the overlap must exceed {2 * CONTEXT_BYTES} bytes and fit into a chunk"
        )
    char_classes = character_classes()

    def encode_short_texts(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "data"):
            data, offsets = arrays.flatten_binary(batch["data"])
            ids = vocabulary.encode(
                data, pretoken_offsets(data, offsets, char_classes), offsets
            )
            decoded = {"decoded": vocabulary.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    texts = select(docs, doc_id="BIGINT(doc_id)", data="BINARY(coalesce(text, ''))")
    is_short = f"length(data) <= {chunk_bytes + overlap_bytes}"
    chunks = _pretokenise(
        _split_into_chunks(texts.filter(f"NOT {is_short}"), chunk_bytes, overlap_bytes),
        char_classes,
    )
    stitched = _encode_runs(
        _stitch_chunks(chunks, chunk_bytes, overlap_bytes), vocabulary
    )
    if round_trip:
        stitched = decode(stitched, vocabulary)
    return (
        texts.filter(is_short)
        .mapInArrow(encode_short_texts, stitched.schema)
        .union(stitched)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the raw bytes of the tokens in ``ids``, which may not be valid UTF-8.

    A null list decodes to empty bytes, and an out-of-vocabulary id fails the job. An existing
    ``decoded`` column is overwritten; all other columns pass through.
    """

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [vocabulary.decode(ids[rows]) for rows in arrays.iter_slices(ids)]
        )

    return encoded.withColumn("decoded", decode_ids("ids"))


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Explode texts into one row per chunk, repartition and deduplicate, counting ``copies``."""
    exploded = select(
        add_columns(texts, digest="unhex(sha2(data, 256))"),
        "*",
        chunk=f"explode(sequence(0, INT((length(data) - {overlap} - 1) DIV {size})))",
    )
    keys = ("doc_id", "digest", "chunk")
    chunks = select(
        exploded, *keys, data=f"substr(data, chunk * {size} + 1, {size + overlap})"
    )
    return aggregate(
        repartition_by_keys(chunks, *keys), keys, copies="count(*)", data="first(data)"
    )


def _pretokenise(chunks: DataFrame, char_classes: np.ndarray) -> DataFrame:
    """Add ``starts``, a byte mask over ``data`` that is 1 at each chunk-local pre-token start."""

    def mark_pretoken_starts(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "data"):
            data, offsets = arrays.flatten_binary(batch["data"])
            starts = np.zeros(len(data) + 1, dtype=np.uint8)
            starts[pretoken_offsets(data, offsets, char_classes)] = 1
            yield batch.append_column("starts", arrays.binary_column(starts, offsets))

    return chunks.mapInArrow(
        mark_pretoken_starts, add_columns(chunks, starts="data").schema
    )


def _stitch_chunks(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """Trim chunks at their shared boundaries to form non-overlapping runs of complete pre-tokens.

    If a pre-token spans the entire overlap, there is no shared boundary and both chunks join one run.
    """
    text_window = f"OVER (PARTITION BY {', '.join(_TEXT_KEY)} ORDER BY chunk)"
    with_prev_tail = add_columns(
        chunks, tail=f"lag(substr(starts, {size + 1})) {text_window}"
    )
    candidate_offsets = f"sequence({CONTEXT_BYTES}, {overlap - CONTEXT_BYTES})"
    is_shared_boundary = (
        "substr(starts, at + 1, 1) = X'01' AND substr(tail, at + 1, 1) = X'01'"
    )
    first_shared_boundary = (
        f"get(filter({candidate_offsets}, at -> {is_shared_boundary}), 0)"
    )
    with_seam = add_columns(
        with_prev_tail, seam=f"IF(chunk = 0, 0, {first_shared_boundary})"
    )
    split_offset = f"coalesce(seam, {overlap // 2})"
    with_bounds = add_columns(
        with_seam,
        head=split_offset,
        stop=f"coalesce({size} + lead({split_offset}) {text_window}, length(data))",
        run=f"count(seam) {text_window}",
    )
    trimmed_columns = ", ".join(
        f"substr({c}, head + 1, stop - head) AS {c}" for c in ("data", "starts")
    )
    keys = (*_TEXT_KEY, "run")
    parts = repartition_by_keys(
        select(with_bounds, *keys, part=f"struct(chunk, {trimmed_columns})"), *keys
    )
    runs = aggregate(parts, keys, parts="sort_array(collect_list(part))")
    concat_exprs = {
        c: f"aggregate(parts.{c}, X'', (a, b) -> concat(a, b))"
        for c in ("data", "starts")
    }
    return select(runs, *keys, **concat_exprs)


def _encode_runs(runs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each run's pre-tokens and concatenate the token ids of each text in order."""

    def encode_pretokens(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "data"):
            data, offsets = arrays.flatten_binary(batch["data"])
            boundaries = np.append(
                np.flatnonzero(arrays.flatten_binary(batch["starts"])[0]), len(data)
            )
            ids = vocabulary.encode(data, boundaries, offsets)
            yield batch.drop_columns(["data", "starts"]).append_column("ids", ids)

    schema = "doc_id long, digest binary, copies long, run long, ids array<int>"
    ordered_ids = "flatten(sort_array(collect_list(struct(run, ids))).ids)"
    texts = aggregate(
        runs.mapInArrow(encode_pretokens, schema), _TEXT_KEY, ids=ordered_ids
    )
    return add_columns(texts, copy="explode(sequence(1, copies))").select(
        "doc_id", "ids"
    )
