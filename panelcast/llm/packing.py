"""Pack documents into training sequences that each hold a target mixture of sources."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.functions.expressions import map_lookup, quoted
from panelcast.llm import arrays
from panelcast.llm.frames import salted_join, settle
from panelcast.llm.pretokens import character_classes, pretoken_offsets
from panelcast.llm.round_robin import RoundRobinSchedule, SchedulePath
from panelcast.llm.vocabulary import Vocabulary
from panelcast.operators.ranking import with_rank
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    select,
    shuffle_partitions,
)

WINDOW = 1024

# Maximum number of unweighted queues per round-robin schedule. Beyond this, schedules are nested.
FAN_OUT = 64

# Bytes of token ids placed per batch. Bounded because each token may need the state of all queues.
_BATCH_BYTES = 1 << 17

_PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, "
    "offset long, ids binary"
)

Batches = Iterator[pa.RecordBatch]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = WINDOW,
    weights: Mapping[str, float] | None = None,
    eos_id: int = 0,
    source_column: str = "source",
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``window`` tokens without gaps.

    Each document is tokenized and terminated with ``eos_id``. Each source queues its documents in
    a deterministic pseudo-random order, and deficit round-robin draws from the queues. ``weights``
    sets a source's target share of a sequence; unweighted sources split the remainder by token
    count, so by default every sequence matches the corpus distribution. An exhausted source's share
    is redistributed, and only the last sequence can be short. Rows with a null source get their own
    queue. With more than ``fan_out`` unweighted sources, queues are grouped into nested schedules,
    as deep as needed, so every source keeps its share however many there are.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the
    document, ``length``, ``sequence_id``, its ``offset`` in the sequence, and ``ids`` as
    little-endian 32-bit integers.

    Null text is treated as empty, and long documents span multiple sequences. Every row is packed,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    weights = dict(weights or {})
    if (
        window < 1
        or min(weights.values(), default=1) <= 0
        or sum(weights.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "window and weights must be positive, and the weights sum to at most 1"
        )
    if fan_out < 2:
        raise ValueError(f"a rotation needs room for two queues, got {fan_out}")
    id_type = np.min_scalar_type(max(len(vocabulary.tokens) - 1, eos_id))
    texts = select(
        docs, doc_id="BIGINT(doc_id)", source=quoted(source_column), text="text"
    )
    encoded = settle(_tokenize(texts, vocabulary, eos_id, id_type))

    source_sizes = settle(aggregate(encoded, ["source"], tokens="sum(doc_tokens)"))
    routes = _build_source_routes(source_sizes, sorted(weights), fan_out)
    tokens_by_turn = dict(aggregate(routes, ["turn"], tokens="sum(tokens)").collect())
    turns = range(max([len(weights), *(turn + 1 for turn in tokens_by_turn)]))
    totals = np.array([tokens_by_turn.get(turn, 0) for turn in turns], np.int64)
    root_schedule = RoundRobinSchedule.plan(
        totals, _compute_mixture_weights(totals, weights), window
    )

    def split_documents(batches: Batches) -> Batches:
        @lru_cache(1_024)
        def plan_nested(totals: tuple[int, ...]) -> RoundRobinSchedule:
            return RoundRobinSchedule.plan(np.array(totals), np.array(totals), 1)

        for batch in batches:
            offsets = arrays.run_offsets(batch["number"].to_numpy())
            for queue_docs in (
                batch[start:end] for start, end in zip(offsets, offsets[1:])
            ):
                levels = queue_docs["inside"][0].as_py()
                path = [
                    (plan_nested(tuple(level["totals"])), level["turn"])
                    for level in levels
                ]
                for rows in arrays.iter_slices(queue_docs["ids"], _BATCH_BYTES):
                    yield _split_queue_into_pieces(
                        queue_docs[rows], root_schedule, path, window, id_type
                    )

    return _with_queue_offsets(encoded, routes.drop("tokens")).mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces by ``sequence_id``, returning ``n_tokens``, piece ``offsets`` and ``ids``.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, ids)))",
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, {window} - INT(n_tokens))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    ids = f"concat(aggregate(parts.ids, X'', (a, b) -> concat(a, b)), {padding})"
    return select(sequences, "sequence_id", "n_tokens", offsets="parts.offset", ids=ids)


def _tokenize(
    texts: DataFrame, vocabulary: Vocabulary, eos_id: int, id_type: np.dtype
) -> DataFrame:
    classes = character_classes()

    def tokenize(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text"):
            data, offsets = arrays.flatten_binary(batch["text"])
            pretoken_bounds = pretoken_offsets(data, offsets, classes)
            ids, counts = arrays.flatten_list(
                vocabulary.encode(data, pretoken_bounds, offsets)
            )
            ids_with_eos = np.insert(ids.astype(id_type), np.cumsum(counts), eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"].cast(pa.string()),
                    "doc_tokens": counts + 1,
                    "ids": arrays.binary_column(
                        ids_with_eos, arrays.lengths_to_offsets(counts + 1)
                    ),
                }
            )

    return texts.mapInArrow(
        tokenize, "doc_id long, source string, doc_tokens long, ids binary"
    )


def _build_source_routes(
    source_sizes: DataFrame, weighted_sources: Sequence[str], fan_out: int
) -> DataFrame:
    """Assign each source a ``number``, a ``turn`` in the root schedule and a path, ``inside``.

    For each nested schedule, outermost first, the path holds the source's turn and the token totals
    of all queues. ``weighted_sources`` get the first turns, one each. The others are grouped by
    size, so that no source's share of its group is too small to earn credit.
    """
    empty_path = "CAST(array() AS ARRAY<STRUCT<turn: BIGINT, totals: ARRAY<BIGINT>>>)"
    weighted_turn = map_lookup(
        "source", {source: turn for turn, source in enumerate(weighted_sources)}
    )
    source_sizes = add_columns(
        source_sizes, turn=f"BIGINT({weighted_turn})", inside=empty_path
    )
    unweighted = source_sizes.filter("turn IS NULL")
    ranked = with_rank(
        add_columns(unweighted, everything="0"), "everything", ["tokens", "source"]
    )
    base_columns = ["source", "tokens", "rank"]
    n_queues = unweighted.count()
    routes = select(ranked, *base_columns, "inside", turn="rank - 1")
    while n_queues > fan_out:
        queue_sizes = aggregate(routes, ["turn"], tokens="sum(tokens)")
        group_id = f"turn DIV {fan_out}"
        sorted_queues = "sort_array(collect_list(struct(turn, tokens)))"
        groups = aggregate(
            add_columns(queue_sizes, ring=group_id),
            ["ring"],
            totals=f"{sorted_queues}.tokens",
        )
        grouped = salted_join(
            add_columns(routes, ring=group_id), groups, "ring", "source"
        )
        path = f"array_prepend(inside, struct(turn % {fan_out} AS turn, totals))"
        routes = settle(select(grouped, *base_columns, inside=path, turn="ring"))
        n_queues = math.ceil(n_queues / fan_out)
    common_columns = ["source", "tokens", "inside"]
    weighted_routes = select(
        source_sizes.filter("turn IS NOT NULL"), *common_columns, "turn", number="-turn"
    )
    return weighted_routes.union(
        select(
            routes,
            *common_columns,
            turn=f"turn + {len(weighted_sources)}",
            number="rank",
        )
    )


def _compute_mixture_weights(
    totals: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    explicit_weights = np.zeros(len(totals))
    explicit_weights[: len(weights)] = [weights[source] for source in sorted(weights)]
    unweighted_totals = np.where(explicit_weights > 0, 0, totals)
    # If the weights sum to 1, unweighted sources must still be drained after the weighted ones.
    remaining_share = max(1 - explicit_weights.sum(), 1e-9)
    return explicit_weights + remaining_share * unweighted_totals / max(
        unweighted_totals.sum(), 1
    )


def _with_queue_offsets(encoded: DataFrame, routes: DataFrame) -> DataFrame:
    """Join each document to its source's route and add ``ahead``, its token offset in the queue.

    Each queue is range-partitioned into buckets (``lane``) by the leading bits of its sort key, so
    no task processes a whole source and the order does not depend on the number of buckets.
    """
    queued = add_columns(encoded, queue="struct(source)")
    routes = add_columns(routes, queue="struct(source)").drop("source")
    bucket_bits = shuffle_partitions(queued).bit_length()
    bucketed = add_columns(
        queued, lane=f"shiftright(xxhash64(doc_id), {64 - bucket_bits})"
    )
    bucket_sizes = aggregate(bucketed, ["queue", "lane"], tokens="sum(doc_tokens)")
    bucket_start = "sum(tokens) OVER (PARTITION BY queue ORDER BY lane) - tokens"
    offset_in_bucket = """sum(doc_tokens) OVER (PARTITION BY queue, lane
        ORDER BY xxhash64(doc_id), doc_id, source, ids ROWS UNBOUNDED PRECEDING) - doc_tokens"""
    bucket_routes = select(bucket_sizes, "queue", "lane", before=bucket_start).join(
        routes, "queue"
    )
    joined = bucketed.join(bucket_routes, ["queue", "lane"])
    return add_columns(joined, ahead=f"before + {offset_in_bucket}")


def _split_queue_into_pieces(
    docs: pa.RecordBatch,
    root_schedule: RoundRobinSchedule,
    path: SchedulePath,
    window: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    """Split a batch of documents from one queue into pieces, preserving token order."""
    token_ranges = docs["ahead"].to_numpy(), docs["doc_tokens"].to_numpy()
    pieces = root_schedule.place(docs["turn"][0].as_py(), *token_ranges, window, path)
    ids = arrays.flatten_binary(docs["ids"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        {
            **{
                c: docs[c].take(pieces.document)
                for c in ("doc_id", "source", "doc_tokens")
            },
            "start": pieces.start,
            "length": pieces.length,
            "sequence_id": pieces.position // window,
            "offset": pieces.position % window,
            "ids": arrays.binary_column(ids, arrays.lengths_to_offsets(pieces.length)),
        }
    )
