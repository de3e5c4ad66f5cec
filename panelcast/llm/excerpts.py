"""Group candidate duplicate excerpts by key and remove the duplicate spans from texts.

An excerpt is a span of a document with its bytes and a key; only excerpts with equal keys are
compared. Identical excerpts are deduplicated before and after the shuffle, so a passage with
millions of copies is no more expensive to compare than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.functions.expressions import quoted
from panelcast.llm import arrays
from panelcast.llm.shelves import ShardedCorpus
from panelcast.operators.relational import select, repartition_by_keys

SPAN_SCHEMA = "doc_id long, start long, end long"
# ``lead`` is the offset within the excerpt of the content its key was derived from.
EXCERPT_SCHEMA = f"{SPAN_SCHEMA}, key long, lead long, data binary"


class Spans(NamedTuple):
    """Half-open ranges of bytes or words, each within one document."""

    doc_id: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Spans:
        return cls(*(rows[name].to_numpy() for name in cls._fields))

    def take(self, rows: np.ndarray) -> Spans:
        return Spans(*(column[rows] for column in self))

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch(self._asdict())

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans, and return them in sorted order."""
        doc_id, start, end = self.take(np.lexsort((self.start, self.doc_id)))
        doc_offset = arrays.factorize(doc_id) << 32
        max_end = np.maximum.accumulate(doc_offset + end)
        is_boundary = np.ones(len(doc_id) + 1, dtype=bool)
        is_boundary[1:-1] = (doc_offset + start)[1:] > max_end[:-1]
        return Spans(
            doc_id[is_boundary[:-1]],
            start[is_boundary[:-1]],
            (max_end - doc_offset)[is_boundary[1:]],
        )


class Excerpts(NamedTuple):
    """Spans with their bytes at ``data[low:high]``, ordered earliest first within each key."""

    spans: Spans
    key: np.ndarray
    lead: np.ndarray
    data: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def folded(self, keep_first: bool) -> tuple[pa.RecordBatch, Spans]:
        """Deduplicate identical excerpts, returning first occurrences and the duplicate spans."""
        data, seen = self.data.tobytes(), {}
        rows = zip(
            *(column.tolist() for column in (self.key, self.lead, self.low, self.high))
        )
        dedup_keys = ((key, lead, data[low:high]) for key, lead, low, high in rows)
        first_index = np.fromiter(
            map(seen.setdefault, dedup_keys, range(len(self.key))), np.int64
        )
        is_first = first_index == np.arange(len(first_index))
        is_duplicate = ~is_first
        is_duplicate[first_index[~is_first]] = not keep_first
        distinct = {
            **self.spans.take(is_first)._asdict(),
            "key": self.key[is_first].view(np.int64),
            "lead": self.lead[is_first],
            "data": pa.array([excerpt for _, _, excerpt in seen], pa.binary()),
        }
        return pa.record_batch(distinct), self.spans.take(is_duplicate).merged()

    def to_send(self, keep_first: bool) -> pa.Table:
        """Build ``EXCERPT_SCHEMA`` rows to shuffle. A null ``data`` marks a known duplicate."""
        distinct, duplicates = self.folded(keep_first)
        duplicate_rows = duplicates.batch().append_column(
            "key", pa.array(duplicates.doc_id)
        )
        return pa.concat_tables(
            map(pa.table, (distinct, duplicate_rows)), promote_options="default"
        )


def find_repeats(
    excerpts: DataFrame,
    compare: Callable[[pa.Table], Spans],
    keep_first: bool,
    rows_at_once: int,
) -> DataFrame:
    """Find duplicate spans. ``compare`` receives complete key groups, each in corpus order."""

    def find_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = arrays.GroupBuffer("key", rows_at_once)
        for batch in batches:
            yield batch.filter(batch["data"].is_null()).select(Spans._fields)
            rows = batch.filter(batch["data"].is_valid())
            data, offsets = arrays.flatten_binary(rows["data"])
            key_and_lead = rows["key"].to_numpy(), rows["lead"].to_numpy()
            candidates = Excerpts(
                Spans.of(rows), *key_and_lead, data, offsets[:-1], offsets[1:]
            )
            distinct, duplicates = candidates.folded(keep_first)
            yield duplicates.batch()
            yield from (
                compare(table).merged().batch() for table in groups.add(distinct)
            )
        yield from (compare(table).merged().batch() for table in groups.rest)

    ordered = repartition_by_keys(excerpts, "key").sortWithinPartitions(
        "key", "doc_id", "start", "lead"
    )
    return ordered.mapInArrow(find_in_partition, SPAN_SCHEMA)


class SpanByteRanges(NamedTuple):
    """The length of each text in span units, and the byte range of each span."""

    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray


# Takes a shard's bytes and their offsets, then each span's document index, start and end.
SpanLocator = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], SpanByteRanges
]


def remove_spans(
    corpus: ShardedCorpus,
    repeats: DataFrame,
    locate_spans: SpanLocator,
    carry: Sequence[str],
    **output_exprs: str,
) -> DataFrame:
    """Remove ``repeats`` and return each document's ``doc_id``, ``carry`` and ``output_exprs``.

    The expressions can reference ``size``, ``n_removed``, the merged ``spans`` and ``kept`` bytes.
    """
    reserved_names = {"doc_id", *output_exprs}
    carry = [name for name in carry if name.lower() not in reserved_names]

    def remove_from_shard(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        data, offsets = arrays.flatten_binary(docs["text"])
        doc_id, start, end = Spans.of(repeats).merged()
        doc_index = np.searchsorted(docs["doc_id"].to_numpy(), doc_id)
        sizes, low, high = locate_spans(data, offsets, doc_index, start, end)
        span_offsets = np.searchsorted(doc_index, np.arange(docs.num_rows + 1))
        run_lengths = np.diff(
            np.column_stack([low, high]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        retained_offsets = offsets - arrays.lengths_to_offsets(high - low)[span_offsets]
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        return pa.table(
            {
                **{
                    name: docs[name]
                    for name in ("doc_id", "carried")
                    if name in docs.schema.names
                },
                "size": sizes,
                "n_removed": np.diff(
                    arrays.lengths_to_offsets(end - start)[span_offsets]
                ),
                "spans": arrays.list_column(spans, span_offsets),
                "kept": arrays.binary_column(retained_bytes, retained_offsets),
            }
        )

    schema = StructType.fromDDL(
        "doc_id long, size long, n_removed long, spans array<struct<start: long, end: long>>, "
        "kept binary"
    )
    if carry:
        schema.add("carried", corpus.docs.select(*map(quoted, carry)).schema)
    cleaned = corpus.read(remove_from_shard, schema, carry, repeats=repeats)
    return select(
        cleaned,
        "doc_id",
        *(f"carried.{quoted(name)}" for name in carry),
        **output_exprs,
    )
