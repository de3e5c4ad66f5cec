"""Tree aggregation of fixed-size arrays computed from each partition of a DataFrame."""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Approximate limit on the partial aggregates merged by one task or the driver, at any cluster size.
FAN_IN = 32

PartialSums = Iterable[tuple[Hashable, np.ndarray]]

_CODEC = "zstd"
_PARTIAL_SCHEMA = StructType([StructField("totals", BinaryType())])


@dataclass(frozen=True)
class PrunedSummarizer:
    """A batch summarizer with input pruned to ``columns`` and filtered by predicate ``rows``."""

    summarize: Callable[[pa.RecordBatch], PartialSums]
    columns: Sequence[str]
    rows: str


def total_by_key(
    df: DataFrame,
    num_partitions: int,
    summarize: Callable[[pa.RecordBatch], PartialSums] | PrunedSummarizer,
) -> dict[Hashable, np.ndarray]:
    """Apply ``summarize`` to each batch of ``df`` and sum the resulting arrays by key.

    Each task emits one partial aggregate. If ``num_partitions`` is large, executors merge these in
    additional stages, so only a few are collected to the driver.
    """
    if isinstance(summarize, PrunedSummarizer):
        df = df.where(summarize.rows).selectExpr(*summarize.columns)
        summarize = summarize.summarize

    totals = df.mapInArrow(partial(_aggregate_partition, summarize), _PARTIAL_SCHEMA)
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        merge = partial(
            _aggregate_partition,
            lambda batch: _deserialize_totals(batch["totals"].to_pylist()),
        )
        totals = totals.repartition(num_partitions).mapInArrow(merge, _PARTIAL_SCHEMA)
    return _sum_by_key(_deserialize_totals(row.totals for row in totals.collect()))


def _aggregate_partition(
    summarize: Callable[[pa.RecordBatch], PartialSums],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = _sum_by_key(part for batch in batches for part in summarize(batch))
    yield pa.record_batch({"totals": [_serialize_totals(totals)]})
    _freeze_loaded_modules()


@cache
def _freeze_loaded_modules() -> None:
    """Exclude already loaded objects from garbage collection, once per process.

    A Python worker runs garbage collection after every task. A fit has thousands of short tasks,
    so rescanning NumPy, pandas and Arrow objects each time is a large share of the runtime.
    """
    gc.collect()
    gc.freeze()


def _serialize_totals(totals: dict[Hashable, np.ndarray]) -> bytes:
    """Pickle and compress ``totals``. Histograms are mostly zeros, so they compress well."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, _CODEC) as stream:
        stream.write(pickle.dumps(totals))
    return sink.getvalue().to_pybytes()


def _deserialize_totals(payloads: Iterable[bytes]) -> PartialSums:
    for payload in payloads:
        with pa.CompressedInputStream(pa.BufferReader(payload), _CODEC) as stream:
            yield from pickle.loads(stream.read()).items()


def _sum_by_key(parts: PartialSums) -> dict[Hashable, np.ndarray]:
    totals: dict[Hashable, np.ndarray] = {}
    for key, part in parts:
        if key in totals:
            totals[key] += part
        else:
            totals[key] = part
    return totals
