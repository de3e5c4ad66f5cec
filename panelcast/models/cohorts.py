"""Cohort statistics computed before pooled training grows the first tree.

A *cohort* is a set of training rows, such as one fold. Cohorts may overlap, so each has its own
boolean flag column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from panelcast.functions.expressions import rows_checksum, struct_of
from panelcast.models.bundle import to_column_matrix, unpack_features
from panelcast.models.params import Objective
from panelcast.models.quantiles import RadixSelect, quantile_ranks
from panelcast.models.totals import PartialSums, total_by_key
from panelcast.operators.relational import select
from panelcast.settings import FEATURES

# Bits resolved per radix pass. Label quantiles are exact; bin edges only need the leading bits.
_LABEL_RADIX_BITS = (16, 16, 16, 16)
_EDGE_RADIX_BITS = (13, 7, 7, 7)

# Allowed rank error of a bin edge, as a fraction of the rows per bin.
_EDGE_TOLERANCE = 0.25


class Cohort(NamedTuple):
    """A cohort's flag column, row count and per-feature bin edges.

    For each model, ``start`` is the base score (best constant) and ``unit`` is the label range.
    """

    flag: str
    train_rows: int
    trained_through: date
    edges: np.ndarray
    start: np.ndarray
    unit: np.ndarray


def count_cohorts(
    df: DataFrame, flag_cols: Mapping[int, str], label_cols: Sequence[str]
) -> dict[int, Row]:
    """Return the row count, latest date, checksum and label statistics per non-empty cohort."""
    checksum = rows_checksum(["date", "features", *label_cols])
    aggs = {"n": "count(*)", "through": "max(date)", "digest": checksum}
    aggs |= {
        f"{fn}_{col}": f"{fn}({col})"
        for fn in ("avg", "min", "max")
        for col in label_cols
    }
    cohort_aggs = {
        flag: struct_of(
            {name: f"{expr} FILTER (WHERE {flag})" for name, expr in aggs.items()}
        )
        for flag in flag_cols.values()
    }
    stats = select(df, **cohort_aggs).first()
    return {key: stats[flag] for key, flag in flag_cols.items() if stats[flag].n}


def profile_cohorts(
    df: DataFrame,
    num_tasks: int,
    flag_cols: Mapping[int, str],
    cohort_stats: Mapping[int, Row],
    objectives: Sequence[Objective],
    max_bins: int,
) -> dict[int, Cohort]:
    """Compute each cohort's feature and label quantiles in a few radix-select passes."""
    quantile_objectives = [
        objective for objective in objectives if objective.level is not None
    ]
    edge_levels = np.arange(1, max_bins) / max_bins

    def build_selectors(n: int) -> list[RadixSelect]:
        label_ranks = quantile_ranks(
            np.array([[o.level] for o in quantile_objectives]), n
        )
        label_selectors = [
            RadixSelect(ranks, _LABEL_RADIX_BITS) for ranks in label_ranks
        ]
        edge_ranks = quantile_ranks(edge_levels, n)
        tol = int(_EDGE_TOLERANCE * n / max_bins)
        return label_selectors + [
            RadixSelect(edge_ranks, _EDGE_RADIX_BITS, tol) for _ in FEATURES
        ]

    cohort_selectors = {
        key: build_selectors(stats.n) for key, stats in cohort_stats.items()
    }

    def count_batch(batch: pa.RecordBatch) -> PartialSums:
        labels = to_column_matrix(
            batch, [objective.horizon for objective in quantile_objectives]
        )
        columns = [*labels, *unpack_features(batch["features"])]
        for key, selectors in cohort_selectors.items():
            row_ids = np.flatnonzero(batch[flag_cols[key]])
            for index, (selector, column) in enumerate(zip(selectors, columns)):
                if not selector.done and len(counts := selector.count(column[row_ids])):
                    yield (key, index), counts

    while not all(s.done for selectors in cohort_selectors.values() for s in selectors):
        for (key, index), counts in total_by_key(df, num_tasks, count_batch).items():
            cohort_selectors[key][index].narrow(counts)

    cohorts = {}
    for key, stats in cohort_stats.items():
        results = [selector.values for selector in cohort_selectors[key]]
        quantiles = {
            objective: value
            for objective, (value,) in zip(quantile_objectives, results)
        }
        ranges = [
            stats[f"max_{o.horizon}"] - stats[f"min_{o.horizon}"] for o in objectives
        ]
        cohorts[key] = Cohort(
            flag_cols[key],
            train_rows=stats.n,
            trained_through=stats.through,
            edges=np.array(results[len(quantile_objectives) :]),
            start=np.array(
                [quantiles.get(o, stats[f"avg_{o.horizon}"]) for o in objectives]
            ),
            unit=np.array([label_range or 1.0 for label_range in ranges]),
        )
    return cohorts
