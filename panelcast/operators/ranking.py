"""Exact ranks and quantiles of groups too large for one task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from panelcast.functions.expressions import literal, struct_of
from panelcast.operators.relational import add_columns, aggregate, select
from panelcast.workspace import materialize

# A column name and a quantile level between 0 and 1.
Quantile = tuple[str, float]

_SKETCH_INTERVALS = 1_000


def with_rank(df: DataFrame, group_key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based ``rank`` per ``group_key``, in ascending order of the ``order_by`` columns.

    Rows are range-partitioned, numbered within each partition and offset by the row counts of the
    preceding partitions. End ``order_by`` with a unique column so that ties can be split as well.
    """
    # Range boundaries are sampled, so materialize to keep them stable across the two reads.
    partitioned = materialize(
        add_columns(
            df.repartitionByRange(group_key, *order_by), _range="spark_partition_id()"
        )
    )
    offsets = select(
        aggregate(partitioned, [group_key, "_range"], _rows="count(*)"),
        group_key,
        "_range",
        _offset=f"sum(_rows) OVER (PARTITION BY {group_key} ORDER BY _range) - _rows",
    )
    window_spec = f"(PARTITION BY {group_key}, _range ORDER BY {', '.join(order_by)})"
    return select(
        partitioned.join(offsets, [group_key, "_range"]),
        *df.columns,
        rank=f"_offset + row_number() OVER {window_spec}",
    )


def quantile_rank(level: float, size: str) -> str:
    """Return SQL for the lowest rank with at least ``level`` of ``size`` values at or below it."""
    fraction = Fraction(str(level))
    return (
        f"((BIGINT({size}) * {fraction.numerator} - 1) DIV {fraction.denominator} + 1)"
    )


def compute_exact_quantiles(
    df: DataFrame, quantiles: Iterable[Quantile]
) -> dict[Quantile, float]:
    """Compute the value at :func:`quantile_rank` for each column and level, without a sort.

    Each pass builds a quantile sketch of the values between two bounds that enclose the quantile,
    then uses exact counts to locate it between two of the sketch's cut points. This reduces the
    candidates by about 300x, so a trillion rows take six passes. The columns must contain at least
    one value and no NaN.
    """
    bounds = dict.fromkeys(quantiles, (-math.inf, math.inf))
    while unresolved := [
        quantile for quantile, (low, high) in bounds.items() if low < high
    ]:
        sketch_exprs = (
            _quantile_sketch_expr(column, level, *bounds[column, level])
            for column, level in unresolved
        )
        for quantile, sketch in zip(unresolved, df.selectExpr(*sketch_exprs).first()):
            bounds[quantile] = _narrow_bounds(sketch, *bounds[quantile])
    return {quantile: low for quantile, (low, _) in bounds.items()}


def _quantile_sketch_expr(column: str, level: float, low: float, high: float) -> str:
    value_in_bounds = (
        f"IF({column} > {literal(low)} AND {column} < {literal(high)}, {column}, NULL)"
    )
    rank_offset = f"count_if({column} <= {literal(low)})"
    levels_csv = ",".join(
        str(index / _SKETCH_INTERVALS) for index in range(_SKETCH_INTERVALS + 1)
    )
    levels_array = f"CAST(split('{levels_csv}', ',') AS ARRAY<DOUBLE>)"
    return struct_of(
        {
            "size": f"count({value_in_bounds})",
            "rank": f"{quantile_rank(level, f'count({column})')} - {rank_offset}",
            "marks": f"percentile_approx({value_in_bounds}, {levels_array}, {4 * _SKETCH_INTERVALS})",
        }
    )


def _narrow_bounds(sketch: Row, low: float, high: float) -> tuple[float, float]:
    if sketch.rank < 1:
        return low, low
    if sketch.rank > sketch.size:
        return high, high
    index = sketch.rank * _SKETCH_INTERVALS // sketch.size
    return (
        sketch.marks[max(index - 1, 0)],
        sketch.marks[min(index + 2, _SKETCH_INTERVALS)],
    )
