"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.functions.expressions import inline_rows
from panelcast.llm.frames import salted_join, settle
from panelcast.operators.relational import aggregate, select

_BIDIRECTIONAL_EDGES = inline_rows(
    [{"node": "high", "other": "low"}, {"node": "low", "other": "high"}]
)


def connected_components(
    pairs: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest reachable id (the root).

    Iterations never increase the edge count, and neighbours are aggregated rather than collected,
    so high-degree nodes are safe. The number of iterations is logarithmic in the component size.
    """
    ordered = select(
        pairs,
        high=f"greatest({src_column}, {dst_column})",
        low=f"least({src_column}, {dst_column})",
    )
    edges = settle(ordered.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(settle(_large_star(edges))))
    return select(edges, node="high", component="low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate(edges, ["high"], least="min(low)").withColumnRenamed(
        "high", "low"
    )
    with_min_neighbour = salted_join(edges, min_neighbours, "low", "high", "left")
    return select(with_min_neighbour, "high", low="coalesce(least, low)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = salted_join(
        edges, aggregate(edges, ["high"], least="min(low)"), "high", "low"
    )
    return select(
        with_min_neighbour, high="IF(low = least, high, low)", low="least"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = aggregate(
        select(edges, _BIDIRECTIONAL_EDGES),
        ["node"],
        least="min(other)",
        degree="count(*)",
    )
    return nodes.filter("least < node AND degree > 1").count() == 0
