"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

Pairwise overlaps are the product of the incidence matrix with its transpose. Nearly all entries
fall below the threshold, and are pruned using bounds derived from the set sizes:

- A row is dropped if it has too few shared shingles for its size to meet the threshold.
- Two rows can only link if they share a prefix column (Bayardo et al., 2007). So rows are grouped
  by *pivot*, the row with the highest ``commonness`` in their prefix columns, and two groups are
  multiplied only if they share a prefix column and their sizes allow a link.

Identical sets are deduplicated before the product. When only components are needed, each group is
first multiplied by its pivot alone. The rows linked to it, the *core*, are already connected and
need no pairwise comparison, so a large cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from panelcast.llm.components import connected_components
from panelcast.llm.frames import salted_join, settle
from panelcast.llm.incidence import build_incidence_matrix
from panelcast.llm.overlaps import BLOCK_ROWS, RIGHT, multiply
from panelcast.llm.shelves import SHARD_BYTES, ShardedCorpus
from panelcast.operators.relational import add_columns, aggregate, select, union_all

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    block_rows: int = BLOCK_ROWS,
    shelf_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased, and a text shorter than a shingle
    forms a single shingle. Returns one row per document with ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id in its connected component. ``count_links`` adds ``n_links``,
    the number of documents linked to it, which requires a blockwise product of every near-duplicate
    cluster with itself. Block and shard sizes never affect the result.

    Null or blank text has no links, and text is never truncated. Rows with a null ``doc_id`` are
    dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum ``text`` value. Other
    columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator()
    incidence = settle(
        build_incidence_matrix(
            ShardedCorpus.of(docs, shelf_bytes), shingle_words, ratio
        )
    )
    distinct_sets = aggregate(
        incidence.filter("size > 0"),
        ["digest"],
        original="min(doc_id)",
        copies="count(*)",
    )
    representatives = select(distinct_sets, "copies", doc_id="original")
    matrix = settle(incidence.filter("n_leading > 0").join(representatives, "doc_id"))
    operands = matrix.select("doc_id", "size", "copies", "columns")
    multiply_groups = partial(
        multiply, operands, threshold=ratio, block_rows=block_rows
    )

    members = settle(_group_by_pivot(matrix))
    link_dfs = []
    if not count_links:
        members, pivot_links = _find_cores(members, multiply_groups)
        link_dfs.append(pivot_links)
    link_dfs.append(
        settle(multiply_groups(members, _candidate_group_pairs(members, ratio)))
    )
    links = union_all(link_dfs)

    components = connected_components(links, "doc_id", "root")
    labels = distinct_sets.join(
        select(components, "component", original="node"), "original", "left"
    )
    output_exprs = {
        "n_shingles": "size",
        "component_id": "coalesce(component, original, doc_id)",
    }
    if count_links:
        link_counts = aggregate(links, ["doc_id"], partners="sum(n_links)")
        labels = labels.join(
            select(link_counts, "partners", original="doc_id"), "original", "left"
        )
        output_exprs["n_links"] = "coalesce(partners, 0) + coalesce(copies - 1, 0)"
    labelled_docs = salted_join(
        incidence.select("doc_id", "size", "digest"), labels, "digest", "doc_id", "left"
    )
    return select(labelled_docs, "doc_id", **output_exprs)


def _group_key(pivot: str, part: str) -> str:
    return f"struct({pivot} AS pivot, {part} AS part)"


def _group_by_pivot(matrix: DataFrame) -> DataFrame:
    """Return the rows that share a prefix column, with those columns and their pivot ``group``."""
    prefix_entries = select(
        matrix,
        "doc_id",
        "size",
        "commonness",
        n_columns="size(columns)",
        column="explode(slice(columns, 1, INT(n_leading)))",
    )
    pivot_expr = "max(struct(commonness, ~doc_id AS flipped_id))"
    pivots = aggregate(
        prefix_entries, ["column"], best=pivot_expr, rows="count(*)"
    ).filter("rows > 1")
    return aggregate(
        salted_join(prefix_entries, pivots, "column", "doc_id"),
        ["doc_id", "size", "n_columns"],
        group=_group_key("~max(best).flipped_id", "'rest'"),
        leading="collect_list(column)",
    )


def _find_cores(
    members: DataFrame, multiply_groups: Callable[[DataFrame, DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return ``members`` with each core split into its own group, and the links to the pivots."""
    pivot_key = _group_key("group.pivot", "'pivot'")
    group_pairs = select(
        members, doc_id="group.pivot", left=pivot_key, right="group"
    ).distinct()
    pivots = select(
        members.join(group_pairs, "doc_id"), "doc_id", "n_columns", group="left"
    )
    operands = settle(members.select(pivots.columns).union(pivots))
    links = settle(multiply_groups(operands, group_pairs.drop("doc_id")))

    members_with_links = members.join(links.filter(f"side = {RIGHT}"), "doc_id", "left")
    part_expr = "IF(side IS NULL AND doc_id <> group.pivot, 'rest', 'core')"
    member_columns = ("doc_id", "size", "n_columns", "leading")
    return (
        settle(
            select(
                members_with_links,
                *member_columns,
                group=_group_key("group.pivot", part_expr),
            )
        ),
        links,
    )


def _candidate_group_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``left`` and ``right`` group pairs that pass the prefix and size filters.

    Sets of sizes ``a`` and ``b`` need an overlap of ``t / (1 + t) * (a + b)``, and the overlap
    cannot exceed the column count of either row.
    """
    prefix_entries = add_columns(members, column="explode(leading)")
    bounds_expr = "struct(group, min(size) AS size, max(n_columns) AS n_columns)"
    group_bounds = settle(
        aggregate(prefix_entries, ["column", "group"], a=bounds_expr).drop("group")
    )
    pairs = salted_join(
        group_bounds, select(group_bounds, "column", b="a"), "column", "a.group"
    )
    numerator, denominator = threshold.as_integer_ratio()
    size_filter = f"least(a.n_columns, b.n_columns) * {numerator + denominator}L >= {numerator} * (a.size + b.size)"
    is_canonical_pair = (
        "a.group < b.group OR a.group = b.group AND a.group.part = 'rest'"
    )
    return select(
        pairs.filter(size_filter).filter(is_canonical_pair),
        left="a.group",
        right="b.group",
    ).distinct()
