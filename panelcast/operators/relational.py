"""Projection, aggregation and join helpers shared by all other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from panelcast.errors import MissingColumnsError
from panelcast.functions.expressions import alias_columns, quoted

MAX_BROADCAST_KEYS = 200_000


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema, which the optimizer prunes from the plan."""
    return select(
        spark.range(0), **{n: f"CAST(NULL AS {t})" for n, t in schema.items()}
    ).limit(0)


def select(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the ``kept`` columns, followed by ``derived`` ones given as ``name="expression"``."""
    return df.selectExpr(*kept, *alias_columns(derived))


def add_columns(df: DataFrame, /, **derived: str) -> DataFrame:
    """Append columns given as ``name="expression"``."""
    return select(df, "*", **derived)


def replace_columns(df: DataFrame, /, **derived: str) -> DataFrame:
    """Replace existing columns, preserving their order, and append any new ones."""
    return select(df, **{**{name: quoted(name) for name in df.columns}, **derived})


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute measures given as ``name="aggregate expression"``."""
    return df.groupBy(*keys).agg(*map(expr, alias_columns(measures)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **measures: str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by`` and adding any ``measures``.

    Uses an aggregation instead of a ranking window: each input partition emits at most one
    candidate per key, so a key with millions of versions causes no skew after the shuffle.
    Nulls sort first. Tied rows are expected to be exact duplicates.
    """
    value_columns = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Aggregating each column separately keeps buffers fixed-width, allowing hash aggregation.
        latest_exprs = {
            name: f"max_by({quoted(name)}, {order_by[0]})" for name in value_columns
        }
        latest = aggregate(df, keys, **latest_exprs, **measures)
        return select(latest, *map(quoted, df.columns), *measures)
    latest_row_expr = f"max_by(struct({', '.join(map(quoted, value_columns))}), struct({', '.join(order_by)}))"
    latest = aggregate(df, keys, _winner=latest_row_expr, **measures)
    columns = (
        ("_winner." if name in value_columns else "") + quoted(name)
        for name in df.columns
    )
    return select(latest, *columns, *measures)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before work that is expensive relative to the data size.

    The partition count is explicit because AQE would otherwise coalesce partitions by byte size.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row ``count`` is within the limit. Assumes narrow ``rows``."""
    return broadcast(rows) if count <= MAX_BROADCAST_KEYS else rows


def filter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi-join to ``keys`` on all its columns, broadcasting small key sets to avoid a shuffle."""
    return df.join(broadcast_if_small(keys, key_count), keys.columns, "left_semi")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, rows_per_salt: int
) -> DataFrame:
    """Inner-join ``rows`` to a ``lookup`` with one row per ``key``, salting hot keys to limit skew.

    The lookup row of a hot key is replicated once per ``rows_per_salt`` matching rows.
    """
    salt_counts = aggregate(
        rows, [key], _salts=f"CAST(ceil(count(*) / {rows_per_salt}) AS INT)"
    )
    hot_keys = salt_counts.filter("_salts > 1")
    hot_keys = broadcast_if_small(hot_keys, hot_keys.count())
    n_salts = "coalesce(_salts, 1)"
    salted_rows = select(
        rows.join(hot_keys, key, "left"),
        "* EXCEPT (_salts)",
        _salt=f"pmod(hash({row_id}), {n_salts})",
    )
    salted_lookup = select(
        lookup.join(hot_keys, key, "left"),
        "* EXCEPT (_salts)",
        _salt=f"explode(sequence(0, {n_salts} - 1))",
    )
    return (
        repartition_by_keys(salted_rows, key, "_salt")
        .join(salted_lookup.hint("merge"), [key, "_salt"])
        .drop("_salt")
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` naming ``source`` if any required column is missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
