"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.operators.relational import add_columns, shuffle_partitions
from panelcast.session import temporary_setting
from panelcast.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably and let Spark clean up its upstream shuffle files."""
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df.select("*"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_key``, using salting to handle key skew.

    ``df`` is salted by the expression ``salt_by``, and each lookup row is replicated only for the
    salts that occur with its key. ``df`` is read twice.
    """
    salt = f"pmod(xxhash64({salt_by}), {shuffle_partitions(df)})"
    salted_df = add_columns(df, _salt=salt)
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], how).drop("_salt")


def let(name: str, value: str, body: str) -> str:
    """Build SQL binding ``value`` to ``name`` in ``body``, to avoid recomputing it in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"
