"""General-purpose helpers for building SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime

# The dollar sign is escaped because Spark substitutes `${...}` even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | date | None) -> str:
    """Format a Python value as a typed SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"
    return str(value)


def literals(values: Iterable[str | float | date]) -> str:
    """Format ``values`` as comma-separated SQL literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def is_in(value: str, candidates: Iterable[str | float | date]) -> str:
    """Check whether ``value`` is one of the literal ``candidates``; false if there are none."""
    in_list = literals(candidates)
    return f"({value} IN ({in_list}))" if in_list else "false"


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry.

    A column is never aliased to itself: below a union, that can make Spark lose the output
    partitioning and add an extra shuffle.
    """
    return [
        (
            quoted(name)
            if expression in (name, quoted(name))
            else f"{expression} AS {quoted(name)}"
        )
        for name, expression in columns.items()
    ]


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct with the given field names and expressions."""
    return f"struct({', '.join(alias_columns(fields))})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into the given ``rows``, whose keys become columns."""
    return f"inline(array({', '.join(map(struct_of, rows))}))"


def explode_horizons(horizons: Iterable[str], /, **templates: str) -> str:
    """Generate one row per horizon, substituting its name for ``{horizon}`` in each template."""
    return inline_rows(
        {
            "horizon": literal(horizon),
            **{
                name: template.format(horizon=horizon)
                for name, template in templates.items()
            },
        }
        for horizon in horizons
    )


def case_when(
    conditions: Mapping[str | int | date, str], otherwise: str | int | None = None
) -> str:
    """Build a ``CASE`` expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )


def map_lookup(key: str, mapping: Mapping[str | int, str | float | date]) -> str:
    """Look up ``key`` in a ``mapping`` of literals, returning null if it is not found."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items()
    )
    return f"CASE {key} {branches} END" if branches else "NULL"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all ``columns`` are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def count_true(conditions: Iterable[str]) -> str:
    """Count how many ``conditions`` are true for each row."""
    return "(" + " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) + ")"


def rows_checksum(columns: Iterable[str], condition: str = "true") -> str:
    """Compute an order-independent checksum of rows matching ``condition``; null if none match."""
    return f"sum(IF({condition}, CAST(xxhash64({', '.join(columns)}) AS DECIMAL(28)), NULL))"
