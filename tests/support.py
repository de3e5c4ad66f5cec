"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.schemas import TABLES, to_ddl
from panelcast.sources.stored import StoredTable
from tests.odd_tables import make_arrow_table


def get_data_dir(name: str) -> str:
    """Return the path to a generated dataset, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(query).to_arrow_table()


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid Python worker overhead."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(TABLES[name]))


def values(df: DataFrame, *expressions: str, order_by: str | None = None) -> list:
    """Collect one scalar per row, or one tuple per row for multiple expressions.

    Results are sorted by value unless ``order_by`` is given.
    """
    ordered_df = df.orderBy(order_by) if order_by else df
    rows = [tuple(row) for row in ordered_df.selectExpr(*expressions).collect()]
    if not order_by:
        rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(expressions) > 1 else [row[0] for row in rows]


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a pandas DataFrame with dates as ``datetime.date`` objects."""
    return _to_arrow_table(data).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-12, atol=tolerance, equal_nan=True
            )
            matches &= np.equal(actual_col.is_null(), expected_col.is_null())
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not matches.all():
            first_mismatch = [int(np.argmin(matches))]
            raise AssertionError(
                f"{field.name} differs in {np.sum(~matches)} rows, first in\n"
                f"{actual.take(first_mismatch).to_pylist()}, expected\n{expected.take(first_mismatch).to_pylist()}"
            )


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def read_last_write(stored_table: StoredTable) -> DataFrame:
    """Read only the files added by the latest write to ``stored_table``."""
    version = stored_table.versions.latest()
    reader = stored_table.spark.read.schema(to_ddl(version.columns))
    return reader.parquet(f"{stored_table.path}/write_no={version.number}")


def track_scanned_partitions(
    monkeypatch: pytest.MonkeyPatch, stored_table: StoredTable
) -> set[str]:
    """Spy on ``stored_table`` and return a set updated with each scanned partition's period."""
    periods, original_scan = set(), stored_table._scan

    def record_scan(columns, partitions):
        periods.update(name.partition("_")[0] for name in partitions)
        return original_scan(columns, partitions)

    monkeypatch.setattr(stored_table, "_scan", record_scan)
    return periods
