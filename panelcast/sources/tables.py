"""Readers for the input tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from panelcast.functions.expressions import quoted
from panelcast.operators.relational import empty_table, require_columns, select
from panelcast.schemas import TABLES, Schema, to_ddl
from panelcast.sources import filesystem

FILE_FORMATS = ("parquet", "csv")

# These may be absent, meaning there are no known earnings dates or no forecasts yet.
OPTIONAL_TABLES = ("earnings_dates", "forecast_log")

# A log written with other horizons or quantiles lacks some columns; they read as null.
_REQUIRED_COLUMNS = {
    "forecast_log": ("series_id", "as_of_close_date", "date_generated")
}

# Accept Python's spelling of NaN and infinity. Any other malformed field is an error.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def read_table(
    spark: SparkSession, name: str, path: str | None, file_format: str = "parquet"
) -> DataFrame:
    """Read the input table ``name`` from ``path`` with its declared schema.

    Spark would silently fill a missing column with nulls, so the columns are validated first. A
    missing optional table reads as empty; a corrupt one still fails.
    """
    schema = TABLES[name]
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file format must be one of {FILE_FORMATS}, got {file_format!r}"
        )
    if name in OPTIONAL_TABLES and (path is None or not filesystem.exists(spark, path)):
        return empty_table(spark, schema)

    try:
        inferred_df = spark.read.load(path, format=file_format, header=True)
    except AnalysisException as error:
        has_no_files = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if has_no_files and name in OPTIONAL_TABLES:
            return empty_table(spark, schema)
        raise
    require_columns(inferred_df.columns, _REQUIRED_COLUMNS.get(name, schema), path)
    if file_format == "parquet":
        return spark.read.schema(to_ddl(schema)).parquet(path)
    return _typed_csv(spark.read, path, inferred_df.columns, schema)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_table(spark, name, table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    name: str,
    path: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the table ``name`` as a stream from a directory or a single file.

    CSV files must all have the same header, and at least one must already exist.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_file(spark, path):
        # Spark's file stream source only accepts directories and glob patterns.
        path = f"{filesystem.escape(path[:-1])}[{path[-1]}]"
    # By default Spark skips files over a week older than the newest, even if they just arrived.
    reader = reader.option("maxFileAge", "36500d")
    if file_format == "parquet":
        return reader.schema(to_ddl(TABLES[name])).parquet(path)
    header = spark.read.csv(path, header=True).columns
    require_columns(header, _REQUIRED_COLUMNS.get(name, TABLES[name]), path)
    return _typed_csv(reader, path, header, TABLES[name])


def _typed_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    header: list[str],
    schema: Schema,
) -> DataFrame:
    # CSV schemas are positional, so use the header's column order, which all files must share.
    csv_schema = {column: schema.get(column, "STRING") for column in header}
    typed_df = reader.csv(path, to_ddl(csv_schema), **_CSV_OPTIONS)
    columns = {
        n: quoted(n) if n in csv_schema else f"CAST(NULL AS {t})"
        for n, t in schema.items()
    }
    return select(typed_df, **columns)
