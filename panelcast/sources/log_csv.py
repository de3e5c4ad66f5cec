"""Read and write the forecast log as CSV, one file per series, for spreadsheets and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import literal
from panelcast.functions.numeric import finite_or_null
from panelcast.functions.text import sanitize_name
from panelcast.operators.forecast_log import RUN_ORDER
from panelcast.operators.log_text import LINE_COLUMNS
from panelcast.operators.relational import (
    add_columns,
    aggregate,
    select,
    repartition_by_keys,
)
from panelcast.schemas import log_csv_schema
from panelcast.settings import TARGETS, Targets
from panelcast.sources import filesystem
from panelcast.sources.versions import Version, TableVersions
from panelcast.workspace import materialize

# Spark uses the Hive default partition name for an empty series ID.
_EXPORT_FOLDER_PATTERN = literal(
    "/series=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*)/[^/]*$"
)

_BLOCK_KEY = ["file_path", "block"]
_CARRIAGE_RETURN = literal(r"\r\z")

_CSV_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "maxRecordsPerFile": 0,
}


def export_log(log: DataFrame, path: str, targets: Targets = TARGETS) -> None:
    """Write a deduplicated log to ``series=<id>/*.csv``, with rows sorted in run order.

    Each export is a new version under ``path`` and fully replaces the previous one. Series IDs are
    percent-encoded to be safe on any file system. A file has at most one line per calendar day.
    """
    column_exprs = {
        name: (
            finite_or_null(sanitize_name(name))
            if data_type == "DOUBLE"
            else sanitize_name(name)
        )
        for name, data_type in log_csv_schema(targets).items()
    }
    partitioned_df = repartition_by_keys(
        add_columns(log, series="url_encode(series_id)"), "series"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "series", *RUN_ORDER, "as_of_close_date"
    )
    writer = select(sorted_df, "series", **column_exprs).write.partitionBy("series")
    versions = TableVersions(log.sparkSession, path)
    latest_version = versions.latest()
    folder = latest_version.next_folder()
    writer.options(**_CSV_OPTIONS).csv(f"{versions.path}/{folder}")
    versions.publish(Version(latest_version.number + 1, {"": [folder]}, {}, {}))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the latest export at ``path`` using :func:`read_log_lines`."""
    version = TableVersions(spark, path).latest()
    if not version.number:
        raise FileNotFoundError(f"nothing has been exported to {path}")
    return read_log_lines(
        spark, filesystem.escape(f"{path}/{version.partitions[''][0]}")
    )


def read_log_lines(
    spark: SparkSession, path: str, series_id: str | None = None
) -> DataFrame:
    """Recursively read the ``*.csv`` logs at ``path``, one row per line; see :mod:`~.operators.log_text`.

    Large files are split into blocks and read by several tasks. Lines are numbered within each
    task, then joined to per-block metadata to get their line number in the file and its header.

    The files have no series column. The ID is taken from ``series_id`` if provided, otherwise from
    the export partition folder, falling back to the file name.
    """
    text_df = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    # Materialize to keep the generated IDs stable, as they depend on how blocks are assigned to tasks.
    lines = materialize(
        select(
            text_df,
            file_path="_metadata.file_path",
            block="_metadata.file_block_start",
            running="monotonically_increasing_id()",
            line=f"regexp_replace(value, {_CARRIAGE_RETURN}, '')",
        )
    )
    first_line_aggs = {"first": "min(running)", "first_line": "min_by(line, running)"}
    file_window = "OVER (PARTITION BY file_path ORDER BY block)"
    block_metadata = select(
        aggregate(lines, _BLOCK_KEY, size="count(*)", **first_line_aggs),
        *_BLOCK_KEY,
        series_id=_extract_series_id() if series_id is None else literal(series_id),
        header=f"first(first_line) {file_window}",
        offset=f"sum(size) {file_window} - size - first + 1",
    )
    numbered_lines = add_columns(
        lines.join(block_metadata, _BLOCK_KEY), line_no="INT(running + offset)"
    )
    return select(numbered_lines, *LINE_COLUMNS)


def _extract_series_id() -> str:
    decoded_path = _decode_path("file_path")
    partition_value = _decode_path(
        f"regexp_extract({decoded_path}, {_EXPORT_FOLDER_PATTERN})"
    )
    file_stem = f"regexp_extract({decoded_path}, '([^/]*)[.]csv$')"
    return f"IF({decoded_path} RLIKE {_EXPORT_FOLDER_PATTERN}, url_decode({partition_value}), {file_stem})"


def _decode_path(path_expr: str) -> str:
    """Build SQL that percent-decodes a URI or partition folder name, preserving literal plus signs."""
    return f"url_decode(replace({path_expr}, '+', '%2B'))"
