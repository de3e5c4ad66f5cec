"""Parse forecast logs stored as CSV text.

Schemas vary between files and many were edited by hand, so each is parsed using its own header.
Spark's CSV reader requires one schema for all files and does not expose line numbers. Fields are
never quoted or padded. *Files* have the columns ``file_path``, ``series_id`` and ``content``.
*Lines* have the first two, a 1-based ``line_no``, the raw ``line`` and the file's ``header``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.functions.expressions import case_when, literal, literals
from panelcast.functions.numeric import finite_or_null
from panelcast.functions.text import sanitize_name, sanitize_name_expr
from panelcast.operators.relational import add_columns, select
from panelcast.schemas import log_csv_schema
from panelcast.settings import TARGETS, Targets

_LINE_END = literal(r"\r?\n")
_HEADER = f"split(content, {_LINE_END}, 2)[0]"
_SOURCE_COLUMNS = ("file_path", "line_no", "series_id")

LINE_COLUMNS = (*_SOURCE_COLUMNS, "line", "header")

# Spark's casts accept padding, partial dates and strings like "inf", so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_FIELD_PATTERNS = {
    "DATE": _DATE_PATTERN,
    "TIMESTAMP_NTZ": _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}(\.\d{1,6})?",
    "DOUBLE": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
}


def parse_header_names(files: DataFrame) -> DataFrame:
    """Return one row per file and column, with its sanitized name and a name collision flag."""
    headers = select(files, "file_path", header=_HEADER).filter("header <> ''")
    names = select(
        select(
            headers, "file_path", "posexplode(split(header, ',')) AS (pos, raw_name)"
        ),
        "file_path",
        column_no="pos + 1",
        raw_name="raw_name",
        clean_name=sanitize_name_expr("raw_name"),
    )
    return add_columns(
        names, collides="count(*) OVER (PARTITION BY file_path, clean_name) > 1"
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Split ``files`` into lines and repartition, since parsing costs far more than splitting."""
    with_header = add_columns(files, header=_HEADER)
    lines = select(
        with_header, "*", f"posexplode(split(content, {_LINE_END})) AS (pos, line)"
    )
    numbered = select(add_columns(lines, line_no="pos + 1"), *LINE_COLUMNS)
    return numbered.repartition("file_path", "line_no")


def parse_lines(lines: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """Parse each data line into typed columns, with a rejection ``reason`` if it is malformed."""
    csv_schema = log_csv_schema(targets)
    dtypes = {sanitize_name(name): dtype for name, dtype in csv_schema.items()}
    fields = add_columns(
        _get_data_lines(lines, list(csv_schema)), fields="split(line, ',')"
    )
    aligned = add_columns(
        fields, texts="transform(places, n -> coalesce(get(fields, n), ''))"
    )
    # Parse numbers in one transform; a parser per column is too much code for the JVM to compile.
    with_numbers = add_columns(
        aligned, numbers=f"transform(texts, text -> {_parse_field('text', 'DOUBLE')})"
    )
    value_exprs = {
        name: (
            f"get(numbers, {i})"
            if dtype == "DOUBLE"
            else _parse_field(f"get(texts, {i})", dtype)
        )
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    rejection_rules = {
        "wrong_field_count": "size(fields) <> width",
        **{
            f"invalid_{c}": f"{c} IS NULL AND get(texts, {i}) <> ''"
            for i, c in enumerate(dtypes)
        },
        **{
            f"missing_{name}": f"{name} IS NULL"
            for name in ("date_generated", "as_of_close_date")
        },
    }
    typed = add_columns(with_numbers, **value_exprs)
    return select(
        typed, *_SOURCE_COLUMNS, *dtypes, "line", reason=case_when(rejection_rules)
    )


def get_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_lines` that passed validation."""
    return parsed_lines.filter("reason IS NULL").drop("line", "reason")


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return malformed lines with their source, rejection reason and raw text."""
    return select(
        parsed_lines.filter("reason IS NOT NULL"), *_SOURCE_COLUMNS, "reason", "line"
    )


def _get_data_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Return non-empty data lines with header ``width`` and indices of ``columns`` (``places``)."""
    # Fast path: nearly all files have the standard header, which needs no index lookup.
    index_lookup = (
        f"transform(array({literals(columns)}), n -> INT(array_position(named, n)) - 1)"
    )
    is_standard_header = f"header = {literal(','.join(columns))}"
    return add_columns(
        add_columns(
            lines.filter("line_no > 1 AND line <> ''"), named="split(header, ',')"
        ),
        width="size(named)",
        places=f"IF({is_standard_header}, sequence(0, {len(columns) - 1}), {index_lookup})",
    )


def _parse_field(text: str, dtype: str) -> str:
    pattern = literal(rf"\A{_FIELD_PATTERNS[dtype]}\z")
    value = f"try_cast({text} AS {dtype})"
    return f"IF({text} RLIKE {pattern}, {finite_or_null(value) if dtype == 'DOUBLE' else value}, NULL)"


def parse_exported_lines(lines: DataFrame) -> DataFrame:
    """Return non-empty exported lines, including headers, with their date and empty field count."""
    return select(
        lines.filter("line <> ''"),
        "series_id",
        "line_no",
        as_of_close_date="try_cast(split_part(line, ',', 2) AS DATE)",
        empty_fields="size(filter(split(line, ','), field -> field = ''))",
        line="line",
    )
