"""Column name sanitization and number formatting."""

import re

UNSAFE_CHAR_PATTERN = "[^A-Za-z0-9_]"


def sanitize_name(name: str) -> str:
    """Sanitize a Python string for use as a column name, replacing unsafe characters with ``_``."""
    return re.sub(UNSAFE_CHAR_PATTERN, "_", name)


def sanitize_name_expr(column: str) -> str:
    """Build the SQL equivalent of :func:`sanitize_name`, for names stored as column values."""
    return f"regexp_replace({column}, '{UNSAFE_CHAR_PATTERN}', '_')"


def format_fixed_point(value: str, decimals: int) -> str:
    """Format ``value`` to exactly ``decimals`` places. Rounding first avoids a negative zero."""
    return f"format_string('%.{decimals}f', round({value}, {decimals}))"


def format_percentage(count: str, total: str) -> str:
    """Format ``count / total`` as a percentage (``53.13%``). Integer math rounds ties exactly."""
    basis_points = f"(({count} * 20000 + {total}) DIV (2 * {total}))"
    return f"format_string('%.2f%%', {basis_points} / 100)"
