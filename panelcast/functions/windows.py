"""Window expressions partitioned by series and ordered by date.

Window sizes and offsets are in rows, not days. Use these on DataFrames deduplicated by series and
date, so partition size is bounded by the number of dates, however often a series was downloaded.
All share the same partitioning and ordering, so together they need only one shuffle and one sort.
"""

from panelcast.functions.numeric import log_ratio

SERIES_KEY = "series_id"
EXPANDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Differences below this fraction of the sum of squares are rounding error, meaning zero variance.
_ROUNDING_TOLERANCE = "4e-15"


def over(expression: str, frame: str = "", by: str = SERIES_KEY) -> str:
    """Evaluate ``expression`` over a window partitioned on ``by`` and ordered by date."""
    return f"{expression} OVER (PARTITION BY {by} ORDER BY date {frame})"


def lag_value(value: str, offset: int = 1, by: str = SERIES_KEY) -> str:
    """Return ``value`` from ``offset`` rows before the current row."""
    return over(f"lag({value}, {offset})", by=by)


def lead_value(value: str, offset: int = 1, by: str = SERIES_KEY) -> str:
    """Return ``value`` from ``offset`` rows after the current row."""
    return over(f"lead({value}, {offset})", by=by)


def latest_value(value: str, by: str = SERIES_KEY) -> str:
    """Forward-fill ``value`` with the last non-null value up to and including the current row."""
    return over(f"last({value}, true)", EXPANDING_FRAME, by)


def first_non_null(value: str, by: str = SERIES_KEY) -> str:
    """Return the first non-null ``value`` in the series.

    After a forward fill only leading nulls remain, and this is their next non-null value. Using it
    avoids the second, descending sort that a general backward fill needs.
    """
    return over(f"first({value}, true)", UNBOUNDED_FRAME, by)


def log_return(price: str, by: str = SERIES_KEY) -> str:
    """Compute the log return since the previous row."""
    return log_ratio(price, lag_value(price, 1, by))


def mean_log_return(price: str, window_size: int, by: str = SERIES_KEY) -> str:
    """Compute the rolling mean log return. The sum telescopes, so only two prices are needed."""
    return f"({log_ratio(price, lag_value(price, window_size, by))} / {window_size})"


def pct_change(value: str, by: str = SERIES_KEY) -> str:
    """Compute the fractional change since the previous row."""
    return f"(try_divide({value}, {lag_value(value, 1, by)}) - 1)"


def forward_return(price: str, offset: int, by: str = SERIES_KEY) -> str:
    """Compute the log return over the next ``offset`` rows."""
    return log_ratio(lead_value(price, offset, by), price)


def rolling_mean(value: str, window_size: int, by: str = SERIES_KEY) -> str:
    """Compute the rolling mean; null unless the window has ``window_size`` non-null values."""
    return f"({_over_complete_window(f'sum(DOUBLE({value}))', value, window_size, by)} / {window_size})"


def rolling_volatility(value: str, window_size: int, by: str = SERIES_KEY) -> str:
    """Compute the rolling sample standard deviation; null if any value in the window is missing."""
    return _over_complete_window(f"stddev_samp({value})", value, window_size, by)


def return_volatility(
    price: str, returns: str, window_size: int, by: str = SERIES_KEY
) -> str:
    """Compute :func:`rolling_volatility` of ``returns``, the log returns of a gap-free ``price``.

    Spark recomputes a sliding window aggregate for every row. The mean can be derived from prices,
    so only a sum of squares is aggregated, which is much cheaper than a full standard deviation.
    """
    sum_squares = over(f"sum({returns} * {returns})", _rolling_frame(window_size), by)
    centered_sum_squares = f"({sum_squares} - {window_size} * pow({mean_log_return(price, window_size, by)}, 2))"
    return f"IF({centered_sum_squares} <= {_ROUNDING_TOLERANCE} * {sum_squares}, 0, sqrt({centered_sum_squares} / {window_size - 1}))"


def ratio_to_rolling_mean(value: str, window_size: int, by: str = SERIES_KEY) -> str:
    """Divide ``value`` by its rolling mean; null where that mean is zero."""
    return f"try_divide({value}, {rolling_mean(value, window_size, by)})"


def _rolling_frame(window_size: int) -> str:
    return f"ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"


def _over_complete_window(
    expression: str, value: str, window_size: int, by: str
) -> str:
    non_null_count = over(f"count({value})", _rolling_frame(window_size), by)
    return f"IF({non_null_count} = {window_size}, {over(expression, _rolling_frame(window_size), by)}, NULL)"
