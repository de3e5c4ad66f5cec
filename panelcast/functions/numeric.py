"""Numeric expressions for prices and returns. Missing values are always represented as null."""

# Spark sorts NaN above infinity, so one comparison with this constant rules out both.
_INFINITY = "CAST('Infinity' AS DOUBLE)"


def is_finite(*values: str) -> str:
    """Check whether all values are finite. Returns null if any is null and the rest are finite."""
    return "(" + " AND ".join(f"abs({value}) < {_INFINITY}" for value in values) + ")"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def valid_price_or_null(price: str) -> str:
    """Return ``price`` if it is finite and positive, otherwise null."""
    return f"IF({price} > 0 AND {price} < {_INFINITY}, {price}, NULL)"


def valid_volume_or_null(volume: str) -> str:
    """Replace a negative ``volume`` with null. Zero is valid and means a day without trades."""
    return f"IF({volume} >= 0, {volume}, NULL)"


def log_ratio(end_price: str, start_price: str) -> str:
    """Compute the log return from ``start_price`` to ``end_price``."""
    return f"ln(try_divide({end_price}, {start_price}))"


def intraday_range(high: str, low: str, close: str) -> str:
    """Compute the high-low range as a fraction of the closing price."""
    return f"try_divide(({high}) - ({low}), {close})"


def return_to_price(last_close: str, log_return: str) -> str:
    """Convert ``log_return`` to a price, starting from ``last_close``."""
    return f"(({last_close}) * exp({log_return}))"
