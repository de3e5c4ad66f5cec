"""Forecast error metrics. They are averages, which Spark partially aggregates before a shuffle."""


def same_direction(actual: str, pred: str) -> str:
    """Check whether ``actual`` and ``pred`` have the same sign. Zero only matches zero."""
    return f"(signum({actual}) = signum({pred}))"


def in_interval(actual: str, lower: str, upper: str) -> str:
    """Check whether ``actual`` is in the closed interval. Never true if the bounds are inverted."""
    return f"({lower} <= {actual} AND {actual} <= {upper})"


def pinball_loss(actual: str, pred: str, quantile: str) -> str:
    """Compute the per-row pinball loss for the given ``quantile``."""
    error = f"({actual} - {pred})"
    return f"(IF({error} >= 0, {quantile}, 1 - {quantile}) * abs({error}))"


def fraction_where(condition: str) -> str:
    """Compute the fraction of rows where ``condition`` is true."""
    return f"avg(CAST({condition} AS DOUBLE))"


def mae(actual: str, pred: str) -> str:
    """Compute the mean absolute error."""
    return f"avg(abs({actual} - {pred}))"


def rmse(actual: str, pred: str) -> str:
    """Compute the root mean squared error, clamped so rounding cannot put it below the MAE."""
    return f"greatest(sqrt(avg(pow({actual} - {pred}, 2))), {mae(actual, pred)})"


def direction_accuracy(actual: str, pred: str) -> str:
    """Compute the fraction of forecasts with the correct sign."""
    return fraction_where(same_direction(actual, pred))


def interval_coverage(actual: str, lower: str, upper: str) -> str:
    """Compute the fraction of actuals inside the prediction interval."""
    return fraction_where(in_interval(actual, lower, upper))


def interval_width(lower: str, upper: str) -> str:
    """Compute the mean signed prediction interval width; inverted intervals count as negative."""
    return f"avg({upper} - {lower})"


def interval_loss(
    actual: str, lower: str, upper: str, quantiles: tuple[str, str]
) -> str:
    """Compute the mean pinball loss of both bounds. Unlike coverage, it penalizes excess width."""
    losses = (
        pinball_loss(actual, bound, quantile)
        for bound, quantile in zip((lower, upper), quantiles)
    )
    return f"avg(({' + '.join(losses)}) / 2)"
