"""Repair and adjust as-traded prices so that they are comparable over time."""

from pyspark.sql import DataFrame

from panelcast.functions.expressions import literal
from panelcast.functions.windows import lead_value, lag_value
from panelcast.operators.bars import BAR_KEY, PRICES
from panelcast.operators.relational import add_columns, replace_columns, select

# A bar quoted in cents rather than dollars, or the reverse, is off by this factor. The tolerance
# allows for a real price move of up to 20% on the same day.
UNIT_RATIO = 100.0
UNIT_TOLERANCE = (80, 120)


def detect_unit_errors(bars: DataFrame) -> DataFrame:
    """Add the adjacent closes and ``unit_factor``, the multiplier that corrects the bar's unit.

    A bar is only flagged if it differs from both adjacent bars by about 100x, in the same
    direction. Adjacent closes are compared before repair, so one repair never triggers another.
    """
    low, high = UNIT_TOLERANCE
    adjacent_closes = ("prev_close", "next_close")
    is_too_high = " AND ".join(
        f"close / {column} BETWEEN {low} AND {high}" for column in adjacent_closes
    )
    is_too_low = " AND ".join(
        f"{column} / close BETWEEN {low} AND {high}" for column in adjacent_closes
    )
    return add_columns(
        add_columns(
            bars, prev_close=lag_value("close"), next_close=lead_value("close")
        ),
        unit_factor=(
            f"CASE WHEN {is_too_high} THEN {literal(1 / UNIT_RATIO)}"
            f" WHEN {is_too_low} THEN {literal(UNIT_RATIO)} ELSE 1 END"
        ),
    )


def repair_prices(bars: DataFrame) -> DataFrame:
    """Return only the bars with unit errors, with raw and adjacent closes and corrected prices."""
    flagged_bars = add_columns(
        detect_unit_errors(bars).filter("unit_factor <> 1"), raw_close="close"
    )
    return select(
        flagged_bars,
        *BAR_KEY,
        "raw_close",
        "prev_close",
        "next_close",
        "unit_factor",
        **{name: f"{name} * unit_factor" for name in (*PRICES, "adj_close")},
    )


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Repair unit errors, then scale all bars by ``adj_close / close`` for splits and dividends."""
    factors = select(
        detect_unit_errors(bars),
        *BAR_KEY,
        *PRICES,
        "volume",
        "unit_factor",
        adj_factor="adj_close / close",
    )
    return replace_columns(
        factors, **{n: f"{n} * unit_factor * adj_factor" for n in PRICES}
    )
