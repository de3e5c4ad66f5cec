"""Detect price feed incidents that distort features or logged forecasts."""

from pyspark.sql import DataFrame

from panelcast.functions.expressions import all_not_null, literal
from panelcast.functions.windows import EXPANDING_FRAME, lead_value, lag_value, over
from panelcast.operators.bars import find_bar_revisions, clean_values
from panelcast.operators.relational import add_columns, aggregate, select

# A restatement rescales the middle 80% of its revised closes by one factor, within the tolerance.
MIN_RESTATED_BARS = 10
RESTATEMENT_TOLERANCE = 0.01

MIN_HALTED_BARS = 2


def detect_split_restatements(
    deliveries: DataFrame,
    min_bars: int = MIN_RESTATED_BARS,
    tolerance: float = RESTATEMENT_TOLERANCE,
) -> DataFrame:
    """Find downloads that rescaled a series' past closes by one ``factor``, e.g. after a split.

    Requires ``min_bars`` revised closes, or two if they include the series' first close. Forecasts
    logged before such a download use the old price scale, so their realised returns are off by that
    factor. A download has one row per series and date, so the number of dates bounds each group.
    """
    revisions = find_bar_revisions(deliveries).filter("new_close <> old_close")
    downloads = aggregate(
        revisions,
        ["series_id", "fetched_at"],
        n_bars="count(*)",
        first_date="min(date)",
        last_date="max(date)",
        ratios="percentile(new_close / old_close, array(0.1, 0.5, 0.9))",
    )
    valid_closes = clean_values(deliveries).filter("close IS NOT NULL")
    start_dates = aggregate(valid_closes, ["series_id"], series_start="min(date)")
    tolerance_lit = literal(tolerance)
    is_uniform_rescale = f"ratios[2] / ratios[0] - 1 <= {tolerance_lit} AND abs(ratios[1] - 1) > {tolerance_lit}"
    rescaled = downloads.filter(is_uniform_rescale).join(start_dates, "series_id")
    restated = rescaled.filter(
        f"n_bars >= {min_bars} OR n_bars > 1 AND first_date = series_start"
    )
    return select(restated, "* EXCEPT (ratios, series_start)", factor="ratios[1]")


def detect_trading_halts(bars: DataFrame, min_bars: int = MIN_HALTED_BARS) -> DataFrame:
    """Find runs of bars with zero volume and an unchanged close, and each run's reopening return.

    Bars with a null close or volume are ignored, so they neither count towards nor end a run. A
    halt gives the models returns of exactly zero, and a long one makes the volume ratio null, so
    the series cannot be scored. ``reopen_ret`` is null while the halt is ongoing.
    """
    flagged = add_columns(
        bars.filter(all_not_null(["close", "volume"])),
        halted=f"coalesce(volume = 0 AND close = {lag_value('close')}, false)",
        next_close=lead_value("close"),
    )
    halted_bars = add_columns(
        flagged, run=over("count_if(NOT halted)", EXPANDING_FRAME)
    ).filter("halted")
    halts = aggregate(
        halted_bars,
        ["series_id", "run"],
        first_date="min(date)",
        last_date="max(date)",
        n_bars="count(*)",
        reopen_ret="max_by(ln(next_close / close), date)",
    )
    return halts.filter(f"n_bars >= {min_bars}").drop("run")
