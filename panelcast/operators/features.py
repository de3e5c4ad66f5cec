"""Compute model features and return targets for every series and trading day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.dates import (
    encode_month_cyclical,
    month_end_flag,
    encode_weekday_cyclical,
)
from panelcast.functions.expressions import all_not_null, literal, inline_rows
from panelcast.functions.numeric import intraday_range
from panelcast.functions.windows import (
    SERIES_KEY,
    EXPANDING_FRAME,
    UNBOUNDED_FRAME,
    lead_value,
    first_non_null,
    forward_return,
    lag_value,
    log_return,
    mean_log_return,
    over,
    pct_change,
    ratio_to_rolling_mean,
    return_volatility,
    rolling_volatility,
)
from panelcast.operators.alignment import EXCLUSION_REASON, date_if_present, fill_gaps
from panelcast.operators.bars import BAR_KEY
from panelcast.operators.events import with_event_proximity_flag, flag_event_days
from panelcast.operators.relational import add_columns, keep_latest, select
from panelcast.operators.training_sets import in_trailing_window
from panelcast.settings import (
    FEATURES,
    FEATURE_SPAN_BARS,
    TARGETS,
    WINDOW_YEARS,
    Targets,
)

# Feature input columns: the series' own bar values plus the market context.
SERIES_INPUTS = ("high", "low", "close", "volume")
FEATURE_INPUTS = (*SERIES_INPUTS, "spy", "vix")

# The feature with the longest lookback for each input. Filled inputs have no interior gaps, so a
# row with these has all features, and count-only queries can skip computing the rest.
_LONGEST_WARMUP_FEATURES = ("range", "r21", "vol_ratio", "spy_r21", "vix_vol10")

# Column aliases for a series' latest row when it is used as the forecast origin.
AS_OF_COLUMNS = ("series_id", "date AS as_of_date", "close AS last_close")


def lagged_returns(
    return_col: str, lags: Sequence[int] = (1, 2), by: str = SERIES_KEY
) -> dict[str, str]:
    """Build lagged return expressions. The current day's return is not a feature."""
    return {f"ret_l{lag}": lag_value(return_col, lag, by) for lag in lags}


def return_features(
    close_col: str, return_col: str, by: str = SERIES_KEY
) -> dict[str, str]:
    """Build momentum and volatility expressions for the series itself."""
    return {
        **lagged_returns(return_col, by=by),
        **{
            f"r{periods}": mean_log_return(close_col, periods, by)
            for periods in (3, 5, 10, 21)
        },
        **{
            f"vol{periods}": return_volatility(close_col, return_col, periods, by)
            for periods in (5, 10, 21)
        },
    }


def trading_features(by: str = SERIES_KEY) -> dict[str, str]:
    """Build expressions for volume and close relative to their rolling means, and daily range."""
    return {
        "vol_ratio": ratio_to_rolling_mean("volume", 10, by),
        "ma10_ratio": ratio_to_rolling_mean("close", 10, by),
        "range": intraday_range("high", "low", "close"),
    }


def market_features(
    close_col: str, return_col: str, by: str = SERIES_KEY
) -> dict[str, str]:
    """Build market momentum and volatility expressions, which depend on each series' calendar."""
    return {
        **{
            f"spy_r{periods}": mean_log_return(close_col, periods, by)
            for periods in (5, 21)
        },
        "spy_vol10": return_volatility(close_col, return_col, 10, by),
    }


def volatility_index_features(change_col: str, by: str = SERIES_KEY) -> dict[str, str]:
    """Build the rolling volatility expression for changes in the volatility index."""
    return {"vix_vol10": rolling_volatility(change_col, 10, by)}


def calendar_features(date_col: str = "date") -> dict[str, str]:
    """Build cyclical weekday and month encodings and the month-end flag."""
    names = ("dow_sin", "dow_cos", "month_sin", "month_cos", "m_end")
    return dict(
        zip(
            names,
            (
                *encode_weekday_cyclical(date_col),
                *encode_month_cyclical(date_col),
                month_end_flag(date_col),
            ),
        )
    )


def with_features(filled_bars: DataFrame, by: str = SERIES_KEY) -> DataFrame:
    """Add all features except the event flag to gap-filled bars, partitioning windows on ``by``."""
    returns = add_columns(
        filled_bars,
        ret=log_return("close", by),
        spy_ret=log_return("spy", by),
        vix_chg=pct_change("vix", by),
    )
    return add_columns(
        returns,
        **return_features("close", "ret", by),
        **trading_features(by),
        **market_features("spy", "spy_ret", by),
        **volatility_index_features("vix_chg", by),
        **calendar_features(),
    )


def build_feature_panel(
    bars: DataFrame,
    events: DataFrame,
    targets: Targets = TARGETS,
    backfill: bool = True,
    by: str = SERIES_KEY,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the *panel*: one row per bar with its close, features, targets and metadata.

    ``bars`` are current bars joined with the market context, before gap filling. Without
    ``backfill``, leading gaps stay null instead of taking future values. ``passthrough_cols`` are
    preserved from the bars. The metadata columns are only computed if they are selected:

    ``left_out``
        The exclusion reason for a series with no usable base rows; otherwise null.
    ``complete``, ``labelled``
        Whether the row has all features; whether it also has all targets.
    ``is_newest``
        Whether the row is the latest in its series.
    ``label_date``
        The bar date on which the row's longest-horizon target becomes known.
    ``known_from``
        The first date by which every input column of the series has had a non-null value.
    """
    first_seen = ", ".join(
        first_non_null(date_if_present(name), by) for name in FEATURE_INPUTS
    )
    with_known_from = add_columns(
        _with_event_flag(bars, events, by), known_from=f"greatest({first_seen})"
    )
    filled_bars = add_columns(
        fill_gaps(with_known_from, FEATURE_INPUTS, by, backfill),
        left_out=EXCLUSION_REASON,
        is_newest=f"{lead_value('date', 1, by)} IS NULL",
        label_date=lead_value("date", max(targets.steps), by),
        **{
            name: forward_return("close", steps, by)
            for name, steps in targets.horizons.items()
        },
    )
    return select(
        with_features(filled_bars, by),
        *dict.fromkeys([by, *feature_columns(targets), *passthrough_cols]),
        "left_out",
        "is_newest",
        "label_date",
        "known_from",
        complete=all_not_null(_LONGEST_WARMUP_FEATURES),
        labelled=all_not_null([*_LONGEST_WARMUP_FEATURES, *targets.horizons]),
    )


def feature_columns(targets: Targets = TARGETS) -> list[str]:
    """Return the column names of the published feature table."""
    return [*BAR_KEY, "close", *FEATURES, *targets.horizons]


def filter_usable_series(panel: DataFrame) -> DataFrame:
    """Drop series whose closes or market context are missing entirely."""
    return panel.filter("left_out IS NULL")


def build_feature_table(panel: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """Build the published feature table: usable series only, without metadata columns."""
    return select(filter_usable_series(panel), *feature_columns(targets))


def has_all_features() -> str:
    """Build a feature completeness predicate from filled inputs, avoiding sliding aggregates."""
    last_traded_date = over("max(IF(volume > 0, date, NULL))", EXPANDING_FRAME)
    required_inputs = [
        lag_value(name, FEATURE_SPAN_BARS - 1) for name in ("close", "spy")
    ]
    required_inputs += [lag_value("vix", 10), lag_value("volume", 9), "high", "low"]
    return f"({all_not_null(required_inputs)} AND coalesce({last_traded_date} >= {lag_value('date', 9)}, false))"


def build_latest_rows(
    bars: DataFrame,
    events: DataFrame,
    targets: Targets = TARGETS,
    backfill: bool = True,
    window_years: float | None = WINDOW_YEARS,
) -> DataFrame:
    """Build each series' latest :func:`build_feature_panel` row without computing the full panel.

    Also adds the series' ``n_bars``, ``last_labelled_date``, ``first_volume`` and ``train_rows``,
    the row count of its training window.
    """
    flagged = add_columns(
        fill_gaps(bars, FEATURE_INPUTS, backfill=backfill),
        labelled=f"{has_all_features()} AND {lead_value('date', max(targets.steps))} IS NOT NULL",
        **_lookback_flags(SERIES_KEY),
    )
    with_stats = add_columns(
        add_columns(
            flagged,
            last_labelled_date=over("max(IF(labelled, date, NULL))", UNBOUNDED_FRAME),
            in_window=in_trailing_window("labelled", window_years),
        ),
        train_rows=over("count_if(in_window)", UNBOUNDED_FRAME),
        n_bars=over("count(*)", UNBOUNDED_FRAME),
        first_volume=first_non_null("volume"),
    )
    latest = _compute_latest_features(with_stats, events, SERIES_KEY)
    return add_columns(latest, complete=all_not_null(_LONGEST_WARMUP_FEATURES))


def select_latest_features(latest: DataFrame) -> DataFrame:
    """Project :func:`build_latest_rows` for publishing: usable series only, without raw inputs."""
    metadata_cols = ("complete", "last_labelled_date")
    return select(
        filter_usable_series(latest), *AS_OF_COLUMNS, *FEATURES, *metadata_cols
    )


def get_latest_labelled_rows(panel: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """Return each series' latest row with all features and targets present."""
    return keep_latest(
        build_feature_table(panel.filter("labelled"), targets), ["series_id"], ["date"]
    )


def build_latest_feature_rows(
    bars: DataFrame, events: DataFrame, by: str = SERIES_KEY, backfill: bool = True
) -> DataFrame:
    """Build the latest row per ``by`` group from unfilled ``bars``, with features and ``left_out``.

    Gap filling has an unbounded lookback, so it runs first. Rolling statistics are then computed
    only over the bars in the latest row's lookback window.
    """
    flagged = add_columns(
        fill_gaps(bars, FEATURE_INPUTS, by, backfill), **_lookback_flags(by)
    )
    return _compute_latest_features(flagged, events, by)


def _with_event_flag(bars: DataFrame, events: DataFrame, by: str) -> DataFrame:
    """Add the event flag, also joining on date to avoid skew if a series can have many groups."""
    return (
        flag_event_days(bars, events)
        if by == SERIES_KEY
        else with_event_proximity_flag(bars, events)
    )


def _lookback_flags(by: str) -> dict[str, str]:
    return {
        "_in_span": f"{lead_value('date', FEATURE_SPAN_BARS, by)} IS NULL",
        "_is_newest": f"{lead_value('date', 1, by)} IS NULL",
    }


def _compute_latest_features(
    flagged: DataFrame, events: DataFrame, by: str
) -> DataFrame:
    features = with_features(flagged.filter("_in_span"), by)
    latest = _with_event_flag(features.filter("_is_newest"), events, by)
    return select(latest, "* EXCEPT (_in_span, _is_newest)", left_out=EXCLUSION_REASON)


def compute_rolling_return_stats(closes: DataFrame) -> DataFrame:
    """Compute daily log returns of gap-free ``closes``, with their lags, means and volatilities."""
    returns = add_columns(closes, ret=log_return("close"))
    return select(returns, *BAR_KEY, "ret", **return_features("close", "ret"))


def compute_forward_returns(closes: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """Compute ``label`` and ``label_date`` for each bar and horizon with a known outcome."""
    horizons = targets.horizons
    wide = add_columns(
        closes,
        **{name: forward_return("close", steps) for name, steps in horizons.items()},
        **{
            f"{name}_date": lead_value("date", steps)
            for name, steps in horizons.items()
        },
    )
    unpivot_expr = inline_rows(
        {"horizon": literal(name), "label_date": f"{name}_date", "label": name}
        for name in horizons
    )
    return select(wide, *BAR_KEY, unpivot_expr).filter("label_date IS NOT NULL")
