"""Convert predicted returns to forecasts, reports and log rows.

A *forecast* is one row per series and horizon, with a column per band. A *score* is the output
format of a run, with the bands as an array and a run identifier. A *log row* holds all horizons
for one series, as-of date and run in wide format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.dates import add_business_days
from panelcast.functions.expressions import literal, is_in, struct_of
from panelcast.functions.numeric import finite_or_null, return_to_price
from panelcast.operators.relational import add_columns, aggregate, select
from panelcast.schemas import log_column, log_schema
from panelcast.settings import TARGETS, Targets

FORECAST_BASE_COLUMNS = ("series_id", "horizon", "as_of_date", "last_close")
SCORE_KEY = ["series_id", "run_seq", "as_of_date", "horizon"]


def target_date(targets: Targets = TARGETS) -> str:
    """Build the target date expression: the as-of date plus one weekday per horizon step."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN {add_business_days('as_of_date', steps)}"
        for name, steps in targets.horizons.items()
    )
    return f"CASE horizon {branches} END"


def forecast_columns(
    targets: Targets = TARGETS, extra_cols: Sequence[str] = ()
) -> list[str]:
    """Return the forecast columns, with job-specific ``extra_cols`` between dates and values."""
    value_cols = [
        "ret",
        "price",
        *targets.bands,
        *(f"{band}_price" for band in targets.bands),
    ]
    return [*FORECAST_BASE_COLUMNS, "pred_for", *extra_cols, *value_cols]


def as_forecasts(
    predictions: DataFrame, targets: Targets = TARGETS, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add target dates and prices to predictions for as-of rows, preserving ``extra_cols``."""
    with_prices = add_columns(
        predictions,
        pred_for=target_date(targets),
        ret="pred",
        price=return_to_price("last_close", "pred"),
        **{
            f"{band}_price": return_to_price("last_close", band)
            for band in targets.bands
        },
    )
    return select(with_prices, *forecast_columns(targets, extra_cols))


def as_scores(
    forecasts: DataFrame, run_seq: str, scored_at: str, targets: Targets = TARGETS
) -> DataFrame:
    """Convert forecasts to scores, given expressions for the run number and UTC timestamp."""
    bands = (
        struct_of({"q": literal(level), "ret": name})
        for name, level in targets.bands.items()
    )
    return select(
        forecasts,
        *FORECAST_BASE_COLUMNS,
        "ret",
        run_seq=f"BIGINT({run_seq})",
        scored_at=scored_at,
        bands=f"array({', '.join(bands)})",
    )


def pivot_scores_to_log(scores: DataFrame, targets: Targets = TARGETS) -> DataFrame:
    """Pivot scores into log rows. Unknown horizons and quantiles are ignored; actuals are null.

    Each row takes its timestamp and close from the first horizon that the run scored.
    """

    def pivot_value(horizon: str, expr: str) -> str:
        return f"max({expr}) FILTER (WHERE horizon = {literal(horizon)})"

    def coalesce_horizons(expr: str) -> str:
        return f"coalesce({', '.join(pivot_value(horizon, expr) for horizon in targets.horizons)})"

    pivot_exprs = {
        "date_generated": coalesce_horizons("scored_at"),
        "last_close": coalesce_horizons("last_close"),
    }
    derived_exprs = {"as_of_close_date": "as_of_date"}
    for horizon, steps in targets.horizons.items():
        pivot_exprs[f"pred_for_{horizon}"] = pivot_value(
            horizon, add_business_days("as_of_date", steps)
        )
        for level in (None, *targets.quantiles):
            return_col, price_col = (
                log_column(kind, horizon, level) for kind in ("ret", "price")
            )
            pivot_exprs[return_col] = pivot_value(
                horizon, finite_or_null(_scored_return(level))
            )
            derived_exprs[price_col] = return_to_price("last_close", return_col)
        derived_exprs |= {
            f"actual_{kind}_{horizon}": "DOUBLE(NULL)" for kind in ("close", "ret")
        }

    valid_scores = scores.filter(is_in("horizon", targets.horizons))
    pivoted = aggregate(
        valid_scores, ["series_id", "run_seq", "as_of_date"], **pivot_exprs
    )
    return select(add_columns(pivoted, **derived_exprs), *log_schema(targets))


def _scored_return(level: float | None) -> str:
    """Build an expression for the first band at ``level``, or the point forecast if ``None``."""
    if level is None:
        return "ret"
    return f"get(bands.ret, INT(array_position(bands.q, {literal(level)})) - 1)"


def build_forecast_report(scores: DataFrame) -> DataFrame:
    """Explode scores into rounded report rows: the point forecast as entry 0, then each band."""
    point_entry = f"array({struct_of({'q': 'DOUBLE(NULL)', 'ret': 'ret'})})"
    entries = select(
        scores.dropDuplicates(SCORE_KEY),
        *SCORE_KEY,
        f"posexplode(concat({point_entry}, coalesce(bands, array()))) AS (entry_no, entry)",
        close=finite_or_null("last_close"),
    )
    return_expr = finite_or_null("entry.ret")
    return select(
        entries,
        *SCORE_KEY,
        "entry_no",
        q="entry.q",
        last_close="round(close, 2)",
        ret=f"round({return_expr}, 6)",
        price=f"round({return_to_price('close', return_expr)}, 2)",
    )
