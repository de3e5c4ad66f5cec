"""Settings for forecast targets, features and history date ranges."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

HISTORY_START = date(2015, 1, 1)
END_POLICIES = ("prev_bday", "today_plus_1")
RETRAIN_POLICIES = ("never", "weekly", "always")
DEFAULT_END_POLICY = "prev_bday"
DEFAULT_RETRAIN_POLICY = "never"

WINDOW_YEARS = 3
DAYS_PER_YEAR = 365.25
FOLD_COUNT = 5
EMBARGO_ROWS = 5
EVENT_LIMIT = 60
EVENT_RADIUS_DAYS = 3

# Context column -> symbol in the context feed: the market proxy and the volatility index.
CONTEXT_SYMBOLS = {"spy": "MARKET", "vix": "^VOLIDX"}

# Feature columns, in the order that saved models expect.
FEATURES = (
    "ret_l1",
    "ret_l2",
    "r3",
    "r5",
    "r10",
    "r21",
    "vol5",
    "vol10",
    "vol21",
    "vol_ratio",
    "ma10_ratio",
    "range",
    "spy_ret",
    "spy_r5",
    "spy_r21",
    "spy_vol10",
    "vix",
    "vix_chg",
    "vix_vol10",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "m_end",
    "er_flag",
)

# The longest feature window covers 21 returns, which requires 22 bars.
FEATURE_SPAN_BARS = 22

# Extra lookback bars beyond the minimum, so short gaps can be filled in a single pass.
LOOKBACK_BUFFER_BARS = 10


@dataclass(frozen=True)
class Targets:
    """Forecast horizons (in bars) and the quantile levels to predict for each horizon."""

    steps: tuple[int, ...] = (1, 5)
    quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)

    def __post_init__(self) -> None:
        if (
            not self.steps
            or min(self.steps) < 1
            or len(set(self.steps)) < len(self.steps)
        ):
            raise ValueError(
                f"horizons must be distinct positive bar counts, got {self.steps}"
            )
        levels = list(self.quantiles)
        if levels != sorted(set(levels)) or not all(0 < level < 1 for level in levels):
            raise ValueError(
                f"quantiles must ascend strictly between 0 and 1, got {levels}"
            )

    @property
    def horizons(self) -> dict[str, int]:
        """Mapping of target column name to horizon in bars, such as ``{"t5": 5}``."""
        return {f"t{step}": step for step in self.steps}

    @property
    def bands(self) -> dict[str, float]:
        """Mapping of band column name to quantile level, such as ``{"q10": 0.1}``."""
        return {
            f"q{level * 100:g}".replace(".", "_"): level for level in self.quantiles
        }

    @property
    def interval(self) -> tuple[str, str]:
        """Column names of the prediction interval's lower and upper bounds."""
        if not self.quantiles:
            raise ValueError("a prediction interval needs at least one quantile")
        band_columns = list(self.bands)
        return band_columns[0], band_columns[-1]

    def interval_only(self) -> Targets:
        """Return a copy without the inner quantiles, which no evaluation metric uses."""
        return Targets(
            self.steps, tuple(sorted({self.bands[name] for name in self.interval}))
        )


TARGETS = Targets()


@dataclass(frozen=True)
class HistoryRange:
    """The range of bar dates a job may read, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def for_run(
        cls,
        today: date,
        start: date = HISTORY_START,
        end: date | None = None,
        end_policy: str = DEFAULT_END_POLICY,
    ) -> HistoryRange:
        """Return the history range for a run on ``today``.

        An explicit ``end`` takes precedence. Otherwise ``prev_bday`` reads through the previous
        weekday, which avoids incomplete trading sessions, and ``today_plus_1`` includes today.
        """
        if end_policy not in END_POLICIES:
            raise ValueError(
                f"end policy must be one of {END_POLICIES}, got {end_policy!r}"
            )
        if end is not None:
            return cls(start, end)
        if end_policy == "today_plus_1":
            return cls(start, today + timedelta(days=1))
        days_past_friday = max((today - timedelta(days=1)).weekday() - 4, 0)
        return cls(start, today - timedelta(days=days_past_friday))

    @property
    def days(self) -> int:
        """Number of calendar days in the range, an upper bound on the bars per series."""
        return max((self.end - self.start).days, 0)


def window_days(years: float | None) -> int | None:
    """Convert a training window from years to whole days; ``None`` means the full history."""
    return math.floor(DAYS_PER_YEAR * years) if years and years > 0 else None
