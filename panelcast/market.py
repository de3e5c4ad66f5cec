"""Build the forecasting feature panel from the price, context and earnings feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.alignment import join_context, scan_context
from panelcast.operators.bars import get_current_bars, project_ohlcv, scan_bars
from panelcast.operators.events import get_recent_events
from panelcast.operators.features import build_feature_panel, build_latest_rows
from panelcast.operators.relational import union_all
from panelcast.operators.training_sets import assemble_features
from panelcast.settings import (
    CONTEXT_SYMBOLS,
    TARGETS,
    WINDOW_YEARS,
    HistoryRange,
    Targets,
)


@dataclass(frozen=True)
class MarketContext:
    """Reference data for all series: the context feed, the earnings feed and the history range.

    If ``backfill`` is false, features are never computed from backward-filled values.
    """

    context_bars: DataFrame
    earnings_dates: DataFrame
    history: HistoryRange
    symbols: Mapping[str, str] = field(default_factory=CONTEXT_SYMBOLS.copy)
    backfill: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.context_bars.sparkSession

    @cached_property
    def context(self) -> DataFrame:
        """The market and volatility closes by date."""
        return scan_context(self.context_bars, self.history, self.symbols)

    @cached_property
    def events(self) -> DataFrame:
        """The earnings calendar."""
        return get_recent_events(self.earnings_dates)

    def with_context(self, bars: DataFrame) -> DataFrame:
        """Join current ``bars`` in the history range to same-day context, without filling nulls."""
        bars_in_range = project_ohlcv(scan_bars(bars, self.history))
        return join_context(bars_in_range, self.context, self.history)

    def panel(self, bars: DataFrame, targets: Targets = TARGETS) -> DataFrame:
        """Apply :func:`~panelcast.operators.features.build_feature_panel` to current ``bars``."""
        return build_feature_panel(
            self.with_context(bars), self.events, targets, self.backfill
        )

    def model_panel(self, bars: DataFrame, targets: Targets = TARGETS) -> DataFrame:
        """Build the panel for training and scoring, with the features in one array column."""
        return assemble_features(self.panel(bars, targets).drop("known_from"))

    def latest(
        self,
        bars: DataFrame,
        targets: Targets = TARGETS,
        window_years: int = WINDOW_YEARS,
    ) -> DataFrame:
        """Apply :func:`~panelcast.operators.features.build_latest_rows` to current ``bars``."""
        joined = self.with_context(bars)
        return build_latest_rows(
            joined, self.events, targets, self.backfill, window_years
        )


class PanelSource(Protocol):
    """Interface required by the nightly jobs. See :class:`Market` for method documentation."""

    backdrop: MarketContext

    def expected_series(self) -> DataFrame: ...

    def latest(self, targets: Targets, window_years: int) -> DataFrame: ...

    def model_panel(self, targets: Targets) -> DataFrame: ...

    def only(self, series: DataFrame) -> Market: ...


@dataclass(frozen=True)
class Market:
    """All raw price feed records, with their market context and an optional ``watchlist``."""

    deliveries: DataFrame
    backdrop: MarketContext
    watchlist: DataFrame | None = None

    def expected_series(self) -> DataFrame:
        """Return every ``series_id`` in the price feed or the watchlist, including duplicates."""
        sources = (df for df in (self.deliveries, self.watchlist) if df is not None)
        return union_all(df.select("series_id") for df in sources)

    def in_view(self) -> DataFrame:
        """Return the raw price records dated within the history range."""
        return scan_bars(self.deliveries, self.backdrop.history)

    def bars(self) -> DataFrame:
        """Return the current bars within the history range."""
        return get_current_bars(self.in_view())

    def panel(self, targets: Targets = TARGETS) -> DataFrame:
        """Build the features, targets and metadata columns for every bar."""
        return self.backdrop.panel(self.bars(), targets)

    def model_panel(self, targets: Targets = TARGETS) -> DataFrame:
        """Build the panel for training and scoring, with the features in one array column."""
        return self.backdrop.model_panel(self.bars(), targets)

    def latest(
        self, targets: Targets = TARGETS, window_years: int = WINDOW_YEARS
    ) -> DataFrame:
        """Build only the latest panel row per series, which is much cheaper than the full panel."""
        return self.backdrop.latest(self.bars(), targets, window_years)

    def only(self, series: DataFrame) -> Market:
        """Return a copy with the bars filtered to the given ``series``."""
        return replace(
            self, deliveries=self.bars().join(series, "series_id", "left_semi")
        )

    def until(self, end: date) -> Market:
        """Return a copy that excludes bars and context dated on or after ``end``."""
        history = replace(self.backdrop.history, end=end)
        return replace(self, backdrop=replace(self.backdrop, history=history))
