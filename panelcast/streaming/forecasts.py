"""Streaming tables for scores, logged forecasts and out-of-fold predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.bars import BAR_KEY, DELIVERY_KEY, clean_values, scan_bars
from panelcast.operators.evaluation import (
    SERIES_HORIZON_KEY,
    compute_forecast_metrics,
    pool_metrics,
)
from panelcast.operators.forecast_log import (
    LOG_KEY,
    RUN_ORDER,
    keep_last_forecast,
    unpivot_log_by_horizon,
    settle_forecasts,
)
from panelcast.operators.forecasts import SCORE_KEY, pivot_scores_to_log
from panelcast.operators.relational import add_columns, select, union_all
from panelcast.settings import TARGETS, HistoryRange, Targets
from panelcast.sources.forecast_log import BY_AS_OF_DATE
from panelcast.sources.layout import BY_BAR_DATE, BY_SERIES, PartitionLayout
from panelcast.sources.stored import GroupOverwriteTable, LatestRecordTable
from panelcast.streaming.maintained import MaintainedTable, tagged, untagged
from panelcast.workspace import materialize

_FORECAST_KEY = [*LOG_KEY, "horizon"]


class ScoreLog(MaintainedTable):
    """A forecast log built from scores whose horizons may arrive in different batches.

    Scores from superseded runs are retained: a late-arriving horizon can change a run's timestamp,
    and therefore which run is the latest.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, targets: Targets = TARGETS
    ) -> None:
        super().__init__(
            base_dir,
            GroupOverwriteTable(spark, f"{base_dir}/log", LOG_KEY, BY_AS_OF_DATE),
        )
        self.scores = LatestRecordTable(
            spark, f"{base_dir}/scores", SCORE_KEY, layout=PartitionLayout("as_of_date")
        )
        self.targets = targets

    def update(self, batch_df: DataFrame) -> None:
        affected_keys_df = self.scores.upsert(batch_df).select(
            "series_id", "as_of_date"
        )
        runs_df = pivot_scores_to_log(
            self.scores.read(touching=affected_keys_df), self.targets
        )
        self.table.put(keep_last_forecast(runs_df))


class RunningMetrics(MaintainedTable):
    """Incrementally updated evaluation metrics per series and horizon.

    The streaming query is stateless. Predictions are stored for deduplication. Each batch
    recomputes only the affected years of a series, then pools the yearly metrics.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, targets: Targets = TARGETS
    ) -> None:
        super().__init__(
            base_dir,
            GroupOverwriteTable(
                spark, f"{base_dir}/metrics", SERIES_HORIZON_KEY, BY_SERIES
            ),
        )
        keys = [*SERIES_HORIZON_KEY, "year"]
        yearly_layout = PartitionLayout("year", months=12)
        self.predictions = LatestRecordTable(
            spark, f"{base_dir}/rows", [*keys, "date"], layout=yearly_layout
        )
        self.years = GroupOverwriteTable(spark, f"{base_dir}/years", keys, BY_SERIES)
        self.targets = targets

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return add_columns(stream_df, year="trunc(date, 'year')")

    def update(self, batch_df: DataFrame) -> None:
        affected_keys_df = self.predictions.upsert(batch_df).select("series_id", "year")
        predictions_df = self.predictions.read(affected_keys_df)
        self.years.put(
            compute_forecast_metrics(predictions_df, self.years.keys, self.targets)
        )
        self.table.put(
            pool_metrics(
                self.years.read(affected_keys_df.drop("year")), SERIES_HORIZON_KEY
            )
        )


def build_outcome_events(
    log_df: DataFrame, deliveries_df: DataFrame, history: HistoryRange
) -> DataFrame:
    """Union the forecast log and bar delivery streams into the input of :class:`ForecastOutcomes`.

    A stream-stream join would be unable to retract a row once a correction supersedes it.
    """
    closes_df = clean_values(
        select(scan_bars(deliveries_df, history), *DELIVERY_KEY, "close")
    )
    return tagged(logged=log_df, delivered=closes_df)


class ForecastOutcomes(MaintainedTable):
    """Actual outcomes and errors for logged forecasts whose target date has a closing price.

    Forecasts and closes may arrive in either order. An outcome is recomputed when the forecast is
    rerun or its close is corrected, and deleted if that close is retracted.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, targets: Targets = TARGETS
    ) -> None:
        keys, layout = _FORECAST_KEY, BY_AS_OF_DATE
        super().__init__(
            base_dir, GroupOverwriteTable(spark, f"{base_dir}/settled", keys, layout)
        )
        self.forecasts = LatestRecordTable(
            spark, f"{base_dir}/forecasts", keys, RUN_ORDER, layout
        )
        # Index from each target date to the forecasts that depend, or once depended, on its close.
        self.waiting = LatestRecordTable(
            spark, f"{base_dir}/waiting", [*keys, "date"], layout=BY_BAR_DATE
        )
        self.closes = LatestRecordTable(
            spark, f"{base_dir}/closes", BAR_KEY, ["fetched_at"], BY_BAR_DATE
        )
        self.targets = targets

    def update(self, batch_df: DataFrame) -> None:
        log_df = untagged(batch_df, "logged")
        deliveries_df = untagged(batch_df, "delivered")
        forecast_columns = [*_FORECAST_KEY, *RUN_ORDER, "last_close", "pred_for", "ret"]
        new_forecasts_df = self.forecasts.upsert(
            select(unpivot_log_by_horizon(log_df, self.targets), *forecast_columns)
        )
        with_target_df = new_forecasts_df.filter("pred_for IS NOT NULL")
        self.waiting.upsert(select(with_target_df, *_FORECAST_KEY, date="pred_for"))
        dependents_df = self.waiting.read(
            touching=self.closes.upsert(deliveries_df).select(*BAR_KEY)
        )

        affected_keys_df = materialize(
            union_all(
                df.select(*_FORECAST_KEY) for df in (new_forecasts_df, dependents_df)
            )
        )
        affected_df = materialize(self.forecasts.read(touching=affected_keys_df))
        bar_keys_df = select(
            affected_df.filter("pred_for IS NOT NULL"), "series_id", date="pred_for"
        )
        outcomes_df = settle_forecasts(
            affected_df, self.closes.read(touching=bar_keys_df)
        )
        outcome_columns = [
            "run_seq",
            "pred_for",
            "actual_close",
            "actual_ret",
            "ret_error",
        ]
        self.table.put(
            select(outcomes_df, *_FORECAST_KEY, *outcome_columns), groups=affected_df
        )
