"""The stored forecast log, with one row per series and as-of date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import quoted
from panelcast.operators.bars import get_current_closes
from panelcast.operators.forecast_log import (
    LOG_KEY,
    RUN_ORDER,
    append_forecasts,
    backfill_actuals,
    keep_last_forecast,
)
from panelcast.operators.relational import empty_table, keep_latest, select
from panelcast.schemas import log_schema
from panelcast.settings import TARGETS, Targets
from panelcast.sources.layout import PartitionLayout
from panelcast.sources.stored import GroupOverwriteTable

BY_AS_OF_DATE = PartitionLayout("as_of_close_date")


class ForecastLog:
    """The forecast log at ``path``. Until the first write, reads fall back to the history in ``seed``.

    Upserts replace entire rows. Columns for other horizons or quantiles are preserved. Upserts and
    backfills read only the affected monthly partitions, regardless of the size of the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: DataFrame | None = None,
        targets: Targets = TARGETS,
    ) -> None:
        date_columns = ", ".join(
            [
                "as_of_close_date",
                *(f"pred_for_{horizon}" for horizon in targets.horizons),
            ]
        )
        max_stat_exprs = {
            "run_seq": "run_seq",
            "days_before_1970": f"-unix_date(least({date_columns}))",
            "days_ahead": f"datediff(greatest({date_columns}), as_of_close_date)",
            "days_back": f"datediff(as_of_close_date, least({date_columns}))",
        }
        self.table = GroupOverwriteTable(
            spark, path, LOG_KEY, BY_AS_OF_DATE, max_stat_exprs
        )
        self._targets = targets
        self._schema = log_schema(targets)
        self._seed = (
            empty_table(spark, self._schema) if seed is None else self._conform(seed)
        )

    def read(self) -> DataFrame:
        """Return the current row for each series and as-of date."""
        return self.with_origin().drop("file_path")

    def with_origin(self) -> DataFrame:
        """Like :meth:`read`, but include the source ``file_path`` if any rows have been imported."""
        return self._rows() if self.table.exists() else keep_last_forecast(self._seed)

    def next_run_seq(self) -> int:
        """Return a run sequence number greater than any in the log."""
        return self._peak("run_seq") + 1

    def relevant(self, deliveries: DataFrame) -> DataFrame:
        """Filter ``deliveries`` to bars on or after the earliest date referenced in the log."""
        return deliveries.filter(
            f"date >= date_from_unix_date({-self._peak('days_before_1970')})"
        )

    def merge(self, forecasts: DataFrame) -> None:
        """Upsert ``forecasts``, keeping an existing row if it comes from a later run."""
        if not self.table.exists():
            self._start(forecasts, [*RUN_ORDER, "is_new"])
            return
        existing_df = self.table.read(touching=forecasts.select(*LOG_KEY))
        latest_df = keep_latest(
            append_forecasts(existing_df, forecasts), LOG_KEY, [*RUN_ORDER, "is_new"]
        )
        self.table.put(self._conform(latest_df.filter("is_new").drop("is_new")))

    def overwrite(self, forecasts: DataFrame) -> None:
        """Upsert ``forecasts``, replacing matching rows regardless of their timestamps."""
        if self.table.exists():
            self.table.put(self._conform(keep_last_forecast(forecasts)))
        else:
            self._start(forecasts, ["is_new", *RUN_ORDER])

    def settle(self, deliveries: DataFrame) -> DataFrame:
        """Backfill actuals from ``deliveries``. Once the table exists, write and return only changed rows."""
        closes = get_current_closes(self.relevant(deliveries))
        if not self.table.exists():
            return self.table.put(backfill_actuals(self.read(), closes, self._targets))
        day_offsets = (-self._peak("days_ahead"), self._peak("days_back"))
        first_month, last_month = (
            f"trunc(date_add(date, {offset}), 'month')" for offset in day_offsets
        )
        months_expr = (
            f"explode(sequence({first_month}, {last_month}, INTERVAL 1 MONTH))"
        )
        partition_keys = select(
            self.relevant(deliveries), "series_id", as_of_close_date=months_expr
        )
        candidates_df = self._conform(
            self.table.read(touching=partition_keys, whole_partitions=True)
        )
        return self.table.put(
            backfill_actuals(candidates_df, closes, self._targets, changed_only=True)
        )

    def _peak(self, stat_name: str) -> int:
        version = self.table.versions.latest()
        if version.number:
            return version.peaks.get(stat_name, 0)
        return (
            select(self._seed, peak=f"max({self.table.peaks[stat_name]})").first().peak
            or 0
        )

    def _rows(self) -> DataFrame:
        return self._conform(self.table.read()) if self.table.exists() else self._seed

    def _start(self, forecasts: DataFrame, order_by: Sequence[str]) -> None:
        latest_df = keep_latest(
            append_forecasts(self._seed, forecasts), LOG_KEY, order_by
        )
        self.table.replace(latest_df.drop("is_new"))

    def _conform(self, log: DataFrame) -> DataFrame:
        """Align ``log`` to the schema, filling missing columns with null and keeping extra columns last."""
        input_columns = log.columns
        if input_columns == list(self._schema):
            return log
        schema_columns = {
            name: f"CAST({quoted(name) if name in input_columns else 'NULL'} AS {data_type})"
            for name, data_type in self._schema.items()
        }
        extra_columns = {
            name: quoted(name) for name in input_columns if name not in schema_columns
        }
        return select(log, **schema_columns, **extra_columns)
