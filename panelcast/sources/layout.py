"""Partitioning schemes for stored tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from panelcast.operators.relational import select, shuffle_partitions

BUCKETS_SETTING = "spark.panelcast.store.buckets"

# Determines a new table's bucket count when BUCKETS_SETTING is not set.
_SHUFFLE_PARTITIONS_PER_BUCKET = 256


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by ``months``-long periods of the date column ``day``, then by series hash bucket.

    Partition names combine both, as in ``202506_3of16``. A nightly write affects only the latest
    period, and a restated series only one bucket. The bucket count is fixed at the first write.
    """

    day: str | None = None
    months: int = 1

    def partition(self, df: DataFrame, existing_partitions: Collection[str]) -> str:
        """Build the partition name SQL expression, omitting the period or bucket if ``df`` lacks its key."""
        period_expr = bucket_expr = "''"
        if self.day in df.columns:
            start_month_expr = (
                f"month({self.day}) - (month({self.day}) - 1) % {self.months}"
            )
            period_expr = (
                f"lpad(STRING(year({self.day}) * 100 + {start_month_expr}), 6, '0')"
            )
        if "series_id" in df.columns:
            default_buckets = max(
                shuffle_partitions(df) // _SHUFFLE_PARTITIONS_PER_BUCKET, 1
            )
            conf_buckets = df.sparkSession.conf.get(
                BUCKETS_SETTING, str(default_buckets)
            )
            num_buckets = int(
                next(
                    (name.rpartition("of")[2] for name in existing_partitions if name),
                    conf_buckets,
                )
            )
            bucket_expr = f"pmod(xxhash64(series_id), {num_buckets}), 'of{num_buckets}'"
        return f"concat({period_expr}, '_', {bucket_expr})"

    def touched(
        self, keys: DataFrame, existing_partitions: Collection[str]
    ) -> list[str]:
        """Prune ``existing_partitions`` to those that may contain rows matching ``keys``."""
        partition_rows = (
            select(keys, name=self.partition(keys, existing_partitions))
            .distinct()
            .collect()
        )
        target_names = {row.name for row in partition_rows}
        name_parts = {name: name.split("_") for name in existing_partitions}
        return [
            name
            for name, (p, b) in name_parts.items()
            if target_names & {name, f"{p}_", f"_{b}", "_"}
        ]

    def period_start(self, day: date) -> date:
        """Return the first day of the period containing ``day``."""
        return date(day.year, day.month - (day.month - 1) % self.months, 1)


BY_SERIES = PartitionLayout()
# Bar histories span a decade, so monthly partitions would create over 100 small files per full write.
BY_BAR_DATE = PartitionLayout("date", months=6)
