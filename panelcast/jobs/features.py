"""Build the base table and incrementally update the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import literal
from panelcast.market import Market
from panelcast.operators.alignment import build_base_table, find_excluded_series
from panelcast.operators.bars import BAR_KEY, require_bars, scan_bars
from panelcast.operators.features import feature_columns, build_feature_table
from panelcast.operators.relational import (
    add_columns,
    broadcast_if_small,
    filter_by_keys,
    select,
)
from panelcast.session import temporary_setting
from panelcast.settings import TARGETS, Targets
from panelcast.sources.layout import BY_BAR_DATE
from panelcast.sources.reports import report
from panelcast.sources.stored import HistoryTable
from panelcast.workspace import materialize, shuffles_for

RAW_BARS_PER_TASK = 1_000_000

# Disabling this lets data partitioned by series be joined on series and date without a shuffle.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def build_base(market: Market, report_path: str | None = None) -> DataFrame:
    """Return gap-filled bars with context. Series that cannot be filled are reported and skipped."""
    require_bars(market.in_view())
    bars = market.backdrop.with_context(market.bars())
    report(
        find_excluded_series(bars),
        "series have no close or context and were left out",
        report_path,
    )
    return build_base_table(bars)


class FeatureStore:
    """The stored feature table. ``added_by`` records the update that inserted a row, if any.

    Series are recomputed in full, because one late-arriving bar shifts every window that spans it
    and can change filled values arbitrarily far away. Only changed rows are written.
    Feature rows are five times as wide as bars, so change detection avoids shuffling them and
    shuffles 64-bit hashes of the stored rows instead.
    """

    def __init__(
        self, spark: SparkSession, path: str, targets: Targets = TARGETS
    ) -> None:
        self.table = HistoryTable(spark, path, BAR_KEY, BY_BAR_DATE)
        self.targets = targets

    def rebuild(self, market: Market) -> DataFrame:
        """Recompute features for all series, overwrite the table and return it."""
        features = build_feature_table(market.panel(self.targets), self.targets)
        with shuffles_for(market.in_view(), RAW_BARS_PER_TASK):
            return self.table.replace(
                add_columns(features, added_by="STRING(NULL)"), shuffle=False
            )

    def refresh(self, market: Market, update: DataFrame, update_name: str) -> DataFrame:
        """Recompute the series affected by ``update``, which ``market`` must already include."""
        if not self.table.exists():
            return self.rebuild(market)
        updated_bars = scan_bars(update, market.backdrop.history)
        affected_series = materialize(updated_bars.select("series_id").distinct())
        bars = filter_by_keys(
            market.bars(), affected_series, num_series := affected_series.count()
        )
        features = build_feature_table(
            market.backdrop.panel(bars, self.targets), self.targets
        )

        value_columns = features.columns[len(BAR_KEY) :]
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in value_columns)})"
        projection = {"added_by": "added_by", "old": row_hash}
        stored = self.table.read(
            touching=broadcast_if_small(affected_series, num_series), values=projection
        )
        with (
            shuffles_for(market.in_view(), RAW_BARS_PER_TASK),
            temporary_setting(
                self.table.spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"
            ),
        ):
            recomputed = add_columns(features, new=row_hash)
            joined = recomputed.join(stored.repartition("series_id"), BAR_KEY, "full")
            changes = materialize(joined.filter("new IS DISTINCT FROM old"))
        added_by = f"IF(old IS NULL, {literal(update_name)}, added_by)"
        upserts = select(
            changes.filter("new IS NOT NULL"), *features.columns, added_by=added_by
        )
        self.table.put(upserts, groups=changes.filter("new IS NULL"))
        return self.table.read()
