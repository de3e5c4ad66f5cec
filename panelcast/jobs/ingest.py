"""Ingest feeds and legacy logs into stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.bars import (
    BAR_KEY,
    DELIVERY_KEY,
    audit_bars,
    get_current_bars,
    require_bars,
    scan_bars,
)
from panelcast.operators.forecast_log import merge_legacy_rows
from panelcast.operators.log_text import get_valid_rows, parse_lines, get_rejected_lines
from panelcast.operators.prices import adjust_prices
from panelcast.settings import TARGETS, HistoryRange, Targets
from panelcast.sources.forecast_log import ForecastLog
from panelcast.sources.layout import BY_BAR_DATE
from panelcast.sources.reports import report
from panelcast.sources.stored import (
    GroupOverwriteTable,
    LatestRecordTable,
    write_snapshot,
)
from panelcast.workspace import cached


def get_bars_table(spark: SparkSession, store_path: str) -> GroupOverwriteTable:
    """Return the cleaned bar table that :func:`ingest_bars` maintains under ``store_path``."""
    return GroupOverwriteTable(spark, f"{store_path}/bars", BAR_KEY, BY_BAR_DATE)


def ingest_bars(
    deliveries: DataFrame,
    store_path: str,
    history: HistoryRange,
    series: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``deliveries`` into the cleaned bar table under ``store_path`` and return that table.

    Every delivery is stored in ``deliveries/``, and the affected bars are recomputed from there
    into ``bars/``. Ingestion is idempotent, and files may be loaded out of order.
    """
    spark = deliveries.sparkSession
    deliveries_table = LatestRecordTable(
        spark, f"{store_path}/deliveries", DELIVERY_KEY, layout=BY_BAR_DATE
    )
    bars = get_bars_table(spark, store_path)

    loaded = deliveries_table.load(require_bars(scan_bars(deliveries, history, series)))
    affected = deliveries_table.read(
        touching=loaded.select(*BAR_KEY) if bars.exists() else None
    )
    bars.put(
        audit_bars(bars.in_ranges(affected), ["part", *BAR_KEY]).drop("part"),
        shuffle=False,
    )
    return bars.read()


def ingest_unadjusted_bars(deliveries: DataFrame, store_path: str) -> DataFrame:
    """Rebuild the repaired and adjusted bar table, since a split restates all earlier prices."""
    return write_snapshot(adjust_prices(get_current_bars(deliveries)), store_path)


def import_logs(
    lines: DataFrame,
    store_path: str,
    quarantine: str | None = None,
    targets: Targets = TARGETS,
) -> DataFrame:
    """Store valid CSV log lines as typed rows and write malformed lines to ``quarantine``."""
    with _parse_and_quarantine(lines, quarantine, targets) as valid_rows:
        return write_snapshot(valid_rows, store_path)


def merge_logs(
    lines: DataFrame,
    log: ForecastLog,
    quarantine: str | None = None,
    targets: Targets = TARGETS,
) -> DataFrame:
    """Merge valid CSV log lines into ``log`` and return it with each row's origin."""
    with _parse_and_quarantine(lines, quarantine, targets) as valid_rows:
        return log.table.replace(
            merge_legacy_rows(log.with_origin(), valid_rows, targets)
        )


@contextmanager
def _parse_and_quarantine(
    lines: DataFrame, quarantine: str | None, targets: Targets
) -> Iterator[DataFrame]:
    with cached(parse_lines(lines, targets)) as parsed:
        report(
            get_rejected_lines(parsed), "damaged log lines were set aside", quarantine
        )
        yield get_valid_rows(parsed)
