"""Spark session creation, configuration and utilities."""

from __future__ import annotations

import gc
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up superseded checkpoints during long training runs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The feature plan alone nearly fills the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# IANA names that Spark resolves but the JVM omits from its available zone IDs.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("panelcast")
    builder = builder.config(map={**RECOMMENDED_CONF, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL config value and restore the original on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def release_unused_resources(spark: SparkSession) -> None:
    """Trigger Python and JVM GC so Spark frees the shuffles and checkpoints of unreferenced DataFrames.

    Spark's cleanup relies on garbage collection, which it only triggers itself every 30 minutes.
    """
    gc.collect()
    spark._jvm.java.lang.System.gc()


@lru_cache(maxsize=1)
def known_time_zones(spark: SparkSession) -> tuple[str, ...]:
    """Return the IANA time zone names Spark supports. Converting to any other would fail the query."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    region_ids = {zone_id for zone_id in zone_ids if not zone_id.startswith("SystemV/")}
    return tuple(sorted(region_ids.union(_FIXED_OFFSET_ZONES)))
