"""Current bars stored as a catalog table, bucketed by series and sorted by date.

Spark knows the table's partitioning, so fills, features and targets are computed within each
bucket. Publishing requires one shuffle, and downstream builds require none.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import literal
from panelcast.operators.bars import BAR_KEY, get_current_bars
from panelcast.schemas import DAILY_BARS, to_ddl
from panelcast.sources import filesystem
from panelcast.sources.versions import Version, TableVersions
from panelcast.workspace import shuffles_for

ROWS_PER_BUCKET = 250_000


def publish_bucketed(
    deliveries: DataFrame, path: str, num_buckets: int | None = None
) -> DataFrame:
    """Replace the table at ``path`` with the current bars from ``deliveries`` and return it.

    Each bucket is read and sorted by a single task, so the default ``num_buckets`` starts at the
    shuffle partition count and scales with the input size.
    """
    spark = deliveries.sparkSession
    versions = TableVersions(spark, path)
    latest_version = versions.latest()
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    with shuffles_for(deliveries, ROWS_PER_BUCKET) as num_partitions:
        num_buckets = num_buckets or min(num_partitions, max_buckets)
        folder = f"{latest_version.next_folder()}/buckets={num_buckets}"
        table_name, location = _get_table_name_and_location(versions, folder)
        # Use one task per bucket so each bucket is written as a single sorted file.
        bars = get_current_bars(deliveries.select(*DAILY_BARS)).repartition(
            num_buckets, "series_id"
        )
        writer = bars.write.bucketBy(num_buckets, "series_id").sortBy(*BAR_KEY)
        writer.saveAsTable(table_name, "parquet", path=location)
    versions.publish(
        Version(latest_version.number + 1, {"": [folder]}, dict(DAILY_BARS), {})
    )
    return spark.table(table_name)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest bars published at ``path``, registering the table in the catalog if needed."""
    versions = TableVersions(spark, path)
    version = versions.latest()
    if not version.number:
        raise FileNotFoundError(f"no bars have been published in {path}")
    (folder,) = version.partitions[""]
    table_name, location = _get_table_name_and_location(versions, folder)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(version.columns)}) USING parquet
        CLUSTERED BY (series_id) SORTED BY ({", ".join(BAR_KEY)})
        INTO {int(folder.rpartition("=")[2])} BUCKETS LOCATION {literal(location)}"""
    )
    return spark.table(table_name)


def _get_table_name_and_location(
    versions: TableVersions, folder: str
) -> tuple[str, str]:
    """Return a unique catalog table name and the fully qualified location for a table version."""
    location = filesystem.qualify_path(versions.spark, f"{versions.path}/{folder}")
    return (
        f"panelcast_bars_{hashlib.sha256(location.encode()).hexdigest()[:16]}",
        location,
    )
