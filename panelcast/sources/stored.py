"""Partitioned Parquet tables with merge-on-read updates.

An update writes only its own rows as a delta, and readers merge them with the older rows of the
requested partitions. Updates are idempotent, so jobs and streams can safely be retried. This module
never deletes files.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from panelcast.functions.expressions import literal, is_in, quoted
from panelcast.operators.relational import (
    MAX_BROADCAST_KEYS,
    add_columns,
    aggregate,
    empty_table,
    keep_latest,
    select,
    union_all,
)
from panelcast.schemas import to_ddl
from panelcast.sources import filesystem
from panelcast.sources.layout import PartitionLayout
from panelcast.sources.versions import Version, TableVersions
from panelcast.workspace import observe_metrics

# Compact a partition's deltas once it has this many, to keep reads cheap.
MAX_DELTAS = 16

ROWS_PER_RANGE = 250_000

_METADATA_COLUMNS = {
    "cleared": "boolean",
    "write_no": "int",
    "write_id": "string",
    "part": "string",
}

Partitions = Mapping[str, Sequence[str]]


class StoredTable:
    """A versioned table that is overwritten in full. Subclasses add updates by ``keys``.

    The ``layout`` may only use key columns. Without one, the table has a single unnamed partition.
    ``peaks`` maps names to integer expressions whose high-water marks are tracked across writes.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        layout: PartitionLayout | None = None,
        peaks: Mapping[str, str] | None = None,
        options: Mapping[str, object] | None = None,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.layout = layout
        self.peaks = peaks or {}
        self.versions = TableVersions(spark, path)
        self.options = options or {}
        self.path = self.versions.path
        self._last_read: Version | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.versions.latest().number > 0

    def read(
        self,
        touching: DataFrame | None = None,
        since: date | None = None,
        whole_partitions: bool = False,
        version: Version | None = None,
        values: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a snapshot at ``version`` (default: latest), isolated from later updates.

        ``touching`` filters to the rows that match on its columns, which must be keys, or with
        ``whole_partitions`` to the partitions containing them. ``since`` filters to rows whose
        layout date is on or after it. Other partitions are pruned before file listing. With
        ``values``, only the keys and these named expressions are projected, before any shuffle.
        """
        version = self._last_read = version or self.versions.latest()
        if not version.number:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        names = list(version.partitions)
        if self.layout and "" not in names:
            if since is not None:
                start = self.layout.period_start(since)
                names = [
                    name for name in names if name >= f"{start.year:04}{start.month:02}"
                ]
            if touching is not None and len(names) > 1:
                names = self.layout.touched(touching, names)
        partitions = {name: version.partitions[name] for name in names}
        df = self._scan(version.columns, partitions)
        columns = list(version.columns)
        if values is not None:
            df = select(df, *self.keys, *_METADATA_COLUMNS, **values)
            columns = [*self.keys, *values]
        if since is not None:
            df = df.filter(f"{self.layout.day} >= {literal(since)}")
        if touching is not None and not whole_partitions:
            df = df.join(touching.distinct(), touching.columns, "left_semi")
        if any(len(folders) > 1 for folders in partitions.values()):
            df = self._combine(df, partitions)
        return _drop_tombstones(df, columns)

    def replace(self, rows: DataFrame, shuffle: bool = True) -> DataFrame:
        """Overwrite the table with ``rows`` and return them. Fail if it changed since it was read.

        With ``shuffle=False``, each task writes one file to every partition it has rows for.
        """
        return self._write(rows, self._last_read or self.versions.latest(), {}, shuffle)

    def compact(self) -> DataFrame:
        """Rewrite the table without its superseded rows, and return it."""
        return self.replace(self.read())

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Add the ``part`` column to ``rows`` and range-partition them by it and the keys.

        The result can be grouped by those columns and written to few files without another shuffle.
        """
        partition_expr = self.layout.partition(rows, self.versions.latest().partitions)
        num_ranges = math.ceil(rows.count() / ROWS_PER_RANGE) or 1
        return add_columns(rows, part=partition_expr).repartitionByRange(
            num_ranges, "part", *self.keys
        )

    def live_folders(self) -> list[str]:
        """Return the latest version's folders. A retention job may remove the others once old."""
        return self._folders(self.versions.latest().partitions)

    def _combine(self, rows: DataFrame, partitions: Partitions) -> DataFrame:
        """Merge rows from multiple writes to ``partitions``, dropping superseded ones."""
        raise TypeError(
            f"{self.path} has updates; open it with the class that wrote them"
        )

    def _update(self, rows: DataFrame, shuffle: bool = True) -> DataFrame:
        if self.layout and "" in self.versions.latest().partitions:
            self.compact()
        version = self.versions.latest()
        written_df = self._write(rows, version, version.partitions, shuffle)
        if any(len(folders) >= MAX_DELTAS for folders in version.partitions.values()):
            self._merge_updates(self.versions.latest())
        return written_df

    def _merge_updates(self, version: Version) -> None:
        """Compact deltas, rewriting a base only once its oldest delta reaches half its size."""
        retained, to_merge = dict(version.partitions), {}
        for name, folders in version.partitions.items():
            if len(folders) > MAX_DELTAS:
                base, oldest_delta = self._folders({name: folders[:2]})
                keep_base = filesystem.size(self.spark, base) > 2 * filesystem.size(
                    self.spark, oldest_delta
                )
                retained[name], to_merge[name] = (
                    folders[:keep_base],
                    folders[keep_base:],
                )
        merged_df = self._combine(self._scan(version.columns, to_merge), to_merge)
        needs_tombstones = is_in(
            "coalesce(part, '')", [name for name in to_merge if retained[name]]
        )
        compacted_df = merged_df.filter(f"cleared IS NULL OR {needs_tombstones}")
        self._write(
            select(compacted_df, *map(quoted, version.columns), "cleared"),
            version,
            retained,
        )

    def _write(
        self, rows: DataFrame, version: Version, kept: Partitions, shuffle: bool = True
    ) -> DataFrame:
        """Write ``rows`` to a new folder and commit it with ``kept`` as the next version."""
        folder = version.next_folder()
        data_schema = {n: t for n, t in rows.dtypes if n != "cleared"}
        if self.layout:
            with_part_df = add_columns(
                rows, part=self.layout.partition(rows, version.partitions)
            )
            rows = with_part_df.hint("rebalance", "part") if shuffle else with_part_df
        rows, get_metrics = observe_metrics(
            rows, **{name: f"max({e})" for name, e in self.peaks.items()}
        )
        # Prices and returns have high cardinality, so dictionary encoding is wasted work.
        encoding_options = {
            f"parquet.enable.dictionary#{n}": False
            for n, t in data_schema.items()
            if t == "double"
        }
        path, names = f"{self.path}/{folder}", [""]
        writer = rows.write.options(**encoding_options, **self.options)
        writer.parquet(path, partitionBy="part" if self.layout else None)
        if self.layout:
            partition_dirs = filesystem.glob(
                self.spark, f"{filesystem.escape(path)}/part=*"
            )
            names = [
                partition_dir.rpartition("=")[2] for partition_dir in partition_dirs
            ]

        added, peaks = dict.fromkeys(names, [folder]), dict(version.peaks)
        peaks |= {
            n: max(p, peaks.get(n, p))
            for n, p in get_metrics().items()
            if p is not None
        }
        combined = {
            name: [*kept.get(name, ()), *added.get(name, ())]
            for name in {**kept, **added}
        }
        columns = {**version.columns, **data_schema} if kept else data_schema
        partitions = {name: folders for name, folders in combined.items() if folders}
        self.versions.publish(Version(version.number + 1, partitions, columns, peaks))
        self._last_read = None
        return _drop_tombstones(self._scan(data_schema, added), data_schema)

    def _scan(self, columns: Mapping[str, str], partitions: Partitions) -> DataFrame:
        """Read ``partitions`` in one scan. Columns resolve by name; missing ones read as null."""
        schema = columns | _METADATA_COLUMNS
        paths = map(filesystem.escape, self._folders(partitions))
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*paths) if partitions else empty_table(self.spark, schema)

    def _folders(self, partitions: Partitions) -> list[str]:
        parts = (
            (folder, name) for name, folders in partitions.items() for folder in folders
        )
        return [
            f"{self.path}/{folder}" + (name and f"/part={name}")
            for folder, name in parts
        ]


def _drop_tombstones(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return select(rows.filter("cleared IS NULL"), *map(quoted, columns))


class LatestRecordTable(StoredTable):
    """A table that keeps the latest record per key by ``order_by``, regardless of arrival order.

    Without ``order_by``, rows with the same key are treated as duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        layout: PartitionLayout | None = None,
    ) -> None:
        super().__init__(spark, path, keys, layout)
        self.order_by = list(order_by)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` without reading the table, and return the candidate rows written."""
        return self._update(self._combine(rows, {}))

    def load(self, rows: DataFrame) -> DataFrame:
        """Upsert with one shuffle instead of two. Use when ``rows`` are cheap to recompute."""
        deduplicated_df = self._latest(self.in_ranges(rows), ["part", *self.keys])
        return self._update(deduplicated_df.drop("part"), shuffle=False)

    def _combine(self, rows: DataFrame, partitions: Partitions) -> DataFrame:
        return self._latest(rows, self.keys)

    def _latest(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        if self.order_by:
            return keep_latest(rows, keys, self.order_by)
        return rows.dropDuplicates(keys)


class StagingTable(LatestRecordTable):
    """A staging table for consumers that tolerate duplicates within a single write."""

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` without a shuffle. They should span only a few partitions."""
        return self._update(rows, shuffle=False)


class GroupOverwriteTable(StoredTable):
    """A table that keeps, for each key, all rows from the latest update containing that key."""

    def put(
        self, rows: DataFrame, groups: DataFrame | None = None, shuffle: bool = True
    ) -> DataFrame:
        """Overwrite the keys present in ``rows``, and return the written rows read from storage.

        Keys listed in ``groups`` are overwritten too, so those absent from ``rows`` are deleted.
        The output of :meth:`in_ranges` needs no further ``shuffle``.
        """
        if groups is not None and self.exists():
            tombstones_df = add_columns(
                groups.select(*self.keys).distinct(), cleared="true"
            )
            rows = union_all([rows, tombstones_df])
        return self._update(rows, shuffle)

    def _combine(self, rows: DataFrame, partitions: Partitions) -> DataFrame:
        return self._surviving(rows, _filter_update_rows(rows, partitions))

    def _surviving(self, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Aggregate only the deltas. As long as they are small, the base data is not shuffled.
        last_update_df = aggregate(updates_df, self.keys, _updated="max(write_no)")
        return rows.join(last_update_df, self.keys, "left").filter(
            "write_no >= coalesce(_updated, 0)"
        )


class HistoryTable(GroupOverwriteTable):
    """A wide table keyed by series and layout date, optimized for updates to recent dates.

    Rows dated before a series' earliest updated date are read without a shuffle, regardless of
    update volume. That cutoff is tracked per hash bucket of series, and the bucket count is fixed,
    so the lookup can always be broadcast.
    """

    def _surviving(self, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        date_expr = self.layout.day
        bucket_expr = f"pmod(xxhash64(series_id), {MAX_BROADCAST_KEYS})"
        cutoffs_df = aggregate(
            add_columns(updates_df, _slot=bucket_expr),
            ["_slot"],
            _since=f"min({date_expr})",
        )
        joined_df = add_columns(rows, _slot=bucket_expr).join(
            broadcast(cutoffs_df), "_slot", "left"
        )
        recent_df = super()._surviving(
            joined_df.filter(f"{date_expr} >= _since"), updates_df
        )
        return union_all(
            [joined_df.filter(f"coalesce({date_expr} < _since, true)"), recent_df]
        )


def _filter_update_rows(rows: DataFrame, partitions: Partitions) -> DataFrame:
    delta_ids = {
        folder.rpartition("=")[2]
        for folders in partitions.values()
        for folder in folders[1:]
    }
    return rows.filter(is_in("write_id", sorted(delta_ids)))


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, and return them read from storage."""
    return StoredTable(rows.sparkSession, path).replace(rows)
