"""Tests for readers, stored tables and the forecast log: reruns, failed writes and round trips."""

import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from panelcast import workspace
from panelcast.errors import ConcurrentWriteError
from panelcast.jobs import ingest
from panelcast.operators.bars import scan_bars
from panelcast.operators.log_text import get_valid_rows, parse_lines, split_lines
from panelcast.operators.relational import select
from panelcast.session import temporary_setting
from panelcast.settings import Targets
from panelcast.sources import filesystem, stored
from panelcast.sources.forecast_log import ForecastLog
from panelcast.sources.layout import BUCKETS_SETTING, PartitionLayout
from panelcast.sources.log_csv import export_log, read_export, read_log_lines
from panelcast.sources.tables import load_table, read_table
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    make_df,
    read_last_write,
    track_scanned_partitions,
    table,
    to_pandas,
    values,
)

SPARK_ERRORS = (Py4JJavaError, PySparkException)
VERSIONED_SCHEMA = "key STRING, version INT"


def make_log_df(spark, *runs):
    """Build a single-series forecast log from (as-of day, generated day, run_seq) in June 2025."""
    rows = [
        {
            "series_id": "S",
            "as_of_close_date": date(2025, 6, as_of_day),
            "date_generated": datetime(2025, 6, generated_day),
            "run_seq": run_seq,
            "last_close": 10.0,
            "pred_for_t1": date(2025, 6, as_of_day + 1),
        }
        for as_of_day, generated_day, run_seq in runs
    ]
    return table(spark, "forecast_log", rows)


def test_optional_table_is_empty_if_missing_and_raises_if_corrupt(spark, tmp_path):
    assert load_table(spark, str(tmp_path), "earnings_dates").isEmpty()
    assert read_table(spark, "earnings_dates", str(tmp_path)).isEmpty()
    # Simulate a corrupt file.
    (tmp_path / "earnings_dates.parquet").write_text("not a Parquet file")
    with pytest.raises(SPARK_ERRORS):
        load_table(spark, str(tmp_path), "earnings_dates").collect()


def test_cluster_session_requires_checkpoint_dir(spark):
    assert workspace.get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_sets_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    ] == checkpoint_dirs


def parse_write_numbers(paths):
    return {int(re.search(r"write_no=(\d+)", path)[1]) for path in paths}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    id_table = stored.GroupOverwriteTable(
        spark, str(tmp_path / "odd [name] {1}"), ["id"]
    )
    id_table.replace(spark.range(3))
    with pytest.raises(SPARK_ERRORS):
        id_table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id")
        )
    assert values(id_table.read(), "id") == [0, 1, 2]

    id_table.replace(id_table.read().where("id > 0"))
    assert values(id_table.read(), "id") == [1, 2]
    assert parse_write_numbers(id_table.live_folders()) == {2}


def test_upsert_keeps_latest_version_across_late_data_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_DELTAS", 2)
    batches = [[("a", 2), ("a", 1)], [("a", 1), ("b", 1)], [], [("b", 3)]]
    for batch in batches:
        latest_table = stored.LatestRecordTable(
            spark, str(tmp_path), ["key"], ["version"]
        )
        latest_table.upsert(make_df(spark, VERSIONED_SCHEMA, batch))
    assert values(latest_table.read(), "key", "version") == [("a", 2), ("b", 3)]
    assert parse_write_numbers(latest_table.live_folders()) == {4, 5}


def make_monthly_df(spark, months, series=range(300), version=0):
    rows = [
        (f"S{n}", date(2025, month, 3), version) for n in series for month in months
    ]
    return make_df(spark, "series_id STRING, date DATE, version INT", rows)


@pytest.fixture
def monthly(spark, tmp_path):
    """Return a table of 300 series over three months and two buckets, reopened after one write."""

    def open_table():
        return stored.GroupOverwriteTable(
            spark, str(tmp_path), ["series_id", "date"], PartitionLayout("date")
        )

    spark.conf.set(BUCKETS_SETTING, "2")
    open_table().put(make_monthly_df(spark, (4, 5, 6)))
    spark.conf.unset(BUCKETS_SETTING)
    return open_table()


def get_input_partitions(df):
    return {
        re.search(r"write_no=(\d+).*part=(\w+)", file).groups()
        for file in df.inputFiles()
    }


def test_read_prunes_partitions_by_key(spark, monthly):
    june_df = monthly.read(touching=make_monthly_df(spark, [6]).drop("version"))
    assert get_input_partitions(june_df) == {("1", "202506_0of2"), ("1", "202506_1of2")}
    assert june_df.count() == 300

    history_df = monthly.read(
        make_df(spark, "series_id STRING", [("S7",)]), since=date(2025, 5, 2)
    )
    assert values(history_df, "series_id", "month(date)") == [("S7", 5), ("S7", 6)]
    assert len(get_input_partitions(history_df)) == 2
    assert monthly.read(touching=make_monthly_df(spark, [9]).drop("version")).isEmpty()


def test_compaction_skips_unaffected_partitions(spark, monthly, monkeypatch):
    monkeypatch.setattr(stored, "MAX_DELTAS", 2)
    for version in (1, 2):
        monthly.put(
            make_monthly_df(spark, [6], version=version),
            groups=make_monthly_df(spark, [5]),
        )
    partitions = {
        (write_no, name[:6]) for write_no, name in get_input_partitions(monthly.read())
    }
    assert partitions == {("1", "202504"), ("4", "202506")}
    assert len(monthly.live_folders()) == 4
    monthly.put(make_monthly_df(spark, [5], [7], version=3))
    counts_df = monthly.read().groupBy("date", "version").count()
    expected = [(4, 0, 300), (5, 3, 1), (6, 2, 300)]
    assert values(counts_df, "month(date)", "version", "count") == expected


def test_compaction_merges_small_deltas_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_DELTAS", 2)
    group_table = stored.GroupOverwriteTable(
        spark, str(tmp_path), ["series_id", "date"], PartitionLayout("date")
    )
    group_table.put(make_monthly_df(spark, [6], range(5_000)))
    for version in (1, 2, 3):
        group_table.put(
            make_monthly_df(spark, [6], [0], version),
            groups=make_monthly_df(spark, [6], [version]),
        )
    assert parse_write_numbers(group_table.live_folders()) == {1, 6}
    assert values(
        group_table.read().groupBy("version").count(), "version", "count"
    ) == [(0, 4996), (3, 1)]


def test_file_listing_does_not_grow_with_update_count(spark, monthly, monkeypatch):
    def measure_update_listing(write_no):
        while (version := monthly.versions.latest()).number < write_no - 1:
            Path(monthly.path, version.next_folder(), "part=202506_0of2").mkdir(
                parents=True
            )
            monthly.versions.publish(version._replace(number=version.number + 1))
        listed_paths, glob = [], filesystem.glob
        with monkeypatch.context() as patch:
            patch.setattr(
                filesystem,
                "glob",
                lambda *args: listed_paths.extend(paths := glob(*args)) or paths,
            )
            reopened_table = stored.GroupOverwriteTable(
                spark, monthly.path, monthly.keys, monthly.layout
            )
            reopened_table.put(make_monthly_df(spark, [6], [7], write_no))
            assert reopened_table.versions.latest().number == write_no
        return len(listed_paths), len(reopened_table.compact().inputFiles())

    assert measure_update_listing(20) == measure_update_listing(500) == (1, 6)


@pytest.mark.parametrize("months", [[], [4]])
def test_empty_or_unpartitioned_table_accepts_partitioned_updates(
    spark, tmp_path, months
):
    stored.write_snapshot(make_monthly_df(spark, months, [1]), str(tmp_path))
    for update_months in ([], [5]):
        group_table = stored.GroupOverwriteTable(
            spark, str(tmp_path), ["series_id", "date"], PartitionLayout("date")
        )
        group_table.put(make_monthly_df(spark, update_months, [1]))
        assert values(group_table.read(), "month(date)") == months + update_months


def test_concurrent_write_raises_instead_of_losing_update(spark, monthly):
    stale_df = monthly.read()
    other_writer = stored.GroupOverwriteTable(
        spark, monthly.path, monthly.keys, monthly.layout
    )
    other_writer.put(make_monthly_df(spark, [7], [1]))
    with pytest.raises(ConcurrentWriteError):
        monthly.replace(stale_df)
    assert monthly.read().count() == 901

    stale_version = other_writer.versions.latest()
    monthly.replace(monthly.read())
    with pytest.raises(ConcurrentWriteError):
        other_writer.versions.publish(
            stale_version._replace(number=stale_version.number + 1)
        )


def test_put_overwrites_deletes_and_reinserts_groups(spark, tmp_path):
    group_table = stored.GroupOverwriteTable(spark, str(tmp_path), ["key"])
    group_table.put(
        make_df(spark, VERSIONED_SCHEMA, [("a", 1), ("a", 2), ("b", 1), ("c", 1)])
    )
    group_table.put(
        make_df(spark, VERSIONED_SCHEMA, [("a", 0)]),
        make_df(spark, "key STRING", [("a",), ("b",)]),
    )
    assert values(group_table.read(), "key", "version") == [("a", 0), ("c", 1)]
    with pytest.raises(TypeError, match="has updates"):
        stored.StoredTable(spark, str(tmp_path)).read()
    group_table.put(make_df(spark, VERSIONED_SCHEMA, [("b", 5)]))
    assert values(group_table.compact(), "key", "version") == [
        ("a", 0),
        ("b", 5),
        ("c", 1),
    ]


def test_merge_respects_timestamps_and_overwrite_ignores_them(spark, tmp_path):
    log = ForecastLog(
        spark, str(tmp_path), seed=make_log_df(spark, (2, 20, 1), (3, 20, 2))
    )
    for _ in range(2):
        log.merge(make_log_df(spark, (2, 19, 3), (3, 21, 4), (4, 4, 5)))
        assert values(log.read(), "day(as_of_close_date)", "run_seq") == [
            (2, 1),
            (3, 4),
            (4, 5),
        ]
    log.overwrite(make_log_df(spark, (2, 2, log.next_run_seq())))
    assert values(log.read(), "day(as_of_close_date)", "run_seq") == [
        (2, 6),
        (3, 4),
        (4, 5),
    ]


def test_log_preserves_columns_of_other_horizons(spark, tmp_path):
    ForecastLog(spark, str(tmp_path)).merge(make_log_df(spark, (2, 2, 1)))
    t10_log = ForecastLog(spark, str(tmp_path), targets=Targets(steps=(10,)))
    t10_log.merge(
        make_log_df(spark, (3, 3, 2)).withColumnRenamed("pred_for_t1", "pred_for_t10")
    )
    t10_log.table.compact()
    targets = values(t10_log.read(), "run_seq", "day(pred_for_t1)", "day(pred_for_t10)")
    assert targets == [(1, 3, None), (2, None, 4)]


def test_settle_writes_only_changed_rows(spark, tmp_path):
    log = ForecastLog(spark, str(tmp_path))
    log.merge(make_log_df(spark, (2, 2, 1), (3, 3, 2)))
    bars_df = table(spark, "daily_bars", odd_tables.bars("S", [date(2025, 6, 3)]))
    for rows_written in (1, 0):
        log.settle(bars_df)
        assert read_last_write(log.table).count() == rows_written
        assert values(log.read(), "run_seq", "actual_close_t1") == [
            (1, 100.0),
            (2, None),
        ]


def test_overwrite_and_settle_scan_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_forecast_row(as_of, pred_for, run_seq):
        keys = {"series_id": "S", "as_of_close_date": as_of, "run_seq": run_seq}
        return {**keys, "pred_for_t5": pred_for, "last_close": 10.0}

    old_rows = [
        make_forecast_row(date(2024, month, 3), date(2024, month, 10), 50)
        for month in range(1, 13)
    ]
    new_row = make_forecast_row(date(2025, 5, 30), date(2025, 6, 6), 7)
    ForecastLog(spark, str(tmp_path)).merge(
        table(spark, "forecast_log", [*old_rows, new_row])
    )

    log = ForecastLog(spark, str(tmp_path))
    scanned_partitions = track_scanned_partitions(monkeypatch, log.table)
    log.overwrite(make_log_df(spark, (6, 6, log.next_run_seq())))
    settled_df = log.settle(
        table(spark, "daily_bars", odd_tables.bars("S", [date(2025, 6, 6)]))
    )
    assert scanned_partitions == {"202505", "202506"}
    assert values(settled_df, "run_seq", "actual_close_t5") == [(7, 100.0)]
    assert log.next_run_seq() == 52


def test_export_overwrites_previous_export(spark, tmp_path):
    export_log(make_log_df(spark, (2, 2, 1)), str(tmp_path))
    export_log(make_log_df(spark), str(tmp_path))
    assert read_export(spark, str(tmp_path)).isEmpty()


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic log with one valid line and three malformed lines.
    (tmp_path / "A+B 1.csv").write_text(
        "date_generated,as_of_close_date,last_close\n"
        "2025-06-02 22:00:00,2025-06-02,1.5\n"
        "2025-06-03 22:00:00,2025-06-31,1.5\n\n"
        ",2025-06-04,1.5\n"
        "2025-06-05 22:0"
    )
    lines_df = read_log_lines(spark, str(tmp_path))
    quarantine_path = str(tmp_path / "quarantine")
    valid_df = ingest.import_logs(
        lines_df, str(tmp_path / "log"), quarantine=quarantine_path
    )
    assert values(valid_df, "series_id", "line_no", "last_close") == [("A+B 1", 2, 1.5)]
    assert dict(values(spark.read.parquet(quarantine_path), "line_no", "reason")) == {
        3: "invalid_as_of_close_date",
        5: "missing_date_generated",
        6: "wrong_field_count",
    }


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    # Synthetic logs: a long one with blank, malformed and CRLF lines, and one with reordered columns.
    valid_template = "2025-06-02 22:00:00,2025-06-02,{}"
    line_templates = [f"{valid_template}\n", "\n", "é,{}\n", f"{valid_template}\r\n"]
    long_body = "".join(line_templates[n % 7 % 4].format(n) for n in range(2, 3000))
    contents = {
        "LONG": f"date_generated,as_of_close_date,last_close\r\n{long_body}cut of",
        "SHORT": "last_close,as_of_close_date,date_generated\n2,2025-06-02,2025-06-02 22:00:00\n",
        "EMPTY": "",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        assert (
            len(set(values(spark.read.text(str(tmp_path)), "spark_partition_id()")))
            > 10
        )
        actual_df = parse_lines(read_log_lines(spark, str(tmp_path))).drop("file_path")
    file_rows = [
        {"file_path": name, "series_id": name, "content": c}
        for name, c in contents.items()
    ]
    expected_df = parse_lines(split_lines(table(spark, "log_files", file_rows))).drop(
        "file_path"
    )
    assert_same_rows(actual_df, expected_df, tolerance=0)
    assert set(values(get_valid_rows(actual_df), "line_no - last_close")) == {0}
