"""Tests for table storage under retried and interrupted loads."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from floodgauge.functions.times import MICROS_PER_SECOND, epoch_micros
from floodgauge.plans.storage import EventArchive, WindowCountStore
from floodgauge.session import session_settings
from floodgauge.sources import batch_table, merge_table
from floodgauge.sources.batch_table import BatchTable, DeltaTable, combine_by_key
from floodgauge.sources.filesystem import Location
from floodgauge.sources.merge_table import TimePartitioning, MergeTable
from floodgauge.sources.scratch import materialize, create_result_dir, working_folder
from tests.builders import at, event, make_df, log_line, numbered, collect_sorted_rows

SCHEMA = "key timestamp, value bigint"

# The ten-second partition that begins at midnight.
FIRST_PARTITION = epoch_micros(at(0)) // (10 * MICROS_PER_SECOND)


def open_table(spark, table_dir: Path, period_s: int = 10) -> MergeTable:
    return MergeTable(
        Location(spark, table_dir), SCHEMA, TimePartitioning("key", period_s)
    )


def make_keyed_df(spark, rows: list[tuple]):
    return make_df(spark, SCHEMA, [(at(key), value) for key, value in rows])


def add(spark, table: MergeTable, load_id: int, *rows: tuple) -> None:
    table.merge(load_id, make_keyed_df(spark, rows), ["key"], value=F.sum)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    add(spark, table, 0, (1, 1), (-11, 1))
    unaffected_files = table.read({FIRST_PARTITION - 2}).inputFiles()
    add(spark, table, 1, (1, 5), (2, 1))
    reopened = open_table(spark, tmp_path)
    assert collect_sorted_rows(reopened.read()) == [(-11, 1), (1, 6), (2, 1)]
    assert (
        unaffected_files
        and reopened.read({FIRST_PARTITION - 2}).inputFiles() == unaffected_files
    )
    assert all(
        "/load-1-" in file for file in reopened.read({FIRST_PARTITION}).inputFiles()
    )


def test_merge_is_idempotent_per_load_id(spark, tmp_path):
    for _ in range(2):
        add(spark, open_table(spark, tmp_path), 7, (1, 1))
    assert collect_sorted_rows(open_table(spark, tmp_path).read()) == [(1, 1)]


def test_reopening_table_with_different_partitioning_raises(spark, tmp_path):
    add(spark, open_table(spark, tmp_path), 0, (1, 1))
    with pytest.raises(ValueError, match="partitioned by"):
        open_table(spark, tmp_path, period_s=60)


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = open_table(spark, tmp_path)
    add(spark, table, 0, (1, 1))
    failing_df = table.read().withColumn("value", raise_error("lost").cast("bigint"))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(1, {FIRST_PARTITION}, failing_df)
    reopened = open_table(spark, tmp_path)
    assert collect_sorted_rows(reopened.read()) == [(1, 1)]
    add(spark, reopened, 1, (1, 1))
    assert collect_sorted_rows(reopened.read()) == [(1, 2)]


def test_replace_can_empty_partition_but_rejects_rows_for_other_partitions(
    spark, tmp_path
):
    table = open_table(spark, tmp_path)
    add(spark, table, 0, (1, 1), (11, 1))
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(1, {FIRST_PARTITION}, make_keyed_df(spark, [(12, 1)]))
    table.replace(1, {FIRST_PARTITION}, make_keyed_df(spark, []))
    assert collect_sorted_rows(table.read()) == [(11, 1)]


def test_writer_deletes_only_its_own_superseded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_table, "_LOADS_KEPT", 1)
    add(spark, open_table(spark, tmp_path), 0, (1, 1))
    table = open_table(spark, tmp_path)
    for load_id, key in enumerate((11, 1, 1), start=1):
        add(spark, table, load_id, (key, 1))
    assert sorted(path.name[:6] for path in (tmp_path / "data").iterdir()) == [
        "load-0",
        "load-1",
        "load-3",
    ]
    assert Location(spark, tmp_path / "commits").numbers("load") == [0, 3]
    assert collect_sorted_rows(table.read()) == [(1, 3), (11, 1)]


def test_batch_write_is_idempotent_and_skips_empty_batches(spark, tmp_path):
    table = BatchTable(Location(spark, tmp_path / "log"), SCHEMA)
    assert table.read().isEmpty()
    for batch_id, rows in [(0, [(1, 1)]), (1, []), (2, [(1, 2)]), (2, [(1, 2)])]:
        table.write(make_keyed_df(spark, rows), batch_id)
    assert sorted(path.name for path in (tmp_path / "log").iterdir()) == [
        "batches=0_0",
        "batches=2_2",
    ]
    assert collect_sorted_rows(table.read()) == [(1, 1, 0), (1, 2, 2)]
    assert collect_sorted_rows(table.newest("key")) == [(1, 2)]


@pytest.mark.parametrize("files", [1, 3])
def test_compaction_file_count_depends_on_data_size_not_shuffle_partitions(
    spark, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(batch_table, "_STRETCHES", (2,))
    table = BatchTable(Location(spark, tmp_path), SCHEMA, "key")
    rows = [(key, 1) for key in range(300)]
    table.write(make_keyed_df(spark, rows), 0)
    batch_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    monkeypatch.setattr(batch_table, "_FILE_BYTES", 2.5 * batch_bytes / files)
    settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        table.write(make_keyed_df(spark, rows), 1)
    rows_per_file = sorted(
        collect_sorted_rows(spark.read.parquet(file))
        for file in table.read().inputFiles()
    )
    assert len(rows_per_file) == files
    assert sum(rows_per_file, []) == [
        (*row, batch_id) for row in rows for batch_id in (0, 1)
    ]


def test_directory_count_stays_bounded_for_long_running_stream(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "_STRETCHES", (16, 4))
    monkeypatch.setattr(batch_table, "_BATCHES_KEPT", 1)
    table = BatchTable(Location(spark, tmp_path), SCHEMA)
    dir_counts = []
    for batch_id in range(34):
        table.write(make_keyed_df(spark, [(1, batch_id)]), batch_id)
        dir_counts.append(len(list(tmp_path.iterdir())))
    table.write(make_keyed_df(spark, [(1, 31)]), 31)
    assert max(dir_counts) <= 9 and dir_counts[-1] == 4
    assert collect_sorted_rows(table.read()) == [
        (1, batch_id, batch_id) for batch_id in range(34)
    ]


def test_compaction_merges_deltas_and_preserves_other_writers_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "_STRETCHES", (4,))
    monkeypatch.setattr(batch_table, "_BATCHES_KEPT", 1)
    for batch_ids in ([0], [1, 3, 4]):
        table = DeltaTable(
            Location(spark, tmp_path),
            SCHEMA,
            "key",
            combine_by_key(["key"], value=F.sum),
        )
        for batch_id in batch_ids:
            table.write(make_keyed_df(spark, [(1, 10)]), batch_id)
    assert table.location.names() == ["batches=0_0", "batches=0_3", "batches=4_4"]
    assert collect_sorted_rows(table.read()) == [(1, 10, 4), (1, 30, 3)]
    assert collect_sorted_rows(table.current()) == [(1, 40)]


def test_backfill_retry_after_failed_commit_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def make_access_lines_df(*file_names: str):
        lines = [
            (line_no, name, log_line(0)) for line_no, name in enumerate(file_names)
        ]
        return make_df(spark, "access_lines", lines)

    def fail_commit(*_):
        raise ConnectionError

    WindowCountStore(spark, str(tmp_path)).load(make_access_lines_df("a"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "add_text", fail_commit)
        WindowCountStore(spark, str(tmp_path)).load(make_access_lines_df("b", "c"))
    store = WindowCountStore(spark, str(tmp_path))
    assert collect_sorted_rows(store.loaded_files()) == [("a",)]
    store.load(make_access_lines_df("a", "b", "b"))
    store.load(make_access_lines_df("b", "b", "c"))
    assert collect_sorted_rows(store.read()) == [
        (start, 4, 3) for start in range(-8, 2, 2)
    ]


def test_overwriting_day_partition_preserves_other_days(spark, tmp_path):
    events = [event(-1), event(0), event(1, ip=None), event(0, timestamp_iso="junk")]
    archive = EventArchive(spark, str(tmp_path))
    archive.store(make_df(spark, "request_events", numbered(events)))
    first_day_files = sorted((tmp_path / "events" / "event_day=2019-01-21").iterdir())
    archive.write_days(make_df(spark, "request_events", numbered([event(5)])))
    assert (
        sorted((tmp_path / "events" / "event_day=2019-01-21").iterdir())
        == first_day_files
    )
    assert collect_sorted_rows(archive.summary()) == [
        ("2019-01-21", 1, 1, -1, -1),
        ("2019-01-22", 1, 1, 5, 5),
        ("unreadable", 1, 1, None, None),
    ]


def test_scratch_files_use_checkpoint_dir_and_are_cleaned_up(spark):
    with working_folder(spark) as scratch_dir:
        materialized_df = materialize(spark.range(3), scratch_dir)
        assert all(
            spark.conf.get("spark.checkpoint.dir") in file
            for file in materialized_df.inputFiles()
        )
        assert materialized_df.count() == 3
    assert not scratch_dir.exists()


def test_create_result_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_result_dir(spark)
