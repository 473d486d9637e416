"""Incrementally maintained tables: the event archive, window counts and compacted metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    to_date,
)

from floodgauge.operators.alerts import clean_metrics
from floodgauge.operators.events import (
    filter_requests,
    filter_valid_time_events,
    with_event_time,
)
from floodgauge.operators.logs import valid_lines
from floodgauge.operators.windows import aggregate_windows
from floodgauge.schemas import NUMBERED_EVENT_SCHEMA
from floodgauge.sources.filesystem import Location
from floodgauge.sources.merge_table import TimePartitioning, MergeTable
from floodgauge.sources.scratch import materialize, create_result_dir, working_folder
from floodgauge.sources.tables import load_table, read_or_empty, overwrite_table

_LOADS = 3


class EventArchive:
    """Typed events partitioned by day, with a quarantine table for unparseable timestamps."""

    def __init__(self, spark: SparkSession, path: str):
        self._days = Location(spark, path) / "events"
        self._quarantine = Location(spark, path) / "quarantine"

    def store(self, events: DataFrame) -> None:
        """Overwrite the day partitions present in ``events`` and the whole quarantine table."""
        self.write_days(events)
        invalid_events = with_event_time(events).filter(col("event_time").isNull())
        overwrite_table(invalid_events.drop("event_time"), self._quarantine.path)

    def write_days(self, events: DataFrame) -> None:
        """Overwrite only the day partitions present in ``events`` (dynamic partition overwrite).

        Rebalancing writes one file per low-volume day and splits skewed days across tasks.
        """
        (
            filter_valid_time_events(events)
            .withColumn("event_day", to_date("event_time"))
            .hint("rebalance", "event_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_day")
            .parquet(self._days.path)
        )

    def days(self) -> list[str]:
        """Return the partition dates as ``yyyy-MM-dd``, oldest first."""
        return [name.removeprefix("event_day=") for name in self._days.names()]

    def read(self) -> DataFrame:
        """Read the archived events. Filter on ``event_day`` for partition pruning."""
        schema = f"{NUMBERED_EVENT_SCHEMA}, event_time timestamp, event_day date"
        return read_or_empty(self._days, schema)

    def summary(self) -> DataFrame:
        """Return the row count, client count and time range for each day and the quarantine."""
        archived = self.read().withColumn("event_day", col("event_day").cast("string"))
        quarantined = read_or_empty(self._quarantine, NUMBERED_EVENT_SCHEMA)
        return (
            archived.unionByName(quarantined, allowMissingColumns=True)
            .groupBy(coalesce("event_day", lit("unreadable")).alias("event_day"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("ip").alias("client_count"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )


class WindowCountStore:
    """Window counts updated incrementally as log files arrive, without reprocessing history."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._counts = MergeTable(
            Location(spark, path) / "counts",
            "window_start timestamp, request_count bigint, file_count bigint",
            TimePartitioning("window_start"),
        )
        self._file_names = Location(spark, path) / "files"

    def load(self, lines: DataFrame) -> None:
        """Ingest the complete log files in ``lines``, skipping file names already loaded.

        File names are recorded first, under the load number, and count as loaded only once the
        counts table commits that load. After an interruption, the next load reuses the number
        and overwrites the recorded names.
        """
        load_no = self._counts.last_load + 1
        incoming = lines.select("log_file").distinct()
        with working_folder(self._spark) as tmp_dir:
            new_files = materialize(
                incoming.join(self.loaded_files(), "log_file", "left_anti"), tmp_dir
            )
            if new_files.isEmpty():
                return
            overwrite_table(new_files, (self._file_names / f"load_no={load_no}").path)
            requests = filter_requests(
                valid_lines(lines.join(new_files, "log_file", "left_semi"))
            )
            counts = (
                aggregate_windows(requests, ["log_file"])
                .groupBy("window_start")
                .agg(
                    F.sum("request_count").alias("request_count"),
                    count("*").alias("file_count"),
                )
            )
            self._counts.merge(
                load_no, counts, ["window_start"], request_count=F.sum, file_count=F.sum
            )

    def loaded_files(self) -> DataFrame:
        """Return the names of the files included in the committed counts."""
        manifest = read_or_empty(self._file_names, "log_file string, load_no bigint")
        return manifest.filter(col("load_no") <= self._counts.last_load).select(
            "log_file"
        )

    def read(self) -> DataFrame:
        """Return the request count and number of contributing files for each window."""
        return self._counts.read()


class CompactMetrics:
    """A metrics log compacted to one current row per run and window."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            Location(spark, path),
            "run_id bigint, window_end timestamp, request_count bigint, last_batch_id bigint",
            TimePartitioning("window_end"),
        )

    def load(self, metrics: DataFrame) -> None:
        """Upsert raw metrics rows. Only maxima are kept, so reloading rows is idempotent."""
        keys = ["run_id", "window_end"]
        updates = (
            clean_metrics(metrics)
            .groupBy(*keys)
            .agg(
                F.max("request_count").alias("request_count"),
                F.max("batch_id").alias("last_batch_id"),
            )
        )
        load_no = self._table.last_load + 1
        self._table.merge(
            load_no, updates, keys, request_count=F.max, last_batch_id=F.max
        )

    def read(self) -> DataFrame:
        """Return the current row for each run and window."""
        return self._table.read()


def _load_bounds(df: DataFrame, column: str) -> list[int]:
    """Return approximate quantiles of ``column`` that split ``df`` into similarly sized loads."""
    percentiles = [i / _LOADS for i in range(1, _LOADS)]
    return df.agg(percentile_approx(column, percentiles)).first()[0] or []


def _split_into_loads(
    df: DataFrame, column: str, bounds: Sequence[int]
) -> list[DataFrame]:
    """Split ``df`` into one load per inclusive upper bound, plus one for the remainder."""
    loads = []
    for bound in bounds:
        loads.append(df.filter(col(column) <= bound))
        df = df.filter(col(column) > bound)
    return [*loads, df]


def event_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the events, rewrite the latest day's partition, and summarise the archive."""
    events = load_table(spark, data_dir, "request_events")
    archive = EventArchive(spark, create_result_dir(spark).path)
    archive.store(events)
    for latest_day in archive.days()[-1:]:
        archive.write_days(events.filter(col("timestamp_iso").startswith(latest_day)))
    return archive.summary()


def window_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill window counts in three loads, replay the first, and return the stored counts."""
    lines = load_table(spark, data_dir, "access_lines")
    file_ends = lines.groupBy("log_file").agg(F.max("line_no").alias("line_no"))
    loads = _split_into_loads(lines, "line_no", _load_bounds(file_ends, "line_no"))
    store = WindowCountStore(spark, create_result_dir(spark).path)
    for load_df in (*loads, loads[0]):
        store.load(load_df)
    return store.read()


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metrics log in three loads, replay the last, and return the compacted table."""
    metrics = load_table(spark, data_dir, "window_metrics")
    loads = _split_into_loads(metrics, "batch_id", _load_bounds(metrics, "batch_id"))
    table = CompactMetrics(spark, create_result_dir(spark).path)
    for load_df in (*loads, loads[-1]):
        table.load(load_df)
    return table.read()
