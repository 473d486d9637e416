"""Append-only tables with exactly-once micro-batch writes."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when
from pyspark.sql.types import StructType

from floodgauge.session import configure_session
from floodgauge.sources.filesystem import Location, OwnedFolder
from floodgauge.sources.tables import SMALL_ROW_GROUP_OPTIONS, create_empty_df

Combine = Callable[[DataFrame], DataFrame]

# Compaction window sizes, in batch ids. Each completed window is compacted into one directory.
_STRETCHES = (4096, 256, 16)
# Retain superseded directories for this many batches after compaction, for in-flight queries.
_BATCHES_KEPT = 64
# Approximate number of input bytes per compacted output file.
_FILE_BYTES = 16 * 2**20
_PREFIX = "batches="
_TABLE_NO = "table_no"


class BatchTable:
    """A Parquet table with one atomically committed directory per batch range.

    Each batch writes only its own rows. Periodic compaction reduces a day of five-second
    batches to four or five directories. A directory whose range is contained in another's
    is ignored, and is later deleted if this writer created it.
    """

    def __init__(self, location: Location, schema: str, sorted_by: str = "batch_id"):
        self.location = location
        self._spark = configure_session(location.spark)
        self._schema = f"{schema}, batch_id bigint"
        self._columns = StructType.fromDDL(schema).names
        self._sorted_by = sorted_by
        self._written: dict[range, OwnedFolder] = {}

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. Empty batches and retries add no data.

        The DataFrame is always evaluated, because that is when a stream commits its state.
        """
        if self._publish(self._stamped(df, batch_id), range(batch_id, batch_id + 1)):
            self._compact(batch_id)

    def read(self) -> DataFrame:
        """Return all rows with their ``batch_id``, or an empty DataFrame if none were written."""
        return self._rows_of(self._ranges())

    def newest(self, key: str) -> DataFrame:
        """Return the latest record for each key in a changelog table."""
        aggs = [
            max_by(name, "batch_id").alias(name)
            for name in self._columns
            if name != key
        ]
        return self.read().groupBy(key).agg(*aggs)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a committed batch range contains this batch id."""
        return any(batch_id in batch_range for batch_range in self._ranges())

    def next_batch_id(self) -> int:
        """Return the id following the last non-empty batch, or 0 if the table is empty."""
        return max((batch_range.stop for batch_range in self._ranges()), default=0)

    def paths(self) -> list[str]:
        """Return the paths of the table's active directories, oldest first."""
        return [self._path(batch_range) for batch_range in self._ranges()]

    def _ranges(self) -> list[range]:
        bounds = [
            map(int, name.removeprefix(_PREFIX).split("_"))
            for name in self.location.names()
        ]
        stored_ranges = [range(first, last + 1) for first, last in bounds]
        active_ranges: list[range] = []
        for batch_range in sorted(stored_ranges, key=lambda r: (r.start, -r.stop)):
            if not active_ranges or batch_range.start >= active_ranges[-1].stop:
                active_ranges.append(batch_range)
        return active_ranges

    def _path(self, batch_range: range) -> str:
        return f"{self.location.path}/{_PREFIX}{batch_range[0]}_{batch_range[-1]}"

    def _rows_of(self, ranges: Sequence[range]) -> DataFrame:
        if not ranges:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*map(self._path, ranges))

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(*self._columns, lit(batch_id).cast("bigint").alias("batch_id"))

    def _publish(self, df: DataFrame, batch_range: range) -> bool:
        staging_dir = OwnedFolder(self.location, "_draft")
        metrics = Observation()
        df = df.sortWithinPartitions(self._sorted_by).observe(
            metrics, count("*").alias("n")
        )
        df.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
            staging_dir.path, mode="append"
        )
        if not metrics.get["n"] or (
            len(batch_range) == 1 and self.has_batch(batch_range[0])
        ):
            staging_dir.remove()
            return False
        staging_dir.publish_as(Location(self._spark, self._path(batch_range)))
        self._written[batch_range] = staging_dir
        return True

    def _compact(self, batch_id: int) -> None:
        def get_compaction_window(batch_range: range) -> range:
            starts = {
                size: batch_range.start - batch_range.start % size
                for size in _STRETCHES
            }
            windows = (range(start, start + size) for size, start in starts.items())
            return next(
                (window for window in windows if window[-1] <= batch_id), batch_range
            )

        for window, group in itertools.groupby(self._ranges(), get_compaction_window):
            parts = list(group)
            merged_range = range(parts[0].start, parts[-1].stop)
            if len(parts) > 1:
                df = self._compacted(parts)
                num_files = self._files_for(parts)
                self._publish(
                    df.repartitionByRange(num_files, self._sorted_by), merged_range
                )
            elif window[-1] + _BATCHES_KEPT <= batch_id:
                for part in [
                    r
                    for r in self._written
                    if r[0] in merged_range and r != merged_range
                ]:
                    self._written.pop(part).remove()

    def _files_for(self, parts: Sequence[range]) -> int:
        """Return the number of compaction output files, based on the input directories' size.

        Spark samples keys for each output partition. The session's shuffle partition count is
        tuned for its largest job, so using it would add that overhead to every small compaction.
        """
        total_bytes = sum(
            Location(self._spark, self._path(part)).size() for part in parts
        )
        return math.ceil(total_bytes / _FILE_BYTES)

    def _compacted(self, parts: Sequence[range]) -> DataFrame:
        return self._rows_of(parts)


class RoutingTable(BatchTable):
    """A table that routes matching rows of each batch to other tables in a single write.

    Each row goes to the first table in ``routes`` whose condition it matches; unmatched rows go to
    this table. Each table's partition is committed atomically, and a retry commits only the missing
    partitions. A partition's files include the other tables' columns as nulls.
    """

    def __init__(
        self, location: Location, schema: str, routes: Mapping[BatchTable, Column]
    ):
        super().__init__(location, schema)
        self._tables = [*routes, self]
        route_exprs = [
            when(condition, index) for index, condition in enumerate(routes.values())
        ]
        self._table_no = coalesce(*route_exprs, lit(len(routes)))

    def write_settings(self) -> dict[str, str]:
        """Return the Spark config that lets a task keep one writer open per table and skip sorting.

        Spark falls back to sorting as soon as the limit is reached, so allow one extra writer.
        """
        return {"spark.sql.maxConcurrentOutputFileWriters": str(len(self._tables) + 1)}

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        def nullify_if_unused(name: str) -> Column:
            table_indices = [
                i for i, table in enumerate(self._tables) if name in table._columns
            ]
            return when(col(_TABLE_NO).isin(table_indices), col(name)).alias(name)

        cols = dict.fromkeys(name for table in self._tables for name in table._columns)
        return df.withColumn(_TABLE_NO, self._table_no).select(
            *map(nullify_if_unused, cols),
            lit(batch_id).cast("bigint").alias("batch_id"),
            _TABLE_NO,
        )

    def _publish(self, df: DataFrame, batch_range: range) -> bool:
        """Partition a new batch by target table. A multi-batch range compacts only this table."""
        if len(batch_range) > 1:
            return super()._publish(df, batch_range)
        staging_dir = OwnedFolder(self.location, "_draft")
        updated_tables = set()
        writer = df.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(_TABLE_NO)
        writer.parquet(staging_dir.path, mode="append")
        for index in staging_dir.numbers(_TABLE_NO):
            table = self._tables[index]
            partition = staging_dir.subfolder(f"{_TABLE_NO}={index}")
            if not table.has_batch(batch_range[0]):
                table.location.make_folder()
                partition.publish_as(Location(self._spark, table._path(batch_range)))
                table._written[batch_range] = partition
                updated_tables.add(table)
        staging_dir.remove()
        for table in updated_tables - {self}:
            table._compact(batch_range[0])
        return self in updated_tables


class DeltaTable(BatchTable):
    """A merge-on-read table where batches append deltas, so write cost scales with batch size.

    ``combine`` merges deltas into current rows and must be idempotent. Files are sorted by one
    column, so filtering on that column skips most of the stored data.
    """

    def __init__(
        self, location: Location, schema: str, sorted_by: str, combine: Combine
    ):
        super().__init__(location, schema, sorted_by)
        self._combine = combine

    def current(self) -> DataFrame:
        """Return the current snapshot by merging the deltas from all committed batches."""
        return self._combine(self.read()).select(*self._columns)

    def _compacted(self, parts: Sequence[range]) -> DataFrame:
        return self._stamped(self._combine(self._rows_of(parts)), parts[-1][-1])


def combine_by_key(keys: Sequence[str], **measures: Callable[[str], Column]) -> Combine:
    """Build a function that aggregates each measure by key, e.g. with ``F.sum`` or ``F.max``."""

    def combine(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy(*keys).agg(
            *[agg(name).alias(name) for name, agg in measures.items()]
        )

    return combine
