"""Atomic, idempotent upserts into a partitioned Parquet table, for large and infrequent loads.

Streaming jobs, whose batches are small relative to a partition, append to a ``DeltaTable`` instead.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from floodgauge.functions.times import DAY_S, period_index
from floodgauge.session import configure_session
from floodgauge.sources.filesystem import Location, OwnedFolder
from floodgauge.sources.scratch import materialize, working_folder
from floodgauge.sources.tables import create_empty_df

# Superseded files are retained for this many loads, so in-flight queries can still read them.
_LOADS_KEPT = 4
_COMMIT = "commit.json"


@dataclass(frozen=True)
class TimePartitioning:
    """One partition per period of a time column. Shorter periods reduce write amplification."""

    column: str
    period_s: int = DAY_S

    def number(self) -> Column:
        """Return an expression for each row's partition number."""
        return period_index(self.column, self.period_s)


class MergeTable:
    """A single-writer, copy-on-write table updated in numbered loads.

    A load rewrites only the affected partitions, into a new directory. It takes effect by
    publishing a small commit file that maps each partition to its current directory. An
    interrupted load therefore leaves the table unchanged, and no load number is applied twice.
    """

    def __init__(self, location: Location, schema: str, partitioning: TimePartitioning):
        self._spark = configure_session(location.spark)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partitioning = partitioning
        self._data = (location / "data").make_folder()
        self._commits = (location / "commits").make_folder()
        self._written: dict[str, OwnedFolder] = {}
        self._recently_used: deque[set[str]] = deque(maxlen=_LOADS_KEPT)
        self._own_commits: deque[OwnedFolder] = deque()
        self._folders: dict[int, str] = {}
        self.last_load = max(self._commits.numbers("load"), default=-1)
        if self.last_load >= 0:
            commit = json.loads(
                (self._commits / f"load={self.last_load}" / _COMMIT).read_text()
            )
            if commit["partitioning"] != asdict(partitioning):
                raise ValueError(
                    f"{location.path} is partitioned by {commit['partitioning']}"
                )
            self._folders = dict(commit["folders"])

    def has_load(self, load_no: int) -> bool:
        """Return whether this load, or a later one, has been committed."""
        return load_no <= self.last_load

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the snapshot as of ``last_load``, optionally limited to the given partitions."""
        parts = (
            self._folders.keys()
            if partitions is None
            else self._folders.keys() & partitions
        )
        paths = [
            f"{self._data.path}/{self._folders[part]}/part={part}"
            for part in sorted(parts)
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the numbers of the table partitions that the rows of ``df`` belong to."""
        return {
            row[0]
            for row in df.select(self._partitioning.number()).distinct().collect()
        }

    def merge(
        self,
        load_no: int,
        updates: DataFrame,
        keys: Sequence[str],
        **agg_funcs: Callable[[str], Column],
    ) -> None:
        """Upsert ``updates`` by ``keys``, combining matching rows with per-column aggregates."""
        if self.has_load(load_no):
            return
        with working_folder(self._spark) as tmp_dir:
            affected_partitions: set[int] = set()
            if self._folders:
                updates = materialize(updates, tmp_dir)
                affected_partitions = self.partitions_of(updates)
            merged = (
                self.read(affected_partitions)
                .unionByName(updates)
                .groupBy(*keys)
                .agg(*[fn(name).alias(name) for name, fn in agg_funcs.items()])
            )
            self.replace(load_no, affected_partitions, merged)

    def replace(self, load_no: int, partitions: Collection[int], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, and add any new partitions it contains."""
        if self.has_load(load_no):
            return
        load_dir = OwnedFolder(self._data, f"load-{load_no}")
        dir_name = load_dir.path.rpartition("/")[2]
        self._written[dir_name] = load_dir
        partitioned = df.select(
            *self._columns, self._partitioning.number().alias("part")
        )
        partitioned.hint("rebalance", "part").write.partitionBy("part").parquet(
            load_dir.path, mode="append"
        )
        unchanged = {
            part: name for part, name in self._folders.items() if part not in partitions
        }
        written = dict.fromkeys(load_dir.numbers("part"), dir_name)
        if unchanged.keys() & written.keys():
            raise ValueError(
                "rows belong to stored partitions that are not being replaced"
            )
        manifest = unchanged | written
        commit = {
            "partitioning": asdict(self._partitioning),
            "folders": sorted(manifest.items()),
        }
        commit_dir = OwnedFolder(self._commits, "_draft")
        commit_dir.add_text(_COMMIT, json.dumps(commit))
        commit_dir.publish_as(self._commits / f"load={load_no}")
        self._own_commits.append(commit_dir)
        self._folders, self.last_load = manifest, load_no
        self._remove_replaced_folders()

    def _remove_replaced_folders(self) -> None:
        """Delete data and commits created by this writer that no retained load references."""
        self._recently_used.append(set(self._folders.values()))
        for dir_name in self._written.keys() - set().union(*self._recently_used):
            self._written.pop(dir_name).remove()
        if len(self._own_commits) > _LOADS_KEPT:
            self._own_commits.popleft().remove()
