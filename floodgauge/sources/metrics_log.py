"""Detector output: run metadata and an append-only log of window counts for each run."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floodgauge.profiles import Profile
from floodgauge.schemas import TABLE_SCHEMAS
from floodgauge.session import configure_session
from floodgauge.sources.batch_table import BatchTable
from floodgauge.sources.filesystem import Location
from floodgauge.sources.tables import create_empty_df

_ROW_SCHEMA = "window_start string, window_end string, hits bigint"
_LOG_SCHEMA = f"{_ROW_SCHEMA}, run_id bigint, batch_id bigint"
_RUN_SCHEMA = (
    f"{TABLE_SCHEMAS['detector_runs']}, "
    "settings struct<threshold: bigint, alert_lookback: int, served_windows: int>"
)


@dataclass(frozen=True)
class Run:
    """Metadata for a detector run, which has its own log and checkpoint.

    ``position`` is the starting position in the topic; ``None`` means the earliest message.
    ``settings`` is a snapshot of the profile, used for all later evaluation of the run.
    """

    run_id: int
    profile: str
    started_at: str
    position: str | None
    checkpoint_name: str
    settings: Profile


class MetricsLog:
    """Directory-backed store for the ``detector_runs`` and ``window_metrics`` tables.

    ``hits`` is a window's running total after a micro-batch, not an increment, so a window's
    current count is the maximum across its rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = configure_session(spark)
        self._runs = Location(spark, path) / "runs"
        self._metrics = Location(spark, path) / "metrics"
        self._tables: dict[int, BatchTable] = {}

    def current_run(self) -> Run | None:
        """Return the most recently started run, or ``None`` if there are no runs."""
        run_ids = self._runs.numbers("run")
        if not run_ids:
            return None
        metadata = json.loads((self._runs / f"run={run_ids[-1]}").read_text())
        return Run(**metadata | {"settings": Profile(**metadata["settings"])})

    def begin_run(self, profile: Profile, position: str | None = None) -> Run:
        """Create a run with an empty log, leaving previous runs unchanged."""
        run_id = max(self._runs.numbers("run"), default=0) + 1
        started_at = datetime.now(timezone.utc).isoformat()
        checkpoint_name = f"run-{run_id}-{uuid.uuid4().hex}"
        run = Run(run_id, profile.name, started_at, position, checkpoint_name, profile)
        self.of_run(run).location.make_folder()
        self._runs.add_text(f"run={run_id}", json.dumps(asdict(run)))
        return run

    def append(self, run: Run, counts: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of flattened window counts. Retries are idempotent."""
        self.of_run(run).write(
            counts.withColumnRenamed("request_count", "hits"), batch_id
        )

    def runs(self) -> DataFrame:
        """Return one row per run, including its alert rule ``settings``."""
        if not self._runs.exists():
            return create_empty_df(self._spark, _RUN_SCHEMA)
        return self._spark.read.json(self._runs.path, schema=_RUN_SCHEMA)

    def metrics(self, run: Run | None = None) -> DataFrame:
        """Read the metrics for one run or all runs. The result is empty if nothing was logged."""
        run_ids = [run.run_id] if run else self._runs.numbers("run")
        paths = [path for run_id in run_ids for path in self._table(run_id).paths()]
        if not paths:
            return create_empty_df(self._spark, _LOG_SCHEMA)
        reader = self._spark.read.schema(_LOG_SCHEMA).option(
            "basePath", self._metrics.path
        )
        return reader.parquet(*paths).select(*StructType.fromDDL(_LOG_SCHEMA).names)

    def of_run(self, run: Run) -> BatchTable:
        """Return the table that stores a run's metrics."""
        return self._table(run.run_id)

    def _table(self, run_id: int) -> BatchTable:
        if run_id not in self._tables:
            self._tables[run_id] = BatchTable(
                self._metrics / f"run_id={run_id}", _ROW_SCHEMA
            )
        return self._tables[run_id]
