"""Replay a recorded topic through a streaming job for reproducible tests and backtests."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from floodgauge.functions.numbers import floor_div, zero_if_null
from floodgauge.session import session_settings
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import working_folder
from floodgauge.sources.tables import SMALL_ROW_GROUP_OPTIONS
from floodgauge.sources.topics import DELIVERY_COL, FolderTopic
from floodgauge.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    TopicJob,
)

QueryStarter = Callable[[], StreamingQuery]

# A no-data micro-batch would advance the watermark between deliveries.
_DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


class Playback:
    """Stages recorded deliveries and publishes them in order to a ``FolderTopic``.

    ``file_rows`` optionally limits the number of messages per file.
    """

    def __init__(
        self, messages: DataFrame, work_dir: Location, file_rows: int | None = None
    ):
        self._spark = work_dir.spark
        self._held = work_dir / "held"
        self._played = (work_dir / "played").make_folder()
        writer = messages.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(
            DELIVERY_COL
        )
        if file_rows:
            writer = writer.option("maxRecordsPerFile", file_rows)
        writer.parquet(self._held.path)
        self.deliveries = self._held.numbers(DELIVERY_COL)
        self.pending = deque(self.deliveries)
        self.topic = FolderTopic(self._spark, (work_dir / "topic").path)
        self.checkpoint = (work_dir / "checkpoint").path

    def release(self, count: int = 1) -> None:
        """Publish up to ``count`` pending deliveries."""
        for _ in range(min(count, len(self.pending))):
            self.topic.add_delivery(
                self._held / f"{DELIVERY_COL}={self.pending.popleft()}"
            )

    def withdraw_played(self) -> None:
        """Remove all but the latest delivery from the topic to simulate broker retention.

        All subscribers must have consumed them, and none may be listing the topic concurrently.
        """
        for delivery_no in self.topic.folder.numbers(DELIVERY_COL)[:-1]:
            partition_name = f"{DELIVERY_COL}={delivery_no}"
            (self.topic.folder / partition_name).publish_as(
                self._played / partition_name
            )

    def step(self, *starters: QueryStarter, count: int | None = None) -> None:
        """Start the queries, process the next deliveries as one micro-batch each, then stop."""
        with ExitStack() as stack:
            queries = []
            with self.settings():
                for start_query in starters:
                    queries.append(start_query())
                    stack.callback(queries[-1].stop)
            _process_all_available(queries)
            for _ in list(self.pending)[:count]:
                self.release()
                _process_all_available(queries)

    def starter(self, job: TopicJob, from_newest: bool = False) -> QueryStarter:
        """Return a callable for ``step`` that starts ``job`` with this topic and checkpoint."""
        return partial(
            job.start, self.topic, self.checkpoint, ZERO_INTERVAL_TRIGGER, from_newest
        )

    def run_by_delivery(self, job: TopicJob) -> None:
        """Run a job with one micro-batch per delivery, restarting it halfway through."""
        for count in (len(self.pending) // 2, None):
            self.step(self.starter(job), count=count)

    def run_in_waves(self, job: TopicJob, waves: int = 3) -> None:
        """Simulate ``waves`` scheduled runs: each resumes, catches up in one batch and stops."""
        for remaining_runs in range(waves, 0, -1):
            self.release(math.ceil(len(self.pending) / remaining_runs))
            with self.settings():
                job.start(
                    self.topic, self.checkpoint, AVAILABLE_NOW_TRIGGER
                ).awaitTermination()

    def settings(self) -> AbstractContextManager[None]:
        """Return a context manager that disables no-data micro-batches for new queries."""
        return session_settings(self._spark, _DISABLE_NO_DATA_BATCHES_CONF)


@contextmanager
def play_back(messages: DataFrame, file_rows: int | None = None) -> Iterator[Playback]:
    """Yield a ``Playback`` whose topic and checkpoint are cleaned up on exit."""
    with working_folder(messages.sparkSession) as work_dir:
        yield Playback(messages, work_dir, file_rows)


def coalesce_deliveries(
    messages: DataFrame, rows_per_batch: int = 50_000_000, min_batches: int = 4
) -> DataFrame:
    """Merge consecutive deliveries when a recording has too many to replay individually.

    The merged deliveries preserve order and average at most ``rows_per_batch`` messages.
    """
    delivery_no = col(DELIVERY_COL).cast("bigint")
    row_count, min_delivery, max_delivery = messages.agg(
        F.count("*"), zero_if_null(F.min(delivery_no)), zero_if_null(F.max(delivery_no))
    ).first()
    group_size = math.ceil(
        (max_delivery - min_delivery + 1)
        / max(min_batches, math.ceil(row_count / rows_per_batch))
    )
    return messages.withColumn(
        DELIVERY_COL, floor_div(delivery_no - min_delivery, group_size).cast("int")
    )


def replay_job_by_delivery(job: TopicJob, messages: DataFrame) -> DataFrame:
    """Run a watermarked job with one micro-batch per recorded delivery and return its output."""
    with play_back(messages) as playback:
        playback.run_by_delivery(job)
    return job.read()


def replay_job_in_batches(job: TopicJob, messages: DataFrame) -> DataFrame:
    """Replay messages through a job in a few batches and return its output.

    Intended for jobs that include late messages, whose output is independent of batch boundaries.
    """
    with play_back(messages) as playback:
        playback.run_in_waves(job)
    return job.read()


def _process_all_available(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()
