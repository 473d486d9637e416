"""Helpers and a base job class for starting streaming queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floodgauge.profiles import CURRENT
from floodgauge.schemas import MESSAGE_SCHEMA
from floodgauge.session import session_settings
from floodgauge.sources.filesystem import Location
from floodgauge.sources.tables import create_empty_df
from floodgauge.sources.topics import Topic

# A trigger is a processing-time interval such as "5 seconds", or one of these two constants.
AVAILABLE_NOW_TRIGGER = "available-now"
ZERO_INTERVAL_TRIGGER = "0 seconds"

DEFAULT_TRIGGER = f"{CURRENT.trigger_s} seconds"

# Checkpoint file with the stream's start position. Absent if it reads the topic from the beginning.
_START_POSITION_FILE = "_joined_at"


def window_state_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily set the partition count for starting a stream that shuffles only by window.

    Tasks pre-aggregate requests by window, so shuffle and state size scale with time rather than
    traffic. Each state partition costs one commit per micro-batch, so the count is kept low. It
    comes from ``spark.floodgauge.statePartitions`` (default 4) and is fixed by the checkpoint.
    """
    num_partitions = spark.conf.get("spark.floodgauge.statePartitions", "4")
    return session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions})


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from ``checkpoint`` if it has saved progress.

    After a crash, Spark retries the last batch with the same ID, so ``write_batch`` must be
    idempotent. With ``AVAILABLE_NOW_TRIGGER``, the query stops once it has caught up.
    """
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW_TRIGGER
        else {"processingTime": trigger}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .foreachBatch(write_batch)
        .start()
    )


def require_checkpoint(checkpoint: str, output_df: DataFrame) -> None:
    """Raise ``ValueError`` if the output already has rows but the checkpoint is missing or empty.

    A new checkpoint restarts batch IDs at 0, so new batches would be mistaken for retries.
    """
    if (
        not Location(output_df.sparkSession, checkpoint).names()
        and not output_df.isEmpty()
    ):
        raise ValueError(
            f"the output holds rows, but {checkpoint} has no progress to resume"
        )


def read_skipped_backlog(source: Topic, checkpoint: str) -> DataFrame:
    """Batch-read exactly the messages that precede this checkpoint's start position."""
    checkpoint_dir = Location(
        source.spark, Location(source.spark, checkpoint).require("checkpoint")
    )
    start_position = _joined_at(checkpoint_dir)
    if start_position is None:
        return create_empty_df(source.spark, MESSAGE_SCHEMA)
    return source.backlog(start_position, checkpoint_dir)


def _joined_at(checkpoint_dir: Location) -> str | None:
    position_file = checkpoint_dir / _START_POSITION_FILE
    return position_file.read_text() if position_file.exists() else None


class TopicJob(ABC):
    """Base class for streaming jobs that incrementally update tables from a topic."""

    output_mode = "append"
    keeps_windows = False

    @abstractmethod
    def select(self, messages: DataFrame) -> DataFrame:
        """Transform the message stream into the rows to write."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        source: Topic,
        checkpoint: str,
        trigger: str = DEFAULT_TRIGGER,
        from_newest: bool = False,
    ) -> StreamingQuery:
        """Start the job, resuming from ``checkpoint`` if it has saved progress.

        The first run starts at the topic's earliest message, or after the latest one if
        ``from_newest`` is set. That position is persisted, so a restart does not skip messages
        that arrived in the meantime.
        """
        require_checkpoint(checkpoint, self.read())
        checkpoint_dir = Location(source.spark, checkpoint)
        if (
            from_newest
            and not checkpoint_dir.names()
            and _joined_at(checkpoint_dir) is None
        ):
            checkpoint_dir.add_text(_START_POSITION_FILE, source.newest_position())
        stream = self.select(source.subscribe(_joined_at(checkpoint_dir)))
        with window_state_conf(source.spark) if self.keeps_windows else nullcontext():
            return start_foreach_batch(
                stream, self.store, checkpoint, trigger, self.output_mode
            )
