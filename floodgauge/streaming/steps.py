"""Standalone queries that run each step of the streaming detector on the recorded topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, try_validate_utf8

from floodgauge.operators.messages import counted_messages
from floodgauge.profiles import CURRENT, INITIAL
from floodgauge.sources.batch_table import BatchTable
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import create_result_dir
from floodgauge.sources.tables import load_table
from floodgauge.streaming.detector import (
    replay_through_detector,
    stream_sliding_counts,
    stream_watermark,
)
from floodgauge.streaming.ingest import TopicRecorder
from floodgauge.streaming.playback import replay_job_by_delivery, replay_job_in_batches
from floodgauge.streaming.runner import TopicJob
from floodgauge.streaming.site_tables import WindowTotals


class WindowCountJob(TopicJob):
    """Maintains window counts in Spark's state store, with a configurable watermark delay."""

    output_mode = "update"
    keeps_windows = True

    def __init__(self, spark: SparkSession, output: str, delay_s: int):
        self._delay_s = delay_s
        self._changes = BatchTable(
            Location(spark, output), "window_start timestamp, request_count bigint"
        )

    def select(self, messages: DataFrame) -> DataFrame:
        return stream_sliding_counts(
            stream_watermark(counted_messages(messages), self._delay_s)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest count for each window."""
        return self._changes.newest("window_start")


def received_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages consumed across restarts, decoding valid UTF-8 payloads as text."""
    recorder = TopicRecorder(spark, create_result_dir(spark).path)
    recorded_df = replay_job_in_batches(
        recorder, load_table(spark, data_dir, "topic_messages")
    )
    payload_text = try_validate_utf8(col("payload").cast("string")).alias(
        "payload_text"
    )
    payload_size = length("payload").alias("payload_bytes")
    return recorded_df.select(
        "partition_no", "offset_no", "arrived_at", payload_size, payload_text
    )


def streamed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final streamed window counts including late data, which match the batch counts."""
    job = WindowTotals(spark, create_result_dir(spark).path)
    totals = replay_job_in_batches(job, load_table(spark, data_dir, "topic_messages"))
    return totals.select("window_start", "request_count")


def watermarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final window counts, with late data dropped by a 30-second watermark."""
    job = WindowCountJob(spark, create_result_dir(spark).path, CURRENT.watermark_s)
    return replay_job_by_delivery(job, load_table(spark, data_dir, "topic_messages"))


def initial_profile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full detector with the initial profile and return its metrics log."""
    return replay_through_detector(
        load_table(spark, data_dir, "topic_messages"), INITIAL
    )
