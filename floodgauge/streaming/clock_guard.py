"""Streaming detection that tolerates producer clock skew.

A single far-future timestamp would advance the watermark and make all valid traffic late. Event
times are therefore validated against the broker timestamp before the watermark is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.times import add_seconds
from floodgauge.operators.messages import counted_messages
from floodgauge.operators.windows import count_where, aggregate_windows
from floodgauge.profiles import CLOCK_LEAD_S, CURRENT, THRESHOLD
from floodgauge.schemas import MESSAGE_SCHEMA
from floodgauge.sources.batch_table import BatchTable
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import create_result_dir
from floodgauge.sources.tables import load_table
from floodgauge.streaming.detector import stream_sliding_counts, stream_watermark
from floodgauge.streaming.playback import coalesce_deliveries, replay_job_by_delivery
from floodgauge.streaming.runner import TopicJob


class ClockGuard(TopicJob):
    """Counts messages within the clock skew tolerance and quarantines the rest with a reason.

    Event time may be up to ``lead_s`` after arrival or ``lateness_s`` before it. The watermark
    delay is their sum, so an accepted message that arrives in order is never dropped.
    """

    output_mode = "update"
    keeps_windows = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lead_s: int = CLOCK_LEAD_S,
        lateness_s: int = CURRENT.watermark_s,
        threshold: int = THRESHOLD,
    ):
        self._lead_s = lead_s
        self._lateness_s = lateness_s
        self._threshold = threshold
        output_dir = Location(spark, output)
        self.metrics = BatchTable(
            output_dir / "metrics", "window_start timestamp, request_count bigint"
        )
        self.quarantine = BatchTable(
            output_dir / "quarantine",
            f"{MESSAGE_SCHEMA}, event_time timestamp, reason string",
        )

    def select(self, messages: DataFrame) -> DataFrame:
        """Union updated windows and quarantined messages so that they share one checkpoint."""
        is_ahead = col("event_time") > add_seconds("arrived_at", self._lead_s)
        is_late = col("event_time") < add_seconds("arrived_at", -self._lateness_s)
        requests = counted_messages(messages)
        valid_df = requests.filter(~is_ahead & ~is_late)
        counts = stream_sliding_counts(
            stream_watermark(valid_df, self._lead_s + self._lateness_s)
        )
        reason = when(is_ahead, "ahead").otherwise("late")
        quarantined_df = requests.filter(is_ahead | is_late).withColumn(
            "reason", reason
        )
        return counts.unionByName(quarantined_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.metrics.write(batch_df.filter(col("reason").isNull()), batch_id)
            self.quarantine.write(batch_df.filter(col("reason").isNotNull()), batch_id)
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        """Return accepted, future-dated and late counts per window, with an anomaly flag."""
        aggregates = {
            f"{reason}_count": count_where(col("reason") == reason)
            for reason in ("ahead", "late")
        }
        quarantine_counts = aggregate_windows(
            self.quarantine.read(), **aggregates
        ).drop("request_count")
        return (
            self.metrics.read()
            .unionByName(quarantine_counts, allowMissingColumns=True)
            .groupBy("window_start")
            .agg(
                *[
                    zero_if_null(F.max(name)).alias(name)
                    for name in ("request_count", *aggregates)
                ]
            )
            .withColumn("is_anomaly", col("request_count") > self._threshold)
        )


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined messages per window for a topic with clock skew."""
    messages = coalesce_deliveries(load_table(spark, data_dir, "drifting_messages"))
    return replay_job_by_delivery(
        ClockGuard(spark, create_result_dir(spark).path), messages
    )
