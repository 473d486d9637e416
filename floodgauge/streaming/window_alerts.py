"""Per-window streaming alerts that use the detector's watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

from floodgauge.operators.messages import counted_messages
from floodgauge.operators.windows import threshold_anomalies
from floodgauge.profiles import CURRENT, Profile
from floodgauge.sources.batch_table import BatchTable
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import create_result_dir
from floodgauge.sources.tables import create_empty_df, load_table
from floodgauge.streaming.detector import stream_sliding_counts, stream_watermark
from floodgauge.streaming.playback import play_back, replay_job_by_delivery
from floodgauge.streaming.runner import TopicJob

# 4,096 HyperLogLog registers give a relative error of about 1.6%. Small counts are exact.
_SKETCH_BITS = 12


class ClosedWindowAlerts(TopicJob):
    """Appends one final alert per anomalous window, once the watermark has closed it."""

    keeps_windows = True

    def __init__(self, spark: SparkSession, output: str, profile: Profile = CURRENT):
        self._profile = profile
        self._alerts = BatchTable(
            Location(spark, output),
            "window_start timestamp, window_end timestamp, request_count bigint",
        )

    def select(self, messages: DataFrame) -> DataFrame:
        requests = stream_watermark(
            counted_messages(messages), self._profile.watermark_s
        )
        return threshold_anomalies(
            stream_sliding_counts(requests), self._profile.threshold
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("batch_id")


class BurstClientEstimates(TopicJob):
    """Logs each update to an anomalous window with an approximate distinct count of client IPs."""

    output_mode = "update"
    keeps_windows = True

    def __init__(self, spark: SparkSession, output: str, profile: Profile = CURRENT):
        self._profile = profile
        self._changes = BatchTable(
            Location(spark, output),
            "window_start timestamp, request_count bigint, client_estimate bigint",
        )

    def select(self, messages: DataFrame) -> DataFrame:
        ip_hash = when(col("ip").isNotNull(), xxhash64("ip")).alias("client")
        requests = counted_messages(messages, "ip").select("event_time", ip_hash)
        estimate = hll_sketch_estimate(hll_sketch_agg("client", _SKETCH_BITS))
        counts = stream_sliding_counts(
            stream_watermark(requests, self._profile.watermark_s),
            estimate.alias("client_estimate"),
        )
        return threshold_anomalies(counts, self._profile.threshold)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest record for each window."""
        return self._changes.newest("window_start")


def stream_closed_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per anomalous window that closed by the end of the recorded topic.

    A trailing empty delivery applies the final watermark, as a no-data micro-batch would in a
    live stream.
    """
    job = ClosedWindowAlerts(spark, create_result_dir(spark).path)
    with play_back(load_table(spark, data_dir, "topic_messages")) as playback:
        playback.step(playback.starter(job))
        playback.topic.publish(create_empty_df(spark, "payload binary"))
        playback.step(playback.starter(job))
    return job.read()


def stream_approx_burst_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client IPs per anomalous window, to distinguish one attacker from many."""
    job = BurstClientEstimates(spark, create_result_dir(spark).path)
    return replay_job_by_delivery(job, load_table(spark, data_dir, "topic_messages"))
