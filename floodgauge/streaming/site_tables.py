"""Site-wide streaming aggregates that include late messages.

Without a watermark, state could never be evicted, so these jobs keep no state in Spark. Each
micro-batch appends its deltas to the output tables and reads only the time ranges it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from floodgauge.functions.times import DAY_S, MINUTE_S, add_seconds, floor_time
from floodgauge.operators.messages import counted_messages
from floodgauge.operators.networks import with_network
from floodgauge.operators.spans import BatchTimeRanges, merge_spans, assign_island_ids
from floodgauge.operators.windows import changed_windows, slot_counts, aggregate_windows
from floodgauge.plans.inputs import load_messages, load_networks
from floodgauge.profiles import THRESHOLD, WINDOW_S
from floodgauge.sources.batch_table import DeltaTable, combine_by_key
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import materialize, create_result_dir, working_folder
from floodgauge.sources.topics import Topic
from floodgauge.streaming.playback import play_back, replay_job_in_batches
from floodgauge.streaming.runner import TopicJob, read_skipped_backlog

# Number of deliveries published before the handover drill subscribes to the topic.
_BACKLOG_DELIVERIES = 3


class WindowTotals(TopicJob):
    """Counts requests per window, combining the stream with a backfill of its skipped backlog."""

    _BACKLOG_BATCH = -1

    def __init__(self, spark: SparkSession, output: str, threshold: int = THRESHOLD):
        self._threshold = threshold
        self._counts = DeltaTable(
            Location(spark, output),
            "window_start timestamp, backlog_count bigint, live_count bigint",
            "window_start",
            combine_by_key(["window_start"], backlog_count=F.sum, live_count=F.sum),
        )

    def select(self, messages: DataFrame) -> DataFrame:
        return counted_messages(messages).select("event_time")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        count = col("request_count")
        zero = lit(0).cast("bigint")
        backlog_count, live_count = (
            (count, zero) if batch_id == self._BACKLOG_BATCH else (zero, count)
        )
        counts = aggregate_windows(batch_df).withColumns(
            {"backlog_count": backlog_count, "live_count": live_count}
        )
        self._counts.write(counts, batch_id)

    def load_backlog(self, source: Topic, checkpoint: str) -> None:
        """Idempotently backfill the messages that precede the stream's start position."""
        if not self._counts.has_batch(self._BACKLOG_BATCH):
            self.store(
                self.select(read_skipped_backlog(source, checkpoint)),
                self._BACKLOG_BATCH,
            )

    def read(self) -> DataFrame:
        total = col("backlog_count") + col("live_count")
        derived_cols = {"request_count": total, "is_anomaly": total > self._threshold}
        return self._counts.current().withColumns(derived_cols)


class NetworkTraffic(TopicJob):
    """Counts requests per minute and network owner."""

    def __init__(self, spark: SparkSession, output: str, networks: DataFrame):
        self._networks = networks
        self._counts = DeltaTable(
            Location(spark, output),
            "minute_start timestamp, owner_name string, request_count bigint",
            "minute_start",
            combine_by_key(["minute_start", "owner_name"], request_count=F.sum),
        )

    def select(self, messages: DataFrame) -> DataFrame:
        return counted_messages(messages, "ip").select("event_time", "ip")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = (
            with_network(batch_df, self._networks)
            .groupBy(
                floor_time("event_time", MINUTE_S).alias("minute_start"), "owner_name"
            )
            .agg(F.count("*").alias("request_count"))
        )
        self._counts.write(batch_counts, batch_id)

    def read(self) -> DataFrame:
        return self._counts.current()


class Incidents(TopicJob):
    """Maintains one incident per burst, extending and merging incidents as messages arrive.

    A batch updates an incident by retracting its old row (sign -1) and inserting the new one.
    """

    _INCIDENT = ("episode_start", "episode_end", "window_count", "peak_count")

    def __init__(self, spark: SparkSession, output: str, threshold: int = THRESHOLD):
        self._spark = spark
        self._threshold = threshold
        self._slots = DeltaTable(
            Location(spark, output) / "slots",
            "slot_start timestamp, request_count bigint",
            "slot_start",
            combine_by_key(["slot_start"], request_count=F.sum),
        )
        self._incidents = DeltaTable(
            Location(spark, output) / "incidents",
            "episode_start timestamp, episode_end timestamp, "
            "window_count bigint, peak_count bigint, sign bigint",
            "episode_start",
            self._net_changes,
        )

    def select(self, messages: DataFrame) -> DataFrame:
        return counted_messages(messages).select("event_time")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write incident changes before slot counts, so a retry reads the same prior counts."""
        if self._slots.has_batch(batch_id):
            return
        with working_folder(self._spark) as work_dir:
            batch_counts = materialize(slot_counts(batch_df), work_dir)
            self._incidents.write(self._replacements(batch_counts), batch_id)
            self._slots.write(batch_counts, batch_id)

    def read(self) -> DataFrame:
        return self._incidents.current().drop("sign")

    def _replacements(self, batch_counts: DataFrame) -> DataFrame:
        """Return the incident retractions and inserts for a batch's slot counts.

        Counts never decrease, so merging the changed windows into nearby incidents is sufficient.
        """
        affected_ranges = BatchTimeRanges.of(batch_counts, "slot_start")
        previous_counts = self._slots.read().filter(
            affected_ranges.near("slot_start", WINDOW_S)
        )
        anomalous_windows = (
            changed_windows(previous_counts, batch_counts)
            .filter(col("request_count") > self._threshold)
            .select(
                col("window_start").alias("episode_start"),
                add_seconds("window_start", WINDOW_S).alias("episode_end"),
                (col("earlier_count") <= self._threshold)
                .cast("int")
                .alias("window_count"),
                col("request_count").alias("peak_count"),
            )
        )
        bounds = ("episode_start", "episode_end")
        new_spans = merge_spans(
            anomalous_windows, *bounds, DAY_S, window_count=F.sum, peak_count=F.max
        )
        nearby_incidents = self.read().filter(
            affected_ranges.near_span(*bounds, WINDOW_S)
        )
        merged_incidents = (
            assign_island_ids(nearby_incidents.unionByName(new_spans), [], *bounds)
            .groupBy("piece_no")
            .agg(
                F.min(bounds[0]),
                F.max(bounds[1]),
                F.sum("window_count"),
                F.max("peak_count"),
            )
            .drop("piece_no")
        )
        retractions = nearby_incidents.withColumn("sign", lit(-1))
        return self._net_changes(
            retractions.union(merged_incidents.withColumn("sign", lit(1)))
        )

    def _net_changes(self, changelog: DataFrame) -> DataFrame:
        return combine_by_key(self._INCIDENT, sign=F.sum)(changelog).filter(
            col("sign") != 0
        )


def stream_backlog_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window totals after starting mid-topic, restarting and running the backfill twice."""
    job = WindowTotals(spark, create_result_dir(spark).path)
    with play_back(load_messages(spark, data_dir)) as playback:
        start_query = playback.starter(job, from_newest=True)
        playback.release(_BACKLOG_DELIVERIES)
        playback.step(start_query, count=1)
        playback.release(len(playback.pending))
        playback.step(start_query)
        for _ in range(2):
            job.load_backlog(playback.topic, playback.checkpoint)
    return job.read()


def stream_network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed per-minute request counts by network owner, to identify sources of load."""
    job = NetworkTraffic(
        spark, create_result_dir(spark).path, load_networks(spark, data_dir)
    )
    return replay_job_in_batches(job, load_messages(spark, data_dir))


def stream_incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded topic and return the final incident table, with one row per burst."""
    job = Incidents(spark, create_result_dir(spark).path)
    return replay_job_in_batches(job, load_messages(spark, data_dir))
