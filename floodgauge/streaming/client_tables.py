"""Incrementally updated per-IP tables that include late-arriving messages.

As in ``site_tables``, history is kept in tables rather than in Spark's state store. A micro-batch
reads only the affected IPs and time ranges, and appends only its changes. Jobs with two tables
write the history table last, so that a retry reads the same history as the first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.requests import is_error_status
from floodgauge.functions.times import MICROS_PER_SECOND, add_micros, add_seconds
from floodgauge.operators.events import login_attempts, filter_known_clients
from floodgauge.operators.messages import counted_messages, decode_json
from floodgauge.operators.networks import with_network
from floodgauge.operators.ordered import (
    order_by_timestamp,
    with_cumulative_aggregates,
    total,
)
from floodgauge.operators.projection import explode_cases
from floodgauge.operators.spans import BatchTimeRanges, assign_island_ids
from floodgauge.operators.windows import group_by_slot, changed_windows, slot_counts
from floodgauge.plans.inputs import load_networks
from floodgauge.plans.sessions import SESSION_GAP_S
from floodgauge.profiles import CLIENT_LIMIT, WINDOW_S
from floodgauge.sources.batch_table import DeltaTable, combine_by_key
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import materialize, create_result_dir, working_folder
from floodgauge.sources.tables import load_table
from floodgauge.streaming.playback import replay_job_in_batches
from floodgauge.streaming.runner import TopicJob


class Blocklist(TopicJob):
    """Tracks untrusted IPs that have sent more than ``limit`` requests in any window."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        networks: DataFrame,
        limit: int = CLIENT_LIMIT,
    ):
        self._spark = spark
        self._networks = networks
        self._limit = limit
        self._slots = DeltaTable(
            Location(spark, output) / "slots",
            "slot_start timestamp, ip string, request_count bigint",
            "slot_start",
            combine_by_key(["slot_start", "ip"], request_count=F.sum),
        )
        self._blocked = DeltaTable(
            Location(spark, output) / "blocklist",
            "ip string, first_breach timestamp, last_breach timestamp, "
            "breach_windows bigint, peak_count bigint",
            "ip",
            combine_by_key(
                ["ip"],
                first_breach=F.min,
                last_breach=F.max,
                breach_windows=F.sum,
                peak_count=F.max,
            ),
        )

    def select(self, messages: DataFrame) -> DataFrame:
        return filter_known_clients(counted_messages(messages, "ip")).select(
            "event_time", "ip"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._slots.has_batch(batch_id):
            return
        with working_folder(self._spark) as scratch_dir:
            new_slots = materialize(slot_counts(batch_df, "ip"), scratch_dir)
            offenders = with_network(self._offenders(new_slots), self._networks)
            self._blocked.write(offenders.filter(~col("is_trusted")), batch_id)
            self._slots.write(new_slots, batch_id)

    def read(self) -> DataFrame:
        return self._blocked.current()

    def _offenders(self, new_slots: DataFrame) -> DataFrame:
        """Compute a batch's blocklist updates. A window counts when it first exceeds the limit."""
        in_range = BatchTimeRanges.of(new_slots, "slot_start").near(
            "slot_start", WINDOW_S
        )
        history = (
            self._slots.read()
            .filter(in_range)
            .join(new_slots.select("ip"), "ip", "left_semi")
        )
        return (
            changed_windows(history, new_slots, ["ip"])
            .filter(col("request_count") > self._limit)
            .groupBy("ip")
            .agg(
                F.min("window_start").alias("first_breach"),
                F.max("window_start").alias("last_breach"),
                count_if(col("earlier_count") <= self._limit).alias("breach_windows"),
                F.max("request_count").alias("peak_count"),
            )
        )


class LiveSessions(TopicJob):
    """Sessionizes requests by IP. Sessions are written per batch and merged on read."""

    def __init__(self, spark: SparkSession, output: str, gap_s: int = SESSION_GAP_S):
        self._gap_s = gap_s
        self._sessions = DeltaTable(
            Location(spark, output),
            "ip string, session_start timestamp, session_end timestamp, "
            "request_count bigint, failed_count bigint",
            "session_end",
            self._joined,
        )

    def select(self, messages: DataFrame) -> DataFrame:
        requests = filter_known_clients(counted_messages(messages, "ip", "status"))
        return requests.select("event_time", "ip", "status")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compute and write the sessions within a micro-batch.

        Slots are as long as the session gap, so requests in one slot always share a session.
        Pre-aggregating by slot reduces even the busiest IP to a few rows per hour.
        """
        slots = group_by_slot(batch_df, "ip", slot_s=self._gap_s).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("request_count"),
            count_if(is_error_status(col("status"))).alias("failed_count"),
        )
        self._sessions.write(self._joined(slots), batch_id)

    def read(self) -> DataFrame:
        return self._sessions.current()

    def _joined(self, sessions: DataFrame) -> DataFrame:
        padded_sessions = sessions.withColumn(
            "open_until", add_seconds("session_end", self._gap_s)
        )
        return (
            assign_island_ids(padded_sessions, ["ip"], "session_start", "open_until")
            .groupBy("ip", "piece_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("request_count").alias("request_count"),
                F.sum("failed_count").alias("failed_count"),
            )
        )


class LoginTakeovers(TopicJob):
    """Alerts on successful logins that closely follow repeated failures from the same IP."""

    _TARGET = ("ip", "url")
    _MESSAGE = ("partition_no", "offset_no")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lookback_s: int = 300,
        min_failures: int = 5,
    ):
        self._spark = spark
        self._within_s = lookback_s
        self._min_failures = min_failures
        login_schema = "partition_no bigint, offset_no bigint, ip string, url string"
        self._summed = combine_by_key(
            [*self._MESSAGE, *self._TARGET, "event_time"], failures=F.sum
        )
        self._attempts = DeltaTable(
            Location(spark, output) / "attempts",
            f"{login_schema}, event_time timestamp, failures bigint",
            "event_time",
            self._summed,
        )
        self._alerts = DeltaTable(
            Location(spark, output) / "alerts",
            f"{login_schema}, success_at timestamp, failure_count bigint",
            "success_at",
            combine_by_key(
                [*self._MESSAGE, *self._TARGET, "success_at"], failure_count=F.max
            ),
        )

    def select(self, messages: DataFrame) -> DataFrame:
        """Select login attempts, nulling partition and offset on failures so they can be summed."""
        events = decode_json(
            messages, ("timestamp_iso", "ip", "url", "method", "status")
        )
        id_cols = [
            when(~col("failed"), col(name)).alias(name) for name in self._MESSAGE
        ]
        return login_attempts(events).select(
            *id_cols, *self._TARGET, "event_time", "failed"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute failure counts for the logins that the batch can affect.

        A login at the boundary of the scanned time range may be undercounted. This is safe
        because its full count was already written and the merge keeps the maximum.
        """
        if self._attempts.has_batch(batch_id):
            return
        with working_folder(self._spark) as scratch_dir:
            attempts = batch_df.withColumn("failures", col("failed").cast("int"))
            new_attempts = materialize(self._summed(attempts), scratch_dir)
            in_range = BatchTimeRanges.of(new_attempts, "event_time").near(
                "event_time", self._within_s
            )
            history = self._attempts.read().filter(in_range).drop("batch_id")
            history = history.join(new_attempts, list(self._TARGET), "left_semi")
            combined_attempts = materialize(
                history.unionByName(new_attempts), scratch_dir
            )
            self._alerts.write(self._takeovers(combined_attempts), batch_id)
            self._attempts.write(new_attempts, batch_id)

    def read(self) -> DataFrame:
        return self._alerts.current()

    def _takeovers(self, attempts: DataFrame) -> DataFrame:
        """Flag successful logins using a running count of unexpired failures per IP and URL."""
        join_keys = [*self._TARGET, "success_at"]
        expiry = add_micros("event_time", self._within_s * MICROS_PER_SECOND + 1)
        deltas = [(col("event_time"), col("failures")), (expiry, -col("failures"))]
        net_changes = (
            attempts.select(
                *self._TARGET, explode_cases(("success_at", "change"), deltas)
            )
            .groupBy(*join_keys)
            .agg(F.sum("change").alias("change"))
        )
        threshold_breaches = (
            with_cumulative_aggregates(
                net_changes,
                order_by_timestamp("success_at"),
                self._TARGET,
                earlier=total(col("change")),
            )
            .withColumn("failure_count", zero_if_null("earlier") + col("change"))
            .filter(col("failure_count") >= self._min_failures)
        )
        successes = attempts.filter(col("offset_no").isNotNull())
        return successes.withColumnRenamed("event_time", "success_at").join(
            threshold_breaches, join_keys
        )


def stream_client_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the blocklist of untrusted IPs that exceeded the per-IP rate limit."""
    job = Blocklist(
        spark, create_result_dir(spark).path, load_networks(spark, data_dir)
    )
    return replay_job_in_batches(job, load_table(spark, data_dir, "topic_messages"))


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the recorded topic by IP, including sessions that are still open."""
    job = LiveSessions(spark, create_result_dir(spark).path)
    return replay_job_in_batches(job, load_table(spark, data_dir, "topic_messages"))


def stream_login_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins in the recorded topic that succeeded soon after five or more failures."""
    job = LoginTakeovers(spark, create_result_dir(spark).path)
    return replay_job_in_batches(job, load_table(spark, data_dir, "topic_messages"))
