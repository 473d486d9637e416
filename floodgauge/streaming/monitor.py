"""End-to-end live pipeline: publish events, detect anomalies, serve alerts from the metrics log."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from datetime import datetime
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from floodgauge.functions.numbers import floor_div
from floodgauge.functions.times import (
    DAY_S,
    MICROS_PER_SECOND,
    add_seconds,
    period_index,
    format_timestamp_seconds,
    timestamp_literal,
)
from floodgauge.operators.alerts import (
    alert_state,
    alert_status,
    clean_metrics,
    latest_per_window,
    recent_windows,
    resolve_alert_rules,
)
from floodgauge.operators.events import union_events
from floodgauge.operators.messages import encode_json
from floodgauge.operators.ordered import with_bounded_window_columns
from floodgauge.operators.projection import parameter_table
from floodgauge.operators.replay import (
    LOGIN_ATTACK,
    generate_burst,
    plan_timeline,
    retime_events,
)
from floodgauge.operators.windows import threshold_anomalies
from floodgauge.plans.calibration import calibrate
from floodgauge.plans.inputs import load_messages, load_requests
from floodgauge.plans.publishing import DRILL_START
from floodgauge.profiles import CURRENT, INITIAL, WINDOW_S, Profile, get_profile
from floodgauge.sources.metrics_log import MetricsLog
from floodgauge.sources.scratch import create_result_dir
from floodgauge.sources.tables import create_empty_df, load_table
from floodgauge.sources.topics import Topic, to_topic_messages
from floodgauge.streaming.detector import run_detector_on_pending, start_detector
from floodgauge.streaming.playback import play_back

# Event-time range that a drill publishes per micro-batch. This bounds the detector's state size.
DRILL_DELIVERY_S = 3 * DAY_S
# Maximum messages per file, so that several tasks can decode each drill delivery in parallel.
_DRILL_FILE_ROWS = 20_000


class MonitorStatus(NamedTuple):
    """The result of a single status poll.

    ``anomalous_windows`` counts the anomalous windows logged since the previous poll, and
    ``latest_anomaly_end`` is the end time of the latest one. They trigger an alert even if the
    latest windows are back to normal, so a burst in the middle of a micro-batch is not missed.
    """

    state: str = "waiting"
    latest_window_end: str | None = None
    latest_count: int | None = None
    count_change: int | None = None
    recent_peak: int | None = None
    series_peak: int = 0
    anomalous_windows: int = 0
    latest_anomaly_end: str | None = None
    batches_read: int = 0


_STATUS_FIELDS = (
    "batches_read",
    "state",
    "latest_window_end",
    "latest_count",
    "recent_peak",
)
_POLL_SCHEMA = (
    "delivery_no int, batches_read bigint, state string, latest_window_end string, "
    "latest_count bigint, recent_peak bigint"
)


class StatusPoller:
    """Polls the current run of a metrics log incrementally.

    Counts never decrease, so a poll reads only the new batches and the earlier ones that hold the
    latest update of a served window. No Spark job runs if there are no new batches.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._log = MetricsLog(spark, output)
        self._run = self._log.current_run()
        self._profile = self._run.settings
        self._rules = resolve_alert_rules(
            self._log.runs().filter(col("run_id") == self._run.run_id)
        )
        self._table = self._log.of_run(self._run)
        self._logged_before = self._table.next_batch_id()
        self._served_batches: list[int] = []
        self._status = MonitorStatus()

    def poll(self, batches_read: int) -> MonitorStatus:
        """Return the run's status after the detector completes ``batches_read`` micro-batches."""
        prev_batches_read = self._status.batches_read
        new_batch_ids = range(
            prev_batches_read, max(prev_batches_read, batches_read, self._logged_before)
        )
        if new_batch_ids and self._table.next_batch_id() > prev_batches_read:
            status = self._status_after(new_batch_ids)
        else:
            status = self._status._replace(anomalous_windows=0, latest_anomaly_end=None)
        self._status = status._replace(batches_read=new_batch_ids.stop)
        return self._status

    def _status_after(self, new_batch_ids: range) -> MonitorStatus:
        is_new = col("batch_id").between(new_batch_ids[0], new_batch_ids[-1])
        is_served = col("batch_id").isin(self._served_batches)
        metrics = self._log.metrics(self._run).filter(is_new | is_served)
        series = (
            clean_metrics(metrics)
            .groupBy("run_id", "window_end")
            .agg(
                F.max("request_count").alias("request_count"),
                F.max("batch_id").alias("batch_id"),
            )
        )
        served_df = recent_windows(series, self._profile.served_windows)
        since_last_poll = col("batch_id") >= max(
            new_batch_ids.start, self._logged_before
        )
        anomalies = threshold_anomalies(series, self._profile.threshold).filter(
            since_last_poll
        )
        summary_cols = {
            "anomalous_windows": anomalies.agg(count("*")).scalar(),
            "latest_anomaly_end": anomalies.agg(
                format_timestamp_seconds(F.max("window_end"))
            ).scalar(),
            "served_batches": served_df.agg(collect_set("batch_id")).scalar(),
        }
        row = alert_status(served_df, self._rules).withColumns(summary_cols).first()
        self._served_batches = row["served_batches"]
        status = MonitorStatus(
            **{name: row[name] for name in MonitorStatus._fields if name in row}
        )
        return status._replace(state="alert") if status.anomalous_windows else status


def run_monitor(
    source: Topic,
    output: str,
    checkpoint: str,
    profile: Profile | None = None,
    fresh: bool = True,
    poll_s: float = 1.0,
) -> Iterator[MonitorStatus]:
    """Run the detector indefinitely and yield its status every ``poll_s`` seconds.

    If ``fresh`` is set, start from the topic's latest position. Detector failures propagate to
    the caller, and closing the iterator stops the detector.
    """
    query = start_detector(source, output, checkpoint, profile, fresh=fresh)
    try:
        poller = StatusPoller(source.spark, output)
        while True:
            yield poller.poll(_count_batches_read(query))
            if query.awaitTermination(poll_s):
                return
    finally:
        query.stop()


def run_drill(
    events: DataFrame,
    output: str,
    profile_name: str = CURRENT.name,
    start: datetime = DRILL_START,
    delivery_s: int = DRILL_DELIVERY_S,
) -> DataFrame:
    """Run the detector on history plus a final burst, and return the served or alerting windows.

    Messages are published in event-time order, ``delivery_s`` seconds per micro-batch, so none
    arrives late. Each drill creates a new run in ``output``.

    Each task writes one contiguous time range. Otherwise every task would add a file to every
    delivery, and the number of files to list would grow quadratically with the history's length.
    """
    spark = events.sparkSession
    profile = get_profile(profile_name)
    timeline = plan_timeline(events, start)
    burst = generate_burst(
        spark,
        timeline.end_us,
        profile.burst_size,
        profile.burst_step_us,
        **LOGIN_ATTACK,
    ).withColumn("event_time", timestamp_literal(timeline.end_us))
    history = retime_events(events, timeline, keep_order=True)
    payloads = encode_json(union_events(history, burst), ["event_time"])
    delivery_no = floor_div(
        unix_micros("event_time") - timeline.start_us, delivery_s * MICROS_PER_SECOND
    )
    messages = to_topic_messages(payloads, delivery_no, col("event_time"))
    with play_back(messages, _DRILL_FILE_ROWS) as playback:
        run_detector_on_pending(playback, output, profile, fresh=True)
    return filter_served_or_alerting(*read_current_series(spark, output))


def read_current_series(spark: SparkSession, output: str) -> tuple[DataFrame, Profile]:
    """Return the latest count per window for the current run, along with the run's settings."""
    metrics_log = MetricsLog(spark, output)
    run = metrics_log.current_run()
    return latest_per_window(clean_metrics(metrics_log.metrics(run))), run.settings


def with_alerts(series: DataFrame, profile: Profile) -> DataFrame:
    """Add the rolling maximum ``recent_peak`` and its alert ``state`` to one run's windows."""
    preceding_rows = profile.alert_lookback - 1
    if preceding_rows == 0:
        peaks_df = series.withColumn("recent_peak", col("request_count"))
    else:
        peaks_df = with_bounded_window_columns(
            series,
            order="window_end",
            block=period_index("window_end", DAY_S),
            reach=preceding_rows,
            columns=lambda window_spec: {
                "recent_peak": F.max("request_count").over(
                    window_spec.rowsBetween(-preceding_rows, 0)
                )
            },
        )
    return peaks_df.withColumn(
        "state", alert_state(col("recent_peak"), profile.threshold)
    )


def filter_served_or_alerting(series: DataFrame, profile: Profile) -> DataFrame:
    """Filter one run's series to windows that are served to the dashboard or in the alert state."""
    evaluated_df = with_alerts(series, profile)
    latest_windows = series.orderBy(desc("window_end")).limit(profile.served_windows)
    oldest_served = latest_windows.agg(
        F.min(struct("window_end", "request_count"))
    ).scalar()
    return evaluated_df.select(
        "window_end",
        "request_count",
        "recent_peak",
        "state",
        (col("window_end") >= oldest_served["window_end"]).alias("served"),
    ).filter(col("served") | (col("state") == "alert"))


def _count_batches_read(query: StreamingQuery) -> int:
    batch_ids = [
        progress.batchId for progress in query.recentProgress if progress.numInputRows
    ]
    return max(batch_ids, default=-1) + 1


def live_monitor_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a current-profile drill: 500 simultaneous requests, alerting on the recent peak."""
    events = load_table(spark, data_dir, "request_events")
    return run_drill(events, create_result_dir(spark).path, CURRENT.name)


def live_monitor_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial-profile drill: 1,000 staggered requests, alerting on the latest window."""
    events = load_table(spark, data_dir, "request_events")
    return run_drill(events, create_result_dir(spark).path, INITIAL.name).drop(
        "recent_peak"
    )


def calibrated_live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live alerts using a threshold and watermark delay calibrated on recorded traffic."""
    messages = load_messages(spark, data_dir)
    output = create_result_dir(spark).path
    profile = calibrate(load_requests(spark, data_dir), messages).tuned(
        alert_lookback=5
    )
    with play_back(messages) as playback:
        run_detector_on_pending(playback, output, profile)
    series, settings = read_current_series(spark, output)
    return with_alerts(series, settings).select(
        add_seconds("window_end", -WINDOW_S).alias("window_start"),
        "request_count",
        "recent_peak",
        "state",
        lit(settings.threshold).cast("bigint").alias("threshold"),
        lit(settings.watermark_s).cast("bigint").alias("delay_s"),
    )


def live_topic_alerting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status after each delivery, with the windows that newly crossed the threshold.

    The first delivery is a backlog, which the monitor skips by starting from the latest position.
    Each later delivery is one micro-batch. Triggers and polls run in real time until the
    recording ends.
    """
    output = create_result_dir(spark).path
    poll_results = []
    batches_read = None
    with play_back(load_messages(spark, data_dir)) as playback:
        playback.release()
        status_iter = run_monitor(
            playback.topic, output, playback.checkpoint, fresh=True
        )
        with playback.settings(), closing(status_iter):
            for status in status_iter:
                if status.batches_read != batches_read:
                    poll_results.append(attrgetter(*_STATUS_FIELDS)(status))
                    batches_read = status.batches_read
                    if not playback.pending:
                        break
                    playback.release()
    statuses = create_empty_df(spark, _POLL_SCHEMA)
    if live_rows := [
        (delivery_no, *values)
        for delivery_no, values in zip(playback.deliveries, poll_results)
    ][1:]:
        statuses = statuses.union(parameter_table(spark, statuses.columns, live_rows))
    crossings = (
        threshold_anomalies(clean_metrics(MetricsLog(spark, output).metrics()))
        .groupBy(format_timestamp_seconds("window_end").alias("crossed_window_end"))
        .agg(
            (F.min("batch_id") + 1).alias("batches_read"),
            F.min("request_count").alias("crossed_with"),
        )
    )
    return statuses.join(crossings, "batches_read", "left").drop("batches_read")
