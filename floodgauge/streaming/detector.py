"""The streaming detector: count requests per sliding window and log every changed window."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, greatest, least, lit
from pyspark.sql.streaming import StreamingQuery

from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.times import DAY_S, add_seconds
from floodgauge.operators.messages import counted_messages
from floodgauge.operators.windows import flatten_windows, sliding_counts
from floodgauge.profiles import CURRENT, PROFILES, SLOT_S, THRESHOLD, WINDOW_S, Profile
from floodgauge.sources.metrics_log import MetricsLog
from floodgauge.sources.scratch import create_result_dir
from floodgauge.sources.tables import load_table
from floodgauge.sources.topics import Topic
from floodgauge.streaming.playback import Playback, QueryStarter, play_back
from floodgauge.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    require_checkpoint,
    start_foreach_batch,
    window_state_conf,
)

# The restart drills interrupt the detector after this many deliveries.
_DRILL_DELIVERIES = 3

# Spark's watermark starts at 1970 and would drop earlier times, so it follows a clock that runs
# about two thousand years ahead of event time.
_WATERMARK_COL = "watermark_clock"
_WATERMARK_OFFSET_S = 730_000 * DAY_S


class DrillCrash(Exception):
    """A deliberate failure between writing a micro-batch and recording it in the checkpoint."""


def stream_watermark(
    requests: DataFrame, delay_s: int = CURRENT.watermark_s
) -> DataFrame:
    """Close windows ``delay_s`` seconds of event time after their end, and release their state.

    Lateness is judged per window, so a late request may count in only some of its windows.
    Count the result with ``stream_sliding_counts``.
    """
    return _with_watermark_column(requests).withWatermark(
        _WATERMARK_COL, f"{delay_s} seconds"
    )


def stream_sliding_counts(
    requests: DataFrame,
    *measures: Column,
    size_s: int = WINDOW_S,
    slide_s: int = SLOT_S,
) -> DataFrame:
    """Keep ``request_count`` and further aggregates per sliding window, across micro-batches."""
    clocked = (
        requests
        if _WATERMARK_COL in requests.columns
        else _with_watermark_column(requests)
    )
    lengths = (size_s, slide_s, _WATERMARK_OFFSET_S % slide_s)
    window = F.window(_WATERMARK_COL, *[f"{length} seconds" for length in lengths])
    counts = clocked.groupBy(window).agg(count("*").alias("request_count"), *measures)
    bounds = [
        add_seconds(f"window.{bound}", -_WATERMARK_OFFSET_S).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return counts.select(*bounds, *counts.columns[1:])


def _with_watermark_column(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        _WATERMARK_COL, add_seconds("event_time", _WATERMARK_OFFSET_S)
    )


def start_detector(
    source: Topic,
    output: str,
    checkpoint: str,
    profile: Profile | None = None,
    trigger: str | None = None,
    fresh: bool = False,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Run the detector, appending each micro-batch's changed windows to the log at ``output``.

    By default the current run resumes with its open windows and its watermark. With ``fresh``, a
    new run begins at the topic's newest position, with an empty log and an empty checkpoint. Both
    are filed under that run, so they are always reset together and nothing is deleted.

    ``profile`` may hold any settings, and is stored with the run. Without one, a resumed run
    keeps its own and a new run gets the current profile. Only the trigger may change on resuming.

    ``trigger`` defaults to the profile's. ``after_write`` is called with the id of every batch.
    """
    log = MetricsLog(source.spark, output)
    run = log.current_run()
    if fresh or run is None:
        run = log.begin_run(
            profile or CURRENT, source.newest_position() if fresh else None
        )
    profile = profile or run.settings
    if profile != run.settings.tuned(trigger_s=profile.trigger_s):
        raise ValueError(
            f"the current run uses {run.settings}; start afresh to change that"
        )
    run_checkpoint = f"{checkpoint}/{run.checkpoint_name}"
    require_checkpoint(run_checkpoint, log.of_run(run).read())

    def store(changed: DataFrame, batch_id: int) -> None:
        log.append(run, changed, batch_id)
        if after_write:
            after_write(batch_id)

    requests = counted_messages(source.subscribe(run.position))
    counts = flatten_windows(
        stream_sliding_counts(stream_watermark(requests, profile.watermark_s))
    )
    trigger = trigger or f"{profile.trigger_s} seconds"
    with window_state_conf(source.spark):
        return start_foreach_batch(counts, store, run_checkpoint, trigger, "update")


def make_detector_starter(
    playback: Playback, output: str, profile: Profile = CURRENT, **options
) -> QueryStarter:
    """A function that starts the detector on a playback, with a checkpoint for its profile."""
    checkpoint = f"{playback.checkpoint}/{profile.name}"
    return partial(
        start_detector,
        playback.topic,
        output,
        checkpoint,
        profile,
        ZERO_INTERVAL_TRIGGER,
        **options,
    )


def run_detector_on_pending(
    playback: Playback, output: str, profile: Profile, fresh: bool = False
) -> None:
    """Play all pending deliveries through a detector that is the playback's only subscriber.

    A stream lists its whole topic at every poll, so deliveries are withdrawn once they are
    committed. That happens within the next micro-batch, when the stream is not polling.
    """

    def withdraw(_batch_id: int) -> None:
        playback.withdraw_played()

    playback.step(
        make_detector_starter(
            playback, output, profile, fresh=fresh, after_write=withdraw
        )
    )


def read_current_run_log(spark: SparkSession, output: str) -> DataFrame:
    """The rows that the current run has logged at ``output``."""
    log = MetricsLog(spark, output)
    return log.of_run(log.current_run()).read()


def get_final_counts(logged: DataFrame) -> DataFrame:
    """Per logged window: its last running total, and how many ``versions`` of it were logged."""
    return logged.groupBy("window_start", "window_end").agg(
        F.max("hits").alias("request_count"), count("*").alias("versions")
    )


def replay_through_detector(
    messages: DataFrame, profile: Profile = CURRENT
) -> DataFrame:
    """Play a recorded topic through the detector and return its log, by ``delivery_no``."""
    spark = messages.sparkSession
    output = create_result_dir(spark).path
    with play_back(messages) as playback:
        run_detector_on_pending(playback, output, profile)
    return read_current_run_log(spark, output).select(
        _batch_id_to_delivery_no(playback.deliveries).alias("delivery_no"),
        "window_start",
        "window_end",
        col("hits").alias("request_count"),
    )


def reconcile_counts(
    recount: DataFrame, threshold: int = THRESHOLD, **logs: DataFrame
) -> DataFrame:
    """The windows whose final count in any profile's log differs from a batch recount.

    Each named log gives a column ``NAME_count``. ``anomaly_lost`` is judged on the first log.
    """
    counts = recount.select("window_start", col("request_count").alias("batch_count"))
    streamed = [f"{name}_count" for name in logs]
    for column, logged in zip(streamed, logs.values()):
        rows = logged.select(
            col("window_start").cast("timestamp"), col("hits").alias(column)
        )
        counts = counts.unionByName(rows, allowMissingColumns=True)
    batch = col("batch_count")
    return (
        counts.groupBy("window_start")
        .agg(
            *[
                zero_if_null(F.max(column)).alias(column)
                for column in ("batch_count", *streamed)
            ]
        )
        .filter(least(batch, *streamed) != greatest(batch, *streamed))
        .withColumn(
            "anomaly_lost", (batch > threshold) & (col(streamed[0]) <= threshold)
        )
    )


def _batch_id_to_delivery_no(deliveries: Sequence[int]) -> Column:
    return get(lit(list(deliveries)).cast("array<int>"), col("batch_id").cast("int"))


def stream_burst_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's metrics log for the recorded topic, under a 30-second watermark."""
    return replay_through_detector(load_table(spark, data_dir, "topic_messages"))


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A crash drill: no count is lost or doubled when the detector dies just after a write."""
    output = create_result_dir(spark).path
    with play_back(load_table(spark, data_dir, "topic_messages")) as playback:

        def crash(batch_id: int) -> None:
            if batch_id == min(_DRILL_DELIVERIES, len(playback.deliveries)) - 1:
                raise DrillCrash

        try:
            playback.step(make_detector_starter(playback, output, after_write=crash))
        except StreamingQueryException as error:
            if DrillCrash.__name__ not in str(error):
                raise
        playback.step(make_detector_starter(playback, output))
        playback.step(make_detector_starter(playback, output))
    return get_final_counts(read_current_run_log(spark, output))


def stream_fresh_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reset drill: the counts of a fresh run that begins after the third delivery."""
    output = create_result_dir(spark).path
    with play_back(load_table(spark, data_dir, "topic_messages")) as playback:
        playback.step(make_detector_starter(playback, output), count=_DRILL_DELIVERIES)
        playback.step(make_detector_starter(playback, output, fresh=True))
    return get_final_counts(read_current_run_log(spark, output)).drop("versions")


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windows in which either streaming profile lost late data, against a batch recount."""
    messages = load_table(spark, data_dir, "topic_messages")
    outputs = {name: create_result_dir(spark).path for name in PROFILES}
    with play_back(messages) as playback:
        playback.step(
            *[
                make_detector_starter(playback, outputs[name], PROFILES[name])
                for name in PROFILES
            ]
        )
    logs = {
        name: read_current_run_log(spark, output) for name, output in outputs.items()
    }
    return reconcile_counts(sliding_counts(counted_messages(messages)), **logs)
