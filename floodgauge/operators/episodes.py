"""Merge overlapping or adjacent anomalous windows into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_seconds, unix_seconds

from floodgauge.functions.times import DAY_S, add_seconds
from floodgauge.operators.spans import join_within_spans, merge_spans
from floodgauge.operators.windows import (
    SLOTS_PER_WINDOW,
    aggregate_slots,
    max_window_count,
    sliding_counts,
    slot_grid,
    threshold_anomalies,
)
from floodgauge.profiles import SLOT_S, THRESHOLD, WINDOW_S


def merge_anomalies(windows: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Merge anomalous windows into episodes with bounds, ``window_count`` and ``peak_count``."""
    spans = threshold_anomalies(windows, threshold).select(
        col("window_start").alias("episode_start"),
        add_seconds("window_start", WINDOW_S).alias("episode_end"),
        lit(1).alias("window_count"),
        col("request_count").alias("peak_count"),
    )
    return merge_spans(
        spans,
        "episode_start",
        "episode_end",
        DAY_S,
        window_count=F.sum,
        peak_count=F.max,
    )


def find_episodes(requests: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return the bounds ``[episode_start, episode_end)`` of each episode in counted requests."""
    episodes = merge_anomalies(sliding_counts(requests), threshold)
    return episodes.select("episode_start", "episode_end")


def join_episodes(df: DataFrame, episodes: DataFrame, how: str = "inner") -> DataFrame:
    """Range join each row to the episode that contains its ``event_time``."""
    return join_within_spans(
        df, "event_time", episodes, "episode_start", "episode_end", how=how
    )


def burst_requests(
    requests: DataFrame, threshold: int = THRESHOLD, how: str = "inner"
) -> DataFrame:
    """Join counted requests to their episode bounds. A ``left`` join also keeps unmatched ones."""
    return join_episodes(requests, find_episodes(requests, threshold), how)


def describe_episodes(requests: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return one row per episode with its bounds, window count, peak and request count.

    An episode consists of consecutive slots that each fall in an anomalous window. Merging slots
    rather than windows avoids double-counting requests.
    """
    max_offset = SLOTS_PER_WINDOW - 1
    window_total = aggregate_slots(0, max_offset)
    negated_start = -unix_seconds("slot_start")
    covered_slots = (
        slot_grid(requests, before=max_offset)
        .filter(max_window_count(-max_offset, 0) > threshold)
        .select(
            col("slot_start").alias("episode_start"),
            add_seconds("slot_start", SLOT_S).alias("episode_end"),
            (window_total > threshold).cast("int").alias("window_count"),
            struct(window_total.alias("count"), negated_start.alias("earliness")).alias(
                "peak"
            ),
            aggregate_slots(0, 0).alias("request_count"),
        )
    )
    episodes = merge_spans(
        covered_slots,
        "episode_start",
        "episode_end",
        DAY_S,
        window_count=F.sum,
        peak=F.max,
        request_count=F.sum,
    )
    return episodes.select(
        "episode_start",
        "episode_end",
        "window_count",
        col("peak.count").alias("peak_count"),
        timestamp_seconds(-col("peak.earliness")).alias("peak_window_start"),
        "request_count",
    )
