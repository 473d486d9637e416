"""Derive dashboard data from a metrics log: recent windows, trends and alert states.

Every operator works on many detector runs at once, keyed by ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from floodgauge.functions.numbers import zero_if_null, try_parse_count
from floodgauge.functions.times import try_parse_timestamp, format_timestamp_seconds
from floodgauge.operators.groups import top_per_group
from floodgauge.operators.projection import with_column_once
from floodgauge.profiles import CURRENT, INITIAL, PEAK_LOOKBACK, PROFILES


def clean_metrics(metrics: DataFrame) -> DataFrame:
    """Parse a metrics log into ``run_id``, ``batch_id``, ``window_end`` and ``request_count``.

    Rows with an invalid ``window_end`` are dropped. Invalid counts become 0 and fractional counts
    are truncated.
    """
    hits = zero_if_null(try_parse_count(col("hits").cast("string")))
    return (
        with_column_once(metrics, "window_end", try_parse_timestamp(col("window_end")))
        .filter(col("window_end").isNotNull())
        .select("run_id", "batch_id", "window_end", hits.alias("request_count"))
    )


def latest_per_window(cleaned_metrics: DataFrame) -> DataFrame:
    """Deduplicate by run and window, keeping the maximum because logged counts are cumulative."""
    return cleaned_metrics.groupBy("run_id", "window_end").agg(
        F.max("request_count").alias("request_count")
    )


def resolve_alert_rules(runs: DataFrame) -> DataFrame:
    """Resolve each run's ``threshold``, ``alert_lookback`` and ``served_windows``.

    A run's stored ``settings``, if any, take precedence over its named profile. Runs with a
    missing or unknown profile fall back to the current profile.
    """

    def resolve_setting(name: str) -> Column:
        overrides = [col("settings")[name]] if "settings" in runs.columns else []
        profile_values = [
            when(col("profile") == profile.name, getattr(profile, name))
            for profile in PROFILES.values()
        ]
        return coalesce(*overrides, *profile_values, lit(getattr(CURRENT, name))).alias(
            name
        )

    return runs.select(
        "run_id",
        *map(resolve_setting, ("threshold", "alert_lookback", "served_windows")),
    )


def recent_windows(series: DataFrame, limit: int = CURRENT.served_windows) -> DataFrame:
    """Return each run's latest ``limit`` windows, ranked by ``age`` (1 is the latest)."""
    return top_per_group(series, ["run_id"], [desc("window_end")], limit, rank="age")


def served_windows(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Return recent windows for each run in ``rules``, up to its ``served_windows`` limit."""
    max_windows = rules.agg(F.max("served_windows")).first()[0] or 1
    return (
        recent_windows(series, max_windows)
        .join(rules, "run_id")
        .filter(col("age") <= col("served_windows"))
        .select("run_id", "window_end", "request_count", "age")
    )


def recent_peak(windows: DataFrame, lookback: int = PEAK_LOOKBACK) -> DataFrame:
    """Number recent windows chronologically and add the rolling maximum over ``lookback`` rows."""
    window_spec = Window.partitionBy("run_id").orderBy("window_end")
    return windows.select(
        "run_id",
        "window_end",
        row_number().over(window_spec).alias("series_no"),
        "request_count",
        F.max("request_count")
        .over(window_spec.rowsBetween(1 - lookback, 0))
        .alias("recent_peak"),
    )


def latest_delta(windows: DataFrame) -> DataFrame:
    """Return each run's latest window end and count, the previous count (or 0) and the delta."""
    return windows.groupBy("run_id").agg(*_trend_columns())


def series_peak(windows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the maximum recent count for each run in ``runs``, or 0 if it has no windows."""
    return _group_by_run(runs, windows).agg(_series_peak())


def alert_on_peak(
    windows: DataFrame,
    runs: DataFrame,
    threshold: int = CURRENT.threshold,
    lookback: int = CURRENT.alert_lookback,
) -> DataFrame:
    """Compute each run's alert ``state`` from the peak of its latest ``lookback`` windows."""
    state = alert_state(_recent_peak(lookback), threshold)
    return _group_by_run(runs, windows).agg(state)


def alert_on_latest(
    windows: DataFrame, runs: DataFrame, threshold: int = INITIAL.threshold
) -> DataFrame:
    """Compute each run's alert ``state`` from its latest window only."""
    return alert_on_peak(windows, runs, threshold, lookback=1)


def alert_status(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the trend, peaks and ``state`` of each run in ``rules``, using its own alert rule.

    The latest windows are usually incomplete, so a burst is only visible for a few seconds.
    """
    lookback_peak = _recent_peak(col("alert_lookback"))
    return _group_by_run(rules, windows).agg(
        *_trend_columns(),
        _recent_peak(PEAK_LOOKBACK).alias("recent_peak"),
        _series_peak(),
        alert_state(lookback_peak, F.max("threshold")),
    )


def alert_state(count: Column, threshold: Column | int) -> Column:
    """Return ``alert`` above the threshold, ``ok`` at or below it, and ``waiting`` for null."""
    state = (
        when(count.isNull(), "waiting").when(count > threshold, "alert").otherwise("ok")
    )
    return state.alias("state")


def _group_by_run(runs: DataFrame, windows: DataFrame) -> GroupedData:
    """Group recent windows by run, including runs that have no windows."""
    return runs.join(windows, "run_id", "left").groupBy("run_id")


def _recent_peak(lookback: Column | int) -> Column:
    return F.max(when(col("age") <= lookback, col("request_count")))


def _series_peak() -> Column:
    return zero_if_null(F.max("request_count")).alias("series_peak")


def _trend_columns() -> list[Column]:
    latest = _recent_peak(1)
    second_latest = F.max(when(col("age") == 2, col("request_count")))
    previous = when(latest.isNotNull(), zero_if_null(second_latest))
    return [
        format_timestamp_seconds(F.max("window_end")).alias("latest_window_end"),
        latest.alias("latest_count"),
        previous.alias("previous_count"),
        (latest - previous).alias("count_change"),
    ]
