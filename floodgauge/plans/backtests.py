"""Detection rule backtests: alternative thresholds, window configurations and synthetic bursts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    try_divide,
    unix_seconds,
    when,
)

from floodgauge.functions.numbers import zero_if_null, sum_if
from floodgauge.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
    micros_between,
)
from floodgauge.operators.labels import label_windows, reported_ranges
from floodgauge.operators.projection import explode_cases, parameter_table
from floodgauge.operators.ranges import SlotRanges
from floodgauge.operators.windows import (
    SLOTS_PER_WINDOW,
    SlotAggregate,
    aggregate_slots,
    max_window_count,
    sliding_counts,
    slot_counts,
    slot_grid,
    count_slots_per_window,
    threshold_anomalies,
)
from floodgauge.plans.inputs import load_requests
from floodgauge.profiles import SLOT_S, THRESHOLD, WINDOW_S
from floodgauge.sources.scratch import materialize
from floodgauge.sources.tables import load_table

THRESHOLDS = (20, 50, 100, 200, 300, 500, 1000)

# (request count, interval in microseconds): a clear burst, a near miss and a slow burst.
SCENARIOS = ((500, 0), (295, 0), (1000, 34_000))
INJECTION_OFFSET_S = 56 * 60 + 50

# (size, slide) in seconds.
WINDOW_CONFIGS = ((2, 2), (10, 2), (10, 10), (30, 5), (60, 10))


def report_coverage(
    windows: DataFrame, report_ranges: SlotRanges, threshold: int = THRESHOLD
) -> DataFrame:
    """Return each valid report's peak count across overlapping windows and first alert, if any."""
    window_end = add_seconds("window_start", WINDOW_S)
    peaks = windows.select(
        "window_start",
        col("request_count").alias("peak_count"),
        when(col("request_count") > threshold, window_end).alias("first_alert_end"),
    )
    coverage = report_ranges.aggregate(
        peaks, "window_start", peak_count=F.max, first_alert_end=F.min
    )
    return coverage.select(
        "report_id",
        "kind",
        zero_if_null("peak_count").alias("peak_count"),
        col("first_alert_end").isNotNull().alias("detected"),
        "first_alert_end",
        micros_between("started_at", "first_alert_end").alias("delay_us"),
    )


def compare_thresholds(
    requests: DataFrame, reports: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute each threshold's alert volume, and its precision and recall against the reports.

    For any threshold, a flagged window starts an episode if and only if no earlier overlapping or
    adjacent window is flagged, so episodes can be counted without building them.
    """
    windows = slot_grid(requests, before=SLOTS_PER_WINDOW).select(
        col("slot_start").alias("window_start"),
        aggregate_slots(0, SLOTS_PER_WINDOW - 1).alias("request_count"),
        max_window_count(-SLOTS_PER_WINDOW, -1).alias("preceding_peak"),
    )
    exploded_thresholds = explode(lit(list(thresholds)))
    threshold = col("threshold")
    candidate_windows = materialize(threshold_anomalies(windows, min(thresholds)))
    report_ranges = reported_ranges(reports)
    alert_counts = (
        label_windows(candidate_windows, report_ranges)
        .withColumn("threshold", exploded_thresholds)
        .filter(col("request_count") > threshold)
        .groupBy("threshold")
        .agg(
            count("*").alias("flagged_windows"),
            count_if(col("preceding_peak") <= threshold).alias("episodes"),
            F.sum("label").alias("true_windows"),
        )
    )
    detection_counts = (
        report_coverage(candidate_windows, report_ranges)
        .withColumn("threshold", exploded_thresholds)
        .groupBy("threshold")
        .agg(
            count_if(col("peak_count") > threshold).alias("reports_caught"),
            count("*").alias("reports"),
        )
    )
    candidate_thresholds = parameter_table(
        windows.sparkSession, ["threshold"], zip(thresholds)
    )
    count_cols = ("flagged_windows", "episodes", "true_windows", "reports_caught")
    return (
        candidate_thresholds.join(alert_counts, "threshold", "left")
        .join(detection_counts, "threshold", "left")
        .select(
            "threshold",
            *[zero_if_null(name).alias(name) for name in count_cols],
            try_divide("true_windows", "flagged_windows").alias("window_precision"),
            try_divide("reports_caught", "reports").alias("report_recall"),
        )
    )


def inject_hourly_bursts(
    requests: DataFrame,
    scenarios: Sequence[tuple[int, int]] = SCENARIOS,
    injection_offset_s: int = INJECTION_OFFSET_S,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Evaluate detection of a synthetic burst for each scenario and each hour with traffic.

    A synthetic burst adds the same counts at the same window offsets in every hour, so its counts
    are added directly to the real ones without generating events.
    """
    burst_windows = [
        (size, step_us, offset_s, injected_count)
        for size, step_us in scenarios
        for offset_s, injected_count in _synthetic_burst_counts(
            size, step_us, injection_offset_s
        ).items()
    ]
    grid = slot_grid(requests)
    hours = (
        grid.filter(aggregate_slots(0, 0) > 0)
        .select(floor_time("slot_start", HOUR_S))
        .distinct()
    )
    second_of_hour = pmod(unix_seconds("slot_start"), lit(HOUR_S))
    burst_offsets = {offset_s % HOUR_S for _, _, offset_s, _ in burst_windows}
    background_counts = grid.filter(second_of_hour.isin(burst_offsets)).select(
        "slot_start", aggregate_slots(0, SLOTS_PER_WINDOW - 1).alias("background")
    )
    background = zero_if_null("background")
    combined = background + col("planted")
    return (
        hours.toDF("hour_start")
        .select(
            "*",
            explode_cases(("burst_size", "step_us", "at_s", "planted"), burst_windows),
        )
        .withColumn("slot_start", add_seconds("hour_start", col("at_s")))
        .join(background_counts, "slot_start", "left")
        .groupBy("hour_start", "burst_size", "step_us")
        .agg(
            F.max(combined).alias("peak_count"),
            count_if(combined > threshold).alias("anomalous_windows"),
            (F.max(combined) > threshold).alias("detected"),
            F.max(background).alias("background_peak"),
        )
    )


def compare_window_configs(
    requests: DataFrame,
    configs: Sequence[tuple[int, int]] = WINDOW_CONFIGS,
    threshold_rps: int = THRESHOLD // WINDOW_S,
) -> DataFrame:
    """Summarize alerts above ``threshold_rps`` requests per second for each window size and slide."""
    counts_per_second = slot_counts(requests, slot_s=1)

    def summarize_config(size_s: int, slide_s: int) -> DataFrame:
        num_slots = count_slots_per_window(size_s, slide_s)
        threshold = size_s * threshold_rps
        grid = slot_grid(
            counts_per_second,
            time="slot_start",
            slot_s=slide_s,
            before=num_slots - 1,
            after=num_slots - 1,
            request_count=SlotAggregate(col("request_count")),
        )
        window_total = aggregate_slots(0, num_slots - 1)
        is_flagged = max_window_count(1 - num_slots, 0, num_slots) > threshold
        return grid.agg(
            lit(size_s).alias("size_s"),
            lit(slide_s).alias("slide_s"),
            count_if(window_total > 0).alias("window_count"),
            count_if(window_total > threshold).alias("anomalous_windows"),
            zero_if_null(F.max(window_total)).alias("peak_count"),
            sum_if(is_flagged, aggregate_slots(0, 0)).alias("flagged_events"),
        )

    return reduce(DataFrame.union, [summarize_config(*config) for config in configs])


def _synthetic_burst_counts(
    size: int, step_us: int, injection_offset_s: int
) -> Counter[int]:
    """Count a synthetic burst's requests per window, keyed by window start offset in the hour."""
    seconds = (
        injection_offset_s + i * step_us // MICROS_PER_SECOND for i in range(size)
    )
    return Counter(
        second - second % SLOT_S - lag_s
        for second in seconds
        for lag_s in range(0, WINDOW_S, SLOT_S)
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate thresholds by alert volume and against analysts' attack reports."""
    reports = load_table(spark, data_dir, "attack_reports")
    return compare_thresholds(load_requests(spark, data_dir), reports)


def attack_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether, and how soon, the fixed threshold would have flagged each reported attack."""
    report_ranges = reported_ranges(load_table(spark, data_dir, "attack_reports"))
    return report_coverage(
        sliding_counts(load_requests(spark, data_dir)), report_ranges
    )


def planted_burst_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest synthetic bursts of varying size and rate against each hour's background traffic."""
    return inject_hourly_bursts(load_requests(spark, data_dir))


def window_shape_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window sizes and slides at the same alert threshold of 30 requests per second."""
    return compare_window_configs(load_requests(spark, data_dir))
