"""Audits of past detector runs: metrics log data quality and alert history.

The log may be heavily skewed towards one run, so nothing here shuffles a whole run to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    nullif,
    shiftright,
    struct,
    when,
)

from floodgauge.functions.numbers import zero_if_null, try_parse_count, sum_if
from floodgauge.functions.times import (
    DAY_S,
    add_seconds,
    period_index,
    try_parse_timestamp,
)
from floodgauge.operators.alerts import alert_state, latest_per_window
from floodgauge.operators.groups import top_per_group
from floodgauge.operators.ordered import (
    with_cumulative_aggregates,
    cumulative_max,
    with_bounded_window_columns,
)
from floodgauge.operators.spans import merge_spans
from floodgauge.plans.inputs import load_metrics, load_rules
from floodgauge.profiles import PEAK_LOOKBACK, WINDOW_S
from floodgauge.sources.scratch import materialize
from floodgauge.sources.tables import load_table

# Batches are partitioned into blocks of 2 ** _BLOCK_BITS batch IDs.
_BLOCK_BITS = 14


def audit_metrics(raw_metrics: DataFrame) -> DataFrame:
    """Count duplicate rows, corrupt rows and decreasing totals per run."""
    end = try_parse_timestamp(col("window_end"))
    start = try_parse_timestamp(col("window_start"))
    parsed_metrics = materialize(
        raw_metrics.groupBy("run_id", "batch_id", "window_start", "window_end", "hits")
        .agg(count("*").alias("copies"))
        .withColumns({"window_end": end, "window_start": start})
        .withColumn("hits", try_parse_count(col("hits").cast("string")))
    )
    has_end = col("window_end").isNotNull()
    has_valid_width = add_seconds("window_start", WINDOW_S).eqNullSafe(
        col("window_end")
    )
    quality_counts = parsed_metrics.groupBy("run_id").agg(
        F.sum("copies").alias("log_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        sum_if(~has_end, "copies").alias("bad_end"),
        sum_if(col("hits").isNull(), "copies").alias("bad_hits"),
        sum_if(has_end & ~has_valid_width, "copies").alias("bad_width"),
    )
    return quality_counts.join(
        _count_decreasing_totals(parsed_metrics), "run_id", "left"
    ).withColumn("falling_versions", zero_if_null("falling_versions"))


def find_alert_intervals(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the active alert intervals in each run's final series and when each one cleared."""
    entries = _series_with_lookback(metrics).join(rules, "run_id")
    alerting = entries.filter(
        _lookback_peak(col("newest_counts")) > col("threshold")
    ).select(
        "run_id",
        col("window_end").alias("raised_at"),
        col("window_end").alias("last_alert_at"),
        "until",
        lit(1).alias("entry_count"),
        col("request_count").alias("peak_count"),
    )
    intervals = merge_spans(
        alerting,
        "raised_at",
        "until",
        DAY_S,
        ["run_id"],
        last_alert_at=F.max,
        entry_count=F.sum,
        peak_count=F.max,
    )
    return intervals.select(
        "run_id",
        "raised_at",
        "last_alert_at",
        nullif(col("until"), col("last_alert_at")).alias("cleared_at"),
        "entry_count",
        "peak_count",
    )


def replay_dashboard(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Reconstruct the dashboard state after each logged micro-batch of each run."""
    counts = col("newest.request_count")
    return (
        latest_windows_per_batch(metrics)
        .join(rules, "run_id")
        .select(
            "run_id",
            "batch_id",
            get("newest.window_end", 0).alias("latest_window_end"),
            get(counts, 0).alias("latest_count"),
            array_max(counts).alias("recent_peak"),
            alert_state(_lookback_peak(counts), col("threshold")),
        )
    )


def match_bursts_to_alerts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each burst in a run's final series with the first batch that alerted on it, if any."""
    above_threshold = col("request_count") > col("threshold")
    first_alerts = (
        latest_windows_per_batch(metrics)
        .join(rules, "run_id")
        .select("*", inline(F.slice("newest", 1, col("alert_lookback"))))
        .filter(above_threshold)
        .groupBy("run_id", "window_end")
        .agg(F.min("batch_id").alias("first_alert_batch"))
    )
    anomalies = (
        _series_with_lookback(metrics)
        .join(rules, "run_id")
        .filter(above_threshold)
        .join(first_alerts, ["run_id", "window_end"], "left")
        .select(
            "run_id",
            col("window_end").alias("first_window_end"),
            col("window_end").alias("last_window_end"),
            "until",
            col("request_count").alias("peak_count"),
            "first_alert_batch",
        )
    )
    bursts = merge_spans(
        anomalies,
        "first_window_end",
        "until",
        DAY_S,
        ["run_id"],
        last_window_end=F.max,
        peak_count=F.max,
        first_alert_batch=F.min,
    )
    return bursts.drop("until").withColumn("missed", col("first_alert_batch").isNull())


def latest_windows_per_batch(metrics: DataFrame) -> DataFrame:
    """Return ``newest``, a run's three latest series entries as of each batch, latest first.

    These three entries are the only state that later batches need. Batches are therefore
    partitioned into blocks, each seeded with the three latest entries of the preceding blocks.
    """
    block_keys = ["run_id", "block"]
    versions = metrics.groupBy("run_id", "batch_id", "window_end").agg(
        F.max("request_count").alias("request_count")
    )
    per_batch = _latest_entries(versions, "batch_id").withColumn(
        "block", _batch_block()
    )
    per_block = _latest_entries(
        per_batch.groupBy(*block_keys, "window_end").agg(
            F.max("request_count").alias("request_count")
        ),
        "block",
    )
    seeds = (
        _running_latest_entries(per_block, ["run_id"], "block")
        .withColumn(
            "newest", lag("newest").over(Window.partitionBy("run_id").orderBy("block"))
        )
        .select(*block_keys, inline("newest"))
    )
    seeded = per_batch.unionByName(seeds, allowMissingColumns=True)
    snapshots = _running_latest_entries(seeded, block_keys, "batch_id")
    return snapshots.filter(col("batch_id").isNotNull()).drop("block")


def _batch_block() -> Column:
    return shiftright("batch_id", _BLOCK_BITS)


def _latest_entries(versions: DataFrame, step_col: str) -> DataFrame:
    latest_first = [desc("window_end")]
    return top_per_group(
        versions, ["run_id", step_col], latest_first, PEAK_LOOKBACK
    ).drop("rank")


def _running_latest_entries(
    entries: DataFrame, keys: Sequence[str], step_col: str
) -> DataFrame:
    """Compute ``newest`` per key as of each ``step_col`` value, with null steps sorted first.

    This is a running top-N. The latest entry is a running maximum. When two different windows are
    compared, the older one becomes the candidate for the next rank, and so on.
    """
    window_spec = Window.partitionBy(*keys).orderBy(step_col, "window_end")
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    entries = entries.withColumn("contender", struct("window_end", "request_count"))
    candidate = col("contender")
    prev_max = col("holder")
    rank_cols = [f"place_{rank}" for rank in range(PEAK_LOOKBACK)]
    for rank_col in rank_cols:
        older = when(
            candidate["window_end"] != prev_max["window_end"],
            least(candidate, prev_max),
        )
        entries = entries.withColumn(
            "holder", F.max(candidate).over(preceding_rows)
        ).withColumns({rank_col: greatest(candidate, prev_max), "contender": older})
    is_last_in_step = ~lead(step_col).over(window_spec).eqNullSafe(col(step_col))
    return (
        entries.withColumn("ends_step", is_last_in_step)
        .filter("ends_step")
        .select(*keys, step_col, array_compact(array(*rank_cols)).alias("newest"))
    )


def _series_with_lookback(metrics: DataFrame) -> DataFrame:
    """Return the final series with trailing ``newest_counts`` and ``until``, the next window end."""

    def build_lag_lead_columns(window_spec: WindowSpec) -> dict[str, Column]:
        counts = [
            lag("request_count", offset).over(window_spec)
            for offset in range(PEAK_LOOKBACK)
        ]
        next_end = coalesce(lead("window_end").over(window_spec), col("window_end"))
        return {"newest_counts": array(*counts), "until": next_end}

    return with_bounded_window_columns(
        latest_per_window(metrics),
        order="window_end",
        block=period_index("window_end", DAY_S),
        reach=PEAK_LOOKBACK - 1,
        columns=build_lag_lead_columns,
        keys=["run_id"],
    )


def _lookback_peak(latest_counts: Column) -> Column:
    return array_max(F.slice(latest_counts, 1, col("alert_lookback")))


def _count_decreasing_totals(metrics: DataFrame) -> DataFrame:
    window_keys = ["run_id", "window_end"]
    order = [_batch_block(), col("batch_id")]
    versions = (
        metrics.dropna(subset=["window_end", "hits"])
        .groupBy(*window_keys, "batch_id")
        .agg(F.max("hits").alias("hits"))
    )
    return (
        with_cumulative_aggregates(
            versions, order, window_keys, earlier=cumulative_max(col("hits"))
        )
        .groupBy("run_id")
        .agg(count_if(col("hits") < col("earlier")).alias("falling_versions"))
    )


def metrics_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run's metrics log for retried batches, corrupt rows and decreasing totals."""
    return audit_metrics(load_table(spark, data_dir, "window_metrics"))


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each run's alert was raised and cleared across its final series."""
    return find_alert_intervals(
        load_metrics(spark, data_dir), load_rules(spark, data_dir)
    )


def alert_replay_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dashboard state after every micro-batch of every run."""
    return replay_dashboard(load_metrics(spark, data_dir), load_rules(spark, data_dir))


def missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged bursts that the live alert missed because it checks only the latest windows."""
    return match_bursts_to_alerts(
        load_metrics(spark, data_dir), load_rules(spark, data_dir)
    )
