"""Approximate aggregates from mergeable sketches. Each task shuffles only one sketch per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    to_date,
    xxhash64,
)

from floodgauge.functions.requests import url_path
from floodgauge.functions.times import DAY_S, HOUR_S, floor_time, micros_between
from floodgauge.operators.events import filter_valid_time_events, filter_known_clients
from floodgauge.operators.messages import decode_json
from floodgauge.operators.projection import explode_cases
from floodgauge.operators.windows import sliding_counts
from floodgauge.plans.inputs import load_messages, load_requests

# A KLL sketch of this size has a rank error of at most about 0.01%.
_QUANTILE_SKETCH_SIZE = 2**15

# Enough counters to keep a frequent item's count error below 0.1% of the day's requests.
_TRACKED_ITEMS = 3_000

_MERGE_SHARDS = 256


def estimate_clients(requests: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct IPs per hour, per day and overall, with about 0.8% error by default.

    Only the hourly HyperLogLog sketches are built from requests. Coarser grains are their unions.
    """
    hourly_groups = _group_by_shard(
        filter_known_clients(requests), floor_time("event_time", HOUR_S).alias("hour")
    )
    day = floor_time("hour", DAY_S)
    periods = [
        ("hour", col("hour"), col("hour")),
        ("day", day, day),
        ("all", None, day),
    ]
    estimate = hll_sketch_estimate(hll_union_agg("clients"))
    return (
        hourly_groups.agg(
            count("*").alias("request_count"),
            hll_sketch_agg(xxhash64("ip"), sketch_bits).alias("clients"),
        )
        .select("*", explode_cases(("grain", "period", "period_start"), periods))
        .groupBy("grain", "period")
        .agg(
            F.min("period_start").alias("period_start"),
            F.sum("request_count").alias("request_count"),
            least(estimate, F.sum("request_count")).alias("client_estimate"),
        )
        .drop("period")
    )


def estimate_heavy_hitters(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the IPs and paths that account for at least ``share`` of each day's requests.

    A frequent-items sketch keeps a fixed number of counters per day. The reporting cutoff is
    ``0.75 * share``, so no item above ``share`` is missed and none below ``share / 2`` is reported.
    """
    top_k = round(2 / share)
    num_counters = max(_TRACKED_ITEMS, 15 * top_k)
    dimension_cols = {"ip": col("ip"), "path": url_path("url")}

    def build_sketch(name: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", dimension_cols[name], lit(num_counters)
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", col(name), lit(num_counters))
        return call_function("approx_top_k_estimate", merged, lit(top_k)).alias(name)

    dimensions = [(name, col(name)) for name in dimension_cols]
    return (
        _group_by_shard(requests, to_date("event_time").alias("event_day"))
        .agg(count("*").alias("day_total"), *map(build_sketch, dimension_cols))
        .groupBy("event_day")
        .agg(
            F.sum("day_total").alias("day_total"), *map(estimate_top_k, dimension_cols)
        )
        .select(
            "event_day", "day_total", explode_cases(("dimension", "items"), dimensions)
        )
        .select("event_day", "dimension", inline("items"), "day_total")
        .filter(
            col("item").isNotNull()
            & (col("count") >= col("day_total") * (0.75 * share))
        )
        .withColumnRenamed("count", "count_estimate")
    )


def estimate_window_quantiles(
    windows: DataFrame, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of non-empty window counts per hour of the day."""
    quantiles = _quantiles(
        windows, hour("window_start"), col("request_count"), per_milles
    )
    return quantiles.drop("max").toDF(
        "hour_of_day", "per_mille", "window_count", "count_estimate"
    )


def estimate_arrival_delays(
    messages: DataFrame, per_milles: Sequence[int] = (500, 950, 990, 999)
) -> DataFrame:
    """Estimate quantiles of the delay from event time to arrival per topic partition."""
    delay = micros_between("event_time", "arrived_at")
    valid_events = filter_valid_time_events(decode_json(messages, ["timestamp_iso"]))
    return _quantiles(valid_events, col("partition_no"), delay, per_milles).toDF(
        "partition_no",
        "per_mille",
        "message_count",
        "max_delay_us",
        "delay_estimate_us",
    )


def _quantiles(
    df: DataFrame, key: Column, value: Column, per_milles: Sequence[int]
) -> DataFrame:
    """Return the approximate quantile per key and per-mille rank, with the exact count and max."""
    ranks = lit([per_mille / 1000 for per_mille in per_milles])
    estimates = kll_sketch_get_quantile_bigint("sketch", ranks)
    quantiles = explode(map_from_arrays(lit(list(per_milles)), estimates))
    return (
        _group_by_shard(df, key.alias("key"))
        .agg(
            count("*").alias("count"),
            F.max(value).alias("max"),
            kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("key")
        .agg(
            F.sum("count").alias("count"),
            F.max("max").alias("max"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("*", quantiles.alias("per_mille", "estimate"))
        .select("key", "per_mille", "count", "max", "estimate")
    )


def _group_by_shard(df: DataFrame, key: Column) -> GroupedData:
    """Group by a key salted with the partition ID, so no task merges all sketches of a hot key."""
    shard = pmod(spark_partition_id(), lit(_MERGE_SHARDS))
    return df.withColumn("_share", shard).groupBy(key, "_share")


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs per hour, per day and overall, cheaply enough for long histories."""
    return estimate_clients(load_requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequent IPs and paths without counting every rare value."""
    return estimate_heavy_hitters(load_requests(spark, data_dir))


def approx_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail window counts per hour of the day to guide threshold tuning."""
    return estimate_window_quantiles(sliding_counts(load_requests(spark, data_dir)))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delays per partition to spot lagging producers and size the watermark."""
    return estimate_arrival_delays(load_messages(spark, data_dir))
