"""Abuse the site-wide threshold misses: rate breaches, subnet floods, brute force and scanning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from floodgauge.functions.addresses import ipv4_to_long, format_subnet
from floodgauge.functions.requests import url_path
from floodgauge.functions.times import (
    DAY_S,
    HOUR_S,
    add_micros,
    add_seconds,
    floor_time,
)
from floodgauge.operators.events import login_attempts, filter_known_clients
from floodgauge.operators.projection import with_column_once
from floodgauge.operators.spans import join_within_spans, merge_spans
from floodgauge.operators.windows import (
    group_by_slot,
    aggregate_windows,
    threshold_anomalies,
)
from floodgauge.plans.inputs import load_requests
from floodgauge.profiles import THRESHOLD, WINDOW_S
from floodgauge.sources.scratch import materialize
from floodgauge.sources.tables import load_table


def rate_breaches(
    requests: DataFrame, limit: int = 50, threshold: int = THRESHOLD
) -> DataFrame:
    """Return each IP and window with more than ``limit`` requests, with the site-wide total."""
    breaches = threshold_anomalies(
        aggregate_windows(filter_known_clients(requests), ["ip"]), limit
    )
    totals = threshold_anomalies(aggregate_windows(requests), limit).withColumnRenamed(
        "request_count", "window_total"
    )
    return breaches.join(totals, "window_start").select(
        *breaches.columns,
        "window_total",
        (col("window_total") > threshold).alias("site_anomaly"),
    )


def subnet_floods(
    requests: DataFrame, limit: int = 100, min_clients: int = 5
) -> DataFrame:
    """Find windows where a /24 subnet exceeds ``limit`` requests from at least ``min_clients`` IPs.

    Requests are aggregated by subnet first. Per-IP counts are computed only within detected floods.
    """
    ipv4_requests = (
        with_column_once(requests, "address", ipv4_to_long(col("ip")))
        .filter(col("address").isNotNull())
        .select(
            "event_time", "address", col("address").bitwiseAND(~0xFF).alias("network")
        )
    )
    floods = threshold_anomalies(
        aggregate_windows(ipv4_requests, ["network"]), limit
    ).select(
        "network",
        "window_start",
        add_seconds("window_start", WINDOW_S).alias("window_end"),
    )
    return (
        join_within_spans(
            ipv4_requests,
            "event_time",
            floods,
            "window_start",
            "window_end",
            ["network"],
        )
        .groupBy("network", "window_start", "address")
        .agg(count("*").alias("sent"))
        .groupBy("network", "window_start")
        .agg(
            F.sum("sent").alias("request_count"),
            count("*").alias("client_count"),
            F.max("sent").alias("top_client_count"),
        )
        .filter(col("client_count") >= min_clients)
        .withColumn("network", format_subnet(col("network")))
        .withColumnRenamed("network", "subnet")
    )


def failed_login_runs(
    events: DataFrame, gap_s: int = 60, min_failures: int = 10
) -> DataFrame:
    """Find runs of failed logins per IP and URL, with the first success during or just after each.

    Failures in the same ``gap_s``-second slot always belong to the same run, so they are
    pre-aggregated per slot before the slots are merged into runs.
    """
    keys = ["ip", "url"]
    attempts = login_attempts(events)
    failure_slots = group_by_slot(attempts.filter("failed"), *keys, slot_s=gap_s).agg(
        F.min("event_time").alias("first_failure"),
        add_seconds(F.max("event_time"), gap_s).alias("open_until"),
        count("*").alias("failure_count"),
    )
    merged = merge_spans(
        failure_slots, "first_failure", "open_until", DAY_S, keys, failure_count=F.sum
    )
    runs = materialize(merged.filter(col("failure_count") >= min_failures))
    spans = runs.select(
        *keys, "first_failure", add_micros("open_until", 1).alias("closed_at")
    )
    successes = attempts.filter(~col("failed")).select(*keys, "event_time")
    first_successes = (
        join_within_spans(
            successes, "event_time", spans, "first_failure", "closed_at", keys
        )
        .groupBy(*keys, "first_failure")
        .agg(F.min("event_time").alias("success_at"))
    )
    return runs.join(first_successes, [*keys, "first_failure"], "left").select(
        *keys,
        "first_failure",
        add_seconds("open_until", -gap_s).alias("last_failure"),
        "failure_count",
        "success_at",
    )


def find_scanners(requests: DataFrame, min_paths: int = 20) -> DataFrame:
    """Return each IP and hour with at least ``min_paths`` distinct paths that returned 404."""
    missing_path = when(col("status") == 404, url_path("url"))
    return (
        filter_known_clients(requests)
        .groupBy("ip", floor_time("event_time", HOUR_S).alias("hour_start"))
        .agg(
            count_distinct(missing_path).alias("missing_paths"),
            count_if(col("status") == 404).alias("not_found_count"),
            count("*").alias("request_count"),
        )
        .filter(col("missing_paths") >= min_paths)
    )


def client_rate_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that exceed the per-window rate limit, even when site-wide traffic is normal."""
    return rate_breaches(load_requests(spark, data_dir))


def subnet_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find floods distributed across a subnet, which per-IP rate limits can miss."""
    return subnet_floods(load_requests(spark, data_dir))


def login_attack_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of failed logins from one IP and whether a successful login followed."""
    return failed_login_runs(load_table(spark, data_dir, "request_events"))


def path_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that probe many nonexistent paths, even at rates far below the burst threshold."""
    return find_scanners(load_requests(spark, data_dir))
