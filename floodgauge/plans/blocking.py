"""Backtest of the live blocklist: the attack and legitimate traffic it would have blocked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.times import add_seconds, floor_time
from floodgauge.operators.events import (
    counted_requests,
    filter_valid_time_events,
    filter_known_clients,
)
from floodgauge.operators.groups import top_per_group
from floodgauge.operators.labels import label_requests
from floodgauge.operators.networks import with_network
from floodgauge.operators.windows import aggregate_windows, threshold_anomalies
from floodgauge.plans.inputs import load_networks
from floodgauge.profiles import CLIENT_LIMIT, CURRENT, WINDOW_S
from floodgauge.sources.scratch import materialize, working_folder
from floodgauge.sources.tables import load_table


def first_breaches(requests: DataFrame, networks: DataFrame, limit: int) -> DataFrame:
    """Return the time each untrusted IP first exceeded ``limit`` requests in a window.

    The breach falls in the IP's earliest window over the limit, so only the first ``limit + 1``
    requests of that window are kept.
    """
    requests = filter_known_clients(requests).select("ip", "event_time")
    offenders = (
        threshold_anomalies(aggregate_windows(requests, ["ip"]), limit)
        .groupBy("ip")
        .agg(F.min("window_start").alias("window_start"))
    )
    untrusted = materialize(
        with_network(offenders, networks).filter(~col("is_trusted"))
    )
    event_time = col("event_time")
    window_requests = requests.join(
        untrusted.select("ip", "window_start"), "ip"
    ).filter(
        (event_time >= col("window_start"))
        & (event_time < add_seconds("window_start", WINDOW_S))
    )
    earliest = top_per_group(window_requests, ["ip"], [event_time], limit + 1)
    return earliest.filter(col("rank") > limit).select(
        "ip", event_time.alias("breached_at")
    )


def backtest_blocking(
    events: DataFrame,
    reports: DataFrame,
    networks: DataFrame,
    limit: int = CLIENT_LIMIT,
    trigger_s: int = CURRENT.trigger_s,
) -> DataFrame:
    """Count each blocked IP's attack and legitimate requests before and after it was blocked.

    An IP is blocked permanently at the first trigger after its breach. Blocks also apply to image
    requests, so all events with a valid timestamp are evaluated. ``attack_total`` and
    ``ordinary_total`` are site-wide totals.
    """
    blocked_at = add_seconds(floor_time("breached_at", trigger_s), trigger_s)
    breaches = first_breaches(counted_requests(events), networks, limit)
    is_stopped = (col("event_time") >= col("block.blocked_at")).eqNullSafe(True)
    categories = {"attack": col("is_attack"), "ordinary": ~col("is_attack")}
    count_exprs = [
        count_if(in_category & has_outcome).alias(f"{category}_{outcome}")
        for outcome, has_outcome in (("stopped", is_stopped), ("passed", ~is_stopped))
        for category, in_category in categories.items()
    ]
    with working_folder(events.sparkSession) as scratch_dir:
        block = struct("ip", "breached_at", blocked_at.alias("blocked_at")).alias(
            "block"
        )
        outcomes = materialize(
            label_requests(
                filter_valid_time_events(events).select("ip", "event_time"), reports
            )
            .join(materialize(breaches.select("ip", block), scratch_dir), "ip", "left")
            .groupBy("block")
            .agg(*count_exprs)
        )
    totals = {
        f"{category}_total": outcomes.agg(
            zero_if_null(F.sum(col(f"{category}_stopped") + col(f"{category}_passed")))
        ).scalar()
        for category in categories
    }
    blocked = outcomes.filter(col("block").isNotNull())
    return blocked.select("block.*", *outcomes.columns[1:]).withColumns(totals)


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attack and legitimate traffic that blocking each offender would have stopped."""
    events = load_table(spark, data_dir, "request_events")
    reports = load_table(spark, data_dir, "attack_reports")
    return backtest_blocking(events, reports, load_networks(spark, data_dir))
