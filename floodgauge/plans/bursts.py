"""Burst analysis: traffic sources, targeted paths, error impact and mitigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnull,
    log2,
    struct,
    try_divide,
    when,
)

from floodgauge.functions.numbers import zero_if_null, sum_if
from floodgauge.functions.requests import is_counted_request, is_server_error, url_path
from floodgauge.functions.times import add_seconds
from floodgauge.operators.episodes import (
    burst_requests,
    describe_episodes,
    find_episodes,
    merge_anomalies,
    join_episodes,
)
from floodgauge.operators.events import counted_requests, filter_valid_time_events
from floodgauge.operators.groups import top_per_group
from floodgauge.operators.networks import with_network
from floodgauge.operators.projection import explode_cases
from floodgauge.operators.spans import join_within_spans
from floodgauge.operators.windows import (
    group_by_slot,
    explode_windows,
    count_where,
    slot_counts,
    aggregate_windows,
    threshold_anomalies,
    window_counts,
)
from floodgauge.plans.inputs import load_networks, load_requests
from floodgauge.profiles import SLOT_S, THRESHOLD, WINDOW_S
from floodgauge.sources.scratch import materialize, create_result_dir
from floodgauge.sources.tables import load_table, overwrite_table


def top_clients(
    requests: DataFrame, count: int = 5, threshold: int = THRESHOLD
) -> DataFrame:
    """Return each episode's top ``count`` IPs by request count, with their request share."""
    clients = _count_episode_requests(burst_requests(requests, threshold), "ip")
    return (
        _top_values_per_episode(clients, "ip", count, "client_rank")
        .filter(col("ip").isNotNull())
        .select("episode_start", "client_rank", "ip", "request_count", "request_share")
    )


def top_paths(
    requests: DataFrame, count: int = 3, threshold: int = THRESHOLD
) -> DataFrame:
    """Return each episode's top ``count`` paths, with their baseline share outside all episodes."""
    tagged_requests = burst_requests(requests, threshold, "left").withColumn(
        "path", url_path("url")
    )
    paths = materialize(_count_episode_requests(tagged_requests, "path"))
    baseline = paths.filter(col("episode_start").isNull())
    baseline_total = baseline.agg(F.sum("request_count")).scalar()
    baseline_shares = baseline.select(
        "path", (col("request_count") / baseline_total).alias("usual_share")
    )
    return (
        _top_values_per_episode(
            paths.filter(col("episode_start").isNotNull()), "path", count, "path_rank"
        )
        .join(baseline_shares, "path", "left")
        .select(
            "episode_start",
            "path_rank",
            "path",
            "request_count",
            "request_share",
            zero_if_null("usual_share").alias("usual_share"),
        )
    )


def client_mix(requests: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Compute each episode's client count, new client count, top client share and entropy.

    Requests are pre-aggregated by IP and episode before the per-IP window function is applied.
    """
    clients = (
        burst_requests(requests, threshold, "left")
        .groupBy("ip", "episode_start")
        .agg(F.count("*").alias("sent"), F.min("event_time").alias("first_seen"))
        .withColumn("first_seen", F.min("first_seen").over(Window.partitionBy("ip")))
        .filter(col("episode_start").isNotNull())
    )
    sent_count = when(col("ip").isNotNull(), col("sent"))
    is_new = col("first_seen") >= col("episode_start")
    entropy = log2(F.sum(sent_count)) - F.sum(sent_count * log2(sent_count)) / F.sum(
        sent_count
    )
    return clients.groupBy("episode_start").agg(
        F.count("ip").alias("client_count"),
        F.count(when(is_new, col("ip"))).alias("new_clients"),
        (F.max(sent_count) / F.sum(sent_count)).alias("top_client_share"),
        when(F.count("ip") == 1, 0.0).otherwise(entropy).alias("entropy_bits"),
    )


def error_impact(
    events: DataFrame, margin_s: int = 60, threshold: int = THRESHOLD
) -> DataFrame:
    """Compute the server error rate across all events before, during and after each episode."""
    if margin_s <= 0 or margin_s % SLOT_S:
        raise ValueError(f"the margin must be a positive multiple of {SLOT_S} seconds")
    slots = materialize(
        group_by_slot(filter_valid_time_events(events)).agg(
            count_if(is_counted_request(col("url"))).alias("request_count"),
            F.count("*").alias("event_count"),
            count_if(is_server_error(col("status"))).alias("error_count"),
        )
    )
    start = col("episode_start")
    end = col("episode_end")
    bounds = [
        ("before", add_seconds(start, -margin_s), start),
        ("during", start, end),
        ("after", end, add_seconds(end, margin_s)),
    ]
    episodes = merge_anomalies(window_counts(slots), threshold)
    phases = materialize(
        episodes.select(start, explode_cases(("phase", "begins", "ends"), bounds))
    )
    totals = (
        join_within_spans(slots, "slot_start", phases, "begins", "ends")
        .groupBy("episode_start", "phase")
        .agg(*[F.sum(name).alias(name) for name in ("event_count", "error_count")])
    )
    return phases.join(totals, ["episode_start", "phase"], "left").select(
        "episode_start",
        "phase",
        zero_if_null("event_count").alias("event_count"),
        zero_if_null("error_count").alias("error_count"),
        try_divide("error_count", "event_count").alias("error_share"),
    )


def network_owners(
    requests: DataFrame, networks: DataFrame, threshold: int = THRESHOLD
) -> DataFrame:
    """Count requests and distinct IPs per episode and network owner."""
    clients = _count_episode_requests(burst_requests(requests, threshold), "ip")
    return (
        with_network(clients, networks)
        .groupBy("episode_start", "owner_name")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.count("ip").alias("client_count"),
        )
    )


def recheck_without_trusted(
    requests: DataFrame, networks: DataFrame, threshold: int = THRESHOLD
) -> DataFrame:
    """Count trusted requests per anomalous window and flag windows still anomalous without them."""
    windows = aggregate_windows(
        with_network(requests, networks), trusted_count=count_where(col("is_trusted"))
    )
    untrusted_count = col("request_count") - col("trusted_count")
    return threshold_anomalies(windows, threshold).withColumn(
        "still_anomalous", untrusted_count > threshold
    )


def count_ips_to_block(requests: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Count the top IPs to block per episode so that none of its windows exceeds the threshold.

    Each window's requests are summed cumulatively, starting from the lowest-ranked client. The
    client that pushes the sum over the threshold must be blocked, along with all higher-ranked
    clients. Requests with a null IP rank lowest and are never blocked.
    """
    tagged_requests = burst_requests(requests, threshold).withColumn(
        "client", struct("ip")
    )
    client_slots = materialize(
        slot_counts(tagged_requests, "episode_start", "episode_end", "client")
    )
    # Ascending order matches the ranking: the top client sorts first and the null IP sorts last.
    rank_key = struct(isnull("client.ip"), -col("sent"), "client.ip")
    clients = materialize(
        client_slots.groupBy("episode_start", "client")
        .agg(F.sum("request_count").alias("sent"))
        .withColumn("standing", rank_key)
    )
    loads = materialize(
        _peak_loads(client_slots.join(clients, ["episode_start", "client"]), threshold)
    )
    cutoffs = materialize(
        loads.filter(col("load") > threshold)
        .groupBy("episode_start")
        .agg(F.max("standing").alias("cut"))
    )
    is_blocked = (col("standing") <= col("cut")) & col("standing.ip").isNotNull()
    return (
        clients.unionByName(loads, allowMissingColumns=True)
        .join(cutoffs, "episode_start")
        .groupBy("episode_start")
        .agg(
            F.count(when(is_blocked, col("sent"))).alias("clients_blocked"),
            sum_if(is_blocked, "sent").alias("requests_blocked"),
            zero_if_null(F.max(when(~is_blocked, col("load")))).alias("peak_after"),
        )
    )


def export_evidence(
    events: DataFrame, path: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Write all events within an episode, counted or not, overwriting any existing output."""
    episodes = find_episodes(counted_requests(events), threshold)
    evidence = join_episodes(filter_valid_time_events(events), episodes).select(
        "event_no",
        "episode_start",
        "event_time",
        "ip",
        "method",
        "url",
        "status",
        is_counted_request(col("url")).alias("counted"),
    )
    return overwrite_table(evidence, path)


def _peak_loads(client_slots: DataFrame, threshold: int) -> DataFrame:
    """Return the peak window load from each client and all lower-ranked clients combined.

    Each client makes at least one request, so a slot's ``threshold + 1`` lowest-ranked clients
    already exceed the threshold. Higher-ranked clients cannot affect the result and are pruned.
    """
    lowest_first = desc("standing")
    candidates = top_per_group(
        client_slots, ["slot_start"], [lowest_first], threshold + 1
    )
    last_start = add_seconds("episode_end", -WINDOW_S)
    cumulative_load = F.sum("request_count").over(
        Window.partitionBy("window_start").orderBy(lowest_first)
    )
    return (
        explode_windows(candidates)
        .filter(col("window_start").between(col("episode_start"), last_start))
        .withColumn("load", cumulative_load)
        .groupBy("episode_start", "standing")
        .agg(F.max("load").alias("load"))
    )


def _count_episode_requests(tagged_requests: DataFrame, column: str) -> DataFrame:
    return tagged_requests.groupBy("episode_start", column).agg(
        F.count("*").alias("request_count")
    )


def _top_values_per_episode(
    counts: DataFrame, column: str, count: int, rank_col: str
) -> DataFrame:
    """Return each episode's most requested values, nulls last, with their ``request_share``."""
    order = [isnull(column), desc("request_count"), col(column)]
    totals = counts.groupBy("episode_start").agg(
        F.sum("request_count").alias("episode_total")
    )
    return (
        top_per_group(counts, ["episode_start"], order, count, rank_col)
        .join(totals, "episode_start")
        .withColumn("request_share", col("request_count") / col("episode_total"))
    )


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping anomalous windows into one record per burst."""
    return describe_episodes(load_requests(spark, data_dir))


def burst_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each burst's top five IPs by request count."""
    return top_clients(load_requests(spark, data_dir))


def burst_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each burst's three most requested paths, with their share of baseline traffic."""
    return top_paths(load_requests(spark, data_dir))


def burst_client_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile burst clients to tell single-source floods from distributed ones and flash crowds."""
    return client_mix(load_requests(spark, data_dir))


def burst_error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each burst's impact by the server error rate before, during and after it."""
    return error_impact(load_table(spark, data_dir, "request_events"))


def burst_network_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each burst's requests to the owners of their source networks."""
    return network_owners(
        load_requests(spark, data_dir), load_networks(spark, data_dir)
    )


def allow_listed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which windows remain anomalous after excluding traffic from trusted networks."""
    return recheck_without_trusted(
        load_requests(spark, data_dir), load_networks(spark, data_dir)
    )


def burst_blocking_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top IPs that must be blocked to bring each burst within the threshold."""
    return count_ips_to_block(load_requests(spark, data_dir))


def burst_evidence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every request made during a burst as evidence for later investigation."""
    return export_evidence(
        load_table(spark, data_dir, "request_events"), create_result_dir(spark).path
    )
