"""Attack correlation: repeat attacks, botnet detection and suspicion score propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_seconds,
    xxhash64,
)

from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.requests import url_path
from floodgauge.operators.episodes import burst_requests
from floodgauge.operators.events import filter_known_clients
from floodgauge.operators.graphs import connected_components
from floodgauge.operators.groups import with_group_totals
from floodgauge.operators.labels import latest_ip_labels
from floodgauge.operators.networks import with_network
from floodgauge.operators.projection import with_column_once
from floodgauge.operators.similarity import candidate_pairs
from floodgauge.plans.inputs import load_networks, load_requests
from floodgauge.profiles import THRESHOLD
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import materialize, working_folder
from floodgauge.sources.tables import load_table

# Midpoint between the similarity that must be reported (0.4) and the one that must not be (0.25).
_MIN_REPORTED_SIMILARITY = 0.325
# Four standard errors of the MinHash estimate below the similarity that must be reported.
_MIN_CANDIDATE_SIMILARITY = 0.3

_STEPS_PER_CHECKPOINT = 3


def repeat_attacks(
    requests: DataFrame, min_clients: int = 20, threshold: int = THRESHOLD
) -> DataFrame:
    """Find pairs of episodes whose IP sets have a Jaccard similarity of about 0.4 or more.

    MinHash generates candidate pairs and prunes those with low similarity. Only the remaining
    pairs are scored with theta sketches: exactly up to 4,096 IPs, and within about 0.01 above that.
    """
    members = materialize(_episode_clients(requests, threshold).drop("count"))
    episodes = materialize(
        members.groupBy("episode_start")
        .agg(
            count("*").alias("clients"),
            theta_sketch_agg(xxhash64("ip")).alias("sketch"),
        )
        .filter(col("clients") >= min_clients)
    )
    eligible_members = members.join(episodes, "episode_start", "left_semi")
    pairs = candidate_pairs(
        eligible_members, "episode_start", "ip", _MIN_CANDIDATE_SIMILARITY
    )
    pairs = pairs.toDF("first_start", "second_start")
    for side in ("first", "second"):
        sketches = episodes.toDF(f"{side}_start", f"{side}_clients", f"{side}_sketch")
        pairs = pairs.join(sketches, f"{side}_start")
    intersection_size = theta_sketch_estimate(
        theta_intersection("first_sketch", "second_sketch")
    )
    union_size = theta_sketch_estimate(theta_union("first_sketch", "second_sketch"))
    scored_pairs = with_column_once(
        pairs, "similarity_estimate", least(intersection_size / union_size, lit(1.0))
    )
    return scored_pairs.filter(
        col("similarity_estimate") >= _MIN_REPORTED_SIMILARITY
    ).select(
        "first_start",
        "second_start",
        "first_clients",
        "second_clients",
        "similarity_estimate",
    )


def find_botnets(
    requests: DataFrame,
    networks: DataFrame,
    min_requests: int = 3,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Group untrusted IPs that are transitively connected through shared episodes.

    To avoid generating IP pairs, each IP adds edges from its episodes to its earliest one.
    Connected components are then computed on this much smaller episode graph.
    """
    active_clients = _episode_clients(requests, threshold).filter(
        col("count") >= min_requests
    )
    members = materialize(
        with_network(active_clients, networks)
        .filter(~col("is_trusted"))
        .select("ip", unix_seconds("episode_start").alias("node"))
    )
    edges = with_group_totals(members, ["ip"], F.min("node").alias("home"))
    components = connected_components(edges.select("node", "home"))
    component_members = edges.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    is_first_episode = col("node") == col("home")
    grouped = with_group_totals(
        materialize(component_members),
        ["root"],
        F.min("ip").alias("group_ip"),
        count_if(is_first_episode).alias("group_size"),
        count_distinct("node").alias("group_episodes"),
    )
    return grouped.filter(is_first_episode).select(
        "ip", "group_ip", "group_size", "group_episodes"
    )


def propagate_suspicion(
    requests: DataFrame,
    labels: DataFrame,
    steps: int = 10,
    prior_weight: float = 0.15,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Score IPs by iteratively averaging suspicion scores over the bipartite IP-path graph.

    Known hostile IPs start at 1 and all others at 0. Edges are materialized once as pairs of
    numeric IDs, and means are pre-aggregated in each task. Score tables of up to ``broadcast_rows``
    rows are broadcast. Larger ones are materialized and joined, which lets adaptive query
    execution split the edges of a skewed path or IP across tasks.
    """
    with working_folder(requests.sparkSession) as scratch_dir:
        clients, paths, edges = _build_bipartite_graph(requests, labels, scratch_dir)
        client_count = clients.count()
        path_count = paths.count()

        def join_edges(scores: DataFrame, join_key: str, row_count: int) -> DataFrame:
            can_broadcast = row_count <= broadcast_rows
            return edges.join(
                (
                    broadcast(scores)
                    if can_broadcast
                    else materialize(scores, scratch_dir)
                ),
                join_key,
            )

        mean_score = avg("score").alias("score")
        weighted_score = (
            prior_weight * F.max("prior") + (1 - prior_weight) * mean_score
        ).alias("score")
        scores = clients.select("client_no", col("prior").cast("double").alias("score"))
        for step in range(1, steps + 1):
            path_scores = (
                join_edges(scores, "client_no", client_count)
                .groupBy("path_no")
                .agg(mean_score)
            )
            scores = (
                join_edges(path_scores, "path_no", path_count)
                .groupBy("client_no")
                .agg(weighted_score)
            )
            if step % _STEPS_PER_CHECKPOINT == 0:
                scores = materialize(scores, scratch_dir)
        known_hostile = (col("prior") == 1).alias("known_hostile")
        return materialize(
            clients.join(scores, "client_no").select("ip", known_hostile, "score")
        )


def _episode_clients(requests: DataFrame, threshold: int) -> DataFrame:
    tagged_requests = filter_known_clients(burst_requests(requests, threshold))
    return tagged_requests.groupBy("episode_start", "ip").count()


def _build_bipartite_graph(
    requests: DataFrame, labels: DataFrame, scratch_dir: Location
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the IP nodes, path nodes and edges, materialized to keep the generated IDs stable."""

    def assign_ids(df: DataFrame, id_col: str) -> DataFrame:
        return materialize(
            df.withColumn(id_col, monotonically_increasing_id()), scratch_dir
        )

    visits = filter_known_clients(requests).select("ip", url_path("url").alias("path"))
    ip_paths = materialize(visits.distinct(), scratch_dir)
    ip_labels = (
        ip_paths.select("ip").distinct().join(latest_ip_labels(labels), "ip", "left")
    )
    clients = assign_ids(
        ip_labels.select("ip", zero_if_null("label").alias("prior")), "client_no"
    )
    paths = assign_ids(ip_paths.select("path").distinct(), "path_no")
    edges = (
        ip_paths.join(paths, "path")
        .join(clients, "ip")
        .select("client_no", "prior", "path_no")
    )
    return clients, paths, materialize(edges, scratch_dir)


def approx_repeat_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bursts with largely overlapping source IPs."""
    return repeat_attacks(load_requests(spark, data_dir))


def botnet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs connected by shared bursts, directly or transitively."""
    return find_botnets(load_requests(spark, data_dir), load_networks(spark, data_dir))


def suspicion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score IPs by how closely their requested paths link them to known hostile IPs."""
    labels = load_table(spark, data_dir, "address_labels")
    return propagate_suspicion(load_requests(spark, data_dir), labels)
