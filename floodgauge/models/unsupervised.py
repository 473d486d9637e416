"""Unsupervised models: IP address clustering and window outlier scoring."""

from __future__ import annotations

from collections.abc import Sequence
from operator import mul

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    log,
    log1p,
    when,
)

from floodgauge.models.features import (
    aggregate_address_activity,
    aggregate_window_stats,
)
from floodgauge.models.scoring import with_features
from floodgauge.plans.inputs import load_requests
from floodgauge.sources.scratch import materialize
from floodgauge.sources.tables import create_empty_df, load_table

# Stop retrying k-means once its cost is at most this fraction of the total sum of squares.
_GOOD_FIT_THRESHOLD = 0.45
_MAX_FIT_ATTEMPTS = 4


def cluster_addresses(
    events: DataFrame, max_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster addresses by volume and by their ratios of image, failed and POST requests.

    ``distance`` is the squared distance from an address to its cluster centroid, in standardised
    feature space.
    """
    addresses = materialize(aggregate_address_activity(events))
    if addresses.isEmpty():
        schema = "ip string, event_count bigint, cluster_no int, distance double"
        return create_empty_df(events.sparkSession, schema)
    count = col("event_count")
    ratios = [col(name) / count for name in ("images", "failed", "posts")]
    features = _standardise_features(addresses, [log1p(count), *ratios])
    clustered = _with_cluster(addresses, features, max_clusters, seed)
    centroids = clustered.groupBy("cluster_no").agg(*map(avg, features)).collect()
    distances = [
        when(
            col("cluster_no") == cluster_no,
            _squared_norm(_subtract_point(features, centroid)),
        )
        for cluster_no, *centroid in centroids
    ]
    return clustered.select(
        "ip", count, "cluster_no", coalesce(*distances).alias("distance")
    )


def score_outliers(requests: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Score each window by its squared Mahalanobis distance from the mean of all windows.

    Fitting takes one aggregation. The small covariance matrix is factored on the driver and
    embedded in the plan as literals, so the score is a sum of squares and never negative.
    """
    windows = materialize(aggregate_window_stats(requests, "failed", "posts"))
    count = col("request_count")
    ratios = [col(name) / count for name in ("failed", "posts")]
    features = [log(count), log1p("clients"), log("paths"), *ratios]
    mean, covariance = _compute_mean_and_covariance(windows, features)
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + ridge * np.eye(len(features)))
    )
    centred = _subtract_point(features, mean)
    whitened = [sum(map(mul, centred, weights)) for weights in whitening.tolist()]
    return windows.select("window_start", count, _squared_norm(whitened).alias("score"))


def _with_cluster(
    df: DataFrame, features: Sequence[Column], max_clusters: int, seed: int
) -> DataFrame:
    """Add the k-means cluster assignment as ``cluster_no``.

    Spark's k-means fails if it starts with fewer than ``k`` distinct centroids, so ``k`` is capped
    at the number of distinct points and initialisation gets one step per centroid.
    A fit that converges to a poor local optimum is retried with different seeds.
    """
    k = df.select(array(*features)).distinct().limit(max_clusters).count()
    if k < 2:
        return df.withColumn("cluster_no", lit(0))
    features_df = with_features(df, features)
    total_sum_of_squares = df.agg(F.sum(_squared_norm(features))).first()[0]
    estimator = KMeans(
        k=k, initSteps=k, maxIter=100, tol=0.01, predictionCol="cluster_no"
    )
    models = []
    for attempt in range(_MAX_FIT_ATTEMPTS):
        models.append(
            estimator.setSeed(seed + attempt).fit(features_df.select("features"))
        )
        if (
            models[-1].summary.trainingCost
            <= _GOOD_FIT_THRESHOLD * total_sum_of_squares
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def _compute_mean_and_covariance(
    df: DataFrame, features: Sequence[Column]
) -> tuple[list[float], np.ndarray]:
    """Return the feature means and population covariance matrix, or zeros for empty input."""
    lower_indices = np.tril_indices(len(features))
    covar_aggs = [covar_pop(features[i], features[j]) for i, j in zip(*lower_indices)]
    moments = [
        value or 0.0 for value in df.agg(*map(avg, features), *covar_aggs).first()
    ]
    covariance = np.zeros((len(features), len(features)))
    covariance[lower_indices] = covariance.T[lower_indices] = moments[len(features) :]
    return moments[: len(features)], covariance


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    mean, covariance = _compute_mean_and_covariance(df, features)
    stddevs = np.sqrt(covariance.diagonal()).tolist()
    return [
        value / stddev if stddev > 1e-12 else lit(0.0)
        for value, stddev in zip(_subtract_point(features, mean), stddevs)
    ]


def _subtract_point(features: Sequence[Column], point: Sequence[float]) -> list[Column]:
    return [feature - coordinate for feature, coordinate in zip(features, point)]


def _squared_norm(vector: Sequence[Column]) -> Column:
    return sum(F.pow(value, 2) for value in vector)


def client_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into behavioural groups such as browsers, crawlers and flood sources."""
    return cluster_addresses(load_table(spark, data_dir, "request_events"))


def window_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each window from its request volume and traffic mix."""
    return score_outliers(load_requests(spark, data_dir))
