"""Classifiers for attack windows and hostile IP addresses, trained on analyst labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    hour,
    lit,
    log,
    log1p,
    right,
    unix_seconds,
)

from floodgauge.functions.requests import is_server_error, url_path
from floodgauge.functions.times import MINUTE_S, period_index
from floodgauge.models.features import (
    aggregate_address_activity,
    variety,
    distinct_sketch_tallies,
    aggregate_window_stats,
)
from floodgauge.models.scoring import (
    EvaluationResult,
    compute_roc_aucs,
    fit_scorer,
    report_metrics,
    with_score,
)
from floodgauge.operators.events import with_event_time
from floodgauge.operators.labels import latest_ip_labels, label_windows, reported_ranges
from floodgauge.operators.windows import aggregate_columns
from floodgauge.plans.inputs import load_requests
from floodgauge.sources.scratch import materialize, create_result_dir
from floodgauge.sources.tables import load_table

HELD_OUT_HOURS = (3, 7, 11, 15, 19, 23)
HELD_OUT_IP_SUFFIXES = ("0", "5")

_WINDOW_OUTCOMES = ("failed", "unauthorized", "not_found", "posts")


def classify_windows(
    requests: DataFrame,
    reports: DataFrame,
    model_path: str,
    held_out_hours: Sequence[int] = HELD_OUT_HOURS,
) -> EvaluationResult:
    """Train on windows outside the held-out hours of the day, and score the held-out windows.

    Whole hours are held out to limit leakage, because adjacent windows share requests. The metrics
    report the model's ROC AUC alongside that of the raw request count as a baseline.
    """
    window_stats = aggregate_window_stats(requests, *_WINDOW_OUTCOMES)
    windows = materialize(label_windows(window_stats, reported_ranges(reports)))
    is_held_out = hour("window_start").isin(*held_out_hours)
    features = _window_features()
    model = fit_scorer(windows.filter(~is_held_out), features, model_path)
    scored = with_score(windows.filter(is_held_out), features, model).select(
        "window_start", "request_count", "label", "score"
    )
    return report_metrics(
        scored, compute_roc_aucs(scored, "score", "request_count"), model_path
    )


def classify_addresses(
    events: DataFrame, labels: DataFrame, model_path: str
) -> EvaluationResult:
    """Train on most labelled addresses, and score all others using only behavioural features."""
    sketches = {
        **distinct_sketch_tallies("paths", url_path("url")),
        **distinct_sketch_tallies("seconds", unix_seconds("event_time")),
        **distinct_sketch_tallies("minutes", period_index("event_time", MINUTE_S)),
    }
    activity = aggregate_address_activity(
        with_event_time(events),
        count_if(is_server_error(col("status"))).alias("server_errors"),
        *aggregate_columns(sketches),
    )
    addresses = materialize(activity.join(latest_ip_labels(labels), "ip", "left"))
    is_labelled = col("label").isNotNull()
    is_train = is_labelled & ~right("ip", lit(1)).isin(*HELD_OUT_IP_SUFFIXES)
    features = _address_features()
    model = fit_scorer(addresses.filter(is_train), features, model_path)
    scored = with_score(addresses.filter(~is_train), features, model).select(
        "ip", "event_count", "label", "score"
    )
    return report_metrics(
        scored, compute_roc_aucs(scored.filter(is_labelled), "score"), model_path
    )


def _window_features() -> list[Column]:
    count = col("request_count")
    return [
        log(count),
        log1p("clients"),
        log("paths"),
        log1p(count - col("clients")),
        log1p(count - col("paths")),
        col("paths") / count,
        *[log1p(name) for name in _WINDOW_OUTCOMES],
        *[col(name) / count for name in _WINDOW_OUTCOMES],
    ]


def _address_features() -> list[Column]:
    count = col("event_count")
    outcomes = (
        "images",
        "failed",
        "unauthorized",
        "not_found",
        "server_errors",
        "posts",
    )
    return [
        log(count),
        col("images") == 0,
        *map(variety, ("paths", "seconds", "minutes")),
        *[col(name) / count for name in outcomes],
    ]


def attack_window_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on analyst reports and return attack scores for the held-out windows."""
    reports = load_table(spark, data_dir, "attack_reports")
    model_dir = create_result_dir(spark) / "model"
    return classify_windows(
        load_requests(spark, data_dir), reports, model_dir.path
    ).rows


def hostile_address_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hostility scores for all addresses outside the training set."""
    events = load_table(spark, data_dir, "request_events")
    labels = load_table(spark, data_dir, "address_labels")
    return classify_addresses(
        events, labels, (create_result_dir(spark) / "model").path
    ).rows
