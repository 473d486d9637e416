"""Test that the models perform well on held-out data and that it never leaks into training."""

from __future__ import annotations

import itertools
import json
import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from floodgauge.catalog import get_expected_sql
from floodgauge.models.classifiers import (
    classify_addresses,
    classify_windows,
    hostile_address_classifier,
)
from floodgauge.models.endpoints import (
    endpoint_burst_windows,
    detect_endpoint_anomalies,
)
from floodgauge.models.features import variety, distinct_sketch_tallies
from floodgauge.models.forecast import backtest_forecast, fit_seasonal_model
from floodgauge.models.signatures import (
    attack_signature_rules,
    learn_rules,
    rule_backtest,
)
from floodgauge.models.unsupervised import (
    client_behaviour_clusters,
    cluster_addresses,
    window_outlier_scores,
)
from floodgauge.models.url_templates import endpoint_bursts
from floodgauge.operators.messages import counted_messages
from floodgauge.operators.networks import build_network_index
from floodgauge.operators.windows import aggregate_columns
from floodgauge.plans.inputs import load_requests
from floodgauge.sources.tables import load_table
from floodgauge.streaming.attack_scores import (
    AttackScores,
    score_stored_windows,
    stream_attack_scoring,
    train_live_model,
)
from floodgauge.streaming.playback import replay_job_in_batches
from floodgauge.streaming.steps import watermarked_counts
from tests.builders import (
    at,
    event,
    make_df,
    numbered,
    make_requests_df,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import SqlTables, assert_same_rows


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_held_out_reports_do_not_leak_into_window_model(spark, tmp_path):
    requests = make_requests_df(
        spark, [event(0), event(3 * 3600 + 100), *[event(3 * 3600 + 200)] * 50]
    )
    reports = make_df(
        spark, "attack_reports", [(1, "flood", at(3 * 3600 + 200), at(3 * 3600 + 201))]
    )
    scored = classify_windows(requests, reports, str(tmp_path / "model")).rows
    assert set(collect_sorted_rows(scored, "label", "score")) == {(0, 0.5), (1, 0.5)}


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_address_model_meets_auc_threshold_on_held_out_addresses(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = hostile_address_classifier(spark, data_dir)
    non_training_sql = """
        SELECT ip, count(*) AS event_count, label
        FROM request_events
        LEFT JOIN (
            SELECT ip, last(hostile ORDER BY labelled_at, hostile) AS label
            FROM address_labels WHERE hostile IN (0, 1) GROUP BY ip
        ) USING (ip)
        WHERE ip IS NOT NULL AND (label IS NULL OR right(ip, 1) IN ('0', '5'))
        GROUP BY ALL"""
    assert_same_rows(result.drop("score"), SqlTables(data_dir).table(non_training_sql))
    held_out = result.dropna().toPandas()
    assert area_under_roc(held_out.label, held_out.score) >= 0.75


def test_held_out_labels_do_not_leak_into_address_model(spark, tmp_path):
    events = numbered(
        [event(0, ip="1"), event(0, ip=""), *[event(0, ip="5", status=404)] * 9]
    )
    labels = make_df(
        spark, "address_labels", [("1", 0, at(0)), ("5", 1, at(0)), ("7", 1, at(0))]
    )
    result = classify_addresses(
        make_df(spark, "request_events", events), labels, str(tmp_path / "m")
    )
    assert collect_sorted_rows(result.rows) == [("", 1, None, 0.5), ("5", 9, 1, 0.5)]
    assert result.quality == {"score_auc": None}


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_clusters_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feature_rows = SqlTables(data_dir).rows("""
        SELECT ip, ln(1 + count(*)), avg((url IS NOT NULL AND NOT counted)::INT),
               avg((status >= 400 IS TRUE)::INT), avg((method IS NOT DISTINCT FROM 'POST')::INT)
        FROM dated_events WHERE ip IS NOT NULL GROUP BY ip""")
    points = np.array([row[1:] for row in sorted(feature_rows)])
    points = (points - points.mean(0)) / points.std(0)
    actual = collect_sorted_rows(
        client_behaviour_clusters(spark, data_dir), "ip", "cluster_no", "distance"
    )
    clusters, distances = (
        np.array([row[column] for row in actual]) for column in (1, 2)
    )
    centroids = np.array([points[clusters == i].mean(0) for i in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    np.testing.assert_allclose(
        distances, sq_distances[range(len(points)), clusters], atol=1e-9
    )
    assert distances.sum() <= 0.55 * (points**2).sum()
    assert (sq_distances.argmin(1) == clusters).mean() >= 0.95


def test_addresses_with_identical_features_form_one_cluster(spark):
    events = make_df(spark, "request_events", numbered(event(0, ip=ip) for ip in "abc"))
    assert (
        collect_sorted_rows(cluster_addresses(events), "cluster_no", "distance")
        == [(0, 0)] * 3
    )


def test_forecast_beats_mean_baseline_and_meets_coverage_target(
    spark, large_dir, large_sql
):
    sql = """
        SELECT date_trunc('hour', minute_start), sum(request_count) FROM minute_counts GROUP BY 1"""
    counts = np.array([count for _, count in sorted(large_sql.rows(sql))])
    training, held_out = np.split(counts, [-min(len(counts) // 4, 168)])
    result = backtest_forecast(load_requests(spark, large_dir))
    _, actual, forecast, bound = np.array(collect_sorted_rows(result.rows)).T
    mae = np.abs(actual - forecast).mean()
    coverage = (actual <= bound).mean()
    assert (
        list(actual) == list(held_out)
        and (0 <= forecast).all()
        and (forecast <= bound).all()
    )
    assert (
        mae <= 0.95 * np.abs(actual - training.mean()).mean()
        and 0.75 <= coverage <= 0.99
    )
    assert result.quality == pytest.approx(
        {"mean_absolute_error": mae, "coverage": coverage}
    )


def test_forecast_uses_full_history_and_beats_mean_baseline(spark):
    rng = np.random.default_rng(1)
    hours = np.arange(2400)
    counts = rng.poisson((12 + 8 * np.sin(hours * np.pi / 12)) * (1 + hours / 6000))
    times = [(at(3600 * int(hour)),) for hour in np.repeat(hours, counts)]
    metrics = backtest_forecast(make_df(spark, "event_time timestamp", times)).quality
    baseline_mae = np.abs(counts[-168:] - counts[:-168].mean()).mean()
    assert metrics["mean_absolute_error"] <= 0.95 * baseline_mae
    assert 0.75 <= metrics["coverage"] <= 0.99

    old_spikes = [
        (hour, 900 if hour < 1500 and hour % 5 == 0 else 9) for hour in range(2400)
    ]
    history = make_df(spark, "hour bigint, request_count bigint", old_spikes)
    assert fit_seasonal_model(history, coverage=0.99).headroom > 100


def test_variety_approximates_log_cardinality(spark):
    sizes = [1, 20, 500, 100_000, 3_000_000]
    sketch = aggregate_columns(distinct_sketch_tallies("ids", col("id")))
    actual = [
        spark.range(size).agg(*sketch).select(variety("ids")).first()[0]
        for size in sizes
    ]
    assert actual == pytest.approx(np.log1p(sizes) + 0.3, abs=0.9)


@pytest.mark.parametrize(
    ("places", "template"),
    [(["abcdefg"] * 4, "/shop/*/*/*/*/list"), (["ab"] * 11, f"/shop{'/*' * 11}/list")],
)
def test_url_filter_combinations_collapse_to_one_template(spark, places, template):
    urls = [
        f"/shop/{'/'.join(segments)}/list" for segments in itertools.product(*places)
    ]
    requests = make_requests_df(
        spark, [event(2 * i, url=url) for i, url in enumerate(urls)]
    )
    assert collect_sorted_rows(detect_endpoint_anomalies(requests), "template") == [
        (template,)
    ]


def test_held_out_hours_do_not_leak_into_forecast(spark):
    history = [event(3600 * hour) for hour in range(12) for _ in range(hour % 3)] + [
        event(0)
    ]
    baseline, with_spike = (
        collect_sorted_rows(
            backtest_forecast(make_requests_df(spark, events)).rows,
            "forecast",
            "upper_bound",
        )
        for events in (history, history + [event(3600 * 10)] * 500)
    )
    assert (
        len(baseline) == 3
        and baseline == with_spike
        and all(map(math.isfinite, baseline[0]))
    )


def test_streaming_scores_match_batch_scores_and_rank_bursts_higher(
    spark, small_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    reports = load_table(spark, small_dir, "attack_reports")
    train_live_model(load_requests(spark, small_dir), reports, model_path)
    messages = load_table(spark, small_dir, "topic_messages")
    job = AttackScores(spark, str(tmp_path / "scores"), model_path, delay_s=10**7)
    streamed = replay_job_in_batches(job, messages)
    requests = counted_messages(messages, "ip", "method", "status")
    assert_same_rows(streamed, score_stored_windows(requests, model_path))
    mean_scores = dict(
        streamed.groupBy(streamed.request_count > 300).avg("score").collect()
    )
    assert mean_scores[True] > mean_scores[False]


def test_streaming_scores_cover_windows_retained_by_watermark(spark, awkward_dir):
    expected = SqlTables(awkward_dir).table(get_expected_sql(watermarked_counts))
    assert_same_rows(stream_attack_scoring(spark, awkward_dir).drop("score"), expected)


def test_infers_url_templates_of_synthetic_site(spark):
    rng = random.Random(8)

    def make_word() -> str:
        return "".join(rng.choices("ghijklmnop", k=7))

    url_factories = {
        "/": lambda: f"/?cache={rng.random()}",
        "": lambda: "",
        "/item/{id}/{*}": lambda: f"/item/{rng.randrange(999)}/{make_word()}",
        "/item/{id}/reviews": lambda: f"/item/{rng.randrange(999)}/reviews",
        "/api/cart": lambda: "/api/cart#top",
        "/api/token/{id}": lambda: f"/api/token/{rng.getrandbits(128):032x}",
        "/docs/{*}.pdf": lambda: f"/docs/{make_word()} ü.pdf",
        "/docs/{id}.gif": lambda: f"/docs/{rng.randrange(99)}.gif",
        "/{*}.php": lambda: f"/{make_word()}.php",
    }
    events = [
        event(20 * i, url=make_url())
        for make_url in url_factories.values()
        for i in range(40)
    ]
    events += [event(-100, url="/item/7/flooded")] * 400
    actual = endpoint_bursts(make_requests_df(spark, events))
    expected = dict.fromkeys(url_factories, (40, 0)) | {"/item/{id}/{*}": (440, 5)}
    rows = collect_sorted_rows(actual, "template", "request_count", "anomalous_windows")
    assert {template: tuple(counts) for template, *counts in rows} == expected


def test_rules_match_each_attack_without_false_positives(spark):
    benign_ips = [f"10.{i}.0.1" for i in range(20)]
    pages = ("/", "/search?q=a", "/signin")
    events = [event(-500, ip=ip, url=url) for ip in benign_ips for url in pages] * 5
    events += [event(-500, ip=benign_ips[1], method="POST", url="/signin")] * 20
    events += [event(100, ip=f"10.99.{7 + i % 2}.{i}") for i in range(50)]
    events += [
        event(200, ip=ip, url=f"/search?x={ip}&q=1") for ip in [*benign_ips, None]
    ]
    events += [event(300, ip=benign_ips[0], method="POST", url="/signin")] * 30
    events += [event(400, ip=benign_ips[0])]
    reports = [(i, None, at(100 * i), at(100 * i)) for i in range(1, 6)]
    reports.append((9, None, at(0), None))
    rules = learn_rules(
        make_requests_df(spark, events),
        make_df(spark, "attack_reports", reports),
        build_network_index(
            make_df(spark, "network_blocks", [(1, "10.0.0.0/8", "all", False)])
        ),
    )
    columns = ("report_id", "rule", "report_requests", "coverage", "ordinary_requests")
    assert collect_sorted_rows(rules, *columns) == [
        (1, "subnet = '10.99.7.0/24' OR subnet = '10.99.8.0/24'", 50, 1, 0),
        (2, "query = 'q&x'", 21, 1, 0),
        (3, "ip = '10.0.0.1' AND method = 'POST'", 30, 1, 0),
        (4, None, 1, None, None),
        (5, None, 0, None, None),
    ]


def test_rules_cover_distributed_floods_count_images_and_avoid_trusted_networks(
    spark, tmp_path
):
    events = [event(-500, ip=f"10.0.{i % 200}.1") for i in range(2000)]
    events += [event(-500, ip="10.30.0.1", url="/a.png")] * 5
    for second, num_subnets in ((100, 7), (200, 20)):
        events += [
            event(second, ip=f"10.{num_subnets}.{i % num_subnets}.{i}")
            for i in range(140)
        ]
    events += [event(300, ip="10.30.0.1", url=url) for url in ("/", "/a.png")] * 20
    events += [
        event(400, ip="10.40.0.1"),
        event(500, ip="10.40.0.1", url="/export"),
    ] * 40
    data_dir = write_tables(
        tmp_path,
        request_events=numbered(events),
        attack_reports=[(i, None, at(100 * i), at(100 * i)) for i in range(1, 6)],
        network_blocks=[(1, "10.40.0.0/16", "office", True)],
    )
    columns = (
        "report_id",
        "conditions",
        "coverage",
        "ordinary_requests",
        "hits_trusted",
    )
    assert collect_sorted_rows(attack_signature_rules(spark, data_dir), *columns) == [
        (1, 7, 1, 0, False),
        (2, 20, 1, 0, False),
        (3, 1, 1, 5, False),
        (4, None, None, None, None),
        (5, 1, 1, 0, True),
    ]


def test_rules_are_trained_on_earlier_traffic_and_evaluated_on_later_traffic(
    spark, tmp_path
):
    events = [event(-500, ip=f"10.0.{i}.1") for i in range(200)]
    events += [event(100, ip=f"10.99.{7 + i % 2}.{i}") for i in range(50)]
    events += [event(200, ip=f"10.0.{i}.1", url="/export") for i in range(40)]
    # After the second report, the first attack recurs and both rules match benign requests.
    events += [
        event(300, ip="10.99.7.200"),
        event(300, ip="10.99.8.200", url="/a.png"),
    ] * 15
    events += [event(400, ip="10.50.0.1")] * 25
    events += [event(500, ip="10.99.8.3")] * 70 + [event(500, ip=None)]
    events += [event(500, ip="10.40.0.1", url="/export")] * 4
    data_dir = write_tables(
        tmp_path,
        request_events=numbered(events),
        attack_reports=[(i, None, at(100 * i), at(100 * i)) for i in range(1, 5)],
        network_blocks=[(1, "10.40.0.0/16", "office", True)],
    )
    blocked_columns = ("attack_stopped", "ordinary_stopped", "trusted_stopped")
    columns = ("report_id", "rule", *blocked_columns, "attack_total", "ordinary_total")
    assert collect_sorted_rows(rule_backtest(spark, data_dir), *columns) == [
        (1, "subnet = '10.99.7.0/24' OR subnet = '10.99.8.0/24'", 30, 70, 0, 55, 75),
        (2, "path = '/export'", 0, 4, 4, 55, 75),
    ]


def test_learns_rules_for_most_attacks(spark, small_dir):
    rules = (
        attack_signature_rules(spark, small_dir)
        .where("report_requests >= 30")
        .toPandas()
    )
    assert rules.rule.notna().mean() >= 0.9 and rules.coverage.mean() >= 0.8
    assert rules.ordinary_share.max() <= 0.02
