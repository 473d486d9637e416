"""Tests that task count scales with input size and common clauses do not cause data skew."""

from __future__ import annotations

from pyspark.sql.functions import col

from floodgauge.functions.times import epoch_micros, timestamp_literal
from floodgauge.models import signatures
from floodgauge.operators.networks import build_network_index
from floodgauge.session import session_settings, small_task_settings
from floodgauge.sources.scratch import materialize
from tests.builders import at, event, make_df, make_requests_df, collect_sorted_rows


def test_task_count_scales_with_row_count_and_settings_are_restored(spark):
    num_tasks = spark.sparkContext.defaultParallelism + 10
    df = spark.range(10 * num_tasks)
    original_conf = spark.conf.getAll
    with session_settings(
        spark, {"spark.floodgauge.taskRows": "10"}
    ), small_task_settings(df):
        assert df.groupBy(col("id") % 100).count().rdd.getNumPartitions() == num_tasks
    assert spark.conf.getAll == original_conf


def test_backtest_aggregates_clause_matches_before_shuffle(spark, monkeypatch):
    captured_dfs = []

    def spy_materialize(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(signatures, "materialize", spy_materialize)
    # Synthetic flood attack that recurs after its rule is deployed.
    events = [event(-500), event(100, ip="10.99.0.1"), event(300, ip="10.99.0.1")] * 20
    backtest_df = signatures.backtest_rules(
        make_requests_df(spark, events),
        make_df(spark, "attack_reports", [(1, None, at(100), at(100))]),
        build_network_index(make_df(spark, "network_blocks", [])),
        timestamp_literal(epoch_micros(at(200))),
    )
    assert collect_sorted_rows(backtest_df, "rule", "ordinary_stopped") == [
        ("ip = '10.99.0.1'", 20)
    ]
    parent_operators = []
    for df in (*captured_dfs, backtest_df):
        plan_lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        nodes = [line.lstrip(" :+-") for line in plan_lines]
        nodes = [node for node in nodes if not node.startswith(("Project", "Filter"))]
        parent_operators += [
            parent.split()[0]
            for parent, node in zip(nodes, nodes[1:])
            if node.startswith("Generate") and "xxhash64" in node
        ]
    assert set(parent_operators) == {"Aggregate"}
