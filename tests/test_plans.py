"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, count, spark_partition_id, timestamp_seconds

from floodgauge.catalog import get_expected_sql
from floodgauge.operators.groups import with_group_totals
from floodgauge.operators.ordered import order_by_number, number_rows
from floodgauge.operators.spans import merge_spans
from floodgauge.plans.alert_audit import alert_replay_by_batch, missed_alerts
from floodgauge.plans.backtests import threshold_backtest
from floodgauge.plans.bursts import (
    allow_listed_bursts,
    burst_blocking_effort,
    burst_top_clients,
)
from floodgauge.plans.campaigns import (
    botnet_groups,
    propagate_suspicion,
    suspicion_spread,
)
from floodgauge.plans.dashboard import dashboard_series
from floodgauge.plans.estimates import approx_arrival_delay
from floodgauge.plans.event_quality import decode_messages
from floodgauge.plans.inputs import load_requests
from floodgauge.plans.preprocessing import preprocess_access_log
from floodgauge.plans.publishing import replay_publish
from floodgauge.plans.steps import replay_times
from floodgauge.plans.traffic import (
    off_grid_bursts,
    sliding_window_counts,
    zone_corrected_bursts,
)
from floodgauge.session import session_settings
from floodgauge.sources.tables import load_table
from tests.comparison import SqlTables, assert_same_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sliding_counts_read_two_columns_and_shuffle_once(spark, small_dir):
    plan = get_executed_plan(sliding_window_counts(spark, small_dir))
    assert "ReadSchema: struct<timestamp_iso:string,url:string>" in plan
    assert "PushedFilters: [IsNotNull(url)" in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    ("query", "text_scan"),
    [(preprocess_access_log, "Scan text"), (replay_publish, "Scan json")],
)
def test_ordered_jobs_parse_once_and_shuffle_rows_once(
    spark, small_dir, monkeypatch, query, text_scan
):
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    for action in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(type(spark.range(0)), action, None)
    query(spark, small_dir)
    _, parse_plan, sort_plan = plans
    assert parse_plan.count(text_scan) == 1 and "Exchange" not in parse_plan
    shuffle_inputs = re.findall(r"Exchange .*\n\W*(\w+)", sort_plan)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", sort_plan)
    assert ["url" in columns for columns in scans] == [True, False, False]
    assert (
        shuffle_inputs == ["Union"] * 2 + ["HashAggregate"] * 4
    ), "the rows, then only block totals"


def test_expensive_parsing_runs_once_per_row(spark, small_dir):
    assert (
        get_executed_plan(sliding_window_counts(spark, small_dir)).count("RLIKE") == 1
    )
    assert (
        get_executed_plan(zone_corrected_bursts(spark, small_dir)).count(
            "regexp_replace"
        )
        == 1
    )
    json_calls = re.findall(
        r"from_json\((\w+)", get_executed_plan(approx_arrival_delay(spark, small_dir))
    )
    assert json_calls == [
        "ArrayType",
        "StructField",
    ], "one check of the payload and one read of it"


@pytest.mark.parametrize(
    "query", [dashboard_series, burst_top_clients, alert_replay_by_batch]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, small_dir))
    )


def test_only_block_aggregates_are_shuffled_to_single_partition(spark, small_dir):
    plan = get_executed_plan(replay_times(spark, small_dir))
    assert re.findall(r"Exchange SinglePartition.*\n\W*(\w+)", plan) == [
        "HashAggregate"
    ]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_totals(df, ["key"], count("*")),
        lambda df: number_rows(df, order_by_number("id"), "row_no", ["key"]),
        lambda df: merge_spans(df, "start", "end", 10_000, ["key"]),
    ],
    ids=["totals", "numbering", "spans"],
)
def test_skewed_key_stays_distributed_across_partitions(spark, operator):
    time = timestamp_seconds("id")
    df = spark.range(0, 4_000_000, 100).withColumns(
        {"key": col("id") > 0, "start": time, "end": time}
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        partition_ids = (
            operator(df).withColumn("task", spark_partition_id()).toArrow()["task"]
        )
    assert partition_ids.to_pandas().value_counts(normalize=True).max() < 0.3


def test_suspicion_scores_match_reference_without_broadcast(spark, awkward_dir):
    labels = load_table(spark, awkward_dir, "address_labels")
    scores = propagate_suspicion(
        load_requests(spark, awkward_dir), labels, broadcast_rows=0
    )
    assert_same_rows(
        scores, SqlTables(awkward_dir).table(get_expected_sql(suspicion_spread))
    )
