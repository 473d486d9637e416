"""Input loaders shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.operators.alerts import clean_metrics, resolve_alert_rules
from floodgauge.operators.events import counted_requests
from floodgauge.operators.networks import build_network_index
from floodgauge.sources.tables import load_table


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the counted requests from the event table."""
    return counted_requests(load_table(spark, data_dir, "request_events"))


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw access log lines."""
    return load_table(spark, data_dir, "access_lines")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded topic messages."""
    return load_table(spark, data_dir, "topic_messages")


def load_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the network blocks and index them for IP lookups."""
    return build_network_index(load_table(spark, data_dir, "network_blocks"))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned metrics log for all runs, or an empty DataFrame if none exists yet."""
    return clean_metrics(load_table(spark, data_dir, "window_metrics", missing_ok=True))


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alert rule for each known detector run."""
    return resolve_alert_rules(load_table(spark, data_dir, "detector_runs"))
