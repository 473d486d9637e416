"""Dashboard queries for each detector run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.operators.alerts import (
    alert_status,
    latest_per_window,
    recent_peak,
    served_windows,
)
from floodgauge.plans.inputs import load_metrics, load_rules


def chart_series(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each run's served windows, numbered oldest first, with a rolling peak."""
    return recent_peak(served_windows(latest_per_window(metrics), rules))


def status_cards(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each run's current count, trend, peaks and alert state."""
    return alert_status(served_windows(latest_per_window(metrics), rules), rules)


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest windows from the stored metrics log, numbered oldest first."""
    return chart_series(load_metrics(spark, data_dir), load_rules(spark, data_dir))


def dashboard_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's alert state under its own profile, or ``waiting`` if it has no metrics."""
    return status_cards(load_metrics(spark, data_dir), load_rules(spark, data_dir))
