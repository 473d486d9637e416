"""Test that every query runs on empty tables and returns the expected number of rows."""

from __future__ import annotations

import pytest

from floodgauge.catalog import discover_queries
from tests.builders import write_tables

QUERIES = discover_queries()

# These queries emit fixed report rows or the windows of an injected burst even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "batch_burst_report": 10,
    "event_validation_report": 6,
    "live_monitor_current": 5,
    "live_monitor_initial": 5,
    "log_line_totals": 1,
    "stored_event_count": 1,
    "threshold_backtest": 7,
    "watermark_delay_sweep": 6,
    "window_shape_comparison": 5,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
