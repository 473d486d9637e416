"""Test that approximate queries stay within their stated error bounds of the exact result."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from floodgauge.plans.campaigns import approx_repeat_attacks
from floodgauge.plans.estimates import (
    approx_arrival_delay,
    approx_distinct_clients,
    approx_heavy_hitters,
    approx_window_quantiles,
)
from floodgauge.streaming.window_alerts import stream_approx_burst_clients
from tests.comparison import SqlTables


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def collect_tz_naive_rows(df) -> list[tuple]:
    return [
        tuple(
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row.values()
        )
        for row in df.toArrow().to_pylist()
    ]


def assert_near_rank(estimate: int, per_mille: int, sorted_values: list[int]) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    target = len(sorted_values) * per_mille / 1000
    tolerance = 0.0005 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank <= target + tolerance
        and max_rank >= target - tolerance
    )


def test_distinct_clients(spark, data_dir):
    exact_rows = SqlTables(data_dir).rows("""
        SELECT grain, min(date_trunc(if(grain = 'all', 'day', grain), event_time))::TIMESTAMP,
               count(*), count(DISTINCT ip)
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM counted_requests)
        WHERE ip IS NOT NULL
        GROUP BY grain, date_trunc(nullif(grain, 'all'), event_time)""")
    actual = sorted(collect_tz_naive_rows(approx_distinct_clients(spark, data_dir)))
    for (*period, estimate), (*expected, clients) in zip(
        actual, sorted(exact_rows), strict=True
    ):
        assert period == expected
        assert estimate >= 1 and abs(estimate - clients) <= max(2, 0.05 * clients)


def test_heavy_hitters(spark, data_dir):
    exact_rows = SqlTables(data_dir).rows("""
        SELECT day, dimension, item, count(*), sum(count(*)) OVER (PARTITION BY day, dimension)
        FROM (
            SELECT event_time::DATE AS day, unnest(['ip', 'path']) AS dimension,
                   unnest([ip, path]) AS item
            FROM counted_requests
        )
        GROUP BY day, dimension, item
        QUALIFY item IS NOT NULL""")
    exact = {row[:3]: row[3:] for row in exact_rows}
    actual = {
        row[:3]: row[3:]
        for row in collect_tz_naive_rows(approx_heavy_hitters(spark, data_dir))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (estimate, day_total) in actual.items():
        count, total = exact[key]
        assert (
            day_total == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_arrival_delays(spark, data_dir):
    sql = """
        SELECT partition_no, list_sort(list(epoch_us(arrived_at) - epoch_us(event_time)))
        FROM decoded_messages WHERE event_time IS NOT NULL GROUP BY 1"""
    delays = dict(SqlTables(data_dir).rows(sql))
    actual = collect_tz_naive_rows(approx_arrival_delay(spark, data_dir))
    assert len(actual) == 4 * len(delays)
    for partition_no, per_mille, count, max_delay, estimate in actual:
        assert (count, max_delay) == (
            len(delays[partition_no]),
            delays[partition_no][-1],
        )
        assert_near_rank(estimate, per_mille, delays[partition_no])


def test_streaming_burst_clients(spark, data_dir):
    exact_rows = SqlTables(data_dir).rows("""
        SELECT window_start, count(*), count(DISTINCT ip) FROM windowed_messages
        WHERE overdue_s < 30 GROUP BY 1 HAVING count(*) > 300""")
    actual = sorted(collect_tz_naive_rows(stream_approx_burst_clients(spark, data_dir)))
    assert actual
    for (*window, estimate), (*expected, clients) in zip(
        actual, sorted(exact_rows), strict=True
    ):
        assert window == expected and abs(estimate - clients) <= max(2, 0.1 * clients)
