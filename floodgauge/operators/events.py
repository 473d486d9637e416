"""Parse and filter stored or decoded events into the requests counted by the detector.

The parsing and filtering are row-level, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from floodgauge.functions.requests import IMAGE_SUFFIXES, is_counted_request
from floodgauge.functions.times import try_parse_timestamp
from floodgauge.operators.projection import with_column_once


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from ``timestamp_iso``; null if parsing fails."""
    return with_column_once(
        events, "event_time", try_parse_timestamp(col("timestamp_iso"))
    )


def filter_valid_time_events(events: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop events whose timestamp cannot be parsed."""
    return with_event_time(events).filter(col("event_time").isNotNull())


def filter_requests(
    events: DataFrame, suffixes: Sequence[str] = IMAGE_SUFFIXES
) -> DataFrame:
    """Drop image requests and events without a URL."""
    return events.filter(is_counted_request(col("url"), suffixes))


def counted_requests(events: DataFrame) -> DataFrame:
    """Return the events counted by the detector, with ``event_time``. Duplicates are kept."""
    return filter_valid_time_events(filter_requests(events))


def filter_known_clients(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-null client IP, without validating the address."""
    return requests.filter(col("ip").isNotNull())


def login_attempts(events: DataFrame) -> DataFrame:
    """Return POST requests with status 200 or 401, adding ``event_time`` and ``failed``."""
    attempts = filter_known_clients(events).filter(
        (col("method") == "POST")
        & col("status").isin(200, 401)
        & col("url").isNotNull()
    )
    return filter_valid_time_events(attempts).withColumn("failed", col("status") == 401)


def union_events(events: DataFrame, extra_events: DataFrame) -> DataFrame:
    """Union events by column name, keeping duplicates and filling missing columns with null."""
    return events.unionByName(extra_events, allowMissingColumns=True)


def record_count(events: DataFrame) -> DataFrame:
    """Return one row with ``input_records``, the number of events before any filtering."""
    return events.agg(count("*").alias("input_records"))
