"""Parse raw access log lines into typed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, get, greatest, lit, nullif, when

from floodgauge.functions.log_lines import (
    COMBINED_FIELDS,
    COMBINED_LOG_PATTERN,
    STRICT_FIELDS,
    STRICT_LOG_PATTERN,
    parse_wall_clock_time,
    zone_offset_seconds,
)
from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.patterns import extract_regex_groups
from floodgauge.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    format_iso_timestamp,
    micros_between,
)
from floodgauge.operators.ordered import with_cumulative_aggregates, latest, total
from floodgauge.operators.projection import with_column_once
from floodgauge.schemas import EVENT_FIELDS


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Parse every ``raw_line`` without dropping invalid rows.

    ``ip`` and the other fields are null unless the line matches the strict log pattern.
    ``event_time`` is also null if the timestamp is invalid.
    """
    return _with_log_time(_with_strict_fields(lines))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Keep lines that match the strict log pattern and extract fields from the leftmost match."""
    return _with_strict_fields(lines).filter(col("ip").isNotNull())


def parse_log_time(parsed: DataFrame) -> DataFrame:
    """Keep lines with a valid timestamp and add it as ``event_time``, ignoring its zone offset."""
    return _with_log_time(parsed).filter(col("event_time").isNotNull())


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid log lines with their parsed fields and ``event_time``."""
    return parse_log_time(parse_access_log(lines))


def parse_stats(parsed: DataFrame) -> DataFrame:
    """Aggregate ``inspect_lines`` output into one row with ``lines_read`` and ``lines_valid``."""
    return parsed.agg(*line_counts())


def line_counts() -> list[Column]:
    """Return the ``parse_stats`` aggregates, which can also be observed during a write."""
    return [count("*").alias("lines_read"), count("event_time").alias("lines_valid")]


def with_inter_arrival_times(
    events: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    keep_order: bool = False,
) -> DataFrame:
    """Add a 1-based ``event_no`` and ``delta_t``, the seconds since the previous event.

    Both follow the log's ``order``, not event time. ``delta_t`` is 0 for the first event and
    whenever the timestamp decreases, so seconds 14, 17, 15, 20 give 0, 3, 0, 5.
    """
    aggregates = {"event_no": total(lit(1)), "_previous": latest(col("event_time"))}
    cumulative = with_cumulative_aggregates(
        events, order, keys, keep_order, **aggregates
    )
    gap_s = micros_between("_previous", "event_time") / MICROS_PER_SECOND
    return cumulative.withColumns(
        {"event_no": zero_if_null("event_no") + 1, "delta_t": greatest(gap_s, lit(0.0))}
    ).drop("_previous")


def to_event_records(events: DataFrame) -> DataFrame:
    """Project ``with_inter_arrival_times`` output to ``event_no`` and the seven event fields."""
    return events.withColumn(
        "timestamp_iso", format_iso_timestamp("event_time")
    ).select("event_no", *EVENT_FIELDS)


def parse_combined_log(lines: DataFrame) -> DataFrame:
    """Keep lines in the combined log format and extract all their fields.

    Unlike the strict pattern, this accepts any client, user and HTTP version. A single dash is
    parsed as null. ``event_time`` has the zone offset applied, and is null if the timestamp or
    its offset is invalid.
    """

    def null_if_dash(name: str) -> Column:
        return nullif(col(name), lit("-"))

    raw_time = col("original_time")
    offset = when(raw_time.contains(" "), zone_offset_seconds(raw_time)).otherwise(0)
    has_optional_fields = col("tail_mark") != ""
    return (
        _with_fields(lines, COMBINED_LOG_PATTERN, COMBINED_FIELDS)
        .filter(col("client").isNotNull())
        .withColumns(
            {
                "user_name": null_if_dash("user_name"),
                "event_time": add_seconds(parse_wall_clock_time(raw_time), -offset),
                "status": col("status_text").cast("int"),
                "size_bytes": null_if_dash("size_text").cast("bigint"),
                "referrer": when(has_optional_fields, null_if_dash("referrer")),
                "agent": when(has_optional_fields, null_if_dash("agent")),
            }
        )
        .drop("status_text", "size_text", "tail_mark")
    )


def _with_fields(lines: DataFrame, pattern: str, names: Sequence[str]) -> DataFrame:
    groups = extract_regex_groups(col("raw_line"), pattern, len(names))
    fields = {name: get("_groups", index) for index, name in enumerate(names, start=1)}
    return (
        with_column_once(lines, "_groups", groups).withColumns(fields).drop("_groups")
    )


def _with_strict_fields(lines: DataFrame) -> DataFrame:
    parsed = _with_fields(lines, STRICT_LOG_PATTERN, STRICT_FIELDS)
    return parsed.withColumn("status", col("status_text").try_cast("int")).drop(
        "status_text"
    )


def _with_log_time(parsed: DataFrame) -> DataFrame:
    return with_column_once(
        parsed, "event_time", parse_wall_clock_time(col("original_time"))
    )
