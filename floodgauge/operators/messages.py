"""JSON serialization and deserialization of event messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from floodgauge.functions.payloads import (
    get_event_field,
    serialize_event,
    parse_event,
    get_plain_field,
    extract_plain_groups,
    is_plain_match,
)
from floodgauge.operators.events import counted_requests
from floodgauge.operators.projection import with_column_once
from floodgauge.schemas import EVENT_FIELDS


def encode_json(events: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Serialize each event to a keyless JSON ``payload``, retaining ``passthrough_cols``."""
    return events.select(*passthrough_cols, serialize_event().alias("payload"))


def decode_json(messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse the given event fields from each ``payload`` and add a ``malformed`` flag.

    Bad messages never fail the job. A payload that is not a single JSON object is malformed and
    yields null fields; a type mismatch in a numeric field nulls only that field. Decoding fewer
    fields is faster.
    """
    payload = col("payload")
    groups = col("_parts")
    is_plain = is_plain_match(groups)
    extracted = with_column_once(
        messages, "_parts", extract_plain_groups(payload, fields)
    )
    parsed = with_column_once(
        extracted, "_parsed", when(~is_plain, parse_event(payload, fields))
    )
    event = col("_parsed")

    def decode_field(name: str) -> Column:
        parsed_value = get_event_field(event, name)
        return (
            when(is_plain, get_plain_field(groups, fields, name))
            .otherwise(parsed_value)
            .alias(name)
        )

    malformed = (~is_plain & event.isNull()).alias("malformed")
    return parsed.select(*messages.columns, *map(decode_field, fields), malformed)


def counted_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Return messages eligible for detection, with ``event_time``, ``url`` and extra ``fields``."""
    return counted_requests(decode_json(messages, ("timestamp_iso", "url", *fields)))
