"""Test message decoding against Python's JSON parser on synthetic, often malformed payloads."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from floodgauge.functions.payloads import is_plain_payload
from floodgauge.operators.messages import decode_json, encode_json
from floodgauge.plans.event_quality import field_inventory
from floodgauge.plans.publishing import read_published_events
from floodgauge.schemas import EVENT_FIELDS, EVENT_SCHEMA
from floodgauge.sources.scratch import create_result_dir
from floodgauge.sources.topics import FolderTopic
from tests.awkward_data import EDGE_CASE_PAYLOADS
from tests.builders import (
    event,
    make_df,
    make_message_rows,
    numbered,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows

TRICKY_PAYLOADS = [
    b'{"status": 200, "status": "x", "url": "/a", "url": null, "ip": null, "ip": "b"}',
    b'{"status": {"a": 1, "a": 2}, "url": "/kept"}',
    b'{"status": 200.0, "delta_t": -0.5}',
    b'{"status": 2e2, "delta_t": 1e-3}',
    b'{"timestamp_iso": 1548129374.5, "url" :-2.5e-07, "ip": 17, "delta_t": 1548129374.5}',
    b'{"url": {"ip": 1.5}, "ip": [1548129374.5, "2.5", -3], "method": "\\"ip\\": 1.5"}',
    b'{"\\u0075rl": 1548129374.5, "delta_t": [1.5], "status": 1.0}',
    b'{"delta_t": {"a": 1.5}, "more": [true, 1e5], "url": "\\\\", "ip": 0.5}',
    b'{"status": -2147483648}',
    b'{"status": 2147483648}',
    b'{"delta_t": NaN}',
    b'{"delta_t": "NaN"}',
    b'{"url": "/a",}',
    b'{"url": "/a"}]',
    b'{"url": "/a"}, {"_seal": "guess"}]',
    b'{"other": "raw\ttab", "url": "/a"}',
    b'{"other": "bad \\q escape", "url": "/a"}',
    b'{"status": 0200}',
    b'{"url": [1 2], "ip": "a"}',
    b'{"url": "/\n, "status": 200}',
    json.dumps(event(0, ip="url", url="status", method=", }")).encode(),
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def make_corrupted_payloads(count: int) -> list[bytes]:
    """Fuzz a valid payload by deleting, replacing or inserting up to one byte per copy."""
    rng, payloads = random.Random(5), []
    for _ in range(count):
        payload = bytearray(json.dumps(event(1.5, delta_t=2.25)).encode())
        offset = rng.randrange(len(payload))
        replacement = rng.sample(b'"\\{}[],: 0.-x\n', rng.randrange(2))
        payload[offset : offset + rng.randrange(2)] = replacement
        payloads.append(bytes(payload))
    return payloads


PAYLOADS = [*EDGE_CASE_PAYLOADS, *TRICKY_PAYLOADS, *make_corrupted_payloads(3000)]


def parse_json_object(payload: bytes | None) -> dict | None:
    try:
        value = json.loads((payload or b"").decode(), parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_decode(payload: bytes | None) -> tuple:
    parsed = parse_json_object(payload)
    *string_fields, status, delta_t = (
        (parsed or {}).get(name) for name in EVENT_FIELDS
    )
    return (
        *[
            (
                value
                if isinstance(value, str | None)
                else json.dumps(value, separators=(",", ":"))
            )
            for value in string_fields
        ],
        status if type(status) is int and -(2**31) <= status < 2**31 else None,
        delta_t if type(delta_t) in (int, float) else None,
        parsed is None,
    )


def test_decoding_matches_strict_json_parser(spark):
    decoded = decode_json(make_df(spark, "topic_messages", make_message_rows(PAYLOADS)))
    rows = collect_sorted_rows(decoded, "offset_no", *EVENT_FIELDS, "malformed")
    for payload, (_, *actual) in zip(PAYLOADS, rows, strict=True):
        assert tuple(actual) == reference_decode(payload), payload


def test_payloads_cover_both_decoding_paths(spark):
    messages = make_df(spark, "topic_messages", make_message_rows(PAYLOADS))
    path_counts = dict(
        messages.groupBy(is_plain_payload(col("payload"))).count().collect()
    )
    assert min(path_counts[True], path_counts[False]) > 500


def test_field_inventory_matches_strict_json_parser(spark):
    expected = Counter(
        (name, JSON_TYPES[type(value)])
        for payload in PAYLOADS
        for name, value in (parse_json_object(payload) or {}).items()
    )
    inventory = field_inventory(
        make_df(spark, "topic_messages", make_message_rows(PAYLOADS))
    )
    actual = collect_sorted_rows(inventory, "field_name", "json_type", "message_count")
    assert {(name, json_type): count for name, json_type, count in actual} == expected


def test_field_inventory_lists_all_fields_of_wide_payload(spark):
    payload = {f"field{i}": i for i in range(100_000)}
    assert (
        field_inventory(
            make_df(spark, "topic_messages", make_message_rows([payload]))
        ).count()
        == 10**5
    )


TEXT = st.none() | st.text() | st.text("abc/?=1 ")
RECORD = st.tuples(
    *[TEXT] * 5, st.none() | st.integers(-999, 999), st.none() | st.floats()
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(RECORD, max_size=40))
def test_encode_decode_round_trip(spark, records):
    rows = [
        event(0),
        event(0, delta_t=math.inf),
        *[dict(zip(EVENT_FIELDS, r)) for r in records],
    ]
    events = make_df(spark, "request_events", numbered(rows))
    decoded = decode_json(encode_json(events, ["event_no"]))
    finite_delta_t = when(F.abs("delta_t") < math.inf, col("delta_t"))
    assert_same_rows(
        decoded.select(*events.columns), events.withColumn("delta_t", finite_delta_t)
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(RECORD, max_size=40))
def test_published_events_round_trip_unchanged(spark, records):
    non_finite_events = [
        event(0, delta_t=delta_t) for delta_t in (math.inf, -math.inf, math.nan)
    ]
    events = make_df(spark, EVENT_SCHEMA, [*non_finite_events, *records])
    topic = FolderTopic(spark, create_result_dir(spark).path)
    topic.publish(encode_json(events))
    assert_same_rows(read_published_events(topic), events)
