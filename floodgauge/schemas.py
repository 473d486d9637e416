"""Schemas of the event record and of the input tables."""

from __future__ import annotations

# The seven event fields, in serialization order.
EVENT_TYPES = {
    "ip": "string",
    "timestamp_iso": "string",
    "original_time": "string",
    "method": "string",
    "url": "string",
    "status": "int",
    "delta_t": "double",
}
EVENT_FIELDS = tuple(EVENT_TYPES)
EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_TYPES.items()
)
NUMBERED_EVENT_SCHEMA = f"event_no bigint, {EVENT_SCHEMA}"

MESSAGE_SCHEMA = (
    "partition_no bigint, offset_no bigint, arrived_at timestamp, payload binary"
)

TABLE_SCHEMAS = {
    "access_lines": "line_no bigint, log_file string, raw_line string",
    "request_events": NUMBERED_EVENT_SCHEMA,
    "topic_messages": f"{MESSAGE_SCHEMA}, delivery_no int",
    "drifting_messages": f"{MESSAGE_SCHEMA}, delivery_no int",
    "window_metrics": (
        "run_id bigint, batch_id bigint, window_start string, window_end string, hits string"
    ),
    "detector_runs": "run_id bigint, profile string, started_at timestamp",
    "attack_reports": "report_id bigint, kind string, started_at timestamp, ended_at timestamp",
    "address_labels": "ip string, hostile int, labelled_at timestamp",
    "network_blocks": "block_id bigint, cidr string, owner_name string, is_trusted boolean",
}
