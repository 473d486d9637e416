"""Data quality checks on events and messages ahead of detection or replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline_outer,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from floodgauge.functions.addresses import is_valid_ipv4
from floodgauge.functions.payloads import (
    is_plain_payload,
    member_name,
    member_type,
    parse_json_members,
)
from floodgauge.functions.requests import is_image, path_extension, url_path
from floodgauge.functions.times import try_parse_timestamp
from floodgauge.operators.events import with_event_time
from floodgauge.operators.messages import decode_json
from floodgauge.operators.projection import with_column_once, explode_cases
from floodgauge.plans.inputs import load_messages
from floodgauge.schemas import EVENT_FIELDS, EVENT_TYPES
from floodgauge.sources.tables import load_table


def field_inventory(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival per top-level field and JSON type.

    ``expected`` indicates whether the event schema allows that pair. Malformed payloads are
    ignored, and only the last occurrence of a duplicate key is counted. Plain payloads all have
    the declared fields, so they are aggregated under a null field name and then expanded to one
    row per declared field.
    """
    payload = col("payload")
    is_plain = col("plain")
    flagged = with_column_once(messages, "plain", is_plain_payload(payload))
    parsed = with_column_once(
        flagged, "members", when(~is_plain, _sorted_json_fields(payload))
    )
    members = col("members")
    deduplicated_members = zip_with(
        members,
        F.slice(members, 2, array_size(members)),
        lambda member, next_member: when(
            ~member["field_name"].eqNullSafe(next_member["field_name"]), member
        ),
    )
    declared_types = create_map(
        *[
            lit(text)
            for name, data_type in EVENT_TYPES.items()
            for text in (name, "string" if data_type == "string" else "number")
        ]
    )
    name = col("field_name")
    json_type = col("json_type")
    field_types = when(name.isNull(), declared_types).otherwise(
        create_map(name, json_type)
    )

    def aggregate_field_stats(df: DataFrame) -> DataFrame:
        return df.groupBy(name, json_type).agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    stats = aggregate_field_stats(
        parsed.select("arrived_at", is_plain, inline_outer(deduplicated_members))
        .filter(is_plain | name.isNotNull())
        .select(
            name,
            json_type,
            lit(1).alias("message_count"),
            col("arrived_at").alias("first_seen"),
            col("arrived_at").alias("last_seen"),
        )
    )
    fields = stats.select(
        explode(field_types).alias("field_name", "json_type"), *stats.columns[2:]
    )
    is_expected = name.isin(*EVENT_FIELDS) & json_type.isin(
        "null", declared_types[name]
    )
    return aggregate_field_stats(fields).withColumn("expected", is_expected)


def validate_events(events: DataFrame) -> DataFrame:
    """Return the failure count and first failing event for each validation rule."""
    rule_results = []
    for rule_name, is_valid in _event_rules().items():
        failed_event_no = when(~coalesce(is_valid, lit(False)), col("event_no"))
        rule_results.append(
            (rule_name, count(failed_event_no), F.min(failed_event_no), count("*"))
        )
    return events.agg(
        explode_cases(
            ("rule_name", "failed_rows", "first_event_no", "total_rows"), rule_results
        )
    )


def audit_image_filter(events: DataFrame) -> DataFrame:
    """Count the requests dropped and kept by the image filter, per file extension of the path."""
    url = col("url")
    return (
        events.filter(url.isNotNull())
        .groupBy(path_extension(url_path(url)).alias("extension"))
        .agg(
            count_if(is_image(url)).alias("dropped"),
            count_if(~is_image(url)).alias("kept"),
        )
    )


def _sorted_json_fields(payload: Column) -> Column:
    """Return a payload's top-level fields, sorted so that duplicate keys are adjacent."""

    def to_field_struct(entry: Column, index: Column) -> Column:
        name = member_name(entry["key"])
        json_type = member_type(entry["value"])
        return struct(
            name.alias("field_name"), index.alias("place"), json_type.alias("json_type")
        )

    return sort_array(
        transform(map_entries(parse_json_members(payload)), to_field_struct)
    )


def _event_rules() -> dict[str, Column]:
    """Return the predicates a valid event must satisfy, keyed by violation name."""
    gap = col("delta_t")
    return {
        "bad_ip": is_valid_ipv4(col("ip")),
        "bad_time": try_parse_timestamp(col("timestamp_iso")).isNotNull(),
        "no_method": col("method") != "",
        "no_url": col("url") != "",
        "bad_status": col("status").between(100, 599),
        "bad_gap": (gap >= 0) & (gap < float("inf")),
    }


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all topic messages, including malformed ones, into typed events with event times."""
    events = with_event_time(decode_json(load_messages(spark, data_dir)))
    return events.select(
        "partition_no", "offset_no", *EVENT_FIELDS, "event_time", "malformed"
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send, and flag schema drift."""
    return field_inventory(load_messages(spark, data_dir))


def event_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored events against the field-level rules."""
    return validate_events(load_table(spark, data_dir, "request_events"))


def image_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requests the image filter drops and which static files it misses."""
    return audit_image_filter(load_table(spark, data_dir, "request_events"))
