"""Replay stored events to a topic on an accelerated timeline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, from_json, trim

from floodgauge.functions.times import epoch_micros
from floodgauge.operators.messages import encode_json
from floodgauge.operators.ordered import number_rows
from floodgauge.operators.projection import with_column_once
from floodgauge.operators.replay import (
    LOGIN_ATTACK,
    Timeline,
    generate_burst,
    replay_length,
    retime_events,
    build_timeline,
)
from floodgauge.profiles import CURRENT, Profile
from floodgauge.schemas import EVENT_SCHEMA, NUMBERED_EVENT_SCHEMA
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import materialize, create_result_dir, working_folder
from floodgauge.sources.tables import load_table
from floodgauge.sources.text_files import (
    file_order_columns,
    scan_jsonl,
    scan_log_text,
    sink_jsonl,
)
from floodgauge.sources.topics import FolderTopic, Topic

# Fixed replay start time for the named queries, so that their results are reproducible.
DRILL_START = datetime(2030, 1, 1)

# Uncompressed JSON lines are twenty times the size of the stored table, so they are staged
# as gzip files that are small enough to be read in parallel.
_STAGED_FILE_LINES = 50_000


def replay(
    event_path: str,
    topic: Topic,
    start: datetime,
    speed: float = 2.0,
    rounds: int = 1,
    pause_s: float = 1.0,
) -> Timeline:
    """Publish every event in a JSON-lines table ``rounds`` times, retimed to begin at ``start``."""
    with working_folder(topic.spark) as folder:
        events, duration_us = load_numbered_events(
            topic.spark, event_path, folder, speed
        )
        timeline = build_timeline(duration_us, start, speed, rounds, pause_s)
        topic.publish(encode_json(retime_events(events, timeline)))
    return timeline


def inject_burst(topic: Topic, start: datetime, profile: Profile = CURRENT) -> None:
    """Publish the profile's synthetic burst of failed logins to test a live detector's alerting."""
    burst = generate_burst(
        topic.spark,
        epoch_micros(start),
        profile.burst_size,
        profile.burst_step_us,
        **LOGIN_ATTACK,
    )
    topic.publish(encode_json(burst))


def load_numbered_events(
    spark: SparkSession, event_path: str, folder: Location, speed: float = 2.0
) -> tuple[DataFrame, int]:
    """Return a JSON-lines event table with ``event_no`` and its replay duration in microseconds.

    The JSON is parsed once and materialized in ``folder``, with metrics collected in the same pass.
    Events keep the ``event_no`` assigned by preprocessing. If no event has one, they are numbered
    in file order. Partially numbered input has no reliable order and raises ``ValueError``.
    """
    observation = Observation()
    count_aggs = (count("*").alias("events"), count("event_no").alias("numbered"))
    source_events = scan_jsonl(spark, event_path, NUMBERED_EVENT_SCHEMA)
    events = materialize(
        source_events.observe(observation, *count_aggs, replay_length(speed)), folder
    )
    total, numbered_count, duration_us = (
        observation.get[name] for name in ("events", "numbered", "length_us")
    )
    if numbered_count == total:
        return events, duration_us
    if numbered_count:
        raise ValueError(
            f"{total - numbered_count} of the {total} events in {event_path} lack event_no"
        )
    lines = scan_log_text(spark, event_path).filter(trim("raw_line") != "")
    parsed_lines = materialize(
        lines.select(
            *file_order_columns(), from_json("raw_line", EVENT_SCHEMA).alias("event")
        ),
        folder,
    )
    return (
        number_rows(parsed_lines, file_order_columns(), "event_no").select(
            "event_no", "event.*"
        ),
        duration_us,
    )


def read_published_events(topic: FolderTopic) -> DataFrame:
    """Read and deserialize the topic's events that were serialized with ``encode_json``.

    These payloads need no validation, and Spark's JSON parser also preserves non-finite
    inter-arrival times.
    """
    event = from_json(col("payload").cast("string"), EVENT_SCHEMA)
    return with_column_once(topic.read(), "event", event).select("event.*")


def replay_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored events twice at double speed and return the published messages."""
    topic = FolderTopic(spark, create_result_dir(spark).path)
    with working_folder(spark) as staging_dir:
        stored_events = load_table(spark, data_dir, "request_events")
        sink_jsonl(stored_events, staging_dir.path, "gzip", _STAGED_FILE_LINES)
        replay(staging_dir.path, topic, DRILL_START, rounds=2)
    return read_published_events(topic)
