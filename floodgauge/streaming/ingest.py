"""Exactly-once streaming ingestion of log files and topic messages into tables."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from floodgauge.functions.requests import is_image
from floodgauge.functions.times import add_seconds
from floodgauge.operators.events import with_event_time
from floodgauge.operators.logs import with_inter_arrival_times, valid_lines
from floodgauge.operators.messages import decode_json
from floodgauge.profiles import CURRENT
from floodgauge.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from floodgauge.session import session_settings
from floodgauge.sources.batch_table import BatchTable, RoutingTable
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import materialize, create_result_dir, working_folder
from floodgauge.sources.tables import load_table
from floodgauge.sources.text_files import (
    export_log,
    file_order_columns,
    stream_log_text,
    with_line_position,
)
from floodgauge.sources.topics import Topic
from floodgauge.streaming.playback import replay_job_in_batches
from floodgauge.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    DEFAULT_TRIGGER,
    TopicJob,
    require_checkpoint,
    start_foreach_batch,
)

_ROUTED_SCHEMA = (
    "partition_no bigint, offset_no bigint, arrived_at timestamp, "
    "route string, event_time timestamp"
)
_DEAD_LETTER_ROUTES = ("malformed", "no_url", "bad_time")


class LogIngestJob:
    """Parses log files as they arrive in a directory and appends their events to a table.

    Files must be added atomically, for example by renaming them into the directory.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._events = BatchTable(
            Location(spark, output),
            "log_file string, file_event_no bigint, ip string, event_time timestamp, "
            "method string, url string, status int, delta_t double",
        )

    def start(
        self,
        input_dir: str,
        checkpoint: str,
        trigger: str = DEFAULT_TRIGGER,
        log_name_fn: Callable[[Column], Column] | None = None,
    ) -> StreamingQuery:
        """Start ingesting files from ``input_dir``.

        ``log_name_fn`` maps a file path to a log name, by default the path relative to
        ``input_dir``.
        """
        require_checkpoint(checkpoint, self.read())
        log_name = (
            log_name_fn or _make_relative_path_fn(Location(self._spark, input_dir))
        )(col("file_path"))
        lines = stream_log_text(self._spark, input_dir).withColumn("log_file", log_name)
        return start_foreach_batch(lines, self.store, checkpoint, trigger)

    def store(self, lines: DataFrame, batch_id: int) -> None:
        """Append each log's valid lines with their sequence numbers and inter-arrival times."""
        with working_folder(self._spark) as work_dir:
            valid_df = valid_lines(with_line_position(lines))
            parsed_df = materialize(
                valid_df.drop("raw_line", "original_time", "size_text"), work_dir
            )
            events = with_inter_arrival_times(
                parsed_df, file_order_columns(), ["log_file"]
            )
            self._events.write(
                events.withColumnRenamed("event_no", "file_event_no"), batch_id
            )

    def read(self) -> DataFrame:
        """Return the events from all files ingested so far."""
        return self._events.read().drop("batch_id")


class MessageRouter(TopicJob):
    """Routes each message to exactly one table (events, late or dead letters), dropping none."""

    def __init__(
        self, spark: SparkSession, output: str, late_after_s: int = CURRENT.watermark_s
    ):
        self._late_after_s = late_after_s
        output_dir = Location(spark, output)
        self.late = BatchTable(output_dir / "late", f"{_ROUTED_SCHEMA}, {EVENT_SCHEMA}")
        self.dead_letters = BatchTable(
            output_dir / "dead_letters", f"{_ROUTED_SCHEMA}, payload binary"
        )
        route = col("route")
        side_outputs = {
            self.late: route == "late",
            self.dead_letters: route.isin(*_DEAD_LETTER_ROUTES),
        }
        self.events = RoutingTable(
            output_dir / "events", f"{_ROUTED_SCHEMA}, {EVENT_SCHEMA}", side_outputs
        )

    def start(
        self,
        source: Topic,
        checkpoint: str,
        trigger: str = DEFAULT_TRIGGER,
        from_newest: bool = False,
    ) -> StreamingQuery:
        with session_settings(source.spark, self.events.write_settings()):
            return super().start(source, checkpoint, trigger, from_newest)

    def select(self, messages: DataFrame) -> DataFrame:
        route = (
            when(col("malformed"), "malformed")
            .when(col("url").isNull(), "no_url")
            .when(is_image(col("url")), "image")
            .when(col("event_time").isNull(), "bad_time")
            .when(
                col("arrived_at") > add_seconds("event_time", self._late_after_s),
                "late",
            )
            .otherwise("accepted")
        )
        is_dead_letter = col("route").isin(*_DEAD_LETTER_ROUTES)
        routed_df = with_event_time(decode_json(messages)).withColumn("route", route)
        return routed_df.withColumn("payload", when(is_dead_letter, col("payload")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the route and event time of every message across all three tables."""
        columns = ("partition_no", "offset_no", "route", "event_time")
        tables = (self.events, self.late, self.dead_letters)
        return reduce(
            DataFrame.union, [table.read().select(*columns) for table in tables]
        )


class TopicRecorder(TopicJob):
    """Records a topic's messages as they are consumed, for later replay."""

    def __init__(self, spark: SparkSession, output: str):
        self._messages = BatchTable(Location(spark, output), MESSAGE_SCHEMA)

    def select(self, messages: DataFrame) -> DataFrame:
        return messages

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._messages.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the recorded messages, using the micro-batch ID as ``delivery_no``."""
        recorded_df = self._messages.read()
        return recorded_df.withColumn(
            "delivery_no", recorded_df["batch_id"].cast("int")
        ).drop("batch_id")


def _make_relative_path_fn(base_dir: Location) -> Callable[[Column], Column]:
    prefix_pattern = f"^.*?{re.escape(base_dir.absolute_path())}/"

    def to_relative_path(file_uri: Column) -> Column:
        file_path = url_decode(replace(file_uri, lit("+"), lit("%2B")))
        return regexp_replace(file_path, prefix_pattern, "")

    return to_relative_path


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored logs in two batches with a restart in between, and return the events.

    Log names may not be valid file names, so each log is exported under a hash of its name.
    """
    lines = load_table(spark, data_dir, "access_lines")
    file_id = sha2("log_file", 256)

    def extract_file_id(file_path: Column) -> Column:
        return regexp_extract(file_path, "/log=([0-9a-f]+)/section=", 1)

    job = LogIngestJob(spark, create_result_dir(spark).path)
    with working_folder(spark) as work_dir:
        staging_dir = work_dir / "shipped"
        input_dir = (work_dir / "watched").make_folder()
        export_log(
            lines, staging_dir.path, shipment=xxhash64("log_file") > 0, log=file_id
        )
        checkpoint = (work_dir / "checkpoint").path
        for partition_name in staging_dir.names():
            (staging_dir / partition_name).publish_as(input_dir / partition_name)
            job.start(
                input_dir.path, checkpoint, AVAILABLE_NOW_TRIGGER, extract_file_id
            ).awaitTermination()
    log_names = materialize(
        lines.select("log_file").distinct().withColumn("file_id", file_id)
    )
    events = job.read().withColumnRenamed("log_file", "file_id")
    return log_names.join(events, "file_id").drop("file_id")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each recorded message as an event, late event or dead letter, and return its route."""
    router = MessageRouter(spark, create_result_dir(spark).path)
    return replay_job_in_batches(router, load_table(spark, data_dir, "topic_messages"))
