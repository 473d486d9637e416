"""Message topics backed by Kafka or by a directory of files.

Subscribing to either returns a stream of ``partition_no``, ``offset_no``, ``arrived_at`` and
``payload``, so every streaming job supports both backends.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from floodgauge.schemas import TABLE_SCHEMAS
from floodgauge.session import configure_session
from floodgauge.sources.filesystem import Location, OwnedFolder
from floodgauge.sources.tables import SMALL_ROW_GROUP_OPTIONS
from floodgauge.sources.text_files import NO_FILE_AGE_LIMIT_OPTIONS

DELIVERY_COL = "delivery_no"

# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
_ROW_BITS = 33


class Topic(Protocol):
    """Topic interface used by the streaming jobs."""

    spark: SparkSession

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``payload`` without a message key."""

    def newest_position(self) -> str:
        """Return a starting position that skips all previously published messages."""

    def subscribe(self, position: str | None = None) -> DataFrame:
        """Stream messages from ``position``, or from the earliest message by default."""

    def backlog(self, position: str, checkpoint: Location) -> DataFrame:
        """Batch-read the messages that a stream skipped by subscribing at ``position``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger``,
    ``minPartitions`` or ``kafka.linger.ms``.
    """

    spark: SparkSession
    servers: str
    name: str = "web-logs"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(col("payload").alias("value"))
        records.write.save(format="kafka", **self._connector_options(topic=self.name))

    def newest_position(self) -> str:
        return "latest"

    def subscribe(self, position: str | None = None) -> DataFrame:
        options = self._connector_options(
            subscribe=self.name, startingOffsets=position or "earliest"
        )
        return self._as_messages(
            configure_session(self.spark).readStream.load(format="kafka", **options)
        )

    def backlog(self, position: str, checkpoint: Location) -> DataFrame:
        """Read messages before the initial offsets that the connector saved in the checkpoint."""
        initial_offsets = (
            (checkpoint / "sources" / "0" / "0").read_text().splitlines()[-1]
        )
        options = self._connector_options(
            subscribe=self.name,
            startingOffsets="earliest",
            endingOffsets=initial_offsets,
        )
        return self._as_messages(
            configure_session(self.spark).read.load(format="kafka", **options)
        )

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            col("partition").cast("bigint").alias("partition_no"),
            col("offset").alias("offset_no"),
            col("timestamp").alias("arrived_at"),
            col("value").alias("payload"),
        )

    def _connector_options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


class FolderTopic:
    """A topic stored as numbered deliveries of Parquet files. Supports one publisher at a time.

    Each delivery is written in parallel and published atomically, so subscribers never see a
    partial delivery unless ``options`` limit the batch size. Options are passed to Spark's file
    source, for example ``maxBytesPerTrigger``, or ``maxFileAge`` to stop tracking old files.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._options = {**NO_FILE_AGE_LIMIT_OPTIONS, **(options or {})}
        self.folder = Location(spark, path).make_folder()

    def publish(self, messages: DataFrame) -> None:
        delivery_no = int(self.newest_position()) + 1
        staging_dir = OwnedFolder(self.folder, "_draft")
        records = to_topic_messages(messages, lit(delivery_no), current_timestamp())
        records.drop(DELIVERY_COL).write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
            staging_dir.path, mode="append"
        )
        self.add_delivery(staging_dir)

    def add_delivery(self, staging_dir: Location) -> None:
        """Publish a fully written directory of message files as the next delivery."""
        staging_dir.publish_as(
            self.folder / f"{DELIVERY_COL}={int(self.newest_position()) + 1}"
        )

    def newest_position(self) -> str:
        return str(max(self.folder.numbers(DELIVERY_COL), default=-1))

    def subscribe(self, position: str | None = None) -> DataFrame:
        reader = configure_session(self.spark).readStream.schema(
            TABLE_SCHEMAS["topic_messages"]
        )
        messages = reader.options(**self._options).parquet(self.folder.path)
        if position is not None:
            messages = messages.filter(col(DELIVERY_COL) > int(position))
        return messages.drop(DELIVERY_COL)

    def backlog(self, position: str, checkpoint: Location) -> DataFrame:
        return self.read().filter(col(DELIVERY_COL) <= int(position)).drop(DELIVERY_COL)

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        reader = configure_session(self.spark).read.schema(
            TABLE_SCHEMAS["topic_messages"]
        )
        return reader.parquet(self.folder.path)


def open_topic(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open ``kafka://HOST:PORT/NAME`` as a Kafka topic and any other path as a folder topic."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri, options)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, servers, name or KafkaTopic.name, options or {})


def to_topic_messages(
    payloads: DataFrame, delivery_no: Column, arrived_at: Column
) -> DataFrame:
    """Add broker-style partition, offset and arrival metadata, one topic partition per task."""
    row_no = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return payloads.select(
        spark_partition_id().cast("bigint").alias("partition_no"),
        (shiftleft(delivery_no.cast("bigint"), _ROW_BITS) + row_no).alias("offset_no"),
        arrived_at.alias("arrived_at"),
        "payload",
        delivery_no.cast("int").alias(DELIVERY_COL),
    )
