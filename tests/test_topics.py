"""Tests for topics. No broker is available, so Kafka load and save calls are mocked."""

from __future__ import annotations

from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from floodgauge.sources.filesystem import Location
from floodgauge.sources.topics import FolderTopic, open_topic
from tests.builders import MIDNIGHT, make_df, collect_sorted_rows


def test_folder_topic_assigns_delivery_numbers_and_unique_offsets(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(
            make_df(spark, "payload binary", [(b"same",)] * 20).repartition(3)
        )
    assert topic.newest_position() == "1"
    assert (
        len(set(collect_sorted_rows(topic.read(), "partition_no", "offset_no"))) == 40
    )


def test_kafka_subscription_schema_matches_folder_topic(spark, tmp_path, monkeypatch):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    read_options = {}

    def fake_load(_, **options):
        read_options.update(options)
        return make_df(spark, schema, [(None, b"{}", 1, 7, MIDNIGHT)])

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    topic = open_topic(
        spark, "kafka://broker.example:9092", {"maxOffsetsPerTrigger": "10"}
    )
    messages_df = topic.subscribe(topic.newest_position())
    assert read_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "web-logs",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
    }
    assert messages_df.dtypes == FolderTopic(spark, str(tmp_path)).subscribe().dtypes
    assert collect_sorted_rows(messages_df) == [(1, 7, 0, b"{}")]


def test_kafka_backlog_ends_at_stream_starting_offsets(spark, tmp_path, monkeypatch):
    offsets = '{"web-logs":{"0":17}}'
    read_options = {}
    (tmp_path / "sources" / "0").mkdir(parents=True)
    (tmp_path / "sources" / "0" / "0").write_text(f"\0v1\n{offsets}")

    def fake_load(_, **options):
        read_options.update(options)
        return make_df(
            spark, "value binary, partition int, offset bigint, timestamp timestamp", []
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    open_topic(spark, "kafka://broker.example:9092").backlog(
        "latest", Location(spark, tmp_path)
    )
    assert (read_options["startingOffsets"], read_options["endingOffsets"]) == (
        "earliest",
        offsets,
    )


def test_kafka_messages_are_published_without_key(spark, monkeypatch):
    captured_write = {}

    def fake_save(writer, **options):
        captured_write.update(options, columns=writer._df.dtypes)

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/drills")
    topic.publish(make_df(spark, "key string, payload binary", [("a", b"{}")]))
    assert captured_write == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "topic": "drills",
        "columns": [("value", "binary")],
    }
