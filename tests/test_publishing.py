"""Tests for the staging files written during a replay."""

from __future__ import annotations

import gzip
from pathlib import Path

from floodgauge.plans import publishing
from tests.builders import event, numbered, write_tables


def test_events_are_staged_as_gzip_files_with_capped_row_count(
    spark, tmp_path, monkeypatch
):
    staged_files = []
    original_replay = publishing.replay

    def spy_replay(event_path, *args, **kwargs):
        staged_files.extend(
            file.read_bytes() for file in Path(event_path).glob("part-*")
        )
        return original_replay(event_path, *args, **kwargs)

    monkeypatch.setattr(publishing, "replay", spy_replay)
    data_dir = write_tables(
        tmp_path, request_events=numbered([event(0, delta_t=2.0)] * 60_000)
    )
    published = publishing.replay_publish(spark, data_dir)
    assert published.select("timestamp_iso").distinct().count() == 120_000
    assert sorted(gzip.decompress(file).count(b"\n") for file in staged_files) == [
        10_000,
        50_000,
    ]
