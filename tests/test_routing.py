"""Tests for routing messages to three tables, using synthetic and deliberately corrupt data."""

from __future__ import annotations

import pytest

from floodgauge.sources import batch_table
from floodgauge.sources.filesystem import Location
from floodgauge.streaming.ingest import MessageRouter
from floodgauge.streaming.playback import play_back
from tests.builders import event, make_df, make_message_rows, collect_sorted_rows

ONE_MESSAGE_PER_TABLE = make_message_rows([event(0), event(-31), b"{"])
EXPECTED_ROUTES = [
    (0, 0, "accepted", 0),
    (0, 1, "late", -31),
    (0, 2, "malformed", None),
]


def store(spark, router, messages, batch_id=0):
    router.store(router.select(make_df(spark, "topic_messages", messages)), batch_id)


def test_routes_batch_in_single_write_without_cache_sort_or_shuffle(spark, tmp_path):
    router = MessageRouter(spark, str(tmp_path))
    with play_back(make_df(spark, "topic_messages", ONE_MESSAGE_PER_TABLE)) as playback:
        playback.run_in_waves(router, waves=1)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and str(tmp_path) in plan
    ]
    assert len(write_plans) == 1
    assert not any(node in write_plans[0] for node in ("InMemory", "Sort", "Exchange"))
    assert collect_sorted_rows(router.read()) == EXPECTED_ROUTES


def test_stores_null_empty_and_duplicate_messages(spark, tmp_path):
    router = MessageRouter(spark, str(tmp_path))
    store(spark, router, [])
    assert collect_sorted_rows(router.read()) == []
    messages = make_message_rows(
        [None, b"", event(0, url=None), event(0, timestamp_iso=""), event(-31)]
    )
    store(
        spark,
        router,
        [*messages, messages[-1], {"payload": messages[-1]["payload"]}],
        1,
    )
    assert collect_sorted_rows(router.read()) == [
        (None, None, "accepted", -31),
        (0, 0, "malformed", None),
        (0, 1, "malformed", None),
        (0, 2, "no_url", 0),
        (0, 3, "bad_time", None),
        *[(0, 4, "late", -31)] * 2,
    ]


def test_retry_completes_partially_committed_batch(spark, tmp_path, monkeypatch):
    original_publish_as = Location.publish_as
    commit_calls = []

    def fail_on_second_commit(*args):
        commit_calls.append(args)
        if len(commit_calls) == 2:
            raise OSError("made-up crash")
        original_publish_as(*args)

    monkeypatch.setattr(Location, "publish_as", fail_on_second_commit)
    with pytest.raises(OSError, match="made-up crash"):
        store(spark, MessageRouter(spark, str(tmp_path)), ONE_MESSAGE_PER_TABLE)
    restarted_router = MessageRouter(spark, str(tmp_path))
    store(spark, restarted_router, ONE_MESSAGE_PER_TABLE)
    assert collect_sorted_rows(restarted_router.read()) == EXPECTED_ROUTES


def test_compacts_and_cleans_up_all_three_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "_STRETCHES", (2,))
    monkeypatch.setattr(batch_table, "_BATCHES_KEPT", 1)
    router = MessageRouter(spark, str(tmp_path))
    for batch_id in range(3):
        store(spark, router, ONE_MESSAGE_PER_TABLE, batch_id)
    for table in ("events", "late", "dead_letters"):
        batch_dirs = sorted(path.name for path in (tmp_path / table).iterdir())
        assert batch_dirs == ["batches=0_1", "batches=2_2"]
    assert collect_sorted_rows(router.read()) == sorted(EXPECTED_ROUTES * 3)
