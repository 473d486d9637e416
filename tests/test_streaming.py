"""Micro-batch tests for the streaming jobs: late data, restarts, retries and status polling."""

from __future__ import annotations

import os
from contextlib import closing
from dataclasses import replace
from itertools import islice

import pytest

from floodgauge.catalog import get_expected_sql
from floodgauge.operators.alerts import clean_metrics, resolve_alert_rules
from floodgauge.operators.spans import BatchTimeRanges
from floodgauge.plans.dashboard import status_cards
from floodgauge.plans.inputs import load_networks
from floodgauge.plans.publishing import inject_burst
from floodgauge.profiles import CURRENT, INITIAL
from floodgauge.session import session_settings
from floodgauge.sources import batch_table
from floodgauge.sources.filesystem import Location
from floodgauge.sources.metrics_log import MetricsLog
from floodgauge.sources.tables import load_table
from floodgauge.sources.topics import FolderTopic
from floodgauge.streaming.client_tables import (
    Blocklist,
    LiveSessions,
    LoginTakeovers,
    stream_client_blocklist,
    stream_client_sessions,
    stream_login_takeover,
)
from floodgauge.streaming.clock_guard import ClockGuard
from floodgauge.streaming.detector import (
    make_detector_starter,
    replay_through_detector,
    start_detector,
    stream_restart_resume,
)
from floodgauge.streaming.ingest import LogIngestJob, MessageRouter, stream_log_ingest
from floodgauge.streaming.monitor import (
    MonitorStatus,
    StatusPoller,
    live_topic_alerting,
    run_drill,
    run_monitor,
)
from floodgauge.streaming.playback import play_back, replay_job_by_delivery
from floodgauge.streaming.runner import AVAILABLE_NOW_TRIGGER
from floodgauge.streaming.site_tables import (
    Incidents,
    NetworkTraffic,
    WindowTotals,
    stream_incident_upsert,
)
from floodgauge.streaming.window_alerts import stream_closed_window_alerts
from tests.builders import (
    MIDNIGHT,
    at,
    event,
    make_df,
    log_line,
    make_message_rows,
    numbered,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import SqlTables, assert_same_rows


def make_recorded_topic(spark, *deliveries):
    """Build a topic_messages DataFrame; numeric items become default requests at that time."""
    payloads = [
        [event(item) if isinstance(item, int | float) else item for item in delivery]
        for delivery in deliveries
    ]
    return make_df(spark, "topic_messages", make_message_rows(*payloads))


def collect_logged_counts(messages_df, profile=CURRENT) -> dict[int, dict[float, int]]:
    metrics_df = replay_through_detector(messages_df, profile).selectExpr(
        "delivery_no", "timestamp(window_start)", "request_count"
    )
    counts = {}
    for delivery_no, start, count in collect_sorted_rows(metrics_df):
        counts.setdefault(delivery_no, {})[start] = count
    return counts


def windows(first_start: int, last_start: int, count: int) -> dict[int, int]:
    return dict.fromkeys(range(first_start, last_start + 1, 2), count)


def test_late_events_are_dropped_per_window_using_watermark_from_two_batches_earlier(
    spark,
):
    assert collect_logged_counts(
        make_recorded_topic(spark, [100, 101], [200], [101, 201], [100, 165, 195])
    ) == {
        0: windows(92, 100, 2),
        1: windows(192, 200, 1),
        2: windows(92, 100, 3) | windows(192, 200, 2),
        3: windows(162, 164, 1) | windows(186, 190, 1) | windows(192, 194, 3),
    }


def test_image_requests_and_invalid_messages_do_not_affect_counts_or_watermark(spark):
    ignored_payloads = [
        event(9000, url="/a.png"),
        b"{oops",
        None,
        event(0, timestamp_iso="junk"),
    ]
    assert collect_logged_counts(
        make_recorded_topic(spark, ignored_payloads, [0], ignored_payloads, [0])
    ) == {
        1: windows(-8, 0, 1),
        3: windows(-8, 0, 2),
    }


def test_closed_windows_are_evicted_from_state(spark, tmp_path):
    with play_back(make_recorded_topic(spark, [0, 50], [1000], [1001])) as playback:
        queries = []

        def start_query():
            queries.append(make_detector_starter(playback, str(tmp_path))())
            return queries[-1]

        playback.step(start_query)
    batches = [
        progress for progress in queries[0].recentProgress if progress.numInputRows
    ]
    assert [batch.stateOperators[0].numRowsTotal for batch in batches] == [10, 10, 5]


def test_fresh_start_skips_backlog_and_preserves_previous_run(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")

    def publish_and_run(event_times, **options):
        topic.publish(make_recorded_topic(spark, event_times))
        query = start_detector(
            topic, output, checkpoint, trigger=AVAILABLE_NOW_TRIGGER, **options
        )
        query.awaitTermination()

    publish_and_run([0, 0, 0])
    publish_and_run([0, 5000], fresh=True, profile=INITIAL)
    publish_and_run([0], profile=INITIAL)
    metrics_log = MetricsLog(spark, output)
    assert collect_sorted_rows(metrics_log.runs(), "run_id", "profile") == [
        (1, "current"),
        (2, "initial"),
    ]
    assert (
        collect_sorted_rows(metrics_log.metrics(), "run_id", "hits")
        == [(1, 3)] * 5 + [(2, 1)] * 5
    )
    with pytest.raises(ValueError, match="afresh"):
        start_detector(topic, output, checkpoint, CURRENT)


def test_output_and_checkpoint_must_stay_consistent(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(make_recorded_topic(spark, [0]))
    (
        output_a,
        output_b,
        router_output,
        checkpoint,
        router_checkpoint,
        missing_checkpoint,
    ) = (str(tmp_path / name) for name in "abcdef")
    for output in (output_a, output_b):
        start_detector(
            topic, output, checkpoint, trigger=AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        assert MetricsLog(spark, output).metrics().count() == 5
    MessageRouter(spark, router_output).start(
        topic, router_checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    with pytest.raises(ValueError, match="no progress"):
        start_detector(topic, output_a, missing_checkpoint)
    with pytest.raises(ValueError, match="no progress"):
        MessageRouter(spark, router_output).start(topic, missing_checkpoint)


def test_restart_resumes_on_short_topic(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, topic_messages=make_message_rows([event(0)], [event(1)])
    )
    metrics_df = stream_restart_resume(spark, data_dir)
    assert collect_sorted_rows(metrics_df, "request_count", "versions") == [(2, 2)] * 5


def test_alerts_only_on_closed_windows(spark, tmp_path):
    messages = make_message_rows([event(0)] * 301, [event(34)])
    alerts_df = stream_closed_window_alerts(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert collect_sorted_rows(alerts_df) == [(-8, 2, 301), (-6, 4, 301)]


def test_monitor_transitions_from_waiting_to_alert_to_ok(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(make_recorded_topic(spark, [500] * 400))
    fast_profile = replace(CURRENT, trigger_s=0)
    statuses = run_monitor(
        topic,
        str(tmp_path / "out"),
        str(tmp_path / "checkpoint"),
        fast_profile,
        poll_s=0.1,
    )

    def wait_for_state_change(from_state: str) -> MonitorStatus:
        return next(
            status for status in islice(statuses, 600) if status.state != from_state
        )

    with closing(statuses):
        assert next(statuses).state == "waiting"
        inject_burst(topic, MIDNIGHT)
        alert_status = wait_for_state_change("waiting")
        topic.publish(make_recorded_topic(spark, [20]))
        ok_status = wait_for_state_change("alert")
    assert (
        alert_status.state,
        alert_status.latest_count,
        alert_status.anomalous_windows,
    ) == ("alert", 500, 5)
    assert (ok_status.state, ok_status.series_peak, ok_status.anomalous_windows) == (
        "ok",
        500,
        0,
    )
    assert not spark.streams.active
    resumed_status = StatusPoller(spark, str(tmp_path / "out")).poll(batches_read=0)
    assert resumed_status == ok_status


def test_monitor_and_status_cards_use_run_profile(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    output = str(tmp_path / "out")
    checkpoint = str(tmp_path / "checkpoint")
    strict_profile = replace(CURRENT, name="strict").tuned(
        threshold=100, alert_lookback=70, trigger_s=0
    )
    with closing(
        run_monitor(topic, output, checkpoint, strict_profile, poll_s=0.1)
    ) as statuses:
        next(statuses)
        topic.publish(make_recorded_topic(spark, [0] * 150 + list(range(10, 140, 10))))
        alert_status = next(
            status for status in islice(statuses, 600) if status.state != "waiting"
        )
    assert (alert_status.state, alert_status.latest_anomaly_end) == (
        "alert",
        "2019-01-22 00:00:10",
    )
    metrics_log = MetricsLog(spark, output)
    cards_df = status_cards(
        clean_metrics(metrics_log.metrics()), resolve_alert_rules(metrics_log.runs())
    )
    assert collect_sorted_rows(cards_df, "latest_count", "state") == [(1, "alert")]
    start_detector(
        topic, output, checkpoint, trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    with pytest.raises(ValueError, match="afresh"):
        start_detector(topic, output, checkpoint, strict_profile.tuned(threshold=101))


def test_live_alerting_skips_backlog_and_reports_bursts(spark, small_dir):
    polls_df = live_topic_alerting(spark, small_dir)
    sql_tables = SqlTables(small_dir)
    deliveries = sql_tables.rows(
        "SELECT DISTINCT delivery_no FROM topic_messages ORDER BY 1"
    )
    counts = sql_tables.rows(
        "SELECT window_end::VARCHAR, count(*) FROM windowed_messages "
        f"WHERE delivery_no > {deliveries[0][0]} AND overdue_s < 30 GROUP BY ALL ORDER BY ALL"
    )
    assert (
        collect_sorted_rows(polls_df.select("delivery_no").distinct()) == deliveries[1:]
    )
    assert (
        collect_sorted_rows(
            polls_df, "delivery_no", "latest_window_end", "latest_count"
        )[-1][1:]
        == counts[-1]
    )
    alert_window_ends = collect_sorted_rows(
        polls_df.select("crossed_window_end").dropna()
    )
    assert alert_window_ends and alert_window_ends == [
        (end,) for end, count in counts if count > 300
    ]
    assert ("alert",) in collect_sorted_rows(polls_df, "state")


def test_pre_epoch_events_are_not_late_before_watermark_is_set(spark):
    pre_epoch_events = [
        event(0, timestamp_iso=ts)
        for ts in ("1969-12-31T23:59:00", "0001-01-01T00:01:00")
    ]
    metrics_df = replay_through_detector(
        make_recorded_topic(spark, [*pre_epoch_events, 0], [1], pre_epoch_events)
    )
    assert collect_sorted_rows(metrics_df.groupBy("delivery_no").count()) == [
        (0, 15),
        (1, 5),
    ]
    assert collect_sorted_rows(metrics_df, "window_start")[::5][:2] == [
        ("0001-01-01 00:00:52",),
        ("1969-12-31 23:58:52",),
    ]


def test_drill_runs_one_batch_per_event_time_interval(spark, tmp_path):
    events_df = make_df(
        spark, "request_events", numbered([event(0, delta_t=100.0)] * 9)
    )
    run_drill(events_df, str(tmp_path), delivery_s=100)
    batch_counts_df = (
        MetricsLog(spark, str(tmp_path)).metrics().groupBy("batch_id").count()
    )
    assert collect_sorted_rows(batch_counts_df) == [
        (0, 5),
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 10),
    ]


def measure_drill_topic_sizes(
    spark, output: str, monkeypatch, profile_name: str
) -> list[int]:
    """Run a drill and return the number of deliveries the stream must list after each publish."""
    topic_sizes = []
    original_add_delivery = FolderTopic.add_delivery

    def spy_add_delivery(topic, delivery_dir):
        original_add_delivery(topic, delivery_dir)
        topic_sizes.append(len(topic.folder.names()))

    monkeypatch.setattr(FolderTopic, "add_delivery", spy_add_delivery)
    events_df = make_df(
        spark, "request_events", numbered([event(0, delta_t=200.0)] * 5)
    )
    run_drill(events_df, output, profile_name, delivery_s=100)
    return topic_sizes


def test_long_drill_keeps_topic_listing_bounded(spark, tmp_path, monkeypatch):
    topic_sizes = measure_drill_topic_sizes(
        spark, str(tmp_path), monkeypatch, "initial"
    )
    assert len(topic_sizes) == 5 and max(topic_sizes) <= 2
    metrics_df = MetricsLog(spark, str(tmp_path)).metrics()
    assert collect_sorted_rows(metrics_df, "hits") == [(1,)] * 20 + [(1001,)] * 5


def test_single_timestamp_burst_is_fully_counted_on_bounded_topic(
    spark, tmp_path, monkeypatch
):
    topic_sizes = measure_drill_topic_sizes(
        spark, str(tmp_path), monkeypatch, "current"
    )
    assert len(topic_sizes) == 5 and max(topic_sizes) <= 2
    metrics_df = MetricsLog(spark, str(tmp_path)).metrics()
    assert collect_sorted_rows(metrics_df, "hits") == [(1,)] * 20 + [(501,)] * 5


def test_drill_does_not_write_one_file_per_task_per_delivery(
    spark, tmp_path, monkeypatch
):
    file_counts = []
    original_add_delivery = FolderTopic.add_delivery

    def spy_add_delivery(topic, delivery_dir):
        file_counts.append(len(delivery_dir.names()))
        original_add_delivery(topic, delivery_dir)

    monkeypatch.setattr(FolderTopic, "add_delivery", spy_add_delivery)
    sparse_id_events = [
        event(0, event_no=i * 5000, delta_t=4.0) for i in range(-99, 100)
    ]
    events_df = make_df(spark, "request_events", sparse_id_events)
    num_tasks = 8
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        result_df = run_drill(events_df, str(tmp_path), start=MIDNIGHT, delivery_s=100)
    assert len(file_counts) == 4 and sum(file_counts) <= len(file_counts) + num_tasks
    ok_rows = [(end, 5, "ok") for end in range(330, 400, 2)]
    alert_rows = [(400 + 2 * i, 505 - i, "alert") for i in range(5)]
    assert (
        collect_sorted_rows(result_df, "window_end", "request_count", "state")
        == ok_rows + alert_rows
    )


def test_large_delivery_is_split_across_files_without_data_loss(spark):
    messages_df = make_recorded_topic(spark, range(7)).coalesce(1)
    with play_back(messages_df, file_rows=3) as playback:
        playback.release()
        published_df = playback.topic.read()
        assert len(published_df.inputFiles()) == 3
        assert collect_sorted_rows(
            published_df, *messages_df.columns
        ) == collect_sorted_rows(messages_df)


def test_job_started_from_latest_skips_only_backlog_and_is_stateless(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "checkpoint")
    job = WindowTotals(spark, str(tmp_path / "totals"), threshold=6)
    for batch_size in (1, 2, 4):
        topic.publish(make_recorded_topic(spark, [0] * batch_size))
        query = job.start(topic, checkpoint, AVAILABLE_NOW_TRIGGER, from_newest=True)
        query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert collect_sorted_rows(job.read())[0] == (-8, 0, 6, 6, False)
    for _ in range(2):
        job.load_backlog(topic, checkpoint)
    assert collect_sorted_rows(job.read())[0] == (-8, 1, 6, 7, True)


def test_clock_skewed_events_are_quarantined_without_closing_windows(spark, tmp_path):
    job = ClockGuard(spark, str(tmp_path), lead_s=20, lateness_s=40)
    messages_df = make_recorded_topic(
        spark, [10**6, 20], [20.000001], [-40.000001], [-40]
    )
    counts = {
        start: tuple(row)
        for start, *row, _ in collect_sorted_rows(
            replay_job_by_delivery(job, messages_df)
        )
    }
    assert [counts[start] for start in (-42, 20, 10**6)] == [
        (1, 0, 1),
        (1, 1, 0),
        (0, 1, 0),
    ]
    payload_by_offset = dict(collect_sorted_rows(messages_df, "offset_no", "payload"))
    assert collect_sorted_rows(
        job.quarantine.read(), "offset_no", "reason", "payload"
    ) == [
        (offset, reason, payload_by_offset[offset])
        for offset, reason in [(0, "ahead"), (2, "ahead"), (3, "late")]
    ]


@pytest.mark.parametrize(
    "job_type", [Incidents, LiveSessions, LoginTakeovers, Blocklist]
)
def test_small_batch_write_size_does_not_grow_with_table_size(
    spark, tmp_path, awkward_dir, job_type
):
    job_args = [load_networks(spark, awkward_dir)] if job_type is Blocklist else []

    def measure_second_batch_bytes(first_batch_size: int) -> int:
        job = job_type(spark, str(tmp_path / str(first_batch_size)), *job_args)
        file_sizes = []
        for batch_id, count in enumerate((first_batch_size, 10)):
            logins = [
                event(7 * i, ip=str(i), method="POST", status=401) for i in range(count)
            ]
            job.store(job.select(make_recorded_topic(spark, logins)), batch_id)
            files = (tmp_path / str(first_batch_size)).rglob("*.parquet")
            file_sizes.append({file: file.stat().st_size for file in files})
        return sum(
            size for file, size in file_sizes[1].items() if file not in file_sizes[0]
        )

    assert (
        0 < measure_second_batch_bytes(10_000) <= 1.1 * measure_second_batch_bytes(10)
    )


def test_late_outlier_does_not_widen_batch_scan_ranges(spark):
    def make_timestamps_df(*seconds: float):
        return make_df(spark, "time timestamp", [(at(second),) for second in seconds])

    batch_ranges = BatchTimeRanges.of(
        make_timestamps_df(-(10**7), 0, 70, 300), "time", most_ranges=2
    )
    stored_df = make_timestamps_df(
        -(10**7) - 11, -(10**7) + 10, -(10**6), -10, 150, 310, 311
    )
    assert collect_sorted_rows(stored_df.filter(batch_ranges.near("time", 10))) == [
        (second,) for second in (-(10**7) + 10, -10, 150, 310)
    ]


@pytest.mark.parametrize(
    "job_type",
    [Incidents, LiveSessions, LoginTakeovers, MessageRouter, Blocklist, NetworkTraffic],
)
def test_batch_retry_is_idempotent(spark, tmp_path, awkward_dir, job_type):
    job_args = (
        [load_networks(spark, awkward_dir)]
        if job_type in (Blocklist, NetworkTraffic)
        else []
    )
    results = []
    for _ in range(2):
        job = job_type(spark, str(tmp_path), *job_args)
        job.store(job.select(load_table(spark, awkward_dir, "topic_messages")), 0)
        results.append(collect_sorted_rows(job.read()))
    assert results[0] and results[0] == results[1]


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (Incidents, stream_incident_upsert),
        (LoginTakeovers, stream_login_takeover),
        (Blocklist, stream_client_blocklist),
    ],
)
def test_retry_recovers_from_crash_between_table_commits(
    spark, tmp_path, awkward_dir, monkeypatch, job_type, query
):
    job_args = [load_networks(spark, awkward_dir)] if job_type is Blocklist else []
    original_publish_as = Location.publish_as
    commit_calls = []

    def fail_on_second_commit(*args):
        commit_calls.append(args)
        if len(commit_calls) == 2:
            raise ConnectionError
        original_publish_as(*args)

    def run_batch():
        job = job_type(spark, str(tmp_path), *job_args)
        job.store(job.select(load_table(spark, awkward_dir, "topic_messages")), 0)
        return job.read()

    monkeypatch.setattr(Location, "publish_as", fail_on_second_commit)
    with pytest.raises(ConnectionError):
        run_batch()
    assert_same_rows(run_batch(), SqlTables(awkward_dir).table(get_expected_sql(query)))


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (Incidents, stream_incident_upsert),
        (LiveSessions, stream_client_sessions),
        (LoginTakeovers, stream_login_takeover),
        (Blocklist, stream_client_blocklist),
    ],
)
def test_result_is_independent_of_batch_count_and_compaction_frequency(
    spark, tmp_path, awkward_dir, monkeypatch, job_type, query
):
    monkeypatch.setattr(batch_table, "_STRETCHES", (4, 2))
    job_args = [load_networks(spark, awkward_dir)] if job_type is Blocklist else []
    job = job_type(spark, str(tmp_path), *job_args)
    result_df = replay_job_by_delivery(
        job, load_table(spark, awkward_dir, "topic_messages")
    )
    assert_same_rows(result_df, SqlTables(awkward_dir).table(get_expected_sql(query)))


def snapshot_after_each_batch(spark, job, *batches) -> list[list[tuple]]:
    snapshots = []
    for batch_id, batch in enumerate(batches):
        job.store(job.select(make_recorded_topic(spark, batch)), batch_id)
        snapshots.append(collect_sorted_rows(job.read()))
    return snapshots


def test_late_burst_merges_two_incidents_across_midnight(spark, tmp_path):
    job = Incidents(spark, str(tmp_path), threshold=1)
    unrelated_incident = (-900_008, -899_990, 5, 2)
    assert snapshot_after_each_batch(
        spark, job, [-900_000, -30] * 2, [6, 6], [], [-12] * 3
    ) == [
        [unrelated_incident, (-38, -20, 5, 2)],
        [unrelated_incident, (-38, -20, 5, 2), (-2, 16, 5, 2)],
        [unrelated_incident, (-38, -20, 5, 2), (-2, 16, 5, 2)],
        [unrelated_incident, (-38, 16, 15, 3)],
    ]


def test_late_message_merges_two_sessions_across_midnight(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    assert snapshot_after_each_batch(
        spark, job, [-1801, 1799], [event(-1, status=404)]
    ) == [
        [("10.0.0.1", -1801, -1801, 1, 0), ("10.0.0.1", 1799, 1799, 1, 0)],
        [("10.0.0.1", -1801, 1799, 3, 1)],
    ]


def test_failed_logins_arriving_after_success_trigger_takeover_alert(spark, tmp_path):
    def make_logins(status: int, *event_times: float) -> list[dict]:
        return [
            event(event_time, method="POST", status=status)
            for event_time in event_times
        ]

    job = LoginTakeovers(spark, str(tmp_path))
    batches = [
        make_logins(200, 10),
        make_logins(401, -290.000001, -9, -9, 3, 10, 11),
        make_logins(401, -290),
    ]
    assert snapshot_after_each_batch(spark, job, *batches) == [
        [],
        [],
        [(0, 0, "10.0.0.1", "/", 10, 5)],
    ]


def test_dead_letters_preserve_raw_payload(spark, tmp_path):
    router = MessageRouter(spark, str(tmp_path))
    snapshot_after_each_batch(
        spark, router, [-30, -31, event(-99, url="/a.jpg"), b"\xff{", b"{}"]
    )
    assert collect_sorted_rows(router.events.read(), "route", "url") == [
        ("accepted", "/"),
        ("image", "/a.jpg"),
    ]
    assert collect_sorted_rows(router.late.read(), "event_time") == [(-31,)]
    assert collect_sorted_rows(router.dead_letters.read(), "route", "payload") == [
        ("malformed", b"\xff{"),
        ("no_url", b"{}"),
    ]


def test_ingests_each_file_path_once_regardless_of_file_age(spark, tmp_path):
    landing_dir = tmp_path / "in box"
    (landing_dir / "web 1").mkdir(parents=True)
    job = LogIngestJob(spark, str(tmp_path / "events"))
    for new_files in ({"web 1/a+b.log": [0, 4]}, {"c.log": [9]}, {}):
        for name, event_times in new_files.items():
            (landing_dir / name).write_text("\njunk\n".join(map(log_line, event_times)))
        if "c.log" in new_files:
            os.utime(landing_dir / "c.log", (MIDNIGHT.timestamp(),) * 2)
        job.start(
            str(landing_dir), str(tmp_path / "checkpoint"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert collect_sorted_rows(job.read(), "log_file", "file_event_no", "delta_t") == [
        ("c.log", 1, 0),
        ("web 1/a+b.log", 1, 0),
        ("web 1/a+b.log", 2, 4),
    ]


def test_ingests_log_with_very_long_file_name(spark, tmp_path):
    lines = [(1, "é" * 500, log_line(0)), (2, "é" * 500, log_line(3))]
    events_df = stream_log_ingest(spark, write_tables(tmp_path, access_lines=lines))
    assert collect_sorted_rows(events_df, "log_file", "delta_t") == [
        ("é" * 500, 0),
        ("é" * 500, 3),
    ]
