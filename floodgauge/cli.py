"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from floodgauge.catalog import discover_queries
from floodgauge.operators.alerts import clean_metrics, resolve_alert_rules
from floodgauge.operators.networks import build_network_index
from floodgauge.plans.batch_detection import PlantedBurst, burst_report, detect_in_logs
from floodgauge.plans.calibration import calibrate
from floodgauge.plans.dashboard import chart_series, status_cards
from floodgauge.plans.inputs import load_messages, load_requests
from floodgauge.plans.preprocessing import preprocess
from floodgauge.plans.publishing import inject_burst, load_numbered_events, replay
from floodgauge.profiles import CURRENT, PROFILES, THRESHOLD, Profile
from floodgauge.session import build_session
from floodgauge.sources.filesystem import Location
from floodgauge.sources.metrics_log import MetricsLog
from floodgauge.sources.scratch import working_folder
from floodgauge.sources.tables import load_table, overwrite_table
from floodgauge.sources.topics import Topic, open_topic
from floodgauge.streaming.attack_scores import AttackScores, train_live_model
from floodgauge.streaming.client_tables import Blocklist, LiveSessions, LoginTakeovers
from floodgauge.streaming.clock_guard import ClockGuard
from floodgauge.streaming.detector import start_detector
from floodgauge.streaming.ingest import LogIngestJob, MessageRouter, TopicRecorder
from floodgauge.streaming.monitor import run_drill, run_monitor
from floodgauge.streaming.runner import AVAILABLE_NOW_TRIGGER, DEFAULT_TRIGGER
from floodgauge.streaming.site_tables import Incidents, NetworkTraffic, WindowTotals
from floodgauge.streaming.window_alerts import BurstClientEstimates, ClosedWindowAlerts

Command = Callable[[SparkSession, argparse.Namespace], None]

_PRINT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_TOPIC_JOBS = {
    "closed-alerts": ClosedWindowAlerts,
    "burst-clients": BurstClientEstimates,
    "totals": WindowTotals,
    "clock-guard": ClockGuard,
    "incidents": Incidents,
    "sessions": LiveSessions,
    "takeovers": LoginTakeovers,
    "route": MessageRouter,
    "record": TopicRecorder,
    "blocklist": Blocklist,
    "network-traffic": NetworkTraffic,
    "attack-scores": AttackScores,
}

_ARGUMENTS = {
    "logs": {"help": "a raw access log, or a folder of them"},
    "events": {"help": "the JSON-lines event table"},
    "topic": {"help": "kafka://HOST:PORT/NAME, or a folder that stands in for a topic"},
    "output": {"help": "the folder of the job's stored tables"},
    "checkpoint": {"help": "the folder in which the stream records its progress"},
    "data_dir": {"help": "a folder of input tables, each named TABLE.parquet"},
    "model": {"help": "a new folder for the model"},
    "name": {"help": "a named query; see the 'queries' command"},
    "job": {"choices": sorted(_TOPIC_JOBS)},
    "--threshold": {"type": int, "help": "most requests in a calm window"},
    "--lookback": {
        "type": int,
        "help": "how many of the newest windows can raise the alert",
    },
    "--watermark": {"type": int, "help": "seconds to wait for late messages"},
    "--every": {"type": int, "help": "seconds between micro-batches"},
    "--no-burst": {"action": "store_true", "help": "do not plant the known burst"},
    "--profile": {"choices": sorted(PROFILES), "help": f"default: {CURRENT.name}"},
    "--start": {
        "type": datetime.fromisoformat,
        "help": "an ISO time in UTC (default: now)",
    },
    "--speed": {
        "type": float,
        "default": 2.0,
        "help": "divides the gaps between events",
    },
    "--rounds": {
        "type": int,
        "default": 1,
        "help": "how often the events are replayed",
    },
    "--pause": {
        "type": float,
        "default": 1.0,
        "help": "seconds before each repetition",
    },
    "--trigger": {
        "help": f"an interval such as '5 seconds', or '{AVAILABLE_NOW_TRIGGER}'"
    },
    "--fresh": {
        "action": "store_true",
        "help": "begin a new run at the newest message",
    },
    "--from-newest": {
        "action": "store_true",
        "help": "on the first start, skip older messages",
    },
    "--resume": {"action": "store_true", "help": "go on with the current run"},
    "--series": {
        "action": "store_true",
        "help": "list the newest windows instead of the state",
    },
    "--networks": {
        "help": "a Parquet table of network blocks, for the jobs that need one"
    },
    "--model": {"help": "a model saved by the 'train' command, for attack-scores"},
    "--option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "a Kafka connector option",
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=N",
        "help": "a job parameter, as limit=80",
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the result as Parquet instead of printing it",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command is _queries:
        _queries()
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("floodgauge").setLevel(logging.INFO)
    try:
        args.command(
            build_session(args.master, _parse_key_value_pairs(args.conf)), args
        )
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 128 + signal.SIGINT
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "floodgauge", description="Find bursts in web access logs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    stream = ("topic", "output", "checkpoint", "--option")
    tuning = ("--profile", "--threshold", "--lookback", "--watermark", "--every")
    job_options = (
        "--trigger",
        "--from-newest",
        "--networks",
        "--model",
        "--set",
        "--save",
    )

    def add(command: Command, *arguments: str, **defaults: object) -> None:
        name = command.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, **defaults)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add(_preprocess, "logs", "events")
    add(_report, "events", "--threshold", "--no-burst", "--save", threshold=THRESHOLD)
    add(_report_logs, "logs", "events", "--threshold", "--save", threshold=THRESHOLD)
    add(
        _replay,
        "events",
        "topic",
        "--start",
        "--speed",
        "--rounds",
        "--pause",
        "--option",
    )
    add(_inject, "topic", "--start", "--profile", "--option", profile=CURRENT.name)
    add(_detect, *stream, *tuning, "--trigger", "--fresh")
    add(_watch, *stream, *tuning, "--resume")
    add(_calibrate, "data_dir")
    add(_status, "output", "--series", "--save")
    add(
        _drill,
        "events",
        "output",
        "--profile",
        "--start",
        "--save",
        profile=CURRENT.name,
    )
    add(_ingest, "logs", "output", "checkpoint", "--trigger")
    add(_stream, "job", *stream, *job_options)
    add(_load_backlog, *stream)
    add(_train, "data_dir", "model")
    add(_query, "name", "data_dir", "--save")
    add(_queries)
    return parser


def _preprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw access logs into a JSON-lines event table."""
    counts = preprocess(spark, args.logs, args.events)
    print(f"{counts.lines_read} lines read, {counts.lines_valid} kept")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the anomalous and the first windows of an event table."""
    burst = None if args.no_burst else PlantedBurst()
    _output_result(burst_report(spark, args.events, args.threshold, burst), args)


def _report_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preprocess raw logs and list their anomalous windows."""
    anomalies = detect_in_logs(spark, args.logs, args.events, args.threshold)
    _output_result(anomalies.orderBy("window_start"), args)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish an event table to a topic on a new timeline."""
    replay(
        args.events,
        _open_topic_from_args(spark, args),
        _start(args),
        args.speed,
        args.rounds,
        args.pause,
    )


def _inject(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a drill burst to a topic."""
    inject_burst(
        _open_topic_from_args(spark, args), _start(args), PROFILES[args.profile]
    )


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the streaming detector."""
    source = _open_topic_from_args(spark, args)
    profile = _profile_from_args(args)
    query = start_detector(
        source, args.output, args.checkpoint, profile, args.trigger, args.fresh
    )
    query.awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the detector from the newest message and print its status every second."""
    source = _open_topic_from_args(spark, args)
    profile = _profile_from_args(args)
    with closing(
        run_monitor(source, args.output, args.checkpoint, profile, not args.resume)
    ) as polls:
        for status in polls:
            print(json.dumps(status._asdict()), flush=True)


def _calibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the options for 'detect' and 'watch' that suit the recorded traffic."""
    profile = calibrate(
        load_requests(spark, args.data_dir), load_messages(spark, args.data_dir)
    )
    print(f"--threshold {profile.threshold} --watermark {profile.watermark_s}")


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the alert state of each run in a detector's output."""
    log = MetricsLog(spark, args.output)
    view = chart_series if args.series else status_cards
    rows = view(clean_metrics(log.metrics()), resolve_alert_rules(log.runs()))
    _output_result(rows.orderBy(*rows.columns[:2]), args)


def _drill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay history with a burst through the whole live pipeline."""
    with working_folder(spark) as folder:
        events, _ = load_numbered_events(spark, args.events, folder)
        windows = run_drill(events, args.output, args.profile, _start(args))
    _output_result(windows.orderBy("window_end"), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse log files as they land in a folder."""
    ingest = LogIngestJob(spark, args.output)
    ingest.start(
        args.logs, args.checkpoint, args.trigger or DEFAULT_TRIGGER
    ).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table up to date from a topic, and show it if the stream ends."""
    job_type, inputs = _TOPIC_JOBS[args.job], []
    if job_type in (Blocklist, NetworkTraffic):
        blocks = Location(spark, _get_required_arg(args, "networks")).require(
            "network blocks"
        )
        inputs.append(build_network_index(spark.read.parquet(blocks)))
    if job_type is AttackScores:
        inputs.append(
            Location(spark, _get_required_arg(args, "model")).require("model")
        )
    parameters = {
        name: int(value) for name, value in _parse_key_value_pairs(args.set).items()
    }
    if unknown := parameters.keys() - inspect.signature(job_type).parameters.keys():
        raise ValueError(f"the {args.job} job has no parameter {min(unknown)!r}")
    job = job_type(spark, args.output, *inputs, **parameters)
    trigger = args.trigger or DEFAULT_TRIGGER
    job.start(
        _open_topic_from_args(spark, args), args.checkpoint, trigger, args.from_newest
    ).awaitTermination()
    _output_result(job.read(), args)


def _load_backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the messages that 'stream totals --from-newest' skipped to its table."""
    WindowTotals(spark, args.output).load_backlog(
        _open_topic_from_args(spark, args), args.checkpoint
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the model that scores live windows, on stored events and attack reports."""
    reports = load_table(spark, args.data_dir, "attack_reports")
    train_live_model(load_requests(spark, args.data_dir), reports, args.model)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"unknown query {args.name!r}; the 'queries' command lists them"
        )
    _output_result(queries[args.name](spark, args.data_dir), args)


def _queries() -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _output_result(rows: DataFrame, args: argparse.Namespace) -> None:
    """Save a result, or print all of it as JSON lines, one partition at a time."""
    if args.save:
        overwrite_table(rows, args.save)
        return
    line = to_json(struct("*"), _PRINT_OPTIONS)
    for row in rows.select(line).toLocalIterator():
        print(row[0])


def _profile_from_args(args: argparse.Namespace) -> Profile | None:
    """The profile that the options ask for; without any, the run keeps or chooses its own."""
    settings = {
        "threshold": args.threshold,
        "alert_lookback": args.lookback,
        "watermark_s": args.watermark,
        "trigger_s": args.every,
    }
    if args.profile is None and all(value is None for value in settings.values()):
        return None
    return PROFILES[args.profile or CURRENT.name].tuned(**settings)


def _open_topic_from_args(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return open_topic(spark, args.topic, _parse_key_value_pairs(args.option))


def _parse_key_value_pairs(assignments: Sequence[str] | None) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments or [])


def _start(args: argparse.Namespace) -> datetime:
    return args.start or datetime.now(timezone.utc)


def _get_required_arg(args: argparse.Namespace, name: str) -> str:
    if getattr(args, name) is None:
        raise ValueError(f"the {args.job} job needs --{name}")
    return getattr(args, name)
