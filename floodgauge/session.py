"""Spark session creation and configuration."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch of the larger jobs uses more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_TIME_ZONE_KEY = "spark.sql.session.timeZone"
_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_PARTITION_COUNT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.files.minPartitionNum",
)
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. ``master`` defaults to the value set by ``spark-submit``."""
    builder = SparkSession.builder.appName("floodgauge").config(map=_DEFAULTS)
    if master:
        builder = builder.master(master)
    return configure_session(builder.config(map=dict(settings or {})).getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and force skew join optimization by default.

    Every reader in this package calls this. Logged timestamps have no time zone, so a non-UTC
    session could shift those that fall in a daylight-saving gap. Traffic floods routinely produce
    hot join keys, so splitting skewed partitions is worth an extra shuffle. An explicit skew join
    setting is left unchanged.
    """
    spark.conf.set(_TIME_ZONE_KEY, "UTC")
    if spark.conf.get(_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_SKEW_JOIN_KEY, "true")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit.

    A lock is held throughout, so that no thread restores another thread's temporary override.
    """
    with _SETTINGS_LOCK, ExitStack() as stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def small_task_settings(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales partition counts with the row count of ``df``.

    Spark sizes tasks by compressed bytes, which makes them too large when each row fans out into
    many groups. This targets ``spark.floodgauge.taskRows`` rows per task, 250,000 by default.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(
        df.count() / int(spark.conf.get("spark.floodgauge.taskRows", "250000"))
    )
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    conf = {
        key: str(max(num_tasks, int(spark.conf.get(key, "1"))))
        for key in _PARTITION_COUNT_KEYS
    }
    return session_settings(spark, conf | {_COALESCE_PARTITIONS_KEY: "false"})
